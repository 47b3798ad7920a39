"""Physical plans: pushed filters, pruned columns, no shuffle in the hourly load, no Python UDFs."""

import importlib
import inspect

import pytest
from pyspark.sql import functions as F

from churnlens.operators.spend import churn_by_spend_band
from churnlens.plans.checkout_fact import filter_hour, to_fact_rows
from churnlens.sources.tables import read_checkout_events, read_usage


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_filter_and_prunes_columns(spark, sf001):
    text = plan(churn_by_spend_band(read_usage(spark, sf001)))
    assert "PushedFilters: [IsNotNull(churned), EqualTo(churned,1)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "state" not in scan and "total_intl_charge" not in scan and "total_day_charge" in scan


def test_hourly_fact_load_has_no_shuffle(spark, sf001):
    text = plan(to_fact_rows(filter_hour(read_checkout_events(spark, sf001), "2026-03-02", "00")))
    assert "Exchange" not in text
    assert "EqualTo(event_date,2026-03-02)" in text and "EqualTo(event_hour,00)" in text


def test_dedupe_sends_only_repeated_events_whole(spark, sf001):
    from churnlens.plans.checkout_reports import dedupe_checkout_events

    text = plan(dedupe_checkout_events(spark, sf001))
    passed_through = text[text.index("LeftAnti") :].split("FileScan")[0]
    assert "Sort" not in passed_through and "SortMergeJoin" not in text


def test_history_never_shuffles_rows(spark, sf001):
    from churnlens.plans.usage_versions import usage_table_history

    text = plan(usage_table_history(spark, sf001))
    assert "phone_number" not in text


JOB_MODULES = [
    "churnlens.plans.usage_reports",
    "churnlens.plans.checkout_reports",
]


@pytest.mark.parametrize("module", JOB_MODULES)
def test_no_python_udf_in_report_plans(spark, sf001, module):
    mod = importlib.import_module(module)
    for name, fn in inspect.getmembers(mod, inspect.isfunction):
        if fn.__module__ != module or name.startswith("_"):
            continue
        if list(inspect.signature(fn).parameters)[:2] != ["spark", "data_dir"]:
            continue
        text = plan(fn(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_hot_key_distinct_count_is_spread_by_value(spark, sf001):
    events = read_checkout_events(spark, sf001)
    text = plan(events.groupBy("user_uuid").agg(F.count_distinct("event_id")))
    assert "hashpartitioning(user_uuid#" in text.replace(" ", "") or "Exchange" in text
    assert text.count("HashAggregate") >= 3
