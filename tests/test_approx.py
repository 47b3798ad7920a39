"""Approximate jobs against exact answers computed here: distinct counts within 10%, quantiles within their rank error."""

import math

import pytest
from pyspark.sql import functions as F

from churnlens.functions.clickstream import landing_hour_start, parse_event_time, resolved_deal, wall_clock_seconds
from churnlens.functions.money import row_charge
from churnlens.plans import checkout_reports, churn_model


def exact_quantile_range(values, q, rank_error):
    """The values whose rank lies within rank_error of q, as (low, high)."""
    ordered = sorted(values)
    n = len(ordered)
    lo = ordered[max(0, math.floor((q - rank_error) * n) - 1)]
    hi = ordered[min(n - 1, math.ceil((q + rank_error) * n))]
    return lo, hi


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_users_by_hour(spark, data):
    events = spark.read.parquet(f"{data}/checkout_events.parquet")
    exact = {(r[0], r[1]): r[2] for r in events.groupBy("event_date", "event_hour").agg(F.count_distinct("user_uuid")).collect()}
    for r in checkout_reports.approx_distinct_users_by_hour(spark, data).collect():
        want = exact[(r["event_date"], r["event_hour"])]
        assert abs(r["users"] - want) <= 0.1 * want


def test_distinct_users_by_deal(spark, data):
    events = spark.read.parquet(f"{data}/checkout_events.parquet").withColumn("d", resolved_deal())
    exact = {r[0]: r[1] for r in events.where("d <> ''").groupBy("d").agg(F.count_distinct("user_uuid")).collect()}
    got = {r["deal_permalink"]: r["users"] for r in checkout_reports.approx_distinct_users_by_deal(spark, data).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_landing_delay_quantiles(spark, data):
    events = spark.read.parquet(f"{data}/checkout_events.parquet")
    delay = (wall_clock_seconds(landing_hour_start()) + 3600 - wall_clock_seconds(parse_event_time())) / 60.0
    delays = [r[0] for r in events.select(delay.alias("d")).where("d IS NOT NULL").collect()]
    got = checkout_reports.approx_landing_delay_quantiles(spark, data).orderBy("q").collect()
    assert [r["q"] for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        lo, hi = exact_quantile_range(delays, r["q"], 0.001)
        assert lo <= r["delay_minutes"] <= hi


def test_random_split_share(spark, data):
    sides = {r["side"]: r["rows"] for r in churn_model.split_usage_random(spark, data).collect()}
    total = sides["train"] + sides["test"]
    assert total == spark.read.parquet(f"{data}/phone_usage.parquet").count()
    assert 0.67 <= sides["train"] / total <= 0.73


def test_dedupe_keeps_one_row_from_the_first_landing(spark, data):
    events = spark.read.parquet(f"{data}/checkout_events.parquet")
    first = {r[0]: (r[1], r[2]) for r in events.groupBy("event_id").agg(F.min(F.struct("event_date", "event_hour")).alias("f")).select("event_id", "f.*").collect()}
    kept = checkout_reports.dedupe_checkout_events(spark, data)
    rows = kept.collect()
    assert kept.columns == events.columns
    assert len(rows) == len(first) == len({r["event_id"] for r in rows})
    assert all((r["event_date"], r["event_hour"]) == first[r["event_id"]] for r in rows)
    originals = {tuple(r) for r in events.collect()}
    assert all(tuple(r) in originals for r in rows)


def test_predicted_churn_laws(spark, sf001):
    from churnlens.plans.churn_model import predicted_churn_by_spend_band
    from churnlens.operators.churn_model import features_complete
    from churnlens.functions.money import spend_band

    usage = spark.read.parquet(f"{sf001}/phone_usage.parquet")
    per_customer = usage.groupBy("area_code", "phone_number").agg(
        F.sum(row_charge()).alias("t"),
        F.max(features_complete().cast("int")).alias("scored"),
        F.max((F.col("churned") == 1).cast("int")).alias("churned"),
    ).where("scored = 1")
    exact = {r[0]: (r[1], r[2]) for r in per_customer.groupBy(spend_band("t").alias("b")).agg(F.count(F.lit(1)), F.sum("churned")).collect()}
    got = predicted_churn_by_spend_band(spark, sf001).collect()
    assert {r["spend_band"]: (r["customers"], r["churned_customers"]) for r in got} == exact
    assert all(0 <= r["expected_churners"] <= r["customers"] for r in got)


def test_training_counts_add_up(spark, sf001):
    from churnlens.operators.versioning import table_at_version
    from churnlens.plans.churn_model import run_training

    run, _ = run_training(spark, sf001, keyed=True)
    changes = spark.read.parquet(f"{sf001}/usage_changes.parquet")
    versions = spark.read.parquet(f"{sf001}/usage_versions.parquet")
    total = table_at_version(changes, versions, 1).count()
    r = run.record
    assert r["train_rows"] + r["test_rows"] + r["left_out_rows"] == total
    assert run.test.count() == r["test_rows"]
