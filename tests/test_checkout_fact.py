"""Fact loads and traffic counts of invented checkout events, with expected rows written by hand."""

import pytest

from churnlens.plans import checkout_fact, checkout_reports
from churnlens.schemas import CHECKOUT_COLUMNS
from churnlens.streaming import jobs as streaming

FIELDS = ["event_id", "user_agent", "user_agent_os", "browser", "deal_permalink_ig", "deal_permalink", "referral_url", "event_date", "event_hour"]
# The last two columns are the expected flags: bot, mobile.
EVENTS = [
    ("1", "Mozilla googlebot/2", "windows", "chrome", "ig-a", "a", "http://x.example/", "2024-01-01", "00", 1, 0),
    ("1", "Mozilla googlebot/2", "windows", "chrome", "ig-a", "a", "http://x.example/", "2024-01-01", "00", 1, 0),
    ("2", "GoogleBot", "Android", "amazon silk", "", "b", None, "2024-01-01", "00", 0, 1),
    ("3", None, "android", None, None, "c", "", "2024-01-01", "00", 0, 1),
    ("4", "ia-archiver", "blackberry 10", "x mobile", " ", "d", None, "2024-01-01", "01", 1, 1),
    ("5", "", None, "Mobile Safari", None, None, None, "2024-01-02", "00", 0, 0),
]
DEALS = {"1": "ig-a", "2": "b", "3": "c", "4": " ", "5": None}


@pytest.fixture(scope="module")
def folder(spark):
    from churnlens.workspace import new_work_dir

    path = new_work_dir(spark, "test")
    rows = spark.createDataFrame([e[:-2] for e in EVENTS], ", ".join(f"{f} string" for f in FIELDS))
    others = [f"CAST(NULL AS STRING) AS {c}" for c in CHECKOUT_COLUMNS if c not in FIELDS]
    rows.selectExpr(*FIELDS, *others).write.parquet(f"{path}/checkout_events.parquet")
    return path


def facts(df):
    rows = df.collect()
    assert all((r.event, r.client_event_time, r.widget_name, r.cart_contents) == ("checkout", "", "", "") for r in rows)
    return sorted((r.event_id, r.deal_permalink, r.referrer_url, r.dt, r.hr, r.bot_flag, r.mobile_flag) for r in rows)


def expected(*hours):
    return sorted((e[0], DEALS[e[0]], e[6], *e[7:]) for e in EVENTS if e[7:9] in hours)


def test_loads_keep_repeated_events_and_set_flags(spark, folder):
    hours = [("2024-01-01", "00"), ("2024-01-01", "01"), ("2024-01-02", "00")]
    assert facts(checkout_fact.load_checkout_fact_hour(spark, folder)) == expected(hours[0])
    assert facts(checkout_fact.backfill_checkout_fact_day(spark, folder)) == expected(*hours[:2])
    assert facts(streaming.stream_checkout_fact(spark, folder)) == expected(*hours)


def test_counts_by_hour(spark, folder):
    counts = {tuple(r) for r in checkout_fact.checkout_fact_partition_counts(spark, folder).collect()}
    assert counts == {("checkout", "2024-01-01", "00", 4, 2, 2, 3), ("checkout", "2024-01-01", "01", 1, 1, 1, 1), ("checkout", "2024-01-02", "00", 1, 0, 0, 1)}
    shares = {tuple(r) for r in checkout_reports.bot_share_by_hour(spark, folder).collect()}
    assert shares == {("2024-01-01", "00", 4, 2, 2, 0.5), ("2024-01-01", "01", 1, 1, 1, 1.0), ("2024-01-02", "00", 1, 0, 0, 0.0)}
