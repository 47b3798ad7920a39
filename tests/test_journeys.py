"""Visits, credited orders and unfinished checkouts of made-up browsers, with expected rows written by hand."""

from datetime import datetime

import pytest

from churnlens.plans.browser_journeys import abandoned_checkouts, build_checkout_visits, credit_orders_to_campaigns
from churnlens.schemas import CHECKOUT_COLUMNS

FIELDS = ["user_browser_id", "event_time", "event_id", "order_id", "utm_source", "utm_medium"]
# Invented events: a visit across midnight, a repeated event, a pause of exactly 30 minutes.
EVENTS = [
    ("b", "2024-01-01 23:50:00", "1", "", "mail", None),
    ("b", "2024-01-02 00:20:00", "2", "o1", None, None),
    ("b", "2024-01-02 00:20:00", "2", "o1", None, None),
    ("b", "2024-01-02 00:50:01", "3", None, "", None),
    ("b", "2024-01-05 10:00:00", "4", "o2", "search", "x"),
    ("b", "2024-01-05T10:00:00Z", "5", "o2", "search", None),
    ("c", "2024-01-01 10:00:00", "6", "o1", None, None),
    ("c", "no time", "7", "o3", "mail", None),
    ("", "2024-01-01 10:00:00", "8", "o4", "mail", None),
    (None, "2024-01-01 10:00:00", "9", "o5", "mail", None),
]


@pytest.fixture()
def folder(spark, scratch):
    rows = spark.createDataFrame(EVENTS, ", ".join(f"{f} string" for f in FIELDS))
    others = [c for c in CHECKOUT_COLUMNS if c not in FIELDS]
    rows.selectExpr(*FIELDS, *[f"'01' AS {c}" if c == "event_hour" else f"CAST(NULL AS STRING) AS {c}" for c in others]).write.parquet(
        f"{scratch}/checkout_events.parquet"
    )
    return scratch


def at(day: int, hour: int, minute: int, second: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute, second)


def test_visits_cross_midnight_and_end_after_the_gap(spark, folder):
    assert {tuple(r) for r in build_checkout_visits(spark, folder).collect()} == {
        ("b", at(1, 23, 50), at(2, 0, 20), 2, 1),
        ("b", at(2, 0, 50, 1), at(2, 0, 50, 1), 1, 0),
        ("b", at(5, 10, 0), at(5, 10, 0), 2, 1),
        ("c", at(1, 10, 0), at(1, 10, 0), 1, 1),
    }


def test_orders_go_to_the_latest_touch(spark, folder):
    assert {tuple(r) for r in credit_orders_to_campaigns(spark, folder).collect()} == {
        ("o1", "b", at(2, 0, 20), at(1, 23, 50), "mail", None, None),
        ("o2", "b", at(5, 10, 0), at(5, 10, 0), "search", None, None),
        ("o1", "c", at(1, 10, 0), None, None, None, None),
    }


def test_unfinished_checkouts(spark, scratch):
    # Made-up attempts and orders; the last row only moves the latest event on.
    rows = [
        ("u", "d", "1", "2024-01-01 10:00:00", None, None),  # ordered exactly a day later
        ("u", "d", "2", "2024-01-02 10:00:00", "o", ""),
        ("u", "d", "3", "2024-01-03 10:00:01", "", None),  # a second too long after the order
        ("u", "d", "3", "2024-01-03 10:00:01", "", None),
        ("u", "d", "4", "2024-01-05T09:00:00Z", None, None),
        ("u", "e", "5", "2024-01-02 10:00:00", None, "1"),
        ("v", "d", "6", "2024-01-02 10:00:00", None, None),
        ("v", "", "7", "2024-01-02 10:00:00", None, None),
        ("w", "d", "8", "2024-01-09 10:00:01", None, None),  # still open
        ("w", "e", "9", "2024-01-10 10:00:00", "p", None),
    ]
    fields = ["user_uuid", "deal_uuid", "event_id", "event_time", "order_id", "internal_ip_ind"]
    events = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
    events.selectExpr(*fields, *[f"CAST(NULL AS STRING) AS {c}" for c in CHECKOUT_COLUMNS if c not in fields]).write.parquet(
        f"{scratch}/checkout_events.parquet"
    )
    assert {tuple(r) for r in abandoned_checkouts(spark, scratch).collect()} == {
        ("u", "d", at(3, 10, 0, 1), at(5, 9, 0), 2),
        ("v", "d", at(2, 10, 0), at(2, 10, 0), 1),
    }
