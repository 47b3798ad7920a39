"""Single rules that real data seldom breaks, on hand-written rows."""

from pyspark.sql import functions as F

from churnlens.functions.clickstream import parse_event_time
from churnlens.functions.csv_fields import parse_usage_line
from churnlens.operators.auc import _area
from churnlens.operators.sketches import distinct_estimate
from churnlens.schemas import USAGE_FIELDS


def test_an_empty_user_counts_as_a_user(spark):
    users = spark.createDataFrame([("a",), ("",), (None,)], "u string")
    assert users.agg(distinct_estimate("u")).first()[0] == 2.0


def test_a_backslash_in_a_quoted_field_is_text(spark):
    values = {"state": '"K\\"', "account_length": "7"}
    line = ",".join(values.get(name, "1") for name, _ in USAGE_FIELDS)
    row = spark.createDataFrame([(line,)], "line string").select(*parse_usage_line("line")).first()
    assert row["state"] == "K\\" and row["account_length"] == 7 and None not in row


def test_a_time_followed_by_a_newline_is_no_time(spark):
    times = spark.createDataFrame([("2026-03-02 10:00:00\n",), ("2026-03-02T10:00:00Z\n",), ("2026-03-02 10:00:00",)], "event_time string")
    assert [r[0] is None for r in times.select(parse_event_time()).collect()] == [True, True, False]


def test_area_of_billions_of_rows_per_class(spark):
    counts = spark.createDataFrame([(0.1, 0, 4_000_000_000), (0.9, 4_000_000_000, 0)], "score double, pos long, neg long")
    assert _area(counts, "score").select(F.round("auc", 6)).first()[0] == 1.0
