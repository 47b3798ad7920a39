"""Visits written while events land, against the visits of the whole table."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.functions.clickstream import landing_hour_start, parse_event_time, wall_clock_seconds
from churnlens.plans.browser_journeys import timed_events, visits_of
from churnlens.schemas import CHECKOUT_SCHEMA
from churnlens.sources.tables import read_checkout_events
from churnlens.streaming import visits
from churnlens.streaming.jobs import read_stream, run_until_caught_up


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def deliver(events, hours, folder, number):
    """Write the events of some landing hours as one file, delivered after those before."""
    landed = F.concat_ws(" ", "event_date", "event_hour")
    part = f"{folder}/part-{number}"
    events.where(landed.isin(hours)).coalesce(1).write.parquet(part)
    (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
    target = f"{folder}/checkout_events.parquet/{number:03}.parquet"
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.link(f"{part}/{name}", target)
    os.utime(target, (1_700_000_000 + number * 60,) * 2)


def on_time(events, lateness_hours):
    age = wall_clock_seconds(landing_hour_start()) + 3600 - wall_clock_seconds(parse_event_time())
    return events.where(F.coalesce(age <= lateness_hours * 3600, F.lit(True)))


@pytest.mark.parametrize("lateness_hours", [48, 2])
def test_batches_and_restarts_change_nothing(spark, sf0001, scratch, lateness_hours):
    events = read_checkout_events(spark, sf0001)
    hours = sorted(" ".join(r) for r in events.select("event_date", "event_hour").distinct().collect())
    size = -(-len(hours) // 6)
    parts = [hours[k : k + size] for k in range(0, len(hours), size)]
    out = f"{scratch}/out"
    for number, part in enumerate(parts):
        deliver(events, part, scratch, number)
        if number in (2, 3, len(parts) - 1):
            got = visits.stream_checkout_visits(spark, scratch, out, lateness_hours=lateness_hours, files_per_batch=1)
    assert rows(got) == rows(visits_of(timed_events(on_time(events, lateness_hours))))
    written = spark.read.parquet(f"{out}/visits")
    assert written.select("epoch").distinct().count() > 1
    assert written.groupBy("user_browser_id", "visit_start").count().where("count > 1").isEmpty()
    # Only the events of visits that may still grow are kept.
    newest = spark.read.parquet(f"{out}/open_events").where(F.col("epoch") == len(parts) - 1)
    assert 0 < newest.count() < timed_events(events).count() / 2
    late = timed_events(events).count() - timed_events(on_time(events, lateness_hours)).count()
    assert late == (spark.read.parquet(f"{out}/too_late").count() if late else 0)


def test_a_repeated_batch_writes_the_same(spark, sf0001, scratch, monkeypatch):
    events = read_checkout_events(spark, sf0001)
    hours = sorted(" ".join(r) for r in events.select("event_date", "event_hour").distinct().collect())
    half = len(hours) // 2
    deliver(events, hours[:half], scratch, 0)
    out = f"{scratch}/out"
    visits.stream_checkout_visits(spark, scratch, out)
    deliver(events, hours[half:], scratch, 1)
    hand_on = visits._hand_on

    def crash_after(rows, path, epoch):
        hand_on(rows, path, epoch)
        raise RuntimeError("stopped on purpose by the test")

    monkeypatch.setattr(visits, "_hand_on", crash_after)
    with pytest.raises(Exception, match="stopped on purpose"):
        visits.stream_checkout_visits(spark, scratch, out)
    monkeypatch.undo()
    got = visits.stream_checkout_visits(spark, scratch, out)
    assert rows(got) == rows(visits_of(timed_events(on_time(events, visits.LATENESS_HOURS))))


def test_events_are_read_once_and_only_in_columns_that_matter(spark, sf0001, scratch):
    read, unused = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def counted(count):
        def seen(value):
            count.add(1)
            return value

        return F.udf(seen, "string").asNondeterministic()

    events = read_stream(spark, f"{sf0001}/checkout_events.parquet", CHECKOUT_SCHEMA, None)
    events = events.withColumns({"event_time": counted(read)("event_time"), "user_agent": counted(unused)("user_agent")})
    run_until_caught_up(visits.visits_stream(events, f"{scratch}/out"))
    assert read.value == read_checkout_events(spark, sf0001).count()
    assert unused.value == 0


def test_events_without_browser_or_time_still_tell_how_far_landing_has_come(spark, scratch):
    # Made up for the test: repeated, incomplete and unreadable events.
    rows = [
        ("a", "1", "", "2024-05-01 10:00:00", "2024-05-01", "10"),
        ("a", "1", "", "2024-05-01 10:00:00", "2024-05-01", "10"),
        ("a", None, "7", "2024-05-01 10:05:00", "2024-05-01", "10"),
        ("late", "2", None, "2024-04-01 10:00:00", "2024-05-01", "10"),
        ("late", "2", None, "2024-04-01 10:00:00", "2024-05-01", "10"),
        ("b", "3", None, "2024-05-09 09:00:00", None, "10"),
        (None, "4", None, "2024-05-09 10:00:00", "2024-05-09", "10"),
        ("c", "5", None, "no time", "2024-05-08", "10"),
    ]
    given = spark.createDataFrame(rows, "user_browser_id string, event_id string, order_id string, event_time string, event_date string, event_hour string")
    missing = [F.lit(None).cast("string").alias(c) for c in CHECKOUT_SCHEMA.fieldNames() if c not in given.columns]
    given.select("*", *missing).write.parquet(f"{scratch}/checkout_events.parquet")
    got = visits.stream_checkout_visits(spark, scratch, f"{scratch}/out")
    assert sorted((r.user_browser_id, r.events, r.orders) for r in got.collect()) == [("a", 1, 1), ("b", 1, 0)]
    assert [r.user_browser_id for r in spark.read.parquet(f"{scratch}/out/visits").collect()] == ["a"]
    assert spark.read.parquet(f"{scratch}/out/too_late").count() == 2
