"""What people did over time: visits, the campaigns that brought orders, and checkouts left unfinished.

Visits and campaigns first reduce the checkout events to one row per browser and second, so a
busy browser costs at most 86,400 rows a day. Redelivered events change nothing in any job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.clickstream import parse_event_time, wall_clock_seconds
from churnlens.operators.timeline import with_last_known
from churnlens.sources.tables import read_checkout_events

# Longest pause between two events of one visit.
VISIT_GAP_MINUTES = 30
# How long before or after an attempt an order of the same deal still completes it.
ORDER_WAIT_HOURS = 24
CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]


def timed_events(events: DataFrame, *more: str | Column) -> DataFrame:
    """Checkout events of known browsers with a readable time, as `happened`; an empty order_id is NULL."""
    known = events.where(F.col("user_browser_id") != "")
    return known.select(
        "user_browser_id", "event_id", F.nullif("order_id", F.lit("")).alias("order_id"), parse_event_time().alias("happened"), *more
    ).where(F.col("happened").isNotNull())


def visits_of(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """The visits that timed events form, parted by pauses longer than the gap, with their distinct events and orders."""
    moments = events.select("user_browser_id", "happened").distinct()
    moments = with_last_known(moments, "user_browser_id", "happened", "happened", "previous", before=True)
    pause = wall_clock_seconds("happened") - wall_clock_seconds("previous")
    begins = F.col("previous").isNull() | (pause > gap_minutes * 60)
    moments = moments.select("user_browser_id", "happened", F.when(begins, F.col("happened")).alias("begin"))
    visits = with_last_known(moments, "user_browser_id", "happened", "begin", "visit_start").drop("begin")
    return (
        events.join(visits, ["user_browser_id", "happened"])
        .groupBy("user_browser_id", "visit_start")
        .agg(
            F.max("happened").alias("visit_end"),
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def build_checkout_visits(spark: SparkSession, data_dir: str, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Each browser's visits, parted by pauses longer than the gap, with their distinct events and orders."""
    return visits_of(timed_events(read_checkout_events(spark, data_dir)), gap_minutes)


def credit_orders_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of a browser with the latest campaign touch at or before it; without one, NULLs.

    Of touches in the same second the smallest campaign counts, by source, medium and name.
    """
    events = timed_events(read_checkout_events(spark, data_dir), *CAMPAIGN)
    touch = F.when(F.col("utm_source") != "", F.struct(F.col("happened").alias("touch_time"), *CAMPAIGN))
    moments = events.groupBy("user_browser_id", "happened").agg(F.min(touch).alias("touch"))
    credited = with_last_known(moments, "user_browser_id", "happened", "touch", "credit").drop("touch")
    orders = events.where(F.col("order_id").isNotNull()).groupBy("order_id", "user_browser_id").agg(F.min("happened").alias("happened"))
    return orders.join(credited, ["user_browser_id", "happened"]).select(
        "order_id", "user_browser_id", F.col("happened").alias("order_time"), "credit.touch_time", *[f"credit.{c}" for c in CAMPAIGN]
    )


def abandoned_checkouts(spark: SparkSession, data_dir: str, wait_hours: int = ORDER_WAIT_HOURS) -> DataFrame:
    """Deals a user began to check out without ordering them within the wait before or after, for reminders.

    Attempts younger than the wait, counted back from the latest event, may still be completed
    and are left out, as is the company's own monitoring traffic. Time is cut into periods as
    long as the wait: an order in the attempt's own period always completes it, and of the
    periods around it only the nearest order matters. So a user and deal with very many events
    are spread over tasks by period, and no events are paired up.
    """
    wait = wait_hours * 3600
    internal = F.coalesce(F.col("internal_ip_ind") == "1", F.lit(False))
    events = (
        read_checkout_events(spark, data_dir)
        .where(~internal & (F.col("user_uuid") != "") & (F.col("deal_uuid") != ""))
        .select("user_uuid", "deal_uuid", "event_id", (F.col("order_id") != "").alias("ordered"), parse_event_time().alias("happened"))
        .where(F.col("happened").isNotNull())
        .withColumn("second", wall_clock_seconds("happened"))
        .withColumn("period", F.floor(F.col("second") / wait))
    )
    latest = events.agg(F.max("second")).first()[0]
    if latest is None:
        latest = 0
    key = ["user_uuid", "deal_uuid", "period"]
    ordered = F.coalesce("ordered", F.lit(False))
    periods = events.where(ordered).groupBy(*key).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    around = F.explode(F.array(*[F.struct((F.col("period") + k).alias("period"), F.lit(-k).alias("side")) for k in (-1, 0, 1)]))
    # Per period: the last order of the one before, any of its own, the first of the one after.
    near = (
        periods.select("user_uuid", "deal_uuid", "first", "last", around.alias("seen"))
        .groupBy("user_uuid", "deal_uuid", F.col("seen.period").alias("period"))
        .agg(
            F.max(F.when(F.col("seen.side") == -1, F.col("last"))).alias("before"),
            F.max(F.col("seen.side") == 0).alias("within"),
            F.min(F.when(F.col("seen.side") == 1, F.col("first"))).alias("after"),
        )
    )
    completed = F.col("within") | (F.col("second") - F.col("before") <= wait) | (F.col("after") - F.col("second") <= wait)
    attempts = events.where(~ordered & (F.col("second") <= latest - wait))
    return (
        attempts.join(near, key, "left")
        .where(~F.coalesce(completed, F.lit(False)))
        .groupBy("user_uuid", "deal_uuid")
        .agg(
            F.min("happened").alias("first_attempt"),
            F.max("happened").alias("last_attempt"),
            F.count_distinct("event_id").alias("attempts"),
        )
    )
