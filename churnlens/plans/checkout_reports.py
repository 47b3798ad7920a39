"""Reports over the parsed checkout events: traffic by landing hour, bots,
campaigns, devices, users and deals, time quality, lateness and de-duplication.

Every job is a scan, one or two partial aggregations and at most a bounded sort.
Distinct counts under a hot key (a monitoring account, a popular deal) are planned by
Spark as an aggregation on (key, value) first, so the hot key is spread by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.clickstream import (
    bot_flag,
    event_hour_start,
    event_time_form,
    landing_hour_start,
    mobile_flag,
    parse_event_time,
    resolved_deal,
    wall_clock_seconds,
)
from churnlens.operators.baskets import bought_together
from churnlens.operators.ranking import top_k
from churnlens.operators.sketches import distinct_estimate
from churnlens.schemas import CHECKOUT_COLUMNS
from churnlens.sources.tables import read_checkout_events
from churnlens.workspace import broadcast_if_small

LANDING_HOUR = ["event_date", "event_hour"]
# Landing-delay quantiles and the percentile_approx accuracy (rank error 1/accuracy).
DELAY_QUANTILES = [0.5, 0.9, 0.99, 0.999]
DELAY_ACCURACY = 100_000


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checkout_events(spark, data_dir)


def _n() -> F.Column:
    return F.count(F.lit(1))


def bot_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing hour: events, bot events, mobile events and the bot share.

    Rows are first counted per (hour, user agent, os, browser), a partial aggregation
    that collapses repeated clients map-side, so the flags are evaluated once per
    distinct client and hour instead of once per row.
    """
    clients = (
        _events(spark, data_dir)
        .groupBy(*LANDING_HOUR, "user_agent", "user_agent_os", "browser")
        .agg(_n().alias("_rows"))
    )
    rows = F.col("_rows")
    return (
        clients.groupBy(*LANDING_HOUR)
        .agg(
            F.sum(rows).alias("events"),
            F.sum(F.when(bot_flag() == 1, rows).otherwise(F.lit(0))).cast("long").alias("bot_events"),
            F.sum(F.when(mobile_flag() == 1, rows).otherwise(F.lit(0))).cast("long").alias("mobile_events"),
        )
        .withColumn("bot_share", F.col("bot_events") / F.col("events"))
    )


def _human_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).where(bot_flag() == 0)


def top_deals_by_checkouts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k deals with the most distinct human checkout events."""
    deals = (
        _human_events(spark, data_dir)
        .select(resolved_deal().alias("deal_permalink"), "event_id")
        .where(F.col("deal_permalink") != "")
        .groupBy("deal_permalink")
        .agg(F.count_distinct("event_id").alias("checkouts"))
    )
    return top_k(deals, "deal_permalink", "checkouts", k)


def deals_ordered_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each deal, the k other deals that most of its customers also ordered; internal traffic is left out."""
    known = (F.col("user_uuid") != "") & (F.col("deal_uuid") != "") & (F.col("order_id") != "")
    external = F.coalesce("internal_ip_ind", F.lit("")) != "1"
    orders = read_checkout_events(spark, data_dir).where(known & external)
    return bought_together(orders, "user_uuid", "deal_uuid", k).toDF("deal_uuid", "rank", "other_deal_uuid", "customers")


def top_referrer_domains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k referrer domains bringing the most distinct human checkout events."""
    domains = (
        _human_events(spark, data_dir)
        .where(F.col("referrer_domain") != "")
        .groupBy("referrer_domain")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    return top_k(domains, "referrer_domain", "events", k)


def checkouts_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct events per (utm_source, utm_medium, utm_campaign) as stored."""
    return (
        _events(spark, data_dir)
        .groupBy("utm_source", "utm_medium", "utm_campaign")
        .agg(_n().alias("rows"), F.count_distinct("event_id").alias("events"))
    )


def user_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct events and distinct non-empty sessions."""
    session = F.when(F.col("session_id") != "", F.col("session_id"))
    return (
        _events(spark, data_dir)
        .groupBy("user_uuid")
        .agg(
            _n().alias("rows"),
            F.count_distinct("event_id").alias("events"),
            F.count_distinct(session).alias("sessions"),
        )
    )


def top_users_by_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most rows and their share of all rows."""
    events = _events(spark, data_dir)
    total = events.select(F.count(F.lit(1))).scalar()
    users = events.where(F.col("user_uuid") != "").groupBy("user_uuid").agg(_n().alias("rows"))
    ranked = top_k(users, "user_uuid", "rows", k)
    return ranked.withColumn("share", (F.col("rows") / total).cast("double"))


def internal_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing hour: rows from internal, external and unknown addresses."""
    ind = F.col("internal_ip_ind")
    return (
        _events(spark, data_dir)
        .groupBy(*LANDING_HOUR)
        .agg(
            _n().alias("rows"),
            F.count_if(ind == "1").alias("internal_rows"),
            F.count_if(ind == "0").alias("external_rows"),
            F.count_if(~F.coalesce(ind.isin("0", "1"), F.lit(False))).alias("unknown_rows"),
        )
    )


def checkouts_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mobile-flagged rows per (user_platform, user_device_type) as stored."""
    return (
        _events(spark, data_dir)
        .groupBy("user_platform", "user_device_type")
        .agg(_n().alias("rows"), F.count_if(mobile_flag() == 1).alias("mobile_rows"))
    )


def _lateness_hours() -> F.Column:
    """Whole hours from the hour holding event_time to the landing hour."""
    landed = wall_clock_seconds(landing_hour_start())
    happened = wall_clock_seconds(event_hour_start())
    return ((landed - happened) / 3600).cast("int")


def checkout_event_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing hour: rows, missing, unparseable, ISO-form and late event times."""
    t = F.col("event_time")
    readable = parse_event_time()
    return (
        _events(spark, data_dir)
        .groupBy(*LANDING_HOUR)
        .agg(
            _n().alias("rows"),
            F.count_if(t.isNull()).alias("null_time"),
            F.count_if(t.isNotNull() & readable.isNull()).alias("bad_time"),
            F.count_if(readable.isNotNull() & (event_time_form() == "iso")).alias("iso_time"),
            F.count_if(_lateness_hours() > 0).alias("late_rows"),
        )
    )


def late_checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed in a later hour than the one their event time falls in, with the hours late."""
    return (
        _events(spark, data_dir)
        .select("event_id", "event_time", *LANDING_HOUR, _lateness_hours().alias("lateness_hours"))
        .where(F.col("lateness_hours") > 0)
    )


def flag_bot_agents(spark: SparkSession, data_dir: str, extra_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct user agent with its row count and bot flag."""
    return (
        _events(spark, data_dir)
        .groupBy("user_agent")
        .agg(_n().alias("events"))
        .withColumn("bot_flag", bot_flag("user_agent", extra_tokens))
    )


def flag_mobile_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (operating system, browser) pair with its row count and mobile flag."""
    return (
        _events(spark, data_dir)
        .groupBy("user_agent_os", "browser")
        .agg(_n().alias("events"))
        .withColumn("mobile_flag", mobile_flag())
    )


def resolve_deal_permalink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (app permalink, web permalink) pair with its row count and resolved permalink."""
    return (
        _events(spark, data_dir)
        .groupBy("deal_permalink_ig", "deal_permalink")
        .agg(_n().alias("events"))
        .withColumn("resolved", resolved_deal())
    )


def dedupe_checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event_id: the copy from the earliest landing hour.

    Repeated event ids are found on that one column. All other rows pass through as they
    are; only the copies of repeated events are aggregated whole, map-side first, so an
    event delivered many times never lands whole on one task.
    """
    events = _events(spark, data_dir)
    repeated = events.groupBy("event_id").agg(_n().alias("_copies")).where("_copies > 1").select(F.col("event_id").alias("_repeated"))
    repeated = broadcast_if_small(repeated)
    is_repeated = F.col("event_id").eqNullSafe(F.col("_repeated"))
    row = F.struct(*[c for c in CHECKOUT_COLUMNS if c != "event_id"])
    first = F.min_by(row, F.struct(*LANDING_HOUR)).alias("row")
    kept = events.join(repeated, is_repeated, "left_semi").groupBy("event_id").agg(first).select("event_id", "row.*")
    return events.join(repeated, is_repeated, "left_anti").select(*CHECKOUT_COLUMNS).unionByName(kept)


def approx_distinct_users_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per landing hour."""
    return (
        _events(spark, data_dir)
        .groupBy(*LANDING_HOUR)
        .agg(distinct_estimate("user_uuid").alias("users"))
    )


def approx_distinct_users_by_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per resolved deal; sketches merge map-side, so hot deals stay cheap."""
    return (
        _events(spark, data_dir)
        .select(resolved_deal().alias("deal_permalink"), "user_uuid")
        .where(F.col("deal_permalink") != "")
        .groupBy("deal_permalink")
        .agg(distinct_estimate("user_uuid").alias("users"))
    )


def approx_landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of minutes from event time to the end of the landing hour."""
    happened = wall_clock_seconds(parse_event_time())
    landed_end = wall_clock_seconds(landing_hour_start()) + 3600
    delay = (landed_end - happened) / 60.0
    qs = F.array(*[F.lit(q) for q in DELAY_QUANTILES])
    delays = _events(spark, data_dir).select(delay.alias("delay")).where(F.col("delay").isNotNull())
    return delays.agg(F.percentile_approx("delay", qs, DELAY_ACCURACY).alias("v")).select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("delay_minutes"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.delay_minutes").alias("delay_minutes"))


def checkout_events_in_hour(spark: SparkSession, data_dir: str, date: str | None = None, hour: str | None = None) -> DataFrame:
    """The rows that landed in one date and hour (default: the earliest landing hour), all 52 columns."""
    events = _events(spark, data_dir)
    if date is None or hour is None:
        date, hour = earliest_landing_hour(events)
    return events.where((F.col("event_date") == date) & (F.col("event_hour") == hour))


def earliest_landing_hour(events: DataFrame) -> tuple[str, str]:
    """The first (event_date, event_hour) present, as text."""
    first = events.select(*LANDING_HOUR).orderBy(*LANDING_HOUR).first()
    if first is None:
        raise ValueError("no checkout events")
    return first["event_date"], first["event_hour"]
