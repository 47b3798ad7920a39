"""The checkout fact table: hourly loads, day backfills and partition counts.

The fact table is partitioned by (event, dt, hr). A load selects landing hours by
exact text, builds the 66 fact columns in one projection (no shuffle), and replaces
only the partitions that receive rows, so reloading an hour is safe and other hours
are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.clickstream import bot_flag, mobile_flag, resolved_deal
from churnlens.plans.checkout_reports import earliest_landing_hour
from churnlens.schemas import FACT_PARTITIONS, FACT_REPORT_COLUMNS
from churnlens.sources.sinks import partition_overwrite
from churnlens.sources.tables import read_checkout_events
from churnlens.workspace import new_work_dir

EVENT_NAME = "checkout"


# How each of the 66 fact columns is filled, in insert order: the name of the source
# column it is copied from, or one of the rules below.
BLANK = "''"
DEAL_RULE = "resolved deal"
BOT_RULE = "bot flag"
MOBILE_RULE = "mobile flag"
EVENT_RULE = "event name"
FACT_LAYOUT = [
    ("event_time", "event_time"),
    ("client_event_time", BLANK),
    ("event_id", "event_id"),
    ("parent_event_id", "parent_event_id"),
    ("session_id", "session_id"),
    ("user_browser_id", "user_browser_id"),
    ("client_ip_address", "client_ip_address"),
    ("page_id", "page_id"),
    ("parent_page_id", "parent_page_id"),
    ("page_url", "page_url"),
    ("page_path", "page_path"),
    ("page_hostname", "page_hostname"),
    ("page_channel", "page_channel"),
    ("page_country", "page_country"),
    ("page_division", "page_division"),
    ("page_type", "page_type"),
    ("page_app", "page_app"),
    ("page_domain", "page_domain"),
    ("user_uuid", "user_uuid"),
    ("user_agent", "user_agent"),
    ("user_permalink", "user_permalink"),
    ("user_logged_in", "user_logged_in"),
    ("user_device", "user_device"),
    ("user_device_type", "user_device_type"),
    ("deal_permalink", DEAL_RULE),
    ("deal_option_id", BLANK),
    ("deal_uuid", "deal_uuid"),
    ("order_id", "order_id"),
    ("order_uuid", "order_uuid"),
    ("parent_order_uuid", "parent_order_uuid"),
    ("parent_order_id", "parent_order_id"),
    ("referrer_url", "referral_url"),
    ("referrer_search_term", "search_term"),
    ("referrer_domain", "referrer_domain"),
    ("utm_campaign", "utm_campaign"),
    ("utm_source", "utm_source"),
    ("utm_medium", "utm_medium"),
    ("mktg_campaign", "mktg_campaign"),
    ("utm_campaign_channel", "utm_campaign_channel"),
    ("utm_campaign_strategy", "utm_campaign_strategy"),
    ("utm_campaign_inventory", "utm_campaign_inventory"),
    ("utm_campaign_brand", "utm_campaign_brand"),
    ("mktg_adgroup", "mktg_adgroup"),
    ("mktg_ad_matchtype", "mktg_ad_matchtype"),
    ("email_position", "email_position"),
    ("browser", "browser"),
    ("browser_version", "browser_version"),
    ("os", "user_agent_os"),
    ("widget_name", BLANK),
    ("widget_content_name", BLANK),
    ("widget_content_type", BLANK),
    ("widget_content_position", BLANK),
    ("widget_content_typepos", BLANK),
    ("secondary_widgets", BLANK),
    ("shopping_cart_uuid", BLANK),
    ("cart_contents", BLANK),
    ("bot_flag", BOT_RULE),
    ("mobile_flag", MOBILE_RULE),
    ("internal_ip_ind", "internal_ip_ind"),
    ("page_campaign", "page_campaign"),
    ("widget_campaign", BLANK),
    ("widget_content_campaign", BLANK),
    ("platform", "user_platform"),
    ("event", EVENT_RULE),
    ("dt", "event_date"),
    ("hr", "event_hour"),
]
FACT_COLUMNS = [name for name, _ in FACT_LAYOUT]
FACT_SCHEMA_DDL = ", ".join(f"{n} {'int' if n in ('bot_flag', 'mobile_flag') else 'string'}" for n in FACT_COLUMNS)


def fact_columns(extra_bot_tokens: tuple[str, ...] = ()) -> list[tuple[str, Column]]:
    """The 66 fact columns in insert order: name and expression over a checkout event row."""
    rules = {
        BLANK: lambda: F.lit(""),
        DEAL_RULE: resolved_deal,
        BOT_RULE: lambda: bot_flag("user_agent", extra_bot_tokens),
        MOBILE_RULE: lambda: mobile_flag("user_agent_os", "browser"),
        EVENT_RULE: lambda: F.lit(EVENT_NAME),
    }
    return [(name, rules[src]() if src in rules else F.col(src)) for name, src in FACT_LAYOUT]


def to_fact_rows(events: DataFrame, extra_bot_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Checkout events as fact rows: 66 columns in insert order, in one projection."""
    return events.select(*[expr.alias(name) for name, expr in fact_columns(extra_bot_tokens)])


def clustered_by_hour(facts: DataFrame) -> DataFrame:
    """Fact rows range-partitioned by partition columns and a hash of event_id.

    For loads that span many hours: each task then holds a contiguous slice of one or two
    hours, so it writes one or two files instead of one per hour it happens to see, and
    the sampled range bounds split a busy hour over several tasks of even size.
    """
    return facts.repartitionByRange(*[F.col(c) for c in FACT_PARTITIONS], F.xxhash64("event_id"))


def filter_hour(events: DataFrame, date: str, hour: str) -> DataFrame:
    """Rows that landed in one date and hour, compared as exact text."""
    return events.where((F.col("event_date") == F.lit(date)) & (F.col("event_hour") == F.lit(hour)))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table with its declared schema, dt and hr kept as text."""
    return spark.read.schema(FACT_SCHEMA_DDL).parquet(path).select(*FACT_COLUMNS)


def load_checkout_fact(events: DataFrame, path: str, date: str, hour: str) -> None:
    """Build and write one landing hour of the fact table, replacing only that hour's partition."""
    partition_overwrite(to_fact_rows(filter_hour(events, date, hour)), path, FACT_PARTITIONS)


def load_checkout_fact_day(events: DataFrame, path: str, date: str) -> None:
    """Build and write all landing hours of one date in one job, each hour partition replaced on its own."""
    day = to_fact_rows(events.where(F.col("event_date") == F.lit(date)))
    partition_overwrite(clustered_by_hour(day), path, FACT_PARTITIONS)


def _fact_path(spark: SparkSession, fact_path: str | None) -> str:
    return fact_path or new_work_dir(spark, "checkout_fact")


def load_checkout_fact_hour(
    spark: SparkSession, data_dir: str, date: str | None = None, hour: str | None = None, fact_path: str | None = None
) -> DataFrame:
    """Load one landing hour (default: the earliest) into the fact table and read that hour back."""
    events = read_checkout_events(spark, data_dir)
    if date is None or hour is None:
        date, hour = earliest_landing_hour(events)
    path = _fact_path(spark, fact_path)
    load_checkout_fact(events, path, date, hour)
    fact = read_fact(spark, path)
    return fact.where((F.col("event") == EVENT_NAME) & (F.col("dt") == date) & (F.col("hr") == hour)).select(
        *FACT_REPORT_COLUMNS
    )


def backfill_checkout_fact_day(
    spark: SparkSession, data_dir: str, date: str | None = None, fact_path: str | None = None
) -> DataFrame:
    """Load every landing hour of one date (default: the earliest) and read that date back."""
    events = read_checkout_events(spark, data_dir)
    if date is None:
        date, _ = earliest_landing_hour(events)
    path = _fact_path(spark, fact_path)
    load_checkout_fact_day(events, path, date)
    return read_fact(spark, path).where(F.col("dt") == date).select(*FACT_REPORT_COLUMNS)


def checkout_fact_partition_counts(spark: SparkSession, data_dir: str, fact_path: str | None = None) -> DataFrame:
    """Load every landing hour, then count rows, bot rows, mobile rows and distinct events per partition."""
    path = _fact_path(spark, fact_path)
    facts = to_fact_rows(read_checkout_events(spark, data_dir))
    partition_overwrite(clustered_by_hour(facts), path, FACT_PARTITIONS)
    return (
        read_fact(spark, path)
        .groupBy(*FACT_PARTITIONS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("bot_flag") == 1).alias("bot_rows"),
            F.count_if(F.col("mobile_flag") == 1).alias("mobile_rows"),
            F.count_distinct("event_id").alias("distinct_events"),
        )
    )


def fact_file_layout(spark: SparkSession, fact_path: str) -> DataFrame:
    """Per fact partition: its number of data files and their total bytes.

    Files are listed with the binaryFile source, reading only paths and lengths, never
    contents; partition values come from the `event=/dt=/hr=` folders of each path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(fact_path)
        .select("path", "length")
    )
    parts = [F.regexp_extract("path", f"/{c}=([^/]+)/", 1).alias(c) for c in FACT_PARTITIONS]
    return files.select(*parts, "length").groupBy(*FACT_PARTITIONS).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")
    )


def checkout_fact_file_layout(spark: SparkSession, data_dir: str, fact_path: str | None = None) -> DataFrame:
    """Load every landing hour, then report how many files, and how many bytes, each partition got."""
    path = _fact_path(spark, fact_path)
    facts = to_fact_rows(read_checkout_events(spark, data_dir))
    partition_overwrite(clustered_by_hour(facts), path, FACT_PARTITIONS)
    return fact_file_layout(spark, path)
