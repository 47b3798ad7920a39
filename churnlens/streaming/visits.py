"""Visits of browsers, written while their events land.

Events arrive in the order of their landing hours. An event that happened long before it landed
is too late: it joins no visit and is set aside. So once an hour has landed, nothing older than
its end minus the allowed lateness can follow, and visits that ended before that, by more than the
gap, are over. Each micro-batch joins the events of open visits with the new ones, writes the
visits that are over, and keeps the events of the others for the next one. That is a plain
distributed job, so a busy browser never has to fit into one task's state.

Folders under the output folder:
- `checkpoint`: how far the input has been read
- `visits`: visits that are over, each written once, by micro-batch
- `too_late`: events set aside, by micro-batch
- `open_events`, `landed`: what the next micro-batch starts from. Two generations take turns, so
  a micro-batch that is repeated after a crash finds what it started from the first time.
- `last_visits`: visits still open when the input was drained
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from churnlens.functions.clickstream import landing_hour_start, wall_clock_seconds
from churnlens.plans.browser_journeys import VISIT_GAP_MINUTES, timed_events, visits_of
from churnlens.schemas import CHECKOUT_SCHEMA
from churnlens.sources.sinks import partition_overwrite
from churnlens.sources.tables import table_path
from churnlens.streaming.jobs import read_stream, run_until_caught_up
from churnlens.workspace import new_work_dir

LATENESS_HOURS = 48

# The columns of checkout events that visits are made of, besides the landing hour.
ARRIVING = ["user_browser_id", "event_id", "order_id", "event_time"]
EVENTS = "user_browser_id string, event_id string, order_id string, happened timestamp_ntz"
VISITS = "user_browser_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, orders bigint"
LANDED = "until bigint"


def _read(spark: SparkSession, path: str, columns: str, partitions: str) -> DataFrame:
    """A table written by earlier micro-batches, or no rows if there were none."""
    schema = f"{columns}, {partitions}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _hand_on(rows: DataFrame, path: str, epoch: int) -> None:
    """Keep rows for the micro-batch after this one, in place of those kept two micro-batches ago."""
    partition_overwrite(rows.withColumns({"epoch": F.lit(epoch).cast("long"), "turn": F.lit(epoch % 2)}), path, ["turn"])


def _handed_on(spark: SparkSession, path: str, columns: str, epoch: int) -> DataFrame:
    """What micro-batch `epoch` kept for the next one."""
    kept = _read(spark, path, f"{columns}, epoch bigint", "turn int")
    return kept.where((F.col("turn") == epoch % 2) & (F.col("epoch") == epoch)).drop("epoch", "turn")


def visits_stream(
    events: DataFrame, out: str, gap_minutes: int = VISIT_GAP_MINUTES, lateness_hours: int = LATENESS_HOURS
) -> DataStreamWriter:
    """Checkout events, in the order of their landing hours, as visits under `out`."""
    gap, lateness = gap_minutes * 60, lateness_hours * 3600
    landed_until = wall_clock_seconds(landing_hour_start()) + 3600

    def write(batch: DataFrame, epoch: int) -> None:
        # Read once, and times parsed once. Kept on disk, so that a large micro-batch takes no memory from the joins.
        batch = batch.persist(StorageLevel.DISK_ONLY)
        timed = timed_events(batch, "until").persist(StorageLevel.DISK_ONLY)
        try:
            write_timed(timed, batch.agg(F.max("until")).first()[0], epoch)
        finally:
            timed.unpersist()
            batch.unpersist()

    def write_timed(timed: DataFrame, newest: int | None, epoch: int) -> None:
        spark = timed.sparkSession
        before = _handed_on(spark, f"{out}/landed", LANDED, epoch - 1).agg(F.max("until")).first()[0]
        until = max((t for t in (before, newest) if t is not None), default=None)
        # An event of an hour that should have landed before is judged by the hours landed since.
        age = F.greatest("until", F.lit(before).cast("long")) - wall_clock_seconds("happened")
        timed = timed.withColumn("late", F.coalesce(age > lateness, F.lit(False)))
        set_aside = timed.where("late").drop("late", "until").withColumn("epoch", F.lit(epoch).cast("long"))
        partition_overwrite(set_aside, f"{out}/too_late", ["epoch"])

        on_time = timed.where("NOT late").drop("late", "until")
        known = on_time.unionByName(_handed_on(spark, f"{out}/open_events", EVENTS, epoch - 1)).distinct().persist()
        visits = visits_of(known, gap_minutes).persist()
        try:
            over = F.coalesce(F.lit(until).cast("long") - lateness - wall_clock_seconds("visit_end") > gap, F.lit(False))
            partition_overwrite(visits.where(over).withColumn("epoch", F.lit(epoch).cast("long")), f"{out}/visits", ["epoch"])
            # A browser's open visits are its latest ones.
            still_open = visits.where(~over).groupBy("user_browser_id").agg(F.min("visit_start").alias("since"))
            needed = known.join(still_open, "user_browser_id").where(F.col("happened") >= F.col("since")).drop("since")
            _hand_on(needed, f"{out}/open_events", epoch)
            _hand_on(spark.createDataFrame([(until,)], LANDED), f"{out}/landed", epoch)
        finally:
            visits.unpersist()
            known.unpersist()

    # A micro-batch reads all columns of its stream, used or not, so the others are left out before.
    arriving = events.select(*ARRIVING, landed_until.alias("until"))
    return arriving.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)


def finish_visits(spark: SparkSession, out: str, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Write the visits still open at the end of the input, and return all visits.

    If more events land later, the stream goes on with the open visits as if it had not ended.
    """
    newest = _read(spark, f"{out}/landed", f"{LANDED}, epoch bigint", "turn int").agg(F.max("epoch")).first()[0]
    if newest is None:
        return spark.createDataFrame([], VISITS)
    last = visits_of(_handed_on(spark, f"{out}/open_events", EVENTS, newest), gap_minutes)
    partition_overwrite(last.withColumn("epoch", F.lit(newest)), f"{out}/last_visits", ["epoch"])
    over = _read(spark, f"{out}/visits", VISITS, "epoch bigint")
    last = _read(spark, f"{out}/last_visits", VISITS, "epoch bigint").where(F.col("epoch") == newest)
    return over.unionByName(last).drop("epoch")


def stream_checkout_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = VISIT_GAP_MINUTES,
    lateness_hours: int = LATENESS_HOURS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group the checkout events into visits as they land, and return all visits once the input is drained.

    Started again on the same out_dir, the job goes on from its checkpoint. All files waiting are
    read as one micro-batch, whatever their order; set files_per_batch only where files were
    delivered in the order of their landing hours.
    """
    out = out_dir or new_work_dir(spark, "checkout_visits_stream")
    events = read_stream(spark, table_path(data_dir, "checkout_events"), CHECKOUT_SCHEMA, files_per_batch)
    run_until_caught_up(visits_stream(events, out, gap_minutes, lateness_hours))
    return finish_visits(spark, out, gap_minutes)
