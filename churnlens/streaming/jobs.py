"""Structured Streaming jobs: the continuous fact load, running hourly counts by
event time, and continuous merges of usage corrections.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off. `run_until_caught_up` processes everything available and stops, which is how
a scheduled job drains its input; pointing the same job at the same checkpoint later
picks up only what arrived since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from churnlens.functions.clickstream import bot_flag, parse_event_time
from churnlens.plans.checkout_fact import read_fact, to_fact_rows
from churnlens.operators.merge import BATCH_COL
from churnlens.schemas import CHECKOUT_SCHEMA, FACT_PARTITIONS, FACT_REPORT_COLUMNS
from churnlens.sources.sinks import DEFAULT_CODEC, partition_overwrite, partition_values
from churnlens.sources.tables import read_table, table_path
from churnlens.sources.versioned_table import VersionedTable
from churnlens.workspace import new_work_dir

# Files taken per micro-batch, so a large backlog is drained in bounded steps.
FILES_PER_TRIGGER = 64

COUNTS_SCHEMA_DDL = "window_start timestamp_ntz, rows bigint, bot_rows bigint"


class ClosedBatchError(ValueError):
    """A correction arrived for a batch that has been merged, or for one before it."""


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet table, a single file or a folder of files, read as a stream with a declared schema.

    Without files_per_batch, all files waiting make one micro-batch.
    """
    # A stream only takes a folder or a pattern; this pattern matches just the path itself.
    pattern = f"{path[:-1]}[{path[-1]}]"
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(pattern)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all input available now, commit it, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def checkout_fact_stream(events: DataFrame, fact_path: str, checkpoint: str) -> DataStreamWriter:
    """Every landing event becomes one fact row in its (event, dt, hr) partition.

    The file sink commits each micro-batch's files in its own log, so a restarted query
    neither loses nor repeats rows, and late rows are appended to their landing hour.
    """
    return (
        to_fact_rows(events)
        .writeStream.format("parquet")
        .option("compression", DEFAULT_CODEC)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*FACT_PARTITIONS)
        .outputMode("append")
        .option("path", fact_path)
    )


def hourly_counts_stream(events: DataFrame, sink_path: str, checkpoint: str) -> DataStreamWriter:
    """Running counts of rows and bot rows per event-time hour, late rows included.

    No watermark is set, so no row is ever dropped for lateness; the state is one row
    per hour of event time. Each micro-batch writes the full, updated counts into its own
    `epoch` partition of the sink (a replayed micro-batch replaces only its own epoch), and
    `read_hourly_counts` reads the newest epoch. Nothing written earlier is deleted.
    """
    ts = parse_event_time()
    counts = (
        events.select(ts.alias("ts"), bot_flag().alias("bot"))
        .where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("bot").cast("long").alias("bot_rows"))
        .select(F.col("window.start").alias("window_start"), "rows", "bot_rows")
    )

    def write(batch: DataFrame, epoch: int) -> None:
        partition_overwrite(batch.withColumn("epoch", F.lit(epoch).cast("long")), sink_path, ["epoch"])

    return counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)


def read_hourly_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The counts of the newest committed micro-batch of an hourly-counts sink."""
    schema = f"{COUNTS_SCHEMA_DDL}, epoch bigint"
    try:
        counts = spark.read.schema(schema).parquet(sink_path)
        epochs = partition_values(counts.inputFiles(), "epoch")
    except AnalysisException:
        return spark.createDataFrame([], COUNTS_SCHEMA_DDL)
    return counts.where(F.col("epoch") == F.lit(max(epochs, default=-1))).drop("epoch")


def staging_stream(updates: DataFrame, staged_path: str, checkpoint: str) -> DataStreamWriter:
    """Arriving corrections are kept as they are until their batches are complete."""
    return updates.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").option("path", staged_path)


def merge_staged(table: VersionedTable, staged: DataFrame, closed_path: str) -> None:
    """Merge all staged batches that the table has not recorded, in ascending id.

    A batch is closed, with its number of rows, before it is merged. A later row for a
    closed batch, or for any batch before the last closed one, raises ClosedBatchError. A
    run that died after closing merges the same rows when it is started again.
    """
    spark = table.spark
    counts = staged.where(F.col(BATCH_COL).isNotNull()).groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("rows"))
    try:
        closed = spark.read.schema(counts.schema).parquet(closed_path)
    except AnalysisException:
        closed = spark.createDataFrame([], counts.schema)
    compared = counts.join(closed.withColumnRenamed("rows", "closed_rows"), BATCH_COL, "left")
    last = closed.agg(F.max(BATCH_COL).alias("last"))
    late = compared.join(F.broadcast(last)).where(
        (F.col("rows") != F.col("closed_rows")) | (F.col("closed_rows").isNull() & (F.col(BATCH_COL) < F.col("last")))
    )
    first_late = late.agg(F.min(BATCH_COL)).first()[0]
    if first_late is not None:
        raise ClosedBatchError(f"correction batch {first_late} is closed, but more rows arrived for it")
    compared.where("closed_rows IS NULL").select(BATCH_COL, "rows").write.mode("append").parquet(closed_path)
    table.merge_batches(staged)


def stream_checkout_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the checkout events into the partitioned fact table and read the whole table back."""
    out = out_dir or new_work_dir(spark, "checkout_fact_stream")
    events = read_stream(spark, table_path(data_dir, "checkout_events"), CHECKOUT_SCHEMA)
    run_until_caught_up(checkout_fact_stream(events, f"{out}/fact", f"{out}/checkpoint"))
    return read_fact(spark, f"{out}/fact").select(*FACT_REPORT_COLUMNS)


def stream_checkout_counts_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the checkout events into running per-hour counts by event time and read the sink back."""
    out = out_dir or new_work_dir(spark, "checkout_counts_stream")
    events = read_stream(spark, table_path(data_dir, "checkout_events"), CHECKOUT_SCHEMA)
    run_until_caught_up(hourly_counts_stream(events, f"{out}/counts", f"{out}/checkpoint"))
    return read_hourly_counts(spark, f"{out}/counts")


def stream_usage_updates_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the correction batches into a versioned copy of the usage table and read its latest version.

    Corrections are staged until the input is drained, which completes their batches, and
    then merged in ascending batch id. Started again on the same folder, the job goes on
    from its checkpoint and merges only batches it has not recorded.
    """
    out = out_dir or new_work_dir(spark, "usage_merge_stream")
    table = VersionedTable(spark, f"{out}/table")
    if not table.exists():
        table = VersionedTable.convert(spark, f"{out}/table", table_path(data_dir, "phone_usage"))
    schema = read_table(spark, data_dir, "usage_updates").schema
    updates = read_stream(spark, table_path(data_dir, "usage_updates"), schema)
    run_until_caught_up(staging_stream(updates, f"{out}/staged", f"{out}/checkpoint"))
    merge_staged(table, spark.read.schema(schema).parquet(f"{out}/staged"), f"{out}/closed_batches")
    return table.current()
