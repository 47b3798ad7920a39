"""Jobs over the managed usage table: time travel, history, diffs, restore, delete
and update-only merges of correction batches.

Read-only jobs work on the given change log directly. Jobs that record a change take the
path of a lasting table, which the first of them starts from the input tables, read in
place. Without a path they work on a table of their own under the checkpoint folder. They
return what was recorded, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.merge import BATCH_COL
from churnlens.operators.versioning import latest_version, table_at_version, table_history, version_diff
from churnlens.schemas import CHANGE_COL, CUSTOMER_KEY, USAGE_COLUMNS, VERSION_COL
from churnlens.sources.tables import read_table, read_usage, read_usage_changes, read_usage_versions, table_path
from churnlens.sources.usage_files import load_new_files
from churnlens.sources.versioned_table import VersionedTable
from churnlens.workspace import broadcast_if_small, new_work_dir


def _log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_usage_changes(spark, data_dir), read_usage_versions(spark, data_dir)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_updates")


def usage_table_at_version(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The managed usage table as it stood at version n, duplicates kept."""
    changes, versions = _log(spark, data_dir)
    return table_at_version(changes, versions, n)


def usage_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The managed usage table at its latest listed version."""
    changes, versions = _log(spark, data_dir)
    return table_at_version(changes, versions, latest_version(versions))


def usage_version_diff(spark: SparkSession, data_dir: str, a: int = 0, b: int = 1) -> DataFrame:
    """Rows whose number of copies differs between versions a and b, as adds and removes."""
    changes, versions = _log(spark, data_dir)
    return version_diff(changes, versions, a, b)


def usage_table_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per version, newest first: operation, time, rows added, removed and after.

    With `path`, of the lasting table there; else of the given change log.
    """
    if path is not None:
        return VersionedTable(spark, path).history()
    changes, versions = _log(spark, data_dir)
    return table_history(changes, versions)


def _table_of_log(spark: SparkSession, data_dir: str, path: str | None = None) -> VersionedTable:
    """The table at `path`; a new one continues the given change log."""
    table = VersionedTable(spark, path or new_work_dir(spark, "usage_table"))
    if path is not None and table.exists():
        return table
    return VersionedTable.from_log(spark, table.root, table_path(data_dir, "usage_changes"), read_usage_versions(spark, data_dir))


def restore_usage_version(
    spark: SparkSession, data_dir: str, n: int = 1, path: str | None = None, request: str | None = None
) -> DataFrame:
    """Record a RESTORE version whose content equals version n; return its change rows with copies.

    A retry that repeats `request` records nothing again.
    """
    table = _table_of_log(spark, data_dir, path)
    version = table.restore(n, request)
    return table.version_changes(version).select(VERSION_COL, CHANGE_COL, *USAGE_COLUMNS, "copies")


def load_usage_export_files(spark: SparkSession, data_dir: str, folder: str, path: str | None = None) -> DataFrame:
    """Append the folder's new export files to the managed usage table; a row per file loaded in this run."""
    return load_new_files(_table_of_log(spark, data_dir, path), folder)


def snapshot_usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the latest version of the managed usage table, then read that version through the snapshot.

    Later time travel starts from the snapshot and replays only newer changes, so its
    cost stops growing with the length of the change history.
    """
    table = _table_of_log(spark, data_dir)
    table.snapshot()
    return table.current()


def _usage_table(spark: SparkSession, data_dir: str, path: str | None = None) -> VersionedTable:
    """The table at `path`; a new one has the usage table as version 0, adopted in place rather than copied."""
    table = VersionedTable(spark, path or new_work_dir(spark, "usage_table"))
    if path is not None and table.exists():
        return table
    return VersionedTable.convert(spark, table.root, table_path(data_dir, "phone_usage"))


def delete_usage_rows(spark: SparkSession, data_dir: str, s: str | None = None, path: str | None = None) -> DataFrame:
    """Delete all usage rows, or those whose state equals s exactly, as a DELETE version; return what remains."""
    table = _usage_table(spark, data_dir, path)
    if s is None:
        table.delete()
    else:
        table.delete(F.col("state") == F.lit(s), description=f"state = '{s}'")
    return table.current()


def merge_usage_updates(spark: SparkSession, data_dir: str, b: int | None = None, path: str | None = None) -> DataFrame:
    """Merge one correction batch (default the first) into the usage table as a MERGE version."""
    updates = _updates(spark, data_dir)
    if b is None:
        b = updates.agg(F.min(BATCH_COL)).first()[0]
    table = _usage_table(spark, data_dir, path)
    table.merge_batches(updates.where(F.col(BATCH_COL) == F.lit(b)))
    return table.current()


def maintain_usage_table(spark: SparkSession, data_dir: str, path: str | None = None, request: str = "maintenance") -> DataFrame:
    """Correct the usage table batch by batch, delete all its rows by accident, roll that back, and list every version.

    Every step is recorded once: after a crash, a run with the same path and request goes on
    where the last one stopped.
    """
    table = _table_of_log(spark, data_dir, path)
    table.merge_batches(_updates(spark, data_dir))
    emptied = table.delete(request=request)
    table.restore(emptied - 1, request=request)
    return table.history().select(VERSION_COL, "operation", "rows_added", "rows_removed", "rows_after")


def merge_usage_update_batches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge every correction batch in ascending batch id, one MERGE version each."""
    table = _usage_table(spark, data_dir, path)
    table.merge_batches(_updates(spark, data_dir))
    return table.current()


def _touched_target_keys(usage: DataFrame, updates: DataFrame) -> DataFrame:
    """Per customer named by some correction: its number of usage rows.

    The correction keys are few next to the usage table, so they filter the usage scan
    through a (size-checked) broadcast semi-join before anything is shuffled.
    """
    keys = updates.select(*CUSTOMER_KEY).where(F.col("area_code").isNotNull() & F.col("phone_number").isNotNull())
    touched = usage.join(broadcast_if_small(keys.distinct()), CUSTOMER_KEY, "left_semi")
    return touched.groupBy(*CUSTOMER_KEY).agg(F.count(F.lit(1)).alias("_target_rows"))


def merge_batch_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction batch: source rows, distinct rows, matched keys, unmatched rows, matched target rows, conflicts."""
    updates = _updates(spark, data_dir)
    target = _touched_target_keys(read_usage(spark, data_dir), updates)
    distinct = updates.dropDuplicates()
    per_key = (
        distinct.where(F.col("area_code").isNotNull() & F.col("phone_number").isNotNull())
        .groupBy(BATCH_COL, *CUSTOMER_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    matched = (
        per_key.join(target, CUSTOMER_KEY)
        .groupBy(BATCH_COL)
        .agg(
            F.count(F.lit(1)).alias("matched_keys"),
            F.sum("_target_rows").alias("matched_target_rows"),
            F.count_if(F.col("_rows") > 1).alias("conflicts"),
        )
    )
    unmatched = (
        distinct.join(target.select(*CUSTOMER_KEY), CUSTOMER_KEY, "left_anti")
        .groupBy(BATCH_COL)
        .agg(F.count(F.lit(1)).alias("unmatched_rows"))
    )
    sizes = distinct.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("distinct_rows"))
    rows = updates.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("source_rows"))
    zero = F.lit(0).cast("long")
    return (
        rows.join(sizes, BATCH_COL, "left")
        .join(matched, BATCH_COL, "left")
        .join(unmatched, BATCH_COL, "left")
        .select(
            BATCH_COL,
            "source_rows",
            F.coalesce("distinct_rows", zero).alias("distinct_rows"),
            F.coalesce("matched_keys", zero).alias("matched_keys"),
            F.coalesce("unmatched_rows", zero).alias("unmatched_rows"),
            F.coalesce("matched_target_rows", zero).cast("long").alias("matched_target_rows"),
            F.coalesce("conflicts", zero).alias("conflicts"),
        )
    )


def unmatched_usage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction keys that match no usage row (NULL keys included), with their rows and batches."""
    updates = _updates(spark, data_dir)
    target = _touched_target_keys(read_usage(spark, data_dir), updates)
    per_key = updates.groupBy(*CUSTOMER_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(BATCH_COL).alias("batches")
    )
    return per_key.join(target.select(*CUSTOMER_KEY), CUSTOMER_KEY, "left_anti")
