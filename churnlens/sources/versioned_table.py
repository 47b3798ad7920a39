"""A versioned usage table kept as ordinary Parquet tables.

`changes/` holds whole rows tagged `add` or `remove`, partitioned by the version that
made them and the commit that wrote them; `versions/` holds one commit record per version, in the
folder of the first version that the commit made; `snapshots/` optionally holds, per snapshot version, the signed count of every
distinct row, so reading a later version starts from the newest snapshot at or before
it and replays only the changes after it.

A commit writes its change rows first and its record second. The record names the commit,
and readers take only change rows of recorded commits, so what a failed attempt left behind
is never read, whatever is committed after it.

One writer at a time is assumed; there is no lock.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from churnlens.operators.merge import (
    BATCH_COL,
    MergeConflictError,
    batch_changes,
    batch_key_updates,
    first_conflicting_batch,
    matched_batch_updates,
)
from churnlens.operators.versioning import (
    ADD,
    REMOVE,
    expand_copies,
    latest_version,
    require_version,
    restore_changes,
    signed_counts,
    table_at_version,
    table_history,
    version_diff,
)
from churnlens.schemas import (
    CHANGE_COL,
    CHANGES_SCHEMA,
    CUSTOMER_KEY,
    MERGE_SET_COLUMNS,
    USAGE_COLUMNS,
    USAGE_SCHEMA,
    VERSION_COL,
    VERSIONS_SCHEMA,
)
from churnlens.sources.sinks import partition_overwrite, partition_values
from churnlens.workspace import broadcast_if_small

WRITER = "churnlens"

# What is stored besides the documented columns: the commit of every change row and version,
# for versions taken over from another change log, where that log is, and how many versions a
# record comes after the one that its folder names.
COMMIT_COL = "commit"
LOG_COL = "log"
LATER_COL = "later"
STORED_CHANGES = T.StructType([*CHANGES_SCHEMA.fields, T.StructField(COMMIT_COL, T.StringType())])
STORED_VERSIONS = T.StructType([*VERSIONS_SCHEMA.fields, T.StructField(COMMIT_COL, T.StringType()), T.StructField(LOG_COL, T.StringType())])


class VersionedTable:
    """The usage table with a queryable history of versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.changes_path = f"{self.root}/changes"
        self.versions_path = f"{self.root}/versions"
        self.snapshots_path = f"{self.root}/snapshots"

    # ---- creation -------------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, root: str, rows: DataFrame, committed_by: str = WRITER) -> "VersionedTable":
        """A new table whose version 0 (WRITE) holds `rows`; fails if the folder already holds a table."""
        table = cls(spark, root)
        if table.exists():
            raise FileExistsError(f"a versioned table already exists at {root}")
        adds = rows.select(*USAGE_COLUMNS).withColumn(CHANGE_COL, F.lit(ADD))
        table._commit(0, adds, "WRITE", {"mode": "ErrorIfExists"}, committed_by)
        return table

    @classmethod
    def convert(cls, spark: SparkSession, root: str, base_path: str, committed_by: str = WRITER) -> "VersionedTable":
        """A new table whose version 0 (CONVERT) is the existing Parquet table at `base_path`, read in place.

        Nothing is copied: only later changes are logged. The base table must not change
        afterwards; from then on it belongs to this table.
        """
        table = cls(spark, root)
        if table.exists():
            raise FileExistsError(f"a versioned table already exists at {root}")
        spark.read.schema(USAGE_SCHEMA).parquet(base_path).inputFiles()
        table._record([(0, "CONVERT", json.dumps({"base": base_path}, sort_keys=True), committed_by)], uuid.uuid4().hex)
        return table

    @classmethod
    def from_log(cls, spark: SparkSession, root: str, log_path: str, versions: DataFrame) -> "VersionedTable":
        """A new table that continues the change log at `log_path`, read in place, after its listed versions.

        Only the version records are copied. The log must not change afterwards.
        """
        table = cls(spark, root)
        if table.exists():
            raise FileExistsError(f"a versioned table already exists at {root}")
        records = versions.select(
            F.col("version").cast("long"),
            "operation",
            F.col("committed_at").cast("timestamp_ntz"),
            "parameters",
            "committed_by",
            F.lit(None).cast("string").alias(COMMIT_COL),
            F.lit(log_path).alias(LOG_COL),
        )
        partition_overwrite(records, table.versions_path, [VERSION_COL])
        return table

    def exists(self) -> bool:
        """Whether the folder already holds a table (its commit log can be listed)."""
        try:
            self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.versions_path).inputFiles()
        except AnalysisException:
            return False
        return True

    # ---- reading --------------------------------------------------------------------

    def changes(self) -> DataFrame:
        """Every change row: version, change and the 21 usage columns (a converted base table as version 0 adds)."""
        columns = CHANGES_SCHEMA.fieldNames()
        records = self._records()
        try:
            written = self.spark.read.schema(STORED_CHANGES).parquet(self.changes_path)
            logged = self.recorded(written).select(*columns)
        except AnalysisException:
            logged = self.spark.createDataFrame([], CHANGES_SCHEMA)
        earlier = records.where(F.col(LOG_COL).isNotNull()).groupBy(LOG_COL).agg(F.max(VERSION_COL).alias("last")).first()
        if earlier is not None:
            log = self.spark.read.schema(CHANGES_SCHEMA).parquet(earlier[LOG_COL])
            return log.where(F.col(VERSION_COL) <= earlier["last"]).select(*columns).unionByName(logged)
        base = self._base_path()
        if base is None:
            return logged
        rows = self.spark.read.schema(USAGE_SCHEMA).parquet(base)
        adds = rows.select(F.lit(0).cast("long").alias(VERSION_COL), F.lit(ADD).alias(CHANGE_COL), *USAGE_COLUMNS)
        return adds.unionByName(logged)

    def _base_path(self) -> str | None:
        """The Parquet table a converted table started from, or None."""
        first = self.versions().where(F.col(VERSION_COL) == 0).select("operation", "parameters").first()
        if first is None or first["operation"] != "CONVERT":
            return None
        return json.loads(first["parameters"])["base"]

    def versions(self) -> DataFrame:
        """One commit record per version."""
        return self._records().select(*VERSIONS_SCHEMA.fieldNames())

    def _records(self) -> DataFrame:
        stored = self.spark.read.schema(T.StructType([*STORED_VERSIONS.fields, T.StructField(LATER_COL, T.LongType())])).parquet(self.versions_path)
        return stored.withColumn(VERSION_COL, F.col(VERSION_COL) + F.coalesce(LATER_COL, F.lit(0))).drop(LATER_COL)

    def latest_version(self) -> int:
        return latest_version(self.versions())

    def at_version(self, n: int, keys: DataFrame | None = None) -> DataFrame:
        """The table at version n; with `keys`, only the rows of those customers (read through a semi-join)."""
        require_version(self.versions(), n)
        return self._rows(n, keys)

    def _sources(self, n: int, keys: DataFrame | None = None, where: Column | None = None):
        """The change log and the newest snapshot at or before n, narrowed by `keys` and `where`.

        Both narrowings are applied before anything is aggregated, since the count of a row
        depends on that row alone.
        """
        changes = self.changes()
        base_version = max((v for v in self.snapshot_versions() if v <= n), default=None)
        base = None if base_version is None else self._snapshot(base_version)
        if where is not None:
            changes = changes.where(where)
            base = None if base is None else base.where(where)
        if keys is not None:
            wanted = broadcast_if_small(keys.select(*CUSTOMER_KEY).distinct())
            changes = changes.join(wanted, CUSTOMER_KEY, "left_semi")
            base = None if base is None else base.join(wanted, CUSTOMER_KEY, "left_semi")
        return changes, base, base_version

    def _rows(self, n: int, keys: DataFrame | None = None, where: Column | None = None) -> DataFrame:
        changes, base, base_version = self._sources(n, keys, where)
        return table_at_version(changes, None, n, check=False, base=base, base_version=base_version)

    def _counts(self, n: int) -> DataFrame:
        """Signed copies per distinct row at version n, from the newest snapshot at or before n."""
        changes, base, base_version = self._sources(n)
        return signed_counts(changes, n, USAGE_COLUMNS, base, base_version)

    # ---- snapshots ------------------------------------------------------------------

    def snapshot_versions(self) -> list[int]:
        """Versions that have a committed snapshot, from the file listing (no Spark job)."""
        try:
            files = self.spark.read.schema(self._snapshot_schema()).parquet(self.snapshots_path).inputFiles()
        except AnalysisException:
            return []
        return partition_values(files, VERSION_COL)

    @staticmethod
    def _snapshot_schema() -> T.StructType:
        return T.StructType(
            list(CHANGES_SCHEMA.fields[2:]) + [T.StructField("_copies", T.LongType()), T.StructField(VERSION_COL, T.LongType())]
        )

    def _snapshot(self, n: int) -> DataFrame:
        snapshots = self.spark.read.schema(self._snapshot_schema()).parquet(self.snapshots_path)
        return snapshots.where(F.col(VERSION_COL) == n).drop(VERSION_COL)

    def snapshot(self, n: int | None = None) -> int:
        """Store the signed count of every distinct row at version n (default: the latest).

        Later reads replay only the changes after the snapshot. Writing the same snapshot
        again replaces it.
        """
        n = self.latest_version() if n is None else n
        require_version(self.versions(), n)
        counts = self._counts(n).where(F.col("_copies") != 0).withColumn(VERSION_COL, F.lit(n).cast("long"))
        partition_overwrite(counts, self.snapshots_path, [VERSION_COL])
        return n

    def current(self) -> DataFrame:
        return self._rows(self.latest_version())

    def history(self) -> DataFrame:
        return table_history(self.changes(), self.versions())

    def diff(self, a: int, b: int) -> DataFrame:
        return version_diff(self.changes(), self.versions(), a, b)

    def version_changes(self, n: int) -> DataFrame:
        """The change rows recorded by version n, one row per distinct row with its copies."""
        return (
            self.changes()
            .where(F.col(VERSION_COL) == n)
            .groupBy(VERSION_COL, CHANGE_COL, *USAGE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
        )

    # ---- changing -------------------------------------------------------------------

    def _commit(self, version: int, change_rows: DataFrame, operation: str, parameters: dict, committed_by: str) -> int:
        commit = self._write_changes(change_rows.withColumn(VERSION_COL, F.lit(version).cast("long")))
        self._record([(version, operation, json.dumps(parameters, sort_keys=True), committed_by)], commit)
        return version

    def _write_changes(self, rows: DataFrame) -> str:
        """Write change rows under a new commit, which counts once it is recorded."""
        commit = uuid.uuid4().hex
        named = rows.select(*CHANGES_SCHEMA.fieldNames(), F.lit(commit).alias(COMMIT_COL))
        partition_overwrite(named, self.changes_path, [VERSION_COL, COMMIT_COL])
        return commit

    def _record(self, records: list[tuple[int, str, str, str]], commit: str) -> None:
        # One file for all versions of a commit: a merge may make hundreds, and every read lists them.
        first = F.lit(min(r[0] for r in records)).cast("long")
        log = self.spark.createDataFrame(records, "version long, operation string, parameters string, committed_by string").select(
            "*",
            F.localtimestamp().alias("committed_at"),
            F.lit(commit).alias(COMMIT_COL),
            F.lit(None).cast("string").alias(LOG_COL),
            (F.col(VERSION_COL) - first).alias(LATER_COL),
        )
        stored = log.withColumn(VERSION_COL, first).select(*STORED_VERSIONS.fieldNames(), LATER_COL)
        partition_overwrite(stored.coalesce(1), self.versions_path, [VERSION_COL])

    def append(self, rows: DataFrame, parameters: dict, beside: Callable[[int, str], None] | None = None, committed_by: str = WRITER) -> int:
        """Add rows, repeats kept, as a WRITE version.

        `beside` is called with the version and its commit before the version is recorded. Tables
        that it writes with these two columns count from the same moment on, read through `recorded`.
        """
        version = self.latest_version() + 1
        added = rows.select(*USAGE_COLUMNS, F.lit(version).cast("long").alias(VERSION_COL), F.lit(ADD).alias(CHANGE_COL))
        commit = self._write_changes(added)
        if beside is not None:
            beside(version, commit)
        self._record([(version, "WRITE", json.dumps({"mode": "Append", **parameters}, sort_keys=True), committed_by)], commit)
        return version

    def recorded(self, rows: DataFrame) -> DataFrame:
        """The rows (with version and commit) whose commit has been recorded."""
        # One short row per version, so the broadcast grows with the versions only.
        commits = self._records().where(F.col(COMMIT_COL).isNotNull()).select(VERSION_COL, COMMIT_COL)
        return rows.join(F.broadcast(commits), [VERSION_COL, COMMIT_COL], "left_semi")

    def _version_of(self, operation: str, request: str | None) -> int | None:
        """The version recorded for a named request, or None."""
        if request is None:
            return None
        same = (F.col("operation") == operation) & (F.get_json_object("parameters", "$.request") == F.lit(request))
        done = self.versions().where(same).select(VERSION_COL).first()
        return None if done is None else done[0]

    def delete(
        self, predicate: Column | None = None, description: str | None = None, request: str | None = None, committed_by: str = WRITER
    ) -> int:
        """Remove every row (no predicate) or the rows where `predicate` is true, as a DELETE version.

        The predicate is a row condition, so it is applied to the change log before the
        version arithmetic: only matching rows are counted. A retry under the same `request`
        finds the version recorded for it and deletes nothing again.
        """
        done = self._version_of("DELETE", request)
        if done is not None:
            return done
        latest = self.latest_version()
        condition = None if predicate is None else F.coalesce(predicate, F.lit(False))
        removed = self._rows(latest, where=condition).withColumn(CHANGE_COL, F.lit(REMOVE))
        params = {"predicate": description} if description else ({} if predicate is None else {"predicate": str(predicate)})
        params |= {} if request is None else {"request": request}
        return self._commit(latest + 1, removed, "DELETE", params, committed_by)

    def restore(self, n: int, request: str | None = None, committed_by: str = WRITER) -> int:
        """Record a new RESTORE version whose content equals version n.

        `request` names the wish to restore: a retry under the same name finds the version
        recorded for it and records nothing again. Every other call makes a version of its
        own, without change rows when the table already equals version n.
        """
        versions = self.versions()
        require_version(versions, n)
        done = self._version_of("RESTORE", request)
        if done is not None:
            return done
        plan = restore_changes(self.changes(), versions, n).select(CHANGE_COL, *USAGE_COLUMNS, "copies")
        parameters = {"version": n} if request is None else {"version": n, "request": request}
        return self._commit(latest_version(versions) + 1, expand_copies(plan, "copies"), "RESTORE", parameters, committed_by)

    def merge_batches(
        self,
        updates: DataFrame,
        keys: list[str] = CUSTOMER_KEY,
        set_cols: list[str] = MERGE_SET_COLUMNS,
        batch_col: str = BATCH_COL,
        committed_by: str = WRITER,
    ) -> list[int]:
        """Apply each batch of `updates`, in ascending batch id, as one MERGE version.

        Batches already recorded (by batch id in the version parameters) are skipped, so
        a replayed input applies nothing twice. When a batch holds a conflict, the batches
        before it are committed and MergeConflictError is raised for it.
        """
        done = self._merged_batches()
        pending = updates.where(~F.col(batch_col).isin(done)) if done else updates
        per_key = batch_key_updates(pending, keys, set_cols, batch_col)
        batch_ids = [r[0] for r in pending.select(batch_col).distinct().orderBy(batch_col).collect()]
        if not batch_ids:
            return []
        latest = self.latest_version()
        target = self.at_version(latest, keys=per_key.select(*keys)).persist()
        try:
            matched = matched_batch_updates(per_key, target, keys)
            bad = first_conflicting_batch(matched, batch_col)
            applied = [b for b in batch_ids if bad is None or b < bad]
            mapping = [(b, latest + 1 + i) for i, b in enumerate(applied)]
            if mapping:
                batch_versions = self.spark.createDataFrame(mapping, f"{batch_col} bigint, version bigint")
                rows = batch_changes(target, matched.where(F.col(batch_col).isin(applied)), batch_versions, keys, set_cols, batch_col)
                # Together by version, else every task would write a file for every batch.
                commit = self._write_changes(rows.hint("rebalance", VERSION_COL))
                predicate = " AND ".join(f"source.{k} = target.{k}" for k in keys)
                self._record(
                    [
                        (v, "MERGE", json.dumps({"predicate": predicate, batch_col: b}, sort_keys=True), committed_by)
                        for b, v in mapping
                    ],
                    commit,
                )
        finally:
            target.unpersist()
        if bad is not None:
            raise MergeConflictError(bad)
        return [v for _, v in mapping]

    def _merged_batches(self) -> list[int]:
        """Batch ids already recorded by MERGE versions; one value per version, so a short list."""
        batch = F.get_json_object("parameters", f"$.{BATCH_COL}").cast("long")
        recorded = self.versions().where(F.col("operation") == "MERGE").select(batch.alias(BATCH_COL))
        return [r[0] for r in recorded.where(F.col(BATCH_COL).isNotNull()).collect()]
