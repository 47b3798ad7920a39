"""Version arithmetic over a row-level change log.

A change log holds whole rows tagged `add` or `remove` with the version that made the
change. The table at version n is the multiset of adds with version <= n minus the
multiset of removes with version <= n, rows compared in all data columns with NULL
equal to NULL. Every function here is a declarative Spark plan: counts per distinct
row are partial aggregations (a row repeated a billion times collapses map-side), and
only tables bounded by the number of versions are ever ordered without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schemas import CHANGE_COL, CUSTOMER_KEY, USAGE_COLUMNS, VERSION_COL
from churnlens.workspace import BROADCAST_ROW_LIMIT, has_at_most

ADD = "add"
REMOVE = "remove"

# Rows a single generated chunk may hold when a counted row is expanded back into copies.
EXPAND_CHUNK = 1 << 16

_COPIES = "_copies"


def change_sign(change: str | Column = CHANGE_COL) -> Column:
    """+1 for an added row, -1 for a removed one."""
    c = F.col(change) if isinstance(change, str) else change
    return F.when(c == ADD, F.lit(1)).when(c == REMOVE, F.lit(-1)).otherwise(F.lit(0)).cast("long")


def version_exists(versions: DataFrame, n: int) -> bool:
    """Whether version n is listed; reads at most one row of the versions log."""
    return versions.where(F.col(VERSION_COL) == F.lit(n)).limit(1).count() > 0


def require_version(versions: DataFrame, n: int) -> None:
    if not version_exists(versions, n):
        raise ValueError(f"version {n} is not a listed version of the table")


def latest_version(versions: DataFrame) -> int | None:
    """Highest listed version, or None for an empty log."""
    return versions.agg(F.max(VERSION_COL)).first()[0]


def expand_copies(counted: DataFrame, copies_col: str = _COPIES, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per copy of each counted row, without the count column; rows with no copies vanish.

    Copies are generated in two levels, chunk numbers first and then the copies within a
    chunk, so no generated array holds more than `chunk` elements however often a row is
    repeated, and the rows stream out of the task without being materialised. The counted
    rows are read once.
    """
    cols = [c for c in counted.columns if c != copies_col]
    n = F.col(copies_col)
    chunks = counted.where(n > 0).select(
        *cols, n, F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))).alias("_part")
    )
    size = F.least(F.lit(chunk), n - F.col("_part") * chunk)
    return chunks.select(*cols, F.explode(F.sequence(F.lit(1), size)).alias("_i")).select(*cols)


def signed_counts(
    changes: DataFrame,
    upto: int,
    cols: list[str] = USAGE_COLUMNS,
    base: DataFrame | None = None,
    base_version: int | None = None,
) -> DataFrame:
    """Per distinct row: adds minus removes with version <= upto, as column `_copies`.

    With `base`, a snapshot of signed counts (the row's columns and `_copies`) taken at
    `base_version`, only the changes after that version are read and added to it.
    """
    v = F.col(VERSION_COL)
    recent = changes.where(v <= F.lit(upto))
    if base is not None:
        recent = recent.where(v > F.lit(base_version))
    signed = recent.select(*cols, change_sign().alias(_COPIES))
    if base is not None:
        signed = base.select(*cols, F.col(_COPIES).cast("long")).unionByName(signed)
    return signed.groupBy(*cols).agg(F.sum(_COPIES).alias(_COPIES))


def rows_from_counts(counted: DataFrame, cols: list[str] = USAGE_COLUMNS) -> DataFrame:
    """The rows with a positive signed count, one per copy."""
    return expand_copies(counted.where(F.col(_COPIES) > 0).select(*cols, _COPIES)).select(*cols)


def table_at_version(
    changes: DataFrame,
    versions: DataFrame,
    n: int,
    cols: list[str] = USAGE_COLUMNS,
    check: bool = True,
    keys: list[str] | None = CUSTOMER_KEY,
    base: DataFrame | None = None,
    base_version: int | None = None,
) -> DataFrame:
    """The table as it stood at version n, one row per occurrence, duplicates kept.

    Only rows of customers (`keys`) that lost a row need the multiset arithmetic; every
    other added row is simply in the table. When the set of such customers is proven
    small, it is broadcast: untouched rows stream through an anti-join with no shuffle and
    only touched customers are counted. Otherwise every row is counted. `base` is an
    optional snapshot of signed counts taken at `base_version` (see signed_counts).
    """
    if check:
        require_version(versions, n)
    v = F.col(VERSION_COL)
    recent = changes.where(v <= F.lit(n))
    if base is not None:
        recent = recent.where(v > F.lit(base_version))
    if keys:
        touched = recent.where(F.col(CHANGE_COL) == REMOVE).select(*keys)
        if base is not None:
            touched = touched.unionByName(base.where(F.col(_COPIES) < 0).select(*keys))
        touched = touched.distinct().select(*[F.col(k).alias(f"_touched_{k}") for k in keys])
        if has_at_most(touched, BROADCAST_ROW_LIMIT):
            return _rows_split_by_touched(recent, F.broadcast(touched), n, cols, keys, base, base_version)
    return rows_from_counts(signed_counts(recent, n, cols, base, base_version), cols)


def _rows_split_by_touched(
    recent: DataFrame,
    touched: DataFrame,
    n: int,
    cols: list[str],
    keys: list[str],
    base: DataFrame | None,
    base_version: int | None,
) -> DataFrame:
    on = [F.col(k).eqNullSafe(F.col(f"_touched_{k}")) for k in keys]
    plain = recent.where(F.col(CHANGE_COL) == ADD).join(touched, on, "left_anti").select(*cols)
    counted_recent = recent.join(touched, on, "left_semi")
    counted_base = None
    if base is not None:
        untouched_base = base.join(touched, on, "left_anti").where(F.col(_COPIES) > 0)
        plain = plain.unionByName(expand_copies(untouched_base.select(*cols, _COPIES)))
        counted_base = base.join(touched, on, "left_semi")
    counted = rows_from_counts(signed_counts(counted_recent, n, cols, counted_base, base_version), cols)
    return plain.unionByName(counted)


def version_diff(
    changes: DataFrame, versions: DataFrame, a: int, b: int, cols: list[str] = USAGE_COLUMNS
) -> DataFrame:
    """Rows whose number of copies differs between versions a and b.

    change is 'add' when b holds more copies, 'remove' when fewer; copies is the absolute
    difference. Both versions are counted in one pass over the log.
    """
    require_version(versions, a)
    require_version(versions, b)
    v = F.col(VERSION_COL)
    sign = change_sign()
    counted = (
        changes.where(v <= F.lit(max(a, b)))
        .groupBy(*cols)
        .agg(
            F.sum(F.when(v <= F.lit(a), sign).otherwise(F.lit(0))).alias("_in_a"),
            F.sum(F.when(v <= F.lit(b), sign).otherwise(F.lit(0))).alias("_in_b"),
        )
    )
    delta = F.greatest(F.col("_in_b"), F.lit(0)) - F.greatest(F.col("_in_a"), F.lit(0))
    return (
        counted.withColumn("_delta", delta)
        .where(F.col("_delta") != 0)
        .select(
            *cols,
            F.when(F.col("_delta") > 0, F.lit(ADD)).otherwise(F.lit(REMOVE)).alias(CHANGE_COL),
            F.abs(F.col("_delta")).cast("long").alias("copies"),
        )
    )


def restore_changes(
    changes: DataFrame, versions: DataFrame, n: int, cols: list[str] = USAGE_COLUMNS
) -> DataFrame:
    """Change rows of a new version L + 1 (L the latest) whose content equals version n.

    One row per distinct changed row with its number of copies; restoring the latest
    version gives no rows.
    """
    latest = latest_version(versions)
    diff = version_diff(changes, versions, latest, n, cols)
    return diff.select(
        F.lit(latest + 1).cast("long").alias(VERSION_COL), F.col(CHANGE_COL), *cols, F.col("copies")
    )


def row_count_steps(changes: DataFrame, cols: list[str] = USAGE_COLUMNS) -> DataFrame:
    """For each distinct row and each version that changes it: its copies afterwards and the step.

    Columns: the row's columns, version, `copies` (copies in the table at that version) and
    `step` (copies minus copies at the row's previous change). Partial aggregation first,
    then a window per distinct row, whose size is bounded by the number of versions.
    """
    per_version = changes.groupBy(*cols, VERSION_COL).agg(F.sum(change_sign()).alias("_d"))
    w = Window.partitionBy(*cols).orderBy(VERSION_COL)
    running = F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_copies = per_version.withColumn("copies", F.greatest(running, F.lit(0)))
    step = F.col("copies") - F.coalesce(F.lag("copies").over(w), F.lit(0))
    return with_copies.select(*cols, VERSION_COL, "copies", step.alias("step"))


def running_total_by_version(
    listed: DataFrame, deltas: DataFrame, value: str, partition: list[str] | None = None
) -> DataFrame:
    """Running sum of `value` over versions, read at every listed version.

    `listed` has one row per listed version (and per partition value, if given); `deltas`
    has changes of `value` at any version, listed or not. Both are bounded by the number
    of versions (times the partitions), so the ordered window is cheap.
    """
    keys = [VERSION_COL, *(partition or [])]
    marked = listed.select(*keys).withColumn("_listed", F.lit(True))
    merged = marked.join(deltas.select(*keys, value), keys, "full")
    w = Window.partitionBy(*(partition or [])).orderBy(VERSION_COL) if partition else Window.orderBy(VERSION_COL)
    running = F.sum(F.coalesce(F.col(value), F.lit(0))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return merged.withColumn(value, running).where(F.col("_listed")).select(*keys, value)


def table_history(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per listed version, newest first: the commit record, rows added and removed, rows after.

    rows_after is all adds minus all removes up to the version, summed over the counts per
    version, so the log is read for two narrow columns and never shuffled by row.
    """
    v = F.col(VERSION_COL)
    counts = changes.groupBy(VERSION_COL).agg(
        F.count_if(F.col(CHANGE_COL) == ADD).alias("rows_added"),
        F.count_if(F.col(CHANGE_COL) == REMOVE).alias("rows_removed"),
    )
    steps = counts.select(VERSION_COL, (F.col("rows_added") - F.col("rows_removed")).alias("rows_after"))
    after = running_total_by_version(versions, steps, "rows_after")
    return (
        versions.join(counts, VERSION_COL, "left")
        .join(after, VERSION_COL, "left")
        .select(
            v.cast("long").alias(VERSION_COL),
            "operation",
            F.col("committed_at").cast("timestamp_ntz").alias("committed_at"),
            "committed_by",
            "parameters",
            F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
            F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"),
            F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        )
        .orderBy(v.desc())
    )
