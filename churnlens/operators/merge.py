"""Update-only merges of correction batches into usage rows.

A correction row matches target rows with equal area_code and phone_number; NULL keys
never match. Identical correction rows count once. A target row matched by two or more
distinct rows of one batch is an error, as in SQL MERGE. A matched row takes the
batch's values of the set columns, NULLs included; every other column stays; unmatched
correction rows are ignored, never inserted.

Batches are applied in ascending batch id. Instead of re-reading the whole table once
per batch, all batches are planned in one pass: per key, a window over its batches (a
handful of rows) gives the values before and after each batch, and the target rows of
the touched keys are joined once to produce every batch's removed and added rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.versioning import ADD, REMOVE
from churnlens.schemas import CHANGE_COL, CUSTOMER_KEY, MERGE_SET_COLUMNS, USAGE_COLUMNS
from churnlens.workspace import broadcast_if_small

BATCH_COL = "batch_id"


class MergeConflictError(RuntimeError):
    """A target row matched two or more distinct correction rows of one batch."""

    def __init__(self, batch_id):
        super().__init__(f"batch {batch_id}: a target row matches more than one distinct source row")
        self.batch_id = batch_id


def _keys_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def batch_key_updates(
    updates: DataFrame, keys: list[str] = CUSTOMER_KEY, set_cols: list[str] = MERGE_SET_COLUMNS, batch_col: str = BATCH_COL
) -> DataFrame:
    """One row per (batch, key) with a non-NULL key: the batch's values and `_rows`, its distinct source rows."""
    distinct = updates.where(_keys_present(keys)).dropDuplicates()
    return distinct.groupBy(batch_col, *keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in set_cols]
    )


def matched_batch_updates(per_key: DataFrame, target_keys: DataFrame, keys: list[str] = CUSTOMER_KEY) -> DataFrame:
    """The (batch, key) updates whose key has target rows; the key side is broadcast when proven small."""
    return per_key.join(broadcast_if_small(target_keys.select(*keys).distinct()), keys, "left_semi")


def first_conflicting_batch(matched: DataFrame, batch_col: str = BATCH_COL):
    """Lowest batch id in which a target key matches two or more distinct rows, or None."""
    return matched.where(F.col("_rows") > 1).agg(F.min(batch_col)).first()[0]


def batch_changes(
    target: DataFrame,
    matched: DataFrame,
    batch_versions: DataFrame,
    keys: list[str] = CUSTOMER_KEY,
    set_cols: list[str] = MERGE_SET_COLUMNS,
    batch_col: str = BATCH_COL,
    cols: list[str] = USAGE_COLUMNS,
) -> DataFrame:
    """Removed and added rows of every batch, tagged with the version that applies it.

    `target` holds the current rows of the touched keys, `matched` the conflict-free
    (batch, key) updates, `batch_versions` maps batch ids to versions. A row whose set
    columns already hold the batch's values produces no change. The updates are broadcast
    when a count proves them small, so the rows of a hot customer are never shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(batch_col)
    staged = matched.select(
        *keys,
        batch_col,
        *[F.col(c).alias(f"_new_{c}") for c in set_cols],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in set_cols],
        (F.row_number().over(w) == 1).alias("_first"),
    ).join(F.broadcast(batch_versions), batch_col)
    pairs = target.join(broadcast_if_small(staged), keys)

    def row(values: dict[str, Column], change: str) -> Column:
        return F.struct(*[values.get(c, F.col(c)).alias(c) for c in cols], F.lit(change).alias(CHANGE_COL))

    old = {c: F.when(F.col("_first"), F.col(c)).otherwise(F.col(f"_prev_{c}")) for c in set_cols}
    new = {c: F.col(f"_new_{c}") for c in set_cols}
    unchanged = reduce(lambda a, b: a & b, [old[c].eqNullSafe(new[c]) for c in set_cols])
    return (
        pairs.where(~unchanged)
        .select("version", F.explode(F.array(row(old, REMOVE), row(new, ADD))).alias("_c"))
        .select("version", F.col(f"_c.{CHANGE_COL}").alias(CHANGE_COL), *[F.col(f"_c.{c}").alias(c) for c in cols])
    )


def merge_rows(
    target: DataFrame, source: DataFrame, keys: list[str] = CUSTOMER_KEY, set_cols: list[str] = MERGE_SET_COLUMNS
) -> DataFrame:
    """A plain update-only merge of one source into target rows, without versioning.

    The job fails when a target row matches two distinct source rows.
    """
    src = source.where(_keys_present(keys)).select(*keys, *set_cols).dropDuplicates()
    per_key = src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(f"_new_{c}") for c in set_cols]
    )
    joined = target.join(broadcast_if_small(per_key.withColumn("_matched", F.lit(True))), keys, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    check = F.when(F.col("_rows") > 1, F.raise_error(F.lit("a target row matches more than one distinct source row")))
    out = {c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in set_cols}
    return joined.select(*[F.coalesce(check, out[c]).alias(c) if c in out else F.col(c) for c in target.columns])
