"""Area under the ROC curve of a score against a 0/1 label, as Spark jobs.

AUC = sum over positives of (negatives with a lower score + half the negatives with the
same score) / (P * N). Both versions first count positives and negatives per score
with a partial aggregation, so a score shared by a third of all rows is one row.

Exact: the distinct scores are cut into ranges at approximate quantiles; a small table
of per-range totals gives the negatives below each range, and a window inside each
range gives the negatives below each score. No step orders all scores on one task.

Binned: scores are cut into about `bins` equal-frequency bins and the area is computed
on the bins, trading a bounded error for a single small aggregation.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges the distinct scores are cut into for the exact area: at least this many, and
# more as the number of distinct scores grows, so one range's window stays small.
EXACT_RANGES = 64
SCORES_PER_RANGE = 1_000_000
MAX_RANGES = 100_000
# Relative rank error of the quantiles that cut scores into bins or ranges.
SPLIT_ERROR = 1e-4


def _labelled(df: DataFrame, score: str, label: str) -> DataFrame:
    s, y = F.col(score).cast("double"), F.col(label)
    return df.select(s.alias("score"), y.alias("label")).where(
        s.isNotNull() & ~F.isnan(s) & y.isin(0, 1)
    )


def _per_score(labelled: DataFrame, key: str = "score") -> DataFrame:
    return labelled.groupBy(key).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def _splits(df: DataFrame, col: str, parts: int) -> list[float]:
    probs = [i / parts for i in range(1, parts)]
    cuts = sorted(set(df.approxQuantile(col, probs, SPLIT_ERROR))) if parts > 1 else []
    # A Bucketizer takes two buckets at least, also when there are no rows to cut.
    return [float("-inf"), *(cuts or [0.0]), float("inf")]


def _bucket(df: DataFrame, col: str, splits: list[float], out: str) -> DataFrame:
    return Bucketizer(splits=splits, inputCol=col, outputCol=out).transform(df)


def _area(per_key: DataFrame, order: str, within: str | None = None) -> DataFrame:
    """One row: auc, positives, negatives, from per-key pos/neg counts ordered by `order`.

    With `within`, `per_key` also carries the negatives of all earlier groups in `_neg_before`.
    """
    if within is None:
        w = Window.orderBy(order)
        before = F.coalesce(F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    else:
        w = Window.partitionBy(within).orderBy(order)
        before = F.col("_neg_before") + F.coalesce(
            F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
    credit = F.col("pos") * (before + F.col("neg") / 2.0)
    totals = per_key.select(credit.alias("credit"), "pos", "neg").agg(
        F.sum("credit").alias("credit"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(
        F.when(pairs > 0, F.col("credit") / pairs).cast("double").alias("auc"), "positives", "negatives"
    )


def in_score_ranges(per_score: DataFrame, ranges: int | None = None) -> DataFrame:
    """per_score (one row per distinct score) with `_range`, the number of the range of scores it lies in."""
    if ranges is None:
        ranges = min(MAX_RANGES, max(EXACT_RANGES, -(-per_score.count() // SCORES_PER_RANGE)))
    return _bucket(per_score, "score", _splits(per_score, "score", ranges), "_range")


def exact_auc(df: DataFrame, score: str, label: str, ranges: int | None = None) -> DataFrame:
    """One row: the exact area (ties count half; NULL when a class is absent), positives, negatives.

    Without `ranges`, the number of score ranges follows the number of distinct scores
    (one range per million, between 64 and 100,000); the split points and the per-range
    totals are bounded by that number, so the broadcast of the totals is bounded too.
    """
    per_score = _per_score(_labelled(df, score, label))
    ranged = in_score_ranges(per_score, ranges)
    per_range = ranged.groupBy("_range").agg(F.sum("neg").alias("_range_neg"))
    w = Window.orderBy("_range")
    earlier = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_neg_before"),
    )
    return _area(ranged.join(F.broadcast(earlier), "_range"), "score", within="_range")


def binned_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> DataFrame:
    """One row: the area computed on about `bins` equal-frequency score bins (NULL when a class is absent)."""
    labelled = _labelled(df, score, label)
    binned = _bucket(labelled, "score", _splits(labelled, "score", bins), "_bin")
    return _area(_per_score(binned, "_bin"), "_bin").select("auc")


def auc_by_group(df: DataFrame, group: list[str], score: str, label: str) -> dict[tuple, float | None]:
    """The exact area of each of a bounded number of groups (NULL when a class is absent).

    df is read once. Sums are whole numbers, so groups with the same scores have the same area.
    """
    s, y = F.col(score).cast("double"), F.col(label)
    labelled = df.where(s.isNotNull() & ~F.isnan(s) & y.isin(0, 1)).select(*group, s.alias("score"), y.alias("label"))
    counts = labelled.groupBy(*group, "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).persist()

    def before(value: str, window: Window) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    try:
        ranged = in_score_ranges(counts)
        per_range = ranged.groupBy(*group, "_range").agg(F.sum("neg").alias("_range_neg"))
        earlier = per_range.select(*group, "_range", before("_range_neg", Window.partitionBy(*group).orderBy("_range")).alias("_earlier"))
        below = F.col("_earlier") + before("neg", Window.partitionBy(*group, "_range").orderBy("score"))
        # Twice the pairs in the right order, a tie counting as one.
        credit = F.col("pos").cast("decimal(19,0)") * (2 * below + F.col("neg")).cast("decimal(19,0)")
        rows = (
            ranged.join(earlier, [*group, "_range"])
            .select(*group, "pos", "neg", credit.alias("credit"))
            .groupBy(*group)
            .agg(F.sum("credit").alias("credit"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
            .collect()
        )
    finally:
        counts.unpersist()
    return {tuple(r[g] for g in group): int(r.credit) / (2 * r.pos * r.neg) if r.pos and r.neg else None for r in rows}
