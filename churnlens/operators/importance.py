"""How much a model relies on each feature, found by exchanging one feature's values among rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.auc import auc_by_group
from churnlens.operators.churn_model import churn_probability, score

REPEATS = 5
# Rows exchange values within blocks drawn at random, of at least this size where there are so many.
ROWS_PER_BLOCK = 100_000


def with_drawn_row(rows: DataFrame, columns: list[str], repeats: int, seed: int, block_rows: int = ROWS_PER_BLOCK) -> DataFrame:
    """rows once per `repeat` (1, 2, ...), each with `other`, the columns of a row drawn at random.

    In every repeat each row is drawn exactly once. Rows are dealt to blocks at random, put in a
    random order there, and take the values of the row before them, the first those of the last.
    """
    blocks = max(1, rows.count() // block_rows)
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    drawn = numbered.withColumn("_draw", F.xxhash64(F.lit(seed), "repeat", "_row")).withColumn("_block", F.pmod("_draw", F.lit(blocks)))
    order = Window.partitionBy("repeat", "_block").orderBy("_draw", "_row")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct(*columns)
    return drawn.withColumn("other", F.coalesce(F.lag(own).over(order), F.last(own).over(whole))).drop("_row", "_draw", "_block")


def feature_importance(
    model: PipelineModel, rows: DataFrame, features: list[str], label: str, repeats: int = REPEATS, seed: int = 42
) -> DataFrame:
    """Per feature: auc of the model on rows, shuffled_auc after exchanging the feature's values, and the loss.

    All repeats of all features are scored in one pass. Only their areas reach the driver. The
    figures are NULL when the rows hold one class. A rerun over the same layout gives the same rows.
    """
    rows = rows.select(label, *features).persist()
    try:
        each = with_drawn_row(rows, features, repeats, seed).withColumn("feature", F.explode(F.array(*map(F.lit, features))))
        values = [F.when(F.col("feature") == f, F.col("other")[f]).otherwise(F.col(f)).alias(f) for f in features]
        exchanged = each.select("feature", "repeat", label, *values)
        unchanged = rows.select(F.lit("").alias("feature"), F.lit(0).alias("repeat"), label, *features)
        scored = score(model, unchanged.unionByName(exchanged)).select("feature", "repeat", churn_probability().alias("p"), label)
        areas = auc_by_group(scored, ["feature", "repeat"], "p", label)
    finally:
        rows.unpersist()
    auc = areas.get(("", 0))
    found = []
    for f in features:
        loss = None if auc is None else sum(auc - areas[f, r] for r in range(1, repeats + 1)) / repeats
        found.append((f, auc, None if loss is None else auc - loss, loss))
    return rows.sparkSession.createDataFrame(found, "feature string, auc double, shuffled_auc double, importance double")
