"""How far the distribution of numeric columns has moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_drift(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows with and without a value on either side, and the drift.

    Drift is the largest gap between the two shares of values up to any number (the
    two-sample Kolmogorov-Smirnov distance), NULL when a side has no value. NULL and NaN
    are no values. Equal values are counted before anything is ordered, and running totals
    are taken within each whole number, on top of the totals of the whole numbers below.
    """
    sides = [
        df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns])
        .unpivot([], columns, "feature", "value")
        .withColumns({"old": F.lit(side), "new": F.lit(1 - side)})
        for df, side in ((old, 1), (new, 0))
    ]
    counts = sides[0].union(sides[1]).groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    counts = counts.withColumn("unit", F.floor("value"))
    per_unit = counts.groupBy("feature", "unit").agg(F.sum("old").alias("unit_old"), F.sum("new").alias("unit_new"))
    has_value = F.col("unit").isNotNull()
    totals = per_unit.groupBy("feature").agg(
        *[F.sum(F.when(has_value, F.col(f"unit_{s}")).otherwise(0)).alias(f"{s}_rows") for s in ("old", "new")],
        *[F.sum(F.when(has_value, 0).otherwise(F.col(f"unit_{s}"))).alias(f"{s}_missing") for s in ("old", "new")],
    )
    below = Window.partitionBy("feature").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_unit.where(has_value).select(
        "feature", "unit", *[F.coalesce(F.sum(f"unit_{s}").over(below), F.lit(0)).alias(f"{s}_below") for s in ("old", "new")]
    )
    within = Window.partitionBy("feature", "unit").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [(F.col(f"{s}_below") + F.sum(s).over(within)) / F.nullif(F.col(f"{s}_rows"), F.lit(0)) for s in ("old", "new")]
    gaps = counts.join(earlier, ["feature", "unit"]).join(totals, "feature").select("feature", F.abs(shares[0] - shares[1]).alias("gap"))
    every = old.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    found = every.join(totals, "feature", "left").join(gaps.groupBy("feature").agg(F.max("gap").alias("drift")), "feature", "left")
    numbers = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("old_rows", "new_rows", "old_missing", "new_missing")]
    return found.select("feature", *numbers, "drift")
