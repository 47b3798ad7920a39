"""How many of the wanted rows a score finds in each part of the rows, best scores first.

The parts hold equally many rows, up to one. No row is ever ranked: rows are counted per
distinct score, which collapses map-side, and running totals over the scores tell which ranks
a score's rows take. Scores are cut into ranges, so no task orders all of them. Rows with equal
scores that fall into two parts are shared out evenly, the wanted ones in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.auc import in_score_ranges

PARTS = 10


def _before(value: str, over: Window) -> Column:
    """The sum of the values that come earlier."""
    return F.coalesce(F.sum(value).over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def with_first_rank(per_score: DataFrame) -> DataFrame:
    """per_score (score, rows) with `first`, the number of rows that have a higher score."""
    ranged = in_score_ranges(per_score)
    per_range = ranged.groupBy("_range").agg(F.sum("rows").alias("_range_rows"))
    # One short row per range, at most 100,000 of them.
    earlier = per_range.select("_range", _before("_range_rows", Window.orderBy(F.desc("_range"))).alias("_earlier"))
    inside = _before("rows", Window.partitionBy("_range").orderBy(F.desc("score")))
    return ranged.join(F.broadcast(earlier), "_range").withColumn("first", F.col("_earlier") + inside).drop("_range", "_earlier")


def lift_by_risk(scored: DataFrame, score: str, wanted: str, parts: int = PARTS) -> DataFrame:
    """part (1 has the highest scores), rows, found, lift and found_share of each part that has rows.

    `wanted` is a boolean column. found counts its true rows; lift is their share in the part
    divided by their share in all rows, and found_share those found up to the part; both are
    NULL when there are none.
    """
    counted = scored.groupBy(F.col(score).alias("score")).agg(F.count("*").alias("rows"), F.count_if(F.col(wanted)).alias("wanted"))
    total, all_wanted = (x or 0 for x in counted.agg(F.sum("rows"), F.sum("wanted")).first())
    size, larger = divmod(total, parts)

    def part_of(rank: Column) -> Column:
        in_larger = F.floor(rank / (size + 1))
        return F.when(rank < larger * (size + 1), in_larger).otherwise(larger + F.floor((rank - larger * (size + 1)) / max(size, 1)))

    def begin(part: Column) -> Column:
        return part * size + F.least(part, F.lit(larger))

    def wanted_up_to(rank: Column) -> Column:
        """How many of a score's wanted rows come before a rank."""
        taken = F.least(F.greatest(rank - F.col("first"), F.lit(0)), F.col("rows"))
        return F.floor(taken.cast("decimal(19,0)") * F.col("wanted").cast("decimal(19,0)") / F.col("rows"))

    ranked = with_first_rank(counted).withColumn("last", F.col("first") + F.col("rows") - 1)
    part = F.col("part")
    touched = ranked.select("*", F.explode(F.sequence(part_of(F.col("first")), part_of(F.col("last")))).alias("part"))
    rows = F.least(F.col("last") + 1, begin(part + 1)) - F.greatest(F.col("first"), begin(part))
    found = wanted_up_to(begin(part + 1)) - wanted_up_to(begin(part))
    by_part = touched.groupBy("part").agg(F.sum(rows).cast("long").alias("rows"), F.sum(found).cast("long").alias("found"))
    so_far = F.sum("found").over(Window.orderBy("part"))
    share = F.lit(all_wanted / total if total else None).cast("double")
    return by_part.select(
        (part + 1).cast("int").alias("part"),
        "rows",
        "found",
        F.when(share > 0, F.col("found") / F.col("rows") / share).alias("lift"),
        F.when(share > 0, so_far / F.lit(float(all_wanted))).alias("found_share"),
    )
