"""Items that share most of their buyers.

Pairs of items are counted over the distinct (buyer, item) rows. A buyer's items are dealt into
blocks, and every two blocks meet in a task of their own, so a buyer of very many items is
spread over many tasks, none of which holds more than the pairs of two blocks. Counts of one
pair are added up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ITEMS = 256


def shared_buyers(bought: DataFrame, buyer: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """item, other and buyers: how many buyers two different items share, once per pair (item < other)."""
    rows = bought.select(F.col(buyer).alias("_buyer"), F.col(item).alias("_item")).distinct()
    sizes = rows.groupBy("_buyer").agg(F.ceil(F.count("*") / block_items).alias("_blocks"), F.count("*").alias("_items"))
    # One item alone makes no pair.
    dealt = rows.join(sizes.where("_items > 1"), "_buyer").withColumn("_block", F.pmod(F.xxhash64("_item"), "_blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    cell = ["_buyer", "_row", "_column"]
    first = dealt.select("_buyer", F.col("_block").alias("_row"), every.alias("_column"), F.col("_item").alias("item"))
    second = dealt.select("_buyer", every.alias("_row"), F.col("_block").alias("_column"), F.col("_item").alias("other"))
    return first.join(second, cell).where("item < other").groupBy("item", "other").agg(F.count("*").alias("buyers"))


def bought_together(bought: DataFrame, buyer: str, item: str, k: int) -> DataFrame:
    """item, rank, other and buyers: for each item the k others that most of its buyers also bought, ties by name."""
    pairs = shared_buyers(bought, buyer, item)

    def ends(item: str, other: str) -> Column:
        return F.struct(F.col(item).alias("item"), F.col(other).alias("other"), "buyers")

    both = pairs.select(F.inline(F.array(ends("item", "other"), ends("other", "item"))))
    order = Window.partitionBy("item").orderBy(F.desc("buyers"), "other")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "other", "buyers")
