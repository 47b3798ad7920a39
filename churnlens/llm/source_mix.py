"""Mixing the documents of many sources to target weights.

Sizes are summed per source and bucket of a per-document hash. The running sum of a
source's buckets shows in which bucket its budget runs out; only that boundary bucket is
split into finer buckets, until a bucket is a single hash value. A document is then taken
when its hash lies under its source's threshold: no sort, and no draw that depends on the
layout.

The document at the threshold may be far larger than what is left of the budget. It is left
out, and the next hash values are searched the same way for documents that fit into the rest.

A source whose target exceeds its size is repeated whole, then topped up the same way, up
to MAX_REPEATS times. NULL is a source of its own, ordered last. A NULL text has size 0.
Rows that repeat a doc_id are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import WORD_PATTERN, written
from churnlens.sources.tables import read_table

# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = [5, 2, 1]
MAX_REPEATS = 3

# Hash bits; each histogram resolves LEVEL_BITS of them.
HASH_BITS = 30
LEVEL_BITS = 10
# Searches per source; each but the first fills what the one before left over.
SEARCHES = 3


def size_and_draw(docs: DataFrame, seed: int) -> tuple[Column, Column]:
    """A document's size in words and its hash draw in [0, 2^HASH_BITS)."""
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return size, F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"]), 64 - HASH_BITS)


def document_sizes(docs: DataFrame, seed: int = 42) -> DataFrame:
    """doc_id, source, size in words and the document's hash draw."""
    size, draw = size_and_draw(docs, seed)
    return docs.select("doc_id", "source", size.alias("size"), draw.alias("draw"))


def source_targets(sizes: DataFrame, weights: list[int] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its size and target: the sum of all sizes shared by weight.

    A target stops at max_repeats times its source's size and the excess goes to the
    others by weight. That is one water level for all: target = min(cap, level * weight).
    With sources ordered by the level at which they reach their cap, the level is the
    largest of (words left) / (weight left) over all split points.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), position % len(weights) + 1)
    cap = F.col("source_size") * max_repeats
    weighted = per_source.withColumn("weight", weight.cast("double"))
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def take_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: repeats (whole copies taken) and searches, which tell what is taken once more (see `copies_taken`)."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    bounds = targets.withColumn("repeats", F.floor(ratio)).select(
        "source", "source_size", "target", "repeats",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
        F.lit(-1).cast("long").alias("after"),
        F.array().cast("array<struct<after:bigint,below:bigint,most:bigint>>").alias("searches"),
    )
    for search in range(SEARCHES):
        most = F.floor("budget") if search else F.lit(1 << 62)
        bounds = written(bounds.withColumns({"most": most.cast("long"), "threshold": F.lit(0).cast("long")}), "mix_budgets")
        fitting = sizes
        if search:
            limits = bounds.select(F.col("source").alias("_source"), "after", "most")
            fits = (F.col("draw") > F.col("after")) & F.col("size").between(1, F.col("most"))
            fitting = sizes.join(limits, sizes["source"].eqNullSafe(F.col("_source")) & fits).select(sizes["*"])
        shift = HASH_BITS
        while shift > 0:
            finer = max(shift - LEVEL_BITS, 0)
            bounds = _refined(fitting, bounds, shift, finer, nearest=search == SEARCHES - 1)
            shift = finer
        done = F.struct("after", F.col("threshold").alias("below"), "most")
        bounds = bounds.withColumns({"searches": F.concat("searches", F.array(done)), "after": F.greatest("after", "threshold")}).drop("threshold", "most")
    return bounds.select("source", "source_size", "target", "repeats", "searches")


def copies_taken(repeats: Column, searches: Column, draw: Column, size: Column) -> Column:
    """How often the mix takes a document, given its source's thresholds, its draw and its size."""
    # Only the first search, which starts below every draw, takes empty documents.
    sized = lambda s: (size <= s["most"]) & ((size > 0) | (s["after"] < 0))
    more = F.exists(searches, lambda s: (draw > s["after"]) & (draw < s["below"]) & sized(s))
    return F.least(repeats + more.cast("long"), F.lit(MAX_REPEATS).cast("long"))


def _refined(sizes: DataFrame, bounds: DataFrame, old: int, new: int, nearest: bool) -> DataFrame:
    """bounds moved to the start of the boundary bucket, among the finer buckets of the current one.

    With `nearest`, a single boundary value is taken when that brings the sum nearer.
    """
    limit = bounds.select(F.col("source").alias("_source"), "threshold", "budget")
    inside = F.shiftright("draw", old) == F.shiftright("threshold", old)
    buckets = (
        sizes.join(limit, sizes["source"].eqNullSafe(F.col("_source")) & inside)
        .groupBy("_source", "budget", F.shiftright("draw", new).alias("bucket"))
        .agg(F.sum("size").alias("words"))
    )
    running = F.sum("words").over(Window.partitionBy("_source").orderBy("bucket"))
    fits = F.col("running") - (F.col("words") / 2 if nearest and new == 0 else F.lit(0)) <= F.col("budget")
    step = (
        buckets.withColumn("running", running)
        .groupBy("_source")
        .agg(
            F.min(F.when(~fits, F.col("bucket"))).alias("boundary"),
            F.max("bucket").alias("last"),
            F.coalesce(F.max(F.when(fits, F.col("running"))), F.lit(0)).alias("spent"),
        )
    )
    # No boundary: the whole bucket fits, and the threshold lies behind its last document.
    moved = F.shiftleft(F.coalesce("boundary", F.col("last") + 1), new)
    return bounds.join(step, bounds["source"].eqNullSafe(F.col("_source")), "left").select(
        *[c for c in bounds.columns if c not in ("budget", "threshold")],
        (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"),
        F.coalesce(moved, "threshold").alias("threshold"),
    )


def mix_decisions(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and copies, how often the mix takes it."""
    sizes = written(document_sizes(docs, seed), "document_sizes")
    bounds = written(take_thresholds(sizes, source_targets(sizes)), "mix_thresholds").withColumnRenamed("source", "_source")
    copies = copies_taken(F.col("repeats"), F.col("searches"), F.col("draw"), F.col("size"))
    return sizes.join(bounds, sizes["source"].eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """docs with every row repeated as often as the mix takes it; all columns kept."""
    sizes = written(document_sizes(docs, seed), "document_sizes")
    bounds = written(take_thresholds(sizes, source_targets(sizes)), "mix_thresholds").select(
        F.col("source").alias("_source"), F.col("repeats").alias("_repeats"), F.col("searches").alias("_searches")
    )
    size, draw = size_and_draw(docs, seed)
    copies = copies_taken(F.col("_repeats"), F.col("_searches"), draw, size)
    return (
        docs.join(bounds, docs["source"].eqNullSafe(F.col("_source")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*docs.columns)
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    return mix_decisions(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
