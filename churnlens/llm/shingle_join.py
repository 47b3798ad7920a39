"""Joining documents whose sets of word shingles have a high Jaccard similarity.

Sets of a and b shingles with a similarity of at least s differ in at most
d = (a + b)(1 - s)/(1 + s) of them. Every shingle flips one bit of a parity sketch, so the
number of bits in which two sketches differ never exceeds the number of shingles in which
the sets differ. Sketches of one size band are cut into more than d parts; two similar sets
then agree on whole parts, and sets that agree on one are candidates. Candidates whose
sketches differ in more than d bits are dropped and the rest compared exactly.

A part without shingles says nothing. There are SPARE more parts than needed, and a set
with no more empty parts than that leaves them out; any other set offers them too, so no
pair is lost. Similar sets also agree on several parts, not one, which tells sets that
merely quote the same passage from near duplicates.

Documents with equal sets are one node. How links are found among the nodes that agree on a
part, without listing all their pairs, is described in `shingles`.

A document's set holds its distinct shingles of five words. A text without words, or NULL, has
none and is linked with nothing. Rows without doc_id are returned without component; rows that
repeat a doc_id count as one document of several texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.llm.shingles import SIMILARITY, folded, links_in_groups, mixed, most_differences, set_code, sketch, steps, with_components, with_leaders
from churnlens.sources.tables import read_table

SHINGLE_WORDS = 5

# Size bands grow by half; a set also joins the next band when it can have a partner there.
FIRST_BAND, BAND_GROWTH = 6, 1.5
# Keys are moved in great numbers. Two parts that get one key by chance cost a comparison, no link.
KEY_BITS = 48
# Spare parts of a sketch, as a share of the parts needed.
SPARE = 0.2


def band_limit(band: int) -> int:
    return int(FIRST_BAND * BAND_GROWTH**band)


def bands(count: int, similarity: int = SIMILARITY) -> tuple[int, ...]:
    """The size bands in which a set of `count` shingles can have a partner."""
    band = 0
    while band_limit(band) < count:
        band += 1
    return (band, band + 1) if count * 100 > band_limit(band) * similarity else (band,)


def sketch_parts(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The parts a set offers in a band, where their shingles start (-1: none), and how many of them any partner shares."""
    needed = most_differences(2 * band_limit(band)) + 1
    spare = ceil(needed * SPARE)
    parts = needed + spare
    part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    filled = part[starts]
    empty = parts - len(filled)
    if empty <= spare:
        return filled, starts, 1 + spare - empty
    # A partner may leave its empty parts out, but then shares one of the filled ones.
    missing = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
    return np.concatenate([filled, missing]), np.concatenate([starts, np.full(empty, -1)]), 1


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Codes of the sketch parts under which a set meets its candidates."""
    codes, keys = mixed(shingles), []
    for band in bands(len(shingles)):
        parts, starts, _ = sketch_parts(shingles, band)
        content = np.zeros(len(parts), np.uint64)
        filled = starts >= 0
        content[filled] = np.bitwise_xor.reduceat(codes, starts[filled])
        keys.append(mixed(content ^ mixed(parts + np.uint64(band << 40))))
    return (np.concatenate(keys) >> np.uint64(64 - KEY_BITS)).view(np.int64)


def fewest_shared(shingles: np.ndarray) -> int:
    """How many keys a similar set has in common with this one at least."""
    return min(sketch_parts(shingles, band)[2] for band in bands(len(shingles))) if len(shingles) else 0


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles, the set's code, the fewest keys a similar set shares with it, and its sketch."""
    for part, sets in steps(batches, SHINGLE_WORDS):
        columns = [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_code(s) for s in sets], pa.int64())]
        shared = pa.array([fewest_shared(s) for s in sets], pa.int64())
        sketches = pa.array([sketch(s).tobytes() for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([*columns, shared, sketches], names=["doc_id", "n_shingles", "set", "shared", "sketch"])


def offered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per key and set; sets that a task has seen are left out."""
    seen: set[int] = set()
    for _, sets in steps(batches, SHINGLE_WORDS):
        named = {set_code(s): s for s in sets if len(s)}
        new = {code: part_keys(s) for code, s in named.items() if code not in seen}
        seen.update(new)
        if new:
            keys = list(new.values())
            sets_of_keys = np.repeat(np.fromiter(new, np.int64, len(new)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(sets_of_keys)], names=["key", "set"])


def part_groups(docs: DataFrame) -> DataFrame:
    """key, set and company (the rows of the key) of every sketch part that at least two different sets agree on."""
    by_set = Window.partitionBy("key").orderBy("set")
    whole = by_set.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = docs.select("text").mapInArrow(offered, "key long, set long")
    # Both columns have the same order, so Spark goes through the rows once.
    ranked = rows.select("key", "set", F.count("*").over(whole).alias("company"), F.lag("set").over(by_set).alias("before"))
    # A key with a single row has no company.
    return ranked.filter("company > 1 AND (before IS NULL OR before != set)").select("key", "set", "company")


def near_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, and each one's n_shingles and sketch) that differ in few enough bits."""
    for batch in batches:
        sizes = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
        near = np.zeros(batch.num_rows, bool)
        sketches = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b"))
        for k, (a, b) in enumerate(zip(*sketches, strict=True)):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            size = min(len(a), len(b))
            near[k] = np.bitwise_count(folded(a, size) ^ folded(b, size)).sum() <= most_differences(int(sizes[0][k] + sizes[1][k]))
        yield batch.select(["a", "b"]).filter(pa.array(near))


def near_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow enough similarity."""
    a, b = (sets.select(F.col("set").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in ("a", "b"))
    sized = pairs.join(a, "a").join(b, "b").filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILARITY)
    return sized.mapInArrow(near_by_sketch, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    described_docs = written(docs.select("doc_id", "text").mapInArrow(described, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set long, shared long, sketch binary"), "shingle_sets")
    identified = described_docs.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = written(identified.groupBy("set").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared"), F.first("sketch").alias("sketch")), "distinct_sets")
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    groups = written(with_leaders(written(part_groups(known), "sketch_parts")), "groups")
    links = links_in_groups(groups, lambda pairs: near_pairs(pairs, sets), known, sets.drop("sketch", "n_shingles"), SHINGLE_WORDS)
    return with_components(described_docs.drop("shared", "sketch"), sets, links)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among the near duplicates it is linked to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
