"""Near-duplicate documents by circulant MinHash.

A signature holds, for each of its coordinates, the smallest place of a set's shingles under a
permutation of a ring of 2^32 places. Two permutations make all coordinates: the first scatters
the shingles over the ring, and coordinate k applies the second one to the ring turned by k
places. Two sets agree on a coordinate with the probability of their Jaccard similarity.

Bands of coordinates put sets into groups. Sets of a similarity of 0.8 agree on a whole band with
a probability of 0.33, so one pair in eight million shares none of the 40 bands. Links within
groups are then confirmed on the full sets (see `shingles`).

A document's set holds its distinct shingles of two words. A text without words, or NULL, has
none and is linked with nothing. Rows without doc_id are returned without component and kept;
rows that repeat a doc_id count as one document of several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.llm.shingles import links_in_groups, mixed, set_code, steps, with_components, with_leaders
from churnlens.sources.tables import read_table
from churnlens.workspace import broadcast_if_small

SHINGLE_WORDS = 2
BANDS, BAND_ROWS = 40, 5

# Shingles whose places are worked out at once.
STEP_SHINGLES = 2048
# Odd factors of the two permutations.
FIRST, SECOND = (0x9E3779B1, 0x85EBCA6B), (0xC2B2AE35, 0x27D4EB2F)
TURNS = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)
COORDINATE_CODES = np.random.default_rng(3).integers(1, 2**63, BAND_ROWS, np.uint64) | np.uint64(1)


def permuted(places: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """Where a permutation of the ring moves each place."""
    for factor, shift in zip(factors, (15, 13), strict=True):
        places = places * np.uint32(factor)
        places ^= places >> np.uint32(shift)
    return places


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest place of the set's shingles for every turn of the second permutation."""
    places = permuted((shingles >> np.uint64(32)).astype(np.uint32), FIRST)
    smallest = np.full(len(TURNS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(places), STEP_SHINGLES):
        turned = places[None, at : at + STEP_SHINGLES] + TURNS[:, None]
        np.minimum(smallest, permuted(turned, SECOND).min(axis=1), out=smallest)
    return smallest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One code per band of the set's signature."""
    bands = signature(shingles).astype(np.uint64).reshape(BANDS, BAND_ROWS)
    return mixed((bands * COORDINATE_CODES).sum(axis=1, dtype=np.uint64) ^ mixed(np.arange(1, BANDS + 1, dtype=np.uint64))).view(np.int64)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles, the set's code and its band keys."""
    for part, sets in steps(batches, SHINGLE_WORDS):
        columns = [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_code(s) for s in sets], pa.int64())]
        keys = pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*columns, keys], names=["doc_id", "n_shingles", "set", "keys"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept (whether it is its own)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = written(docs.select("doc_id", "text").mapInArrow(described, f"doc_id {kind}, n_shingles long, set long, keys array<long>"), "signatures")
    identified = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = written(identified.groupBy("set").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"), F.lit(1).alias("shared")), "distinct_sets")
    banded = sets.select("set", F.explode("keys").alias("key"))
    # Most keys are a single set's.
    shared = written(banded.groupBy("key").agg(F.count("*").alias("company")).filter("company > 1"), "shared_keys")
    groups = written(with_leaders(written(banded.join(broadcast_if_small(shared), "key"), "bands")), "groups")
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    links = links_in_groups(groups, lambda pairs: pairs, known, sets.drop("keys"), SHINGLE_WORDS)
    found = with_components(signed.drop("keys"), sets, links)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near duplicates, which alone is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
