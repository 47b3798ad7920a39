"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times over) turns
each unit vector; its hash is the signed axis it then lies nearest to. Every table has its
own rotation. A query probes, in each table, the axes it lies nearest to, and the vectors
found there are ranked by their exact cosine in double precision.

Rows are dealt into shards of bounded size by a hash of their id, each with its own tables,
and queries visit every shard in blocks; a shard returns the nearest few per query. So
copies of one vector, however many, are spread evenly, and no task holds more than a shard
and a block. Where a query's probes find fewer rows than asked for, it is compared with the
whole shard.

Vectors that are NULL, empty, zero, or hold NULL or non-finite components take no part, nor
do rows without id. Of rows that repeat an id the smallest vector counts. Only vectors of
equal length are compared. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.sources.tables import read_table

# Chosen for vectors without any cluster structure, the hardest case: recall stays above 0.9.
TABLES = 16
PROBES = 5

SHARD_ROWS = 8192
QUERY_ROWS = 4096

NEIGHBOURS = 5


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the row length is a power of two."""
    rows, size = vectors.shape
    half = 1
    while half < size:
        pairs = vectors.reshape(rows, -1, 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return vectors


def axis_scores(units: np.ndarray, table: int) -> np.ndarray:
    """How near each row lies to every signed axis after the table's rotation; higher is nearer."""
    size = 1 << max(1, (units.shape[1] - 1).bit_length())
    turned = np.zeros((len(units), size), np.float32)
    turned[:, : units.shape[1]] = units
    signs = np.random.default_rng(table).choice(np.array([-1, 1], np.float32), (3, size))
    for flips in signs:
        turned = hadamard(turned * flips) / np.float32(math.sqrt(size))
    return np.concatenate([turned, -turned], axis=1)


class Shard:
    """Hash tables over some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tables: int = TABLES):
        self.ids, self.vectors, self.norms = ids, vectors, row_norms(vectors)
        self.units = vectors / self.norms[:, None]
        self.tables = []
        for table in range(tables):
            scores = axis_scores(self.units, table)
            axis = scores.argmax(axis=1)
            self.tables.append((np.argsort(axis, kind="stable"), np.searchsorted(np.sort(axis), np.arange(scores.shape[1] + 1))))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, count: int, probes: int = PROBES) -> list[tuple[int, int, float]]:
        """(query id, id, cosine) of the nearest rows found for each query, its own id left out."""
        norms = row_norms(queries)
        units = queries / norms[:, None]
        probed = [np.argpartition(-axis_scores(units, t), min(probes, 2 * units.shape[1]) - 1, axis=1)[:, :probes] for t in range(len(self.tables))]
        found = []
        for k, query_id in enumerate(query_ids.tolist()):
            seen = np.zeros(len(self.ids), bool)
            for (order, starts), axes in zip(self.tables, probed, strict=True):
                for axis in axes[k]:
                    seen[order[starts[axis] : starts[axis + 1]]] = True
            seen &= self.ids != query_id
            rows = np.flatnonzero(seen if seen.sum() >= count else self.ids != query_id)
            cosines = self.units[rows] @ units[k]
            if len(rows) > count:
                # Rows that rounding may have put behind stay for the exact comparison.
                rows = rows[cosines >= np.partition(cosines, -count)[-count] - 1e-9]
            exact = (self.vectors[rows] * queries[k]).sum(axis=1) / (self.norms[rows] * norms[k])
            best = np.lexsort([self.ids[rows], -exact])[:count]
            found += [(query_id, i, s) for i, s in zip(self.ids[rows[best]].tolist(), exact[best].tolist(), strict=True)]
        return found


def row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can be compared."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return table.filter(usable).groupBy(F.col(id_column).alias("vec_id")).agg(F.min(vector).alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest `vectors` to each of `queries` (both vec_id, vector)."""
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return rows.select("vec_id", "vector", F.size("vector").alias("length"), part.alias(own), every.alias(other))

    def searched(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = Shard(*as_arrays(rows)).nearest(*as_arrays(asked), count) if rows.num_rows and asked.num_rows else []
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    keys = ["length", "shard", "block"]
    indexed = dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys)
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)
    found = indexed.cogroup(asked).applyInArrow(searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def as_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of vectors of a group of rows of equal length."""
    values = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows.column("vec_id").to_numpy(), values.reshape(rows.num_rows, -1)


def similar_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The nearest embeddings of each embedding whose id is divisible by `every`."""
    vectors = written(usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0))
