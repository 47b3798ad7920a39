"""Clustering vectors around centroids, with exact integer distances from bit planes.

Every component is scaled and rounded down to an integer. Bit i of all 64 components of a
vector forms one 64-bit word, its plane i. The dot product of two vectors is then the sum,
over all pairs of their planes, of the number of bits that both planes share, times the
weights of the two bits. Squared distances follow from dot products without any rounding, so
a run gives the same clusters however the rows are laid out.

The first centroids are the vectors whose ids have the smallest digests. Each round assigns
every vector to its nearest centroid (of equally near ones the first) and moves each centroid
to the mean of its vectors, rounded down; a centroid without vectors stays. Tasks send one sum
per cluster, never rows.

Only vectors of exactly 64 components take part. Vectors that are NULL, or hold NULL or
non-finite components, are left out, and so are those with a component beyond LARGEST, whose
squared distances could exceed 64 bits, and rows without vec_id. Rows that repeat a vec_id are
vectors of their own. With fewer vectors than centroids asked for, each starts a cluster. A sum
of distances beyond 64 bits is NULL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.sources.tables import read_table

COMPONENTS = 64
# Integers per unit of a component.
SCALE = 64
# The largest size of a scaled component: 64 squares of twice as much fit in 63 bits.
LARGEST = 1 << 27

CENTROIDS = 16
ROUNDS = 3


def plane_weights(planes: int) -> np.ndarray:
    """The value of each plane's bits; the last one holds the sign, as in two's complement."""
    weights = np.left_shift(np.int64(1), np.arange(planes, dtype=np.int64))
    weights[-1] = -weights[-1]
    return weights


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """One row of 64-bit planes per row of 64 integers."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of every row of planes in a with every row of planes in b."""
    total = np.zeros((len(a), len(b)), np.int64)
    weights = plane_weights(a.shape[1])
    for i, own in enumerate(weights):
        for j, other in enumerate(weights):
            total += own * other * np.bitwise_count(a[:, i, None] & b[None, :, j])
    return total


def squares(a: np.ndarray) -> np.ndarray:
    """The dot product of every row of planes with itself."""
    weights = plane_weights(a.shape[1])
    return sum(own * other * np.bitwise_count(a[:, i] & a[:, j]).astype(np.int64) for i, own in enumerate(weights) for j, other in enumerate(weights))


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid and the squared distance to it."""
    distances = squares(planes)[:, None] - 2 * dot_products(planes, centroids) + squares(centroids)
    number = distances.argmin(axis=1)
    return number, distances[np.arange(len(planes)), number]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays of numbers, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def scaled_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and components (integers) of the vectors that take part."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / SCALE))
    kept = table.filter(F.col(id_column).isNotNull() & (F.size(vector) == COMPONENTS) & usable)
    return kept.select(F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * SCALE)).alias("components"))


def packed(planes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = bit_planes(matrix(batch.column("components"), COMPONENTS), planes).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * planes, words.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], names=["vec_id", "planes"])

    return rows


def summed(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and cluster: how many vectors are nearest to its centroid, and the sums of their components."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, width = centroids.shape
        vectors, ones = np.zeros(count, np.int64), np.zeros((count, width, COMPONENTS), np.int64)
        for batch in batches:
            planes = matrix(batch.column("planes"), width).view(np.uint64)
            number, _ = nearest(planes, centroids)
            bits = np.unpackbits(planes[:, :, None].view(np.uint8), axis=2, bitorder="little")
            for cluster in np.unique(number):
                ones[cluster] += bits[number == cluster].sum(axis=0, dtype=np.int64)
            vectors += np.bincount(number, minlength=count)
        sums = (ones * plane_weights(width)[:, None]).sum(axis=1)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(count, dtype=np.int32), "vectors": vectors, "sums": list(sums)})

    return rows


def moved(vectors: DataFrame, centroids: np.ndarray, planes: int) -> np.ndarray:
    """The centroids after one round: the rounded-down means of the vectors nearest to them."""
    parts = vectors.select("planes").mapInArrow(summed(bit_planes(centroids, planes)), "cluster int, vectors long, sums array<long>")
    sums = F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(COMPONENTS)])
    moved = centroids.copy()
    for cluster, count, total in parts.groupBy("cluster").agg(F.sum("vectors"), sums).collect():
        if count:
            moved[cluster] = [x // count for x in total]
    return moved


def assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(matrix(batch.column("planes"), centroids.shape[1]).view(np.uint64), centroids)
            columns = [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return rows


def clustered_vectors(table: DataFrame, id_column: str, vector_column: str, count: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Per vector: vec_id, its cluster and squared distance, the sums of distances of its cluster and of all, and its centroid's digest."""
    scaled = scaled_vectors(table, id_column, vector_column)
    kind = scaled.schema["vec_id"].dataType.simpleString()
    largest = scaled.agg(F.max(F.array_max(F.transform("components", F.abs)))).first()[0] or 0
    planes = int(largest).bit_length() + 1
    vectors = written(scaled.mapInArrow(packed(planes), f"vec_id {kind}, planes array<long>"), "bit_planes")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = scaled.select("components", digest.alias("digest")).orderBy("digest", "components").limit(count).collect()
    centroids = np.array([r["components"] for r in first], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, planes)
    found = vectors.limit(0) if not len(centroids) else vectors
    nearest_ones = written(found.mapInArrow(assigned(bit_planes(centroids, planes)), f"vec_id {kind}, cluster int, distance long"), "clusters")
    # One row per centroid from here on, small enough for every task.
    inertia = {r["cluster"]: r["inertia"] for r in nearest_ones.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = sum(inertia.values())
    rows = [(k, *(int(x) if x < 1 << 63 else None for x in (inertia[k], total)), names[k]) for k in inertia]
    clusters = table.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return nearest_ones.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster among the embeddings."""
    return clustered_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
