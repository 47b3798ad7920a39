"""Writing tables: partition-replacing overwrites, compressed files, created
tables, table descriptions and compaction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CODEC = "snappy"
# Rows that show where a column's values divide into ranges of similar size.
RANGE_SAMPLE = 20_000


def partition_values(files: list[str], column: str) -> list[int]:
    """Sorted distinct integer values of a partition column, read from data file paths."""
    marker = f"/{column}="
    values = set()
    for f in files:
        if marker in f:
            values.add(int(f.split(marker, 1)[1].split("/", 1)[0]))
    return sorted(values)


def partition_overwrite(
    df: DataFrame, path: str, partition_cols: list[str], codec: str = DEFAULT_CODEC
) -> None:
    """Write df partitioned by `partition_cols`, replacing only the partitions that receive rows.

    Dynamic overwrite is set on the writer, not the session, so other writers keep the
    default. An empty df replaces nothing. Rerunning with the same rows leaves the same table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", codec)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def compressed_write(df: DataFrame, path: str, codec: str = DEFAULT_CODEC, mode: str = "errorifexists") -> None:
    """Write df as compressed Parquet."""
    df.write.mode(mode).option("compression", codec).parquet(path)


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create catalog table `name` stored at `path` holding df's rows; fails, writing nothing, if it exists."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    df.write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(name)
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a catalog table: position, col_name and Spark SQL type name."""
    rows = [
        (i, c.name, c.dataType)
        for i, c in enumerate(spark.catalog.listColumns(name), start=1)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("col_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def compact_table(df: DataFrame, path: str, cluster_by: list[str], num_files: int) -> None:
    """Rewrite df as at most `num_files` files, range-partitioned and sorted by `cluster_by`.

    Sorted files whose ranges meet at most at their ends let Parquet min/max statistics skip
    data for filters on the clustering columns. A hash of the row ends the range key, so a key
    that holds many rows spans several files. The target must not be a path df reads from.
    """
    (
        df.repartitionByRange(num_files, *cluster_by, F.xxhash64(*df.columns))
        .sortWithinPartitions(*cluster_by)
        .write.mode("errorifexists")
        .option("compression", DEFAULT_CODEC)
        .parquet(path)
    )


def cluster_table(df: DataFrame, path: str, group: str, key: list[str], num_files: int) -> None:
    """Rewrite df as at most `num_files` files such that filters on `group` and filters on `key` skip most of them.

    The values of `group` are dealt to about sqrt(num_files) ranges of similar size, and each range
    is ordered by `key`: a filter on `group` reads one range's files, a filter on `key` a few files
    of every range. Borders between ranges come from a sample of about RANGE_SAMPLE rows; each row
    is written whatever the sample holds. A hash of the row ends the order, so a frequent value
    spans several files. The target must not be a path df reads from.
    """
    ranges = max(1, math.isqrt(num_files))
    share = min(1.0, RANGE_SAMPLE / max(df.count(), 1))
    sample = sorted(r[0] for r in df.select(group).where(F.col(group).isNotNull()).sample(share, seed=1).collect())
    borders = sorted({sample[k * len(sample) // ranges] for k in range(1, ranges)}) if sample else []
    # NULL lies below every border.
    place = sum((F.coalesce(F.col(group) >= b, F.lit(False)).cast("int") for b in borders), F.lit(0))
    (
        df.repartitionByRange(num_files, place, *key, F.xxhash64(*df.columns))
        .sortWithinPartitions(*key)
        .write.mode("errorifexists")
        .option("compression", DEFAULT_CODEC)
        .parquet(path)
    )
