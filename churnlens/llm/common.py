"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.workspace import new_work_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# With this setting Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """text with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def written(df: DataFrame, label: str) -> DataFrame:
    """df written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation. The shuffle
    files behind the written rows go at once, so a long job holds those of one step only.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
