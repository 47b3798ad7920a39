"""Exact top-k by count with a deterministic tie break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """The k rows with the highest `count`, ties broken by `key` ascending, ranked 1..k.

    The limit runs as a per-partition top-k followed by a merge of at most k rows per
    partition, so only k rows are ever ordered together.
    """
    order = [F.col(count).desc(), F.col(key).asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, count)
