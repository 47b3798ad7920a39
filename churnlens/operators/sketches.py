"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: about 1.6% relative error once a group
# outgrows the sketch's exact list mode; small groups are counted exactly.
SKETCH_LG_K = 12


def distinct_estimate(values: str | Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values in a group, as double.

    Values enter the sketch as 64-bit hashes, because the sketch itself ignores empty strings.

    A DataSketches HLL sketch per group: exact while the group's distinct values fit its
    list mode, about 1.6% error beyond, a few kilobytes at most, merged map-side, so a
    group holding a third of all rows costs no more than any other.
    """
    value = F.col(values) if isinstance(values, str) else values
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)), F.lit(0)).cast("double")
