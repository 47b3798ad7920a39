"""Looking back along the timeline of a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_known(moments: DataFrame, key: str, time: str, value: str, name: str, before: bool = False) -> DataFrame:
    """moments with a column `name`: the key's latest non-NULL `value` up to each moment.

    moments has one row per key and time. With `before`, the moment's own value does not
    count. Each key is looked through day by day, and what a day inherits comes from one
    row per earlier day, so no task ever holds the whole timeline of a busy key.
    """
    days = moments.withColumn("_day", F.col(time).cast("date"))
    within = Window.partitionBy(key, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    latest = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(time)))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    inherited = days.groupBy(key, "_day").agg(latest.alias("_latest")).select(
        key, "_day", F.last("_latest", ignorenulls=True).over(earlier).alias("_inherited")
    )
    found = days.withColumn("_found", F.last(value, ignorenulls=True).over(within)).join(inherited, [key, "_day"])
    return found.select(*moments.columns, F.coalesce("_found", "_inherited").alias(name))
