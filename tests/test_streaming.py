"""Streams over tables of one file and of many, and merges of corrections that arrive in parts."""

import pytest
from pyspark.sql import functions as F

from churnlens.sources.tables import read_table
from churnlens.sources.versioned_table import VersionedTable
from churnlens.streaming import jobs


def as_folders(spark, data_dir, out):
    for name in ("checkout_events", "phone_usage", "usage_updates"):
        read_table(spark, data_dir, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_tables_of_many_files(spark, sf0001, scratch):
    folders = as_folders(spark, sf0001, scratch)
    for job in (jobs.stream_checkout_fact, jobs.stream_checkout_counts_by_hour, jobs.stream_usage_updates_merge):
        one, many = rows(job(spark, sf0001)), rows(job(spark, folders))
        assert one and one == many


def test_corrections_in_parts_merge_as_whole_batches(spark, sf0001, scratch):
    usage = read_table(spark, sf0001, "phone_usage").where("phone_number IS NOT NULL")
    first, second = usage.select("area_code", "phone_number").distinct().orderBy("area_code", "phone_number").limit(2).collect()
    schema = read_table(spark, sf0001, "usage_updates").schema

    def corrections(*values):
        given = [dict(zip(("batch_id", "area_code", "phone_number", "total_day_minutes"), v)) for v in values]
        return spark.createDataFrame([tuple(g.get(f) for f in schema.fieldNames()) for g in given], schema)

    usage.write.parquet(f"{scratch}/usage")
    table = VersionedTable.convert(spark, f"{scratch}/table", f"{scratch}/usage")
    # Batch 2 arrives before batch 1, and each in two parts.
    staged = corrections((2, *first, 20.0), (1, *first, 10.0)).union(corrections((2, *second, 21.0), (1, *second, 11.0)))
    jobs.merge_staged(table, staged, f"{scratch}/closed")
    jobs.merge_staged(table, staged, f"{scratch}/closed")

    def minutes(key):
        return {r[0] for r in table.current().where((F.col("area_code") == key[0]) & (F.col("phone_number") == key[1])).select("total_day_minutes").collect()}

    assert minutes(first) == {20.0} and minutes(second) == {21.0}
    with pytest.raises(jobs.ClosedBatchError, match="batch 2"):
        jobs.merge_staged(table, staged.union(corrections((2, *first, 5.0))), f"{scratch}/closed")
