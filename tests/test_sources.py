"""Sources and sinks: CSV files with a declared schema, created tables, descriptions, SQL over views."""

import pytest

from churnlens.plans.usage_ingest import create_usage_table, describe_usage_table
from churnlens.schemas import USAGE_SCHEMA
from churnlens.sources.sinks import create_table_as, describe_table
from churnlens.sources.tables import csv_scan, sql_query, table_scan


def test_csv_files_read_with_declared_schema(spark, scratch):
    # made-up export lines for the test: a title-case header, a short line, a bad number
    lines = [
        "Area Code,Phone Number,State,Account Length,Intl Plan,VMail Plan,VMail Msgs,Day Mins,Day Calls,Day Charge,"
        "Eve Mins,Eve Calls,Eve Charge,Night Mins,Night Calls,Night Charge,Intl Mins,Intl Calls,Intl Charge,CS Calls,Churned",
        "415,382-4657,KS,128,no,yes,25,265.1,110,45.07,197.4,99,16.78,244.7,91,11.01,10,3,2.7,1,0",
        "408,371-7191,OH,True,no,no,0,161.6,123,27.47,195.5,103,16.62,254.4,103,11.45,13.7,3,3.7,1,1",
        "415,358-1921,NJ,84",
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(scratch)
    df = csv_scan(spark, scratch, USAGE_SCHEMA)
    rows = sorted(df.collect(), key=lambda r: r["phone_number"])
    assert df.schema == USAGE_SCHEMA and len(rows) == 3
    assert rows[0]["phone_number"] == "358-1921" and rows[0]["churned"] is None
    assert rows[1]["account_length"] is None and rows[1]["churned"] == 1
    assert rows[2]["total_day_charge"] == 45.07


def test_created_table_refuses_existing_name(spark, sf0001, scratch):
    created = create_usage_table(spark, sf0001, 1, name="usage_created_once", path=scratch)
    n = created.count()
    with pytest.raises(ValueError):
        create_table_as(created.limit(1), "usage_created_once", scratch + "-other")
    assert table_scan(spark, "usage_created_once").count() == n
    described = describe_table(spark, "usage_created_once").collect()
    assert [(r["position"], r["col_name"], r["data_type"]) for r in described][:3] == [
        (1, "area_code", "int"), (2, "phone_number", "string"), (3, "state", "string")]
    assert len(described) == 21 and described[-1]["data_type"] == "int"


def test_describe_job_lists_21_columns(spark, sf0001):
    rows = describe_usage_table(spark, sf0001).collect()
    assert [r["col_name"] for r in rows] == USAGE_SCHEMA.fieldNames()
    assert {r["data_type"] for r in rows} == {"int", "string", "double"}


def test_sql_over_registered_views(spark, sf0001):
    spark.read.parquet(f"{sf0001}/phone_usage.parquet").createOrReplaceTempView("phone_usage_view")
    got = sql_query(spark, "SELECT count(*) AS n FROM phone_usage_view WHERE churned = :c", {"c": 1}).first()["n"]
    assert got == spark.read.parquet(f"{sf0001}/phone_usage.parquet").where("churned = 1").count()
