"""Reading the input tables of a data folder and running SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.schemas import CHANGES_SCHEMA, CHECKOUT_SCHEMA, USAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Where table `name` lives in a data folder (one `<name>.parquet` per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed usage table, 21 columns in file order."""
    return read_table(spark, data_dir, "phone_usage").select(*USAGE_SCHEMA.fieldNames())


def read_checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed checkout events, 52 text columns."""
    return read_table(spark, data_dir, "checkout_events").select(*CHECKOUT_SCHEMA.fieldNames())


def read_usage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage change log: version, change and the 21 usage columns."""
    return read_table(spark, data_dir, "usage_changes").select(*CHANGES_SCHEMA.fieldNames())


def read_usage_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per committed version of the usage table."""
    return read_table(spark, data_dir, "usage_versions")


INPUT_TABLES = ["phone_usage", "usage_csv_lines", "usage_updates", "usage_changes", "usage_versions", "checkout_events"]


def register_views(spark: SparkSession, data_dir: str, tables: list[str] = INPUT_TABLES) -> list[str]:
    """Register the input tables of a data folder as temporary views under their own names.

    SQL written against the tables (`spark.sql("SELECT ... FROM phone_usage ...")`) then
    runs unchanged, planned by the same optimizer as the DataFrame jobs.
    """
    for name in tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return tables


def table_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A whole catalog table, by qualified name or from the current database."""
    return spark.table(f"{database}.{name}" if database else name)


def sql_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """SQL over registered tables, as a DataFrame for further work."""
    return spark.sql(text, args=args)


def csv_scan(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited files read with a declared schema, never an inferred one; a backslash is plain text."""
    return spark.read.schema(schema).csv(path, sep=sep, header=header, escape='"')
