"""Jobs that load the raw usage export: typed ingest, quarantine, file summary and
the spend-band report straight from the export, plus table creation, description
and compaction of the usage table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.spend import churn_by_spend_band as band_report
from churnlens.operators.versioning import require_version, table_at_version
from churnlens.schemas import CUSTOMER_KEY, USAGE_SCHEMA
from churnlens.sources.sinks import cluster_table, compact_table, compressed_write, create_table_as, describe_table
from churnlens.sources.tables import csv_scan, read_table, read_usage, read_usage_changes, read_usage_versions
from churnlens.sources.usage_csv import malformed_usage_lines, parse_usage_lines, usage_file_summary
from churnlens.workspace import new_work_dir

INGEST_SCHEMA_DDL = "file_name string, line_no bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in USAGE_SCHEMA.fields
)
QUARANTINE_SCHEMA_DDL = "file_name string, line_no bigint, fields int, line string"
# Files the compaction job writes unless told otherwise.
DEFAULT_COMPACT_FILES = 8
DEFAULT_CLUSTER_FILES = 64


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_csv_lines").select("file_name", "line_no", "line")


def ingest_usage_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the export lines with the declared schema, write the typed table and read it back."""
    path = out_path or new_work_dir(spark, "usage_ingest")
    compressed_write(parse_usage_lines(_lines(spark, data_dir)), path)
    return spark.read.schema(INGEST_SCHEMA_DDL).parquet(path)


def load_usage_files(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load export files (a header line each, fields by position) into a new typed usage table at out_path."""
    compressed_write(csv_scan(spark, csv_path, USAGE_SCHEMA), out_path)
    return spark.read.schema(USAGE_SCHEMA).parquet(out_path)


def quarantine_malformed_usage_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write data lines that do not carry exactly 21 fields to a quarantine table and read it back."""
    path = out_path or new_work_dir(spark, "usage_quarantine")
    compressed_write(malformed_usage_lines(_lines(spark, data_dir)), path)
    return spark.read.schema(QUARANTINE_SCHEMA_DDL).parquet(path)


def usage_csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, its lines by kind."""
    return usage_file_summary(_lines(spark, data_dir))


def churn_by_spend_band_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churned-customer spend-band report computed straight from the export lines."""
    return band_report(parse_usage_lines(_lines(spark, data_dir)))


def create_usage_table(
    spark: SparkSession, data_dir: str, n: int = 1, name: str | None = None, path: str | None = None
) -> DataFrame:
    """Create a catalog table holding the managed usage table at version n; refuse if it exists."""
    location = path or new_work_dir(spark, "usage_table")
    rows = table_at_version(read_usage_changes(spark, data_dir), read_usage_versions(spark, data_dir), n)
    return create_table_as(rows, name or _table_name(n, location), location)


def _table_name(n: int, location: str) -> str:
    return f"usage_v{n}_{location.rsplit('-', 1)[-1]}"


def describe_usage_table(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Columns and types, in schema order, of a usage table created like version n, but without its rows."""
    require_version(read_usage_versions(spark, data_dir), n)
    location = new_work_dir(spark, "usage_table")
    create_table_as(read_usage_changes(spark, data_dir).select(*USAGE_SCHEMA.fieldNames()).limit(0), _table_name(n, location), location)
    return describe_table(spark, _table_name(n, location))


def churn_by_spend_band_compacted(spark: SparkSession, data_dir: str, k: int = DEFAULT_COMPACT_FILES) -> DataFrame:
    """The churned-customer spend-band report read from a compacted copy of the usage table.

    Compaction sorts rows by customer key into at most k files, so the report's scan
    reads few, large files; the rows, and so the report, are unchanged.
    """
    compacted = compact_usage_table(spark, data_dir, k)
    return band_report(compacted)


def compact_usage_table(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_COMPACT_FILES, out_path: str | None = None
) -> DataFrame:
    """Rewrite the usage table as at most k files sorted by customer key, and read it back."""
    path = out_path or new_work_dir(spark, "usage_compact")
    compact_table(read_usage(spark, data_dir), path, CUSTOMER_KEY, k)
    return spark.read.schema(USAGE_SCHEMA).parquet(path)


def cluster_usage_by_state_and_customer(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_CLUSTER_FILES, out_path: str | None = None
) -> DataFrame:
    """Rewrite the usage table as at most k files that filters on state and on customer mostly skip.

    Returns the rows as read back, each with the name of its file.
    """
    path = out_path or new_work_dir(spark, "usage_clustered")
    cluster_table(read_usage(spark, data_dir), path, "state", CUSTOMER_KEY, k)
    return spark.read.schema(USAGE_SCHEMA).parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
