"""Ingest of raw usage export lines: typed rows, malformed-line quarantine and
per-file line counts.

The export arrives as lines (file_name, line_no, line). Line 1 of each file is a
header whose names are ignored: fields map to the declared schema by position.
All parsing is Spark's CSV parser and built-in casts, so it runs inside the scan stage
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.csv_fields import USAGE_FIELD_COUNT, field_count, parse_usage_line, strip_trailing_cr

HEADER_LINE_NO = 1


def _clean(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", strip_trailing_cr("line"))


def _is_header() -> F.Column:
    return F.col("line_no") == HEADER_LINE_NO


def _is_empty() -> F.Column:
    return ~_is_header() & (F.col("_text") == "")


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Typed usage rows, one per data line, keyed by file_name and line_no."""
    data = _clean(lines).where(~_is_header() & (F.col("_text") != ""))
    return data.select("file_name", "line_no", *parse_usage_line("_text"))


def malformed_usage_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count is not 21, with the count and the line as stored."""
    data = _clean(lines).where(~_is_header() & (F.col("_text") != ""))
    return (
        data.withColumn("fields", field_count("_text"))
        .where(F.col("fields") != USAGE_FIELD_COUNT)
        .select("file_name", "line_no", "fields", "line")
    )


def usage_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: all lines, header lines, empty lines, malformed lines and data lines."""
    cleaned = _clean(lines)
    is_data = ~_is_header() & (F.col("_text") != "")
    malformed = is_data & (field_count("_text") != USAGE_FIELD_COUNT)
    return (
        cleaned.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(_is_header()).alias("header_lines"),
            F.count_if(_is_empty()).alias("empty_lines"),
            F.count_if(malformed).alias("malformed_lines"),
        )
        .withColumn("data_lines", F.col("lines") - F.col("header_lines") - F.col("empty_lines"))
    )
