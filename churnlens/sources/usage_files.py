"""Loading delivered usage export files into the managed usage table, each file once.

All files of a folder that no earlier run has loaded are appended as one new version. Lines
that cannot be used go to a table of rejected lines. A ledger beside the table names the files
loaded. Rows, rejected lines and ledger belong to one commit, which counts once its version is
recorded, so a run that fails leaves nothing behind that a later one would read, and its files
are loaded by the next run.

A file's first line is its header; fields go by position. Files are known by their name. Names
that begin with `_` or `.` are not read, as everywhere in Spark.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.csv_fields import USAGE_FIELD_COUNT, field_count, parse_usage_line, strip_trailing_cr
from churnlens.schemas import CHURN_LABEL, CUSTOMER_KEY, USAGE_COLUMNS, VERSION_COL
from churnlens.sources.sinks import compressed_write, partition_overwrite
from churnlens.sources.versioned_table import COMMIT_COL, VersionedTable
from churnlens.workspace import broadcast_if_small, new_work_dir

LEDGER_SCHEMA = f"file_name string, loaded_rows long, rejected_rows long, {VERSION_COL} long, {COMMIT_COL} string"
REJECTED_SCHEMA = f"file_name string, reason string, fields int, line string, {VERSION_COL} long, {COMMIT_COL} string"


def _kept_beside(table: VersionedTable, folder: str, schema: str) -> DataFrame:
    """A table kept in a folder beside the usage table, as far as its commits are recorded."""
    try:
        return table.recorded(table.spark.read.schema(schema).parquet(f"{table.root}/{folder}"))
    except AnalysisException:
        return table.spark.createDataFrame([], schema)


def loaded_files(table: VersionedTable) -> DataFrame:
    """The files loaded so far: file_name, loaded_rows, rejected_rows and the version that holds them."""
    return _kept_beside(table, "loaded_files", LEDGER_SCHEMA).drop(COMMIT_COL)


def rejected_lines(table: VersionedTable) -> DataFrame:
    """The lines that were not loaded, as delivered, with their file and the reason."""
    return _kept_beside(table, "rejected_lines", REJECTED_SCHEMA).drop(COMMIT_COL)


def new_files(table: VersionedTable, folder: str) -> dict[str, str]:
    """Name and path of the files in the folder that are not loaded yet; no more than Spark lists itself to read a folder."""
    paths = [unquote(p) for p in table.spark.read.text(folder).inputFiles()]
    known = {r["file_name"] for r in loaded_files(table).select("file_name").collect()}
    return {name: p for p in paths if (name := p.rsplit("/", 1)[-1]) not in known}


def _parsed_lines(table: VersionedTable, paths: list[str]) -> DataFrame:
    """Every non-empty data line with its typed columns, or with the reason why it is rejected; written once, read by each step."""
    literal = [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in paths]
    lines = table.spark.read.text(literal, lineSep="\n").select(
        # The name comes with escapes like %20, in which a plus sign stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("_in_first_block"),
        F.monotonically_increasing_id().alias("_position"),
        F.col("value").alias("line"),
        strip_trailing_cr("value").alias("_text"),
    )
    typed = lines.select("*", field_count("_text").alias("fields"), *parse_usage_line("_text"))
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (*CUSTOMER_KEY, CHURN_LABEL)])
    reason = F.when(F.col("fields") != USAGE_FIELD_COUNT, "number of fields").when(incomplete, "no customer or label")
    path = new_work_dir(table.spark, "usage_lines")
    kept = [F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), (F.col("_text") == "").alias("_empty")]
    compressed_write(typed.withColumn("reason", reason).select("file_name", "_in_first_block", "_position", "reason", "fields", *kept, *USAGE_COLUMNS), path)
    parsed = table.spark.read.parquet(path)
    # Positions rise within a block, so the first of a file's first block is its header.
    headers = parsed.where("_in_first_block").groupBy("file_name").agg(F.min("_position").alias("_position"))
    return parsed.where(~F.col("_empty")).join(broadcast_if_small(headers), ["file_name", "_position"], "left_anti")


def load_new_files(table: VersionedTable, folder: str) -> DataFrame:
    """Append the folder's new files to the table as one version; a row per file with its version, loaded and rejected rows."""
    columns = ["file_name", VERSION_COL, "loaded_rows", "rejected_rows"]
    files = new_files(table, folder)
    if not files:
        return loaded_files(table).select(*columns).limit(0)
    lines = _parsed_lines(table, list(files.values()))
    usable = F.col("reason").isNull()
    counts = lines.groupBy("file_name").agg(F.count_if(usable).alias("loaded_rows"), F.count_if(~usable).alias("rejected_rows"))
    names = table.spark.createDataFrame([(name,) for name in files], "file_name string")
    ledger = names.join(counts, "file_name", "left").fillna(0)

    def write_beside(version: int, commit: str) -> None:
        for rows, name in ((ledger, "loaded_files"), (lines.where(~usable).select("file_name", "reason", "fields", "line"), "rejected_lines")):
            marked = rows.withColumns({VERSION_COL: F.lit(version).cast("long"), COMMIT_COL: F.lit(commit)})
            partition_overwrite(marked, f"{table.root}/{name}", [VERSION_COL, COMMIT_COL])

    version = table.append(lines.where(usable), {"files": len(files)}, write_beside)
    return loaded_files(table).where(F.col(VERSION_COL) == version).select(*columns)
