"""Parsing comma-delimited usage export lines with the declared schema.

Lines are parsed by Spark's own CSV reader (`from_csv`), first as text so that no
field can reject its neighbours, then each field is cast to its declared type with
a NULL-on-failure cast. Nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.schemas import USAGE_FIELDS

# A usage line carries exactly this many fields.
USAGE_FIELD_COUNT = len(USAGE_FIELDS)

_TEXT_SCHEMA = ", ".join(f"`{name}` STRING" for name, _ in USAGE_FIELDS)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def field_count(line: str | Column) -> Column:
    """Number of comma-separated fields; commas inside a double-quoted field don't separate."""
    unquoted = F.regexp_replace(_col(line), '"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def parse_usage_line(line: str | Column) -> list[Column]:
    """The 21 typed usage columns of one data line.

    Short lines get NULL for missing fields and extra fields are ignored; quotes around a
    field are removed; an empty field is NULL; a number field that does not parse
    (such as 'True' or 'n/a') is NULL, and blanks around a number are ignored. Text
    fields keep their blanks. A backslash is plain text.
    """
    parsed = F.from_csv(_col(line), _TEXT_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'})
    cols = []
    for name, dtype in USAGE_FIELDS:
        field = parsed.getField(name)
        if isinstance(dtype, T.StringType):
            cols.append(field.alias(name))
        else:
            cols.append(F.trim(field).try_cast(dtype).alias(name))
    return cols
