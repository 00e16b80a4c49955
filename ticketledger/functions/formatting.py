"""Column expressions that render values the way the reports show them.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def failed_row_text(*names: str) -> Column:
    """Render columns as '"name": value, ...' with None for null and no quotes around values."""
    parts = [
        F.concat(F.lit(f'"{name}": '), F.coalesce(F.col(name).cast("string"), F.lit("None")))
        for name in names
    ]
    return F.concat_ws(", ", *parts)


def stripped_name(name: Column | str) -> Column:
    """A name with surrounding whitespace (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", "")


def normalized_name(name: Column | str) -> Column:
    """Trimmed, each whitespace run turned into one space, lower-cased."""
    return F.lower(F.regexp_replace(stripped_name(name), r"(?U)\s+", " "))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
