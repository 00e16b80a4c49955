"""Validation rules and key audits.

Repeated keys are found with a grouped count, which Spark combines map-side
before the shuffle, followed by a semi, anti or outer join back to the rows.
A window over the key would instead put every row of a hot key (or of the
null key) into one task; the join spreads a hot key over salts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from ticketledger.errors import ValidationRuleError
from ticketledger.operators.skew import key_counts, skew_join

DUPLICATE_BARCODES_MESSAGE = "Duplicate barcodes found"
TICKETLESS_ORDERS_MESSAGE = "Orders without barcodes found"
VALIDATION_ERROR_PREFIX = "Error occurred during validation: "

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"


class RuleResult(NamedTuple):
    """Both halves of a rule, always present: rows that pass and rows that fail."""

    valid: DataFrame
    rejected: DataFrame
    message: str


def _by(by: Sequence[str]) -> list[str]:
    return list(by or ())


def check_column(df: DataFrame, column: str) -> None:
    """Raise ValidationRuleError unless the column exists with a usable type."""
    if column not in df.columns:
        raise ValidationRuleError(
            f"column '{column}' is not among the table's columns {', '.join(df.columns)}")
    if isinstance(df.schema[column].dataType, NullType):
        raise ValidationRuleError(f"column '{column}' has no type")


def value_counts(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per key value (null is one value), combined map-side before the shuffle."""
    return key_counts(df, [*_by(by), key])


def repeated_values(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Key values held by two or more rows; a null key counts as one shared value."""
    return value_counts(df, key, by).where(F.col("_rows") > 1).select(*_by(by), key)


def _join_repeated(df: DataFrame, key: str, by: Sequence[str], how: str) -> DataFrame:
    cols = [*_by(by), key]
    counts = value_counts(df, key, by)
    rep = counts.where(F.col("_rows") > 1).select(*cols, F.lit(True).alias("_repeated"))
    # The repeated values come straight from an aggregate, so adaptive
    # execution cannot split a hot value's rows; salting does, reusing the count.
    return skew_join(df, rep, cols, how, null_safe=True, counts=counts)


def duplicate_rows(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose key value is held by more than one row, first copy included."""
    return _join_repeated(df, key, by, "left_semi")


def unique_rows(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose key value is held by that row alone; no copy of a repeat survives.

    A row alone with its key is its own group, so one grouping finds and returns it.
    """
    cols = [*_by(by), key]
    rest = [F.first(c).alias(c) for c in df.columns if c not in cols]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"), *rest)
            .where("_rows = 1").select(*df.columns))


def flag_unique(df: DataFrame, key: str, by: Sequence[str] = (), flag: str = "is_valid") -> DataFrame:
    """All rows plus a flag that is false when the key value is repeated."""
    joined = _join_repeated(df, key, by, "left")
    return joined.select(*df.columns, F.col("_repeated").isNull().alias(flag))


def check_unique(df: DataFrame, key: str, by: Sequence[str] = ()) -> RuleResult:
    """Uniqueness rule. If the key cannot be checked, every row is rejected."""
    try:
        check_column(df, key)
    except ValidationRuleError as exc:
        return quarantine(df, str(exc))
    return RuleResult(unique_rows(df, key, by), duplicate_rows(df, key, by), DUPLICATE_BARCODES_MESSAGE)


def quarantine(df: DataFrame, reason: str) -> RuleResult:
    """Reject every row under an error message and leave an empty valid half."""
    message = VALIDATION_ERROR_PREFIX + reason
    rejected = df.select(F.lit(message).alias("error_message"), *df.columns)
    return RuleResult(df.limit(0), rejected, message)


def rows_with_value(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is not null."""
    return df.where(F.col(column).isNotNull())


def rows_without_value(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null; on the joined table, rows without a ticket."""
    return df.where(F.col(column).isNull())


def flag_present(df: DataFrame, column: str, flag: str = "is_valid") -> DataFrame:
    """All rows plus a flag that is false when the column is null."""
    return df.withColumn(flag, F.col(column).isNotNull())


def check_present(df: DataFrame, column: str) -> RuleResult:
    """Completeness rule: rows with a null column are rejected."""
    check_column(df, column)
    return RuleResult(rows_with_value(df, column), rows_without_value(df, column), TICKETLESS_ORDERS_MESSAGE)


def primary_key_violations(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose key is null ('null_key') or held by two or more rows ('repeated_key')."""
    nulls = df.where(F.col(key).isNull()).withColumn("violation", F.lit(NULL_KEY))
    repeats = duplicate_rows(df.where(F.col(key).isNotNull()), key, by).withColumn(
        "violation", F.lit(REPEATED_KEY))
    return nulls.unionByName(repeats)


def foreign_key_violations(child: DataFrame, parent: DataFrame, key: str,
                           parent_key: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Child rows whose non-null key matches no parent row.

    The parent side is reduced to its distinct keys first, so the anti join
    never holds more than one parent row per key.
    """
    parent_key = parent_key or key
    cols = [*_by(by), key]
    keys = parent.where(F.col(parent_key).isNotNull()).select(
        *_by(by), F.col(parent_key).alias(key)).distinct()
    return skew_join(child.where(F.col(key).isNotNull()), keys, cols, "left_anti")


def repeated_row_count(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Number of rows whose key value is repeated, from the grouped counts alone."""
    counts = value_counts(df, key, by)
    agg = F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("bigint")
    if by:
        return counts.groupBy(*_by(by)).agg(agg.alias("failed_rows"))
    return counts.agg(agg.alias("failed_rows"))
