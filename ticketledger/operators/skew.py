"""Joins that stay balanced when one key holds a large share of the rows.

`skew_join(left, right, keys, how)` joins a left side that may hold hot keys
(a bulk order, the null barcode, a reseller) to a right side with few rows
per key. Rows per left key are counted first (combined map-side, so the
count itself is never skewed). A key with more than HOT_KEY_ROWS rows gets
a salt for each HOT_KEY_ROWS of them: its left rows are spread over the salts by
a hash and its right rows are copied once per salt, so each salt joins a
bounded slice and every left row still meets all right rows of its key.
Keys below the limit take salt 0 and join as usual.

Adaptive execution splits a skewed join partition only when both inputs
are plain shuffles and the split breaks no partitioning that later steps
rely on. Here the right side is usually an aggregate (distinct keys, counts,
names per customer) whose output feeds the join without a new shuffle, and
joins on an upload's file or batch are followed by aggregations that
inherit the join's partitioning; in both cases only salting splits a hot key.

The table of hot keys is broadcast. Its size is bounded by construction:
each hot key holds more than one in MAX_HOT_KEYS of the left rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Left rows of one key that one task may take; keys above it are split.
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 1_000


def _hot_cond(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_hot_{k}"))
        cond = term if cond is None else cond & term
    return cond


def key_counts(left: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key as (keys..., _rows), combined map-side before the shuffle."""
    return left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(left: DataFrame, keys: Sequence[str], limit: int | None = None,
             counts: DataFrame | None = None) -> DataFrame:
    """Keys of `left` holding more than `limit` rows and one in MAX_HOT_KEYS of all, with their salt count.

    `counts` may pass key_counts(left, keys) when the caller already holds it,
    so that Spark computes the count once for both uses.
    """
    limit = limit or HOT_KEY_ROWS
    sizes = counts if counts is not None else key_counts(left, keys)
    share = sizes.agg(F.coalesce(F.sum("_rows") / MAX_HOT_KEYS, F.lit(0))).scalar()
    return sizes.where((F.col("_rows") > limit) & (F.col("_rows") > share)).select(
        *keys, F.ceil(F.col("_rows") / F.lit(limit)).cast("int").alias("_salts"))


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              null_safe: bool = False, limit: int | None = None, counts: DataFrame | None = None) -> DataFrame:
    """left.join(right, keys, how) with hot left keys split over salts.

    `how` is inner, left, left_semi or left_anti. The result has the left
    columns, then (for inner and left) the right columns other than the keys.
    With null_safe, a null key matches a null key. `counts` may pass
    key_counts(left, keys) when the caller computes it anyway.
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(left, keys, limit, counts).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys], "_salts"))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    # A hash of the row and of the input partition it came from: the same
    # task recomputed after a lost executor assigns the same salts, and
    # identical copies spread over salts as they spread over partitions.
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns], F.spark_partition_id())
    lhs = (left.join(hot, _hot_cond(keys), "left")
           .withColumn("_salt", F.when(salts > 1, F.pmod(row_hash, salts)).otherwise(F.lit(0)).cast("int"))
           .drop(*[f"_hot_{k}" for k in keys], "_salts"))
    rhs = (right.join(hot, _hot_cond(keys), "left")
           .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
           .drop(*[f"_hot_{k}" for k in keys], "_salts"))
    right_values = [c for c in right.columns if c not in keys]
    rhs = rhs.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("_salt").alias("_r__salt"), *right_values)
    joined = lhs.join(rhs, _salted_cond(keys, null_safe), how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*left.columns)
    return joined.select(*left.columns, *right_values)


def _salted_cond(keys: Sequence[str], null_safe: bool) -> Column:
    cond = F.col("_salt") == F.col("_r__salt")
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}")
        cond = cond & term
    return cond
