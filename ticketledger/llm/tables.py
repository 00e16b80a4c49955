"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.session import new_run_dir

FILTER_BITS = 26


def work_tables(spark: SparkSession, name: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a DataFrame as Parquet to a fresh shared folder and reads it back.

    That runs an expensive step once, and a lost executor costs no more than the
    tasks since the last table.
    """
    base = new_run_dir(spark, name)

    def save(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{base}/{table}")
        return spark.read.schema(df.schema).parquet(f"{base}/{table}")

    return save


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def bounded_sample(rows: DataFrame, n: int, *key: str) -> DataFrame:
    """At most n rows, those with the least hash of the key columns.

    A limit alone would take n rows from every task before it chooses. So rows are first
    thinned by the same hash to about twice as many as asked for.
    """
    order, total = F.xxhash64(*key), rows.count()
    if total > 2 * n + 1000:
        rows = rows.where(order < int(-2 ** 63 + (2 * n + 1000) / total * 2 ** 64))
    return rows.orderBy(order, *key).limit(n)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def may_hold(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for every value of the column and false for nearly all others.

    It is a bitmap of hashes, whose 8 MB are broadcast. With tens of millions of keys it gets less selective, but never larger.
    """
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(1 << FILTER_BITS))
    words = (keys.select(slot(F.col(column)).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def held(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return lambda value: held(slot(value))


def split_by_keys(docs: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """docs in two parts: rows whose value of the column may be among the keys, and rows whose value surely isn't.

    The same bitmap as in may_hold, as a table that Spark joins by itself. It is broadcast, as it never has more than 2^20 rows.
    """
    slot, word, bits = F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS)), free_name(docs, "word"), free_name(docs, "bits")
    bitmap = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias(word))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias(bits)))
    marked = docs.withColumn(word, F.shiftright(slot, 6)).join(F.broadcast(bitmap), word, "left")
    held = F.coalesce(F.getbit(bits, (slot % 64).cast("int")), F.lit(0)) == 1
    return marked.where(held).select(docs.columns), marked.where(~held).select(docs.columns)


def join_decisions(docs: DataFrame, decisions: DataFrame, key: str, how: str) -> DataFrame:
    """docs.join(decisions, key, how) for how "left", "left_anti" or "left_semi", where most texts stay in place.

    decisions is a written table that concerns few documents. Only those whose key may be among its keys are joined.
    """
    held = may_hold(decisions, key)(F.col(key))
    near = docs.where(held).join(decisions, key, how)
    return near if how == "left_semi" else near.unionByName(docs.where(~held), allowMissingColumns=True)
