"""As-of join: each row meets the latest version of its key that isn't later than the row.

Versions and rows are sorted together by key and time, and every row takes the last version before
it. Rows are dealt to tasks by ranges of (key, time), so a key that holds a large share of
all rows spreads over many tasks. A row whose range has no version before it takes the last one of the ranges
before, which is known from one row per key and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.session import new_run_dir


def latest_version(rows: DataFrame, versions: DataFrame, key: str, time: str, version_time: str) -> DataFrame:
    """rows with a column `version`: the struct of the latest version's columns other than the key.

    versions has one row per key and version_time. A version at the row's own time counts. version is
    null for a row whose key is null or has no version so early. The sorted rows are written once to the
    session's shared folder, so that their ranges stay the same.
    """
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, "as-of")
    value = F.struct(*[c for c in versions.columns if c != key])
    ours = rows.select(F.col(key).alias("key"), F.col(time).alias("at"), F.struct(*rows.columns).alias("row"))
    theirs = versions.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(version_time).alias("at"), value.alias("version"))
    both = ours.unionByName(theirs, allowMissingColumns=True).withColumn("is_row", F.col("row").isNotNull())
    # Rows of one key and time may still be many, so their content deals them too.
    dealt = both.repartitionByRange("key", "at", "is_row", F.xxhash64("row")).withColumn("part", F.spark_partition_id())
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)

    so_far = Window.partitionBy("key", "part").orderBy("at", "is_row").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = dealt.where("key IS NOT NULL").groupBy("key", "part").agg(
        F.max_by("version", F.when(~F.col("is_row"), F.col("at"))).alias("last"))
    # Only a key that crosses into a range has something to carry: one row per range at most.
    carried = (ends.select("key", "part", F.last("last", ignorenulls=True).over(before).alias("carried"))
               .where("carried IS NOT NULL"))
    found = (dealt.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("is_row")
             .join(F.broadcast(carried), ["key", "part"], "left"))
    return found.select("row.*", F.coalesce("version", "carried").alias("version"))
