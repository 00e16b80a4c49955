"""A keyed result table that micro-batches upsert into.

Each micro-batch writes its changed rows to the table's folder under
batch_id=N, replacing that folder if the batch is replayed after a failure,
so writes are idempotent. Readers see, for each key, the row of the highest
batch id. Every `compact_every` batches the current table is also written
whole as a snapshot under _snapshots/batch_id=N, and then published by a row
under _published. Readers start from the latest published snapshot and the
batches after it, so a read never scans more than one snapshot plus
`compact_every` batches of changes, and never a snapshot that a crash cut short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COMPACT_EVERY = 50


class UpsertTable:
    """Result table keyed by `keys`, holding the latest row written for each key."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType, compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def _columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows; a replay of the same batch replaces its earlier write."""
        rows.select(*self._columns).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = rows.sparkSession
            (self._current(spark, upto=batch_id).select(*self._columns)
             .write.mode("overwrite").parquet(f"{self.path}/_snapshots/batch_id={batch_id}"))
            (spark.createDataFrame([(batch_id,)], "snapshot BIGINT").coalesce(1)
             .write.mode("overwrite").parquet(f"{self.path}/_published/{batch_id}"))

    def _log_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField("batch_id", LongType(), False)])

    def _read(self, spark: SparkSession, pattern: str) -> DataFrame | None:
        try:
            return (spark.read.schema(self._log_schema()).option("basePath", pattern.rsplit("/", 1)[0])
                    .parquet(pattern))
        except AnalysisException:
            return None

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        try:
            published = spark.read.schema("snapshot BIGINT").parquet(f"{self.path}/_published/*")
        except AnalysisException:
            return None
        if upto is not None:
            published = published.where(F.col("snapshot") < upto)
        return published.agg(F.max("snapshot")).first()[0]

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        log = self._read(spark, f"{self.path}/batch_id=*")
        if log is None:
            return spark.createDataFrame([], self.schema)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        start = self._latest_snapshot(spark, upto)
        if start is not None:
            base = self._read(spark, f"{self.path}/_snapshots/batch_id={start}")
            log = log.where(F.col("batch_id") > start).unionByName(base)
        values = [c for c in self._columns if c not in self.keys]
        if not values:
            return log.select(*self.keys).distinct()
        latest = F.max_by(F.struct(*values), "batch_id")
        return (log.groupBy(*self.keys).agg(latest.alias("_v"))
                .select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values]))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: the latest row of each key."""
        return self._current(spark)
