"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Streaming state kept in RocksDB stands on local disk instead of the heap, within a bounded
# cache. Each micro-batch saves what it changed, not the whole state.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **STATE_CONF,
}


def build_session(master: str | None = None, app_name: str = "ticketledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Within this block the session has these settings; then it gets its own back."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Streams started within this block keep their state as STATE_CONF says, whatever the session's settings."""
    return settings(spark, STATE_CONF)


def _configured_base(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


_LOCAL_BASE: dict[str, str] = {}


def shared_base(spark: SparkSession) -> str:
    """Folder every executor can reach: the one named in spark.checkpoint.dir.

    Only a local-mode session without that setting gets a fresh temporary
    folder, since there the driver and executors share one machine.
    """
    base = _configured_base(spark)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_BASE:
        _LOCAL_BASE[key] = tempfile.mkdtemp(prefix="ticketledger-")
    return _LOCAL_BASE[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_base(spark)}/checkpoints")
    return sc.getCheckpointDir()


def run_stamp(now: _dt.datetime | None = None) -> str:
    """The YYYYmmddHHMMSS stamp that names a run's outputs."""
    return (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%d%H%M%S")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's outputs under the shared base."""
    return f"{shared_base(spark)}/runs/{name}-{run_stamp()}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame, path: str) -> DataFrame:
    """The DataFrame, written to path and read back, so that later steps neither repeat it nor plan it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
