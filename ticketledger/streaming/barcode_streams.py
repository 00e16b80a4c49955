"""Reports kept current while barcodes rows stream in.

The source is a folder into which files of barcodes rows land (Parquet,
the barcodes schema); files are taken in arrival order, a bounded number
per micro-batch. Every micro-batch has a cost of its own, so where one write
lands many files, files_per_trigger should take them together. Orders, where needed, are read whole as a static table and
reduced to (order_id, customer_id, owner_copies) before the stream-static
join, so each micro-batch joins against one row per order and owner.

Every function runs its query until the folder is drained (availableNow)
and returns the current result table, read back from what the query wrote.
Calling it again with the same work folder resumes from the saved progress
and processes only files that arrived since.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType, _parse_datatype_string

from ticketledger.operators.reports import order_keys, status_label
from ticketledger.operators.skew import key_counts, skew_join
from ticketledger.operators.tickets import LIST_CHUNK_BITS, assemble_lists, chunk_pieces, order_owners
from ticketledger.plans.reconciliation import rejected_rows
from ticketledger.session import ensure_checkpoint_dir, settings, state_on_disk
from ticketledger.sources.tables import BARCODES, SCHEMAS
from ticketledger.streaming.upserts import UpsertTable

FILES_PER_TRIGGER = 1
FEW_PARTITIONS = 8


def _schema(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def barcode_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Barcodes rows read as a stream from the files landing in source_dir."""
    return (spark.readStream.schema(SCHEMAS[BARCODES])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _run(spark: SparkSession, writer: DataStreamWriter, work_dir: str, name: str, partitions: int | None = None) -> None:
    """Run the stream until its folder is drained.

    Each partition of the state costs time in every micro-batch and reports to the driver, even when it is empty. So a stream
    may ask for at most so many; it keeps the number that it began with.
    """
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with state_on_disk(spark), settings(spark, {"spark.sql.shuffle.partitions": str(min(current, partitions or current))}):
        query = (writer.option("checkpointLocation", f"{work_dir}/{name}/_checkpoint")
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upserting(table: UpsertTable, transform=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(transform(batch) if transform else batch, batch_id)
    return sink


UNUSED_SCHEMA = "unused_barcodes BIGINT"


def stream_unused_barcodes_count(spark: SparkSession, source_dir: str, work_dir: str,
                                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Running count of barcodes rows with a null order_id."""
    table = UpsertTable(f"{work_dir}/unused_barcodes", ["_key"],
                        _schema("_key INT, unused_barcodes BIGINT"))
    counts = (barcode_stream(spark, source_dir, files_per_trigger)
              .agg(F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("unused_barcodes"))
              .select(F.lit(0).alias("_key"), "unused_barcodes"))
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(_upserting(table)), work_dir, "unused_barcodes",
         partitions=FEW_PARTITIONS)
    current = table.read(spark).select("unused_barcodes")
    # A stream that has seen no rows yet reports zero.
    return current.unionByName(spark.createDataFrame([(0,)], UNUSED_SCHEMA)).agg(
        F.max("unused_barcodes").alias("unused_barcodes"))


def static_side(df: DataFrame, key: str) -> DataFrame:
    """Materialize a static table once for a stream's lifetime, dealt out and sorted by the key that it is joined on.

    A stream-static join re-evaluates the static plan in every micro-batch;
    a reliable checkpoint in the shared folder computes it once and survives
    the loss of executors. Spark remembers how a checkpoint is dealt out and
    sorted, unless an adaptive plan wrote it, so a micro-batch moves and sorts
    only its own rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return df.repartition(partitions, key).sortWithinPartitions(key).checkpoint()


def _tickets_stream(spark: SparkSession, source_dir: str, orders: DataFrame, files_per_trigger: int) -> DataFrame:
    rows = barcode_stream(spark, source_dir, files_per_trigger).where(
        F.col("order_id").isNotNull() & F.col("barcode").isNotNull())
    # Left to itself, Spark would broadcast every small micro-batch through the driver.
    return rows.join(static_side(order_owners(orders), "order_id").hint("merge"), "order_id")


def stream_customer_ticket_counts(spark: SparkSession, source_dir: str, orders: DataFrame, work_dir: str,
                                  files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Running tickets per customer, upserted into a table keyed by customer_id."""
    table = UpsertTable(f"{work_dir}/customer_ticket_counts", ["customer_id"],
                        _schema("customer_id BIGINT, total_barcodes BIGINT"))
    counts = (_tickets_stream(spark, source_dir, orders, files_per_trigger)
              .groupBy("customer_id").agg(F.sum("owner_copies").cast("bigint").alias("total_barcodes")))
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(_upserting(table)), work_dir,
         "customer_ticket_counts")
    return table.read(spark)


LIST_KEYS = ["customer_id", "order_id"]


def _list_chunks(work_dir: str) -> UpsertTable:
    return UpsertTable(f"{work_dir}/order_list_chunks", [*LIST_KEYS, "_chunk"],
                       _schema("customer_id BIGINT, order_id BIGINT, _chunk BIGINT, _text STRING, _n BIGINT"))


def stream_order_barcode_lists(spark: SparkSession, source_dir: str, orders: DataFrame, work_dir: str,
                               files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Each order's barcode list kept current as barcodes arrive.

    The state store keeps, per (customer_id, order_id) and range of 65,536
    barcode values, the list of (barcode, copies) seen so far. Each
    micro-batch renders only the ranges it changed and upserts their text
    into a table keyed by (customer_id, order_id, range); nothing written
    earlier is read back. The lists, one row per (customer_id, order_id),
    are those texts concatenated in range order.
    """
    table = _list_chunks(work_dir)
    chunks = (_tickets_stream(spark, source_dir, orders, files_per_trigger)
              .withColumn("_chunk", F.shiftright("barcode", LIST_CHUNK_BITS))
              .groupBy(*LIST_KEYS, "_chunk")
              .agg(F.collect_list(F.struct("barcode", F.col("owner_copies").alias("copies"))).alias("_items")))
    render = _upserting(table, lambda batch: chunk_pieces(
        batch.withColumn("_items", F.sort_array("_items")), LIST_KEYS))
    _run(spark, chunks.writeStream.outputMode("update").foreachBatch(render), work_dir, "order_barcode_lists")
    return current_order_lists(spark, work_dir)


def current_order_lists(spark: SparkSession, work_dir: str) -> DataFrame:
    """The order barcode lists as of the last completed micro-batch."""
    return assemble_lists(_list_chunks(work_dir).read(spark), LIST_KEYS).select(*LIST_KEYS, "barcodes")


BARCODE_GROUPS = 1024
ALERT_PARTITIONS = 48
# In microseconds: stands for a missing time, later than any other, or earlier with a minus.
NEVER = 2 ** 63 - 1
BARCODE_TOTALS = ["barcode", "n_rows", "first_issued_at", "last_issued_at"]


def _merged(totals: np.ndarray) -> np.ndarray:
    """Totals with one column per barcode, in order of the barcode. The array's rows are BARCODE_TOTALS."""
    barcode, n_rows, first, last = totals[:, np.argsort(totals[0], kind="stable")]
    starts = np.flatnonzero(np.diff(barcode, prepend=barcode[:1] - 1))
    return np.stack([barcode[starts], np.add.reduceat(n_rows, starts), np.minimum.reduceat(first, starts),
                     np.maximum.reduceat(last, starts)]) if len(starts) else totals


def _batch_totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up rows of the same barcode before they move, so that a very frequent one costs no more than others."""
    for frame in frames:
        yield pd.DataFrame(_merged(frame.to_numpy(np.int64).T).T, columns=BARCODE_TOTALS)


def _repeated_barcodes(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new totals to those of the group so far, and return those of the new barcodes with two or more rows."""
    new = _merged(np.concatenate([frame[BARCODE_TOTALS].to_numpy(np.int64).T for frame in frames], axis=1))
    seen = np.frombuffer(state.get[0], np.int64).reshape(4, -1) if state.exists else new[:, :0]
    totals = _merged(np.concatenate([seen, new], axis=1))
    state.update((totals.tobytes(),))
    changed = totals[:, np.searchsorted(totals[0], new[0])]
    yield pd.DataFrame(changed[:, changed[1] > 1].T, columns=BARCODE_TOTALS)


def stream_duplicate_barcode_alerts(spark: SparkSession, source_dir: str, work_dir: str,
                                    files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """An alert row per barcode as soon as a second row carries it, updated as more arrive.

    The state store keeps the totals of many barcodes together, as one array for each of BARCODE_GROUPS
    groups. Reading and writing them one by one would take most of the time.
    """
    table = UpsertTable(f"{work_dir}/duplicate_barcode_alerts", ["barcode"],
                        _schema("barcode BIGINT, n_rows BIGINT, first_issued_at TIMESTAMP, "
                                "last_issued_at TIMESTAMP"))
    columns = ", ".join(f"{name} BIGINT" for name in BARCODE_TOTALS)
    issued = F.unix_micros("issued_at")
    rows = barcode_stream(spark, source_dir, files_per_trigger).where(F.col("barcode").isNotNull()).select(
        "barcode", F.lit(1).cast("bigint").alias("n_rows"),
        F.coalesce(issued, F.lit(NEVER)).alias("first_issued_at"), F.coalesce(issued, F.lit(-NEVER)).alias("last_issued_at"))
    repeated = (rows.mapInPandas(_batch_totals, columns)
                .withColumn("barcode_group", F.pmod(F.xxhash64("barcode"), F.lit(BARCODE_GROUPS))).groupBy("barcode_group")
                .applyInPandasWithState(_repeated_barcodes, columns, "totals BINARY", "update", GroupStateTimeout.NoTimeout))
    time = lambda name: F.when(F.abs(name) != NEVER, F.timestamp_micros(name)).alias(name)
    sink = _upserting(table, lambda batch: batch.select("barcode", "n_rows", time("first_issued_at"), time("last_issued_at")))
    _run(spark, repeated.writeStream.outputMode("update").foreachBatch(sink), work_dir, "duplicate_barcode_alerts",
         partitions=ALERT_PARTITIONS)
    return table.read(spark)


def stream_barcode_status_merge(spark: SparkSession, source_dir: str, orders: DataFrame, work_dir: str,
                                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Barcode status table, merged with each micro-batch.

    The state store keeps per barcode its row count, whether a row had no
    order and the set of its distinct orders. Each micro-batch classifies
    the barcodes it changed and upserts them into the status table keyed by
    barcode; nothing written earlier is read back.
    """
    status = UpsertTable(f"{work_dir}/barcode_status", ["barcode"],
                         _schema("barcode BIGINT, n_rows BIGINT, n_orders BIGINT, status STRING"))
    known = static_side(order_keys(orders).select(F.col("order_id").alias("_some_order"),
                                                  F.lit(True).alias("_known")), "_some_order")
    stats = (barcode_stream(spark, source_dir, files_per_trigger).where(F.col("barcode").isNotNull())
             .groupBy("barcode")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.collect_set("order_id").alias("_orders"),
                  F.max(F.col("order_id").isNull().cast("int")).alias("_has_unused")))
    sink = _upserting(status, lambda batch: _status_of(batch, known))
    _run(spark, stats.writeStream.outputMode("update").foreachBatch(sink), work_dir, "barcode_status")
    return status.read(spark)


def _status_of(stats: DataFrame, known: DataFrame) -> DataFrame:
    per = stats.select("barcode", "n_rows", F.size("_orders").alias("n_orders"),
                       F.when(F.size("_orders") == 1, F.col("_orders")[0]).alias("_some_order"), "_has_unused")
    label = status_label(F.col("n_orders"), F.col("_has_unused") == 1, F.col("_known"))
    return per.join(known, "_some_order", "left").select(
        "barcode", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_orders").cast("bigint").alias("n_orders"), label.alias("status"))


def stream_hourly_issuance(spark: SparkSession, source_dir: str, work_dir: str, watermark: str = "1 hour",
                           files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Hourly counts of issued barcodes, each hour emitted once the watermark passes it.

    Rows arriving after the watermark has passed their hour are dropped.
    Results go to an append-only Parquet sink, which Spark commits exactly
    once per micro-batch.
    """
    out = f"{work_dir}/hourly_issuance"
    hourly = (barcode_stream(spark, source_dir, files_per_trigger)
              .withWatermark("issued_at", watermark)
              .groupBy(F.window("issued_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("issued"))
              .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "issued"))
    _run(spark, hourly.writeStream.outputMode("append").format("parquet").option("path", out), work_dir,
         "hourly_issuance", partitions=FEW_PARTITIONS)
    return spark.read.parquet(out)


REJECTS_SCHEMA = "error_message STRING, barcode BIGINT, order_id BIGINT, customer_id BIGINT, failed_row STRING"


def _repeated_rows(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """This micro-batch's rows of barcodes that now have two or more, and first rows whose second came with it.

    Totals are rows, rows with an order and the exclusive or of their orders, per barcode so far. Less
    those of the new rows, they tell how many rows came earlier and, if it was one, its order.
    """
    counts = key_counts(rows, ["barcode"])
    repeated = totals.where("n_rows > 1")
    new = rows.groupBy("barcode").agg(*[total.alias(f"_{name}") for name, total in _totals().items()])
    earlier = (new.join(repeated.withColumnRenamed("barcode", "_barcode"), F.col("barcode").eqNullSafe(F.col("_barcode")))
               .where("n_rows - _n_rows = 1")
               .select("barcode", F.when(F.col("n_orders") > F.col("_n_orders"), F.col("orders").bitwiseXOR(
                   F.coalesce("_orders", F.lit(0)))).alias("order_id")))
    return skew_join(rows, repeated.select("barcode"), ["barcode"], "left_semi", null_safe=True,
                     counts=counts).unionByName(earlier)


def _totals() -> dict[str, Column]:
    return {"n_rows": F.count(F.lit(1)), "n_orders": F.count("order_id"), "orders": F.bit_xor("order_id")}


def stream_rejects_report(spark: SparkSession, source_dir: str, orders: DataFrame, work_dir: str,
                          files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Rejected rows, appended in the micro-batch that shows them to be invalid.

    These are all rows of a repeated barcode (null is one value), and each pair of a row
    without a barcode and a row of its order. Orders that no row matches yet are not reported.
    The state store keeps three numbers per barcode. A micro-batch's rows and the totals that they
    change are written first, then joined; a replay replaces what its micro-batch wrote.
    """
    out, arrived = f"{work_dir}/rejects", f"{work_dir}/rejects_arrived"
    buyers = static_side(orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id"), "order_id")
    rows = barcode_stream(spark, source_dir, files_per_trigger).select("barcode", "order_id")
    totals = rows.groupBy("barcode").agg(*[total.alias(name) for name, total in _totals().items()])

    def append(batch: DataFrame, batch_id: int) -> None:
        path = f"{arrived}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        written = batch.sparkSession.read.schema(batch.schema).parquet(path)
        new = written.where(F.col("n_rows").isNull()).select("barcode", "order_id")
        repeated = _repeated_rows(new, written.where(F.col("n_rows").isNotNull()).drop("order_id"))
        rejected_rows(repeated, new.where(F.col("barcode").isNull()).join(buyers, "order_id")).write.mode(
            "overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(spark, rows.unionByName(totals, allowMissingColumns=True).writeStream.outputMode("update").foreachBatch(append),
         work_dir, "rejects")
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{out}/batch_id=*")
