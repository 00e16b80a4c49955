"""Upload files processed as they land, each batch reconciled once both files are in.

Landed files hold upload lines (file_name, line_no, line) in Parquet. Each
micro-batch stores its lines by the day in the file names, then reconciles
every upload batch it touched that has lines of both files, with all lines
received so far. A file may be spread over several landings: later lines run
its batch again, and the newest run of a batch is the one that counts. Every
write of micro-batch N replaces only N's own folders on a replay, and the
stream's checkpoint guarantees each landed file is read once across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.plans.upload_batches import read_batch_order_lists, write_batch_run
from ticketledger.session import run_stamp
from ticketledger.sources.tables import SCHEMAS, UPLOAD_LINES
from ticketledger.sources.uploads import NAME_PATTERN

FILES_PER_TRIGGER = 1

RECEIVED_SCHEMA = SCHEMAS[UPLOAD_LINES] + ", tag STRING, day STRING, batch_id BIGINT"
RUNS_SCHEMA = "batch STRING, batch_id BIGINT"


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def stream_upload_batches(spark: SparkSession, landing_dir: str, work_dir: str,
                          files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Run the stream until the landing folder is drained; return every batch's written order lists."""
    work_dir = work_dir.rstrip("/")
    received_dir, runs_dir, out_dir = f"{work_dir}/received", f"{work_dir}/runs", f"{work_dir}/outputs"
    stamp = run_stamp()

    def process(lines: DataFrame, batch_id: int) -> None:
        tag = F.regexp_extract("file_name", NAME_PATTERN, 2)
        (lines.withColumns({"tag": tag, "day": F.substring(tag, 1, 8), "batch_id": F.lit(batch_id).cast("bigint")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(received_dir))
        # The micro-batch's own session plans without adaptive execution. What was written is read in the
        # caller's, so that a small micro-batch doesn't start every shuffle partition of every step.
        received = spark.read.schema(RECEIVED_SCHEMA).parquet(received_dir).where(
            (F.col("batch_id") <= batch_id) & (F.col("tag") != ""))
        # The join on the day lets Spark read only the days that this micro-batch touched.
        touched = received.where(F.col("batch_id") == batch_id).select("day", "tag").distinct()
        received = received.join(touched, ["day", "tag"], "left_semi")
        kinds = F.count_distinct(F.regexp_extract("file_name", NAME_PATTERN, 1))
        (received.groupBy(F.col("tag").alias("batch")).agg(kinds.alias("kinds")).where("kinds = 2").select("batch")
         .write.mode("overwrite").parquet(f"{runs_dir}/batch_id={batch_id}"))
        complete = spark.read.schema("batch STRING").parquet(f"{runs_dir}/batch_id={batch_id}")
        if not complete.isEmpty():
            ready = received.join(complete, F.col("tag") == F.col("batch"), "left_semi").select(*lines.columns)
            write_batch_run(ready, out_dir, stamp, mode="overwrite", part=f"batch_id={batch_id}")

    source = (spark.readStream.schema(SCHEMAS[UPLOAD_LINES])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))
    query = (source.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{work_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return written_order_lists(spark, work_dir)


def written_order_lists(spark: SparkSession, work_dir: str) -> DataFrame:
    """Order lists of every batch the stream has reconciled so far, from the newest run of each."""
    work_dir = work_dir.rstrip("/")
    runs = _read_or_none(spark, f"{work_dir}/runs", RUNS_SCHEMA)
    try:
        lists = read_batch_order_lists(spark, f"{work_dir}/outputs/order_lists")
    except AnalysisException:
        runs = None
    if runs is None:
        return spark.createDataFrame([], "batch STRING, customer_id BIGINT, order_id BIGINT, barcodes STRING")
    newest = runs.groupBy("batch").agg(F.max("batch_id").alias("batch_id"))
    return lists.join(newest, ["batch", "batch_id"]).drop("batch_id")
