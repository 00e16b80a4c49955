"""Streaming reports: the final tables equal the batch reports, also when the
query is stopped part-way and resumed from its checkpoint."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from ticketledger.plans import table_reports as tr
from ticketledger.session import settings
from ticketledger.sources import tables
from ticketledger.streaming import barcode_streams as bs
from ticketledger.streaming import upload_stream as us
from tests.oracle import rows_of, tables_in

CHUNKS = 4


def _land_barcodes(spark, data_dir, landing, chunks):
    rows = tables.with_file_position(tables.read_barcodes(spark, data_dir))
    total = rows.count()
    size = -(-total // CHUNKS)
    for k in chunks:
        (rows.where(F.floor(F.col("file_position.row") / size) == k)
         .select("barcode", "order_id", "issued_at").coalesce(1).write.mode("append").parquet(landing))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return tables_in(data_root, "odd")


def test_barcode_streams_resume_without_loss_or_double_count(spark, odd_dir, tmp_path_factory):
    landing = str(tmp_path_factory.mktemp("landing"))
    work = str(tmp_path_factory.mktemp("work"))
    orders = tables.read_orders(spark, odd_dir)
    _land_barcodes(spark, odd_dir, landing, [0, 1])
    first = rows_of(bs.stream_unused_barcodes_count(spark, landing, work))
    bs.stream_customer_ticket_counts(spark, landing, orders, work)
    bs.stream_order_barcode_lists(spark, landing, orders, work)
    bs.stream_duplicate_barcode_alerts(spark, landing, work)
    bs.stream_barcode_status_merge(spark, landing, orders, work)
    _land_barcodes(spark, odd_dir, landing, [2, 3])

    unused = rows_of(bs.stream_unused_barcodes_count(spark, landing, work))
    assert unused != first
    assert unused == rows_of(tr.unused_barcodes_count(spark, odd_dir))
    assert (rows_of(bs.stream_customer_ticket_counts(spark, landing, orders, work))
            == rows_of(tr.customer_ticket_counts(spark, odd_dir)))
    assert (rows_of(bs.stream_order_barcode_lists(spark, landing, orders, work))
            == rows_of(tr.order_barcode_lists(spark, odd_dir)))
    assert (rows_of(bs.stream_barcode_status_merge(spark, landing, orders, work))
            == rows_of(tr.barcode_status(spark, odd_dir)))
    barcodes = tables.read_barcodes(spark, odd_dir).where(F.col("barcode").isNotNull())
    want = (barcodes.groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("n"), F.min("issued_at"), F.max("issued_at"))
            .where(F.col("n") >= 2))
    assert rows_of(bs.stream_duplicate_barcode_alerts(spark, landing, work)) == rows_of(want)


def test_hourly_issuance_drops_rows_behind_the_watermark(spark, tmp_path):
    # Made-up barcodes rows in three landings. After the first, the watermark
    # stands at 12:10; the third brings a 10:50 row once the 10:00 hour is final.
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    landings = [
        [(1, 10, "2026-03-01 10:05:00"), (2, 10, "2026-03-01 10:40:00"), (3, None, "2026-03-01 13:10:00")],
        [(6, 12, "2026-03-01 14:00:00")],
        [(4, 11, "2026-03-01 10:50:00"), (5, 11, "2026-03-01 16:30:00")],
    ]
    for rows in landings:
        (spark.createDataFrame(rows, "barcode BIGINT, order_id BIGINT, issued_at STRING")
         .select("barcode", "order_id", F.to_timestamp("issued_at").alias("issued_at"))
         .coalesce(1).write.mode("append").parquet(landing))
    out = bs.stream_hourly_issuance(spark, landing, work)
    got = {(r.hour_start.hour, r.issued) for r in out.collect()}
    assert (10, 2) in got
    assert (13, 1) in got
    assert all(hour != 16 for hour, _ in got)


def _state_partitions(checkpoint):
    return sum(p.name.isdigit() for p in (checkpoint / "state" / "0").iterdir())


def test_counts_of_few_keys_keep_few_state_partitions(spark, tmp_path):
    # Made-up barcodes rows.
    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    (spark.range(100).select(F.col("id").alias("barcode"), F.lit(None).cast("bigint").alias("order_id"),
                             F.timestamp_seconds(F.col("id") * 600).alias("issued_at")).write.parquet(landing))
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        hours = bs.stream_hourly_issuance(spark, landing, str(work), files_per_trigger=100)
        assert bs.stream_unused_barcodes_count(spark, landing, str(work), files_per_trigger=100).first()[0] == 100
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    assert hours.count() == 15 and {r.issued for r in hours.collect()} == {6}
    assert _state_partitions(work / "hourly_issuance" / "_checkpoint") <= bs.FEW_PARTITIONS
    assert _state_partitions(work / "unused_barcodes" / "_checkpoint") <= bs.FEW_PARTITIONS


def test_duplicate_alerts_keep_the_totals_of_many_barcodes_together(spark, tmp_path):
    # Made-up barcodes rows: 3,000 barcodes, some negative, every third twice; a frequent one; one without times.
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    time = F.timestamp_seconds(F.col("id") * 60)
    first = spark.range(3000).select((F.col("id") * 7919 - 10 ** 7).alias("barcode"), time.alias("issued_at"))
    again = first.where("(barcode + 10000000) % 3 = 0").withColumn("issued_at", F.expr("issued_at - interval 1 day"))
    frequent = spark.range(20_000).select(F.lit(5).cast("bigint").alias("barcode"), time.alias("issued_at"))
    timeless = spark.range(2).select(F.lit(6).cast("bigint").alias("barcode"), F.lit(None).cast("timestamp").alias("issued_at"))
    rows = None
    for part in (first.unionByName(frequent), again.unionByName(timeless), frequent):
        part.withColumn("order_id", F.lit(None).cast("bigint")).write.mode("append").parquet(landing)
        got = bs.stream_duplicate_barcode_alerts(spark, landing, work, files_per_trigger=100)
        rows = part if rows is None else rows.unionByName(part)
        want = rows.groupBy("barcode").agg(F.count(F.lit(1)).alias("n"), F.min("issued_at"), F.max("issued_at")).where("n > 1")
        assert rows_of(got) == rows_of(want)
    state = spark.read.format("statestore").load(f"{work}/duplicate_barcode_alerts/_checkpoint")
    assert 0 < state.count() <= bs.BARCODE_GROUPS


def test_rejects_stream_appends_first_rows_late_and_resumes(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    orders = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "order_id BIGINT, customer_id BIGINT")

    def land(rows):  # made-up barcodes rows, one file per landing
        (spark.createDataFrame([(b, o, None) for b, o in rows], "barcode BIGINT, order_id BIGINT, issued_at TIMESTAMP")
         .coalesce(1).write.mode("append").parquet(landing))

    land([(5, 1), (6, 2), (None, 1)])
    first = [tuple(r)[:4] for r in bs.stream_rejects_report(spark, landing, orders, work).collect()]
    ticketless = [("Orders without barcodes found", None, 1, c) for c in (10, 11)]
    assert sorted(first, key=str) == ticketless
    land([(5, None), (7, 2)])
    land([(5, 3), (None, None)])
    both = [("Duplicate barcodes found", b, o, None) for b, o in ((5, 1), (5, None), (5, 3), (None, 1), (None, None))]
    got = [tuple(r)[:4] for r in bs.stream_rejects_report(spark, landing, orders, work).collect()]
    assert sorted(got, key=str) == sorted(both + ticketless, key=str)


def test_upsert_table_compacts_and_keeps_latest_rows(spark, tmp_path):
    from ticketledger.streaming.upserts import UpsertTable
    from pyspark.sql.types import _parse_datatype_string

    # Made-up keyed rows upserted over seven batches, with a snapshot every 3.
    table = UpsertTable(str(tmp_path / "t"), ["k"], _parse_datatype_string("k BIGINT, v STRING"), compact_every=3)
    expected = {}
    for batch in range(7):
        rows = [(k, f"{k}@{batch}") for k in range(batch % 3, 6, 2)] + [(None, f"null@{batch}")]
        table.upsert(spark.createDataFrame(rows, "k BIGINT, v STRING"), batch)
        expected.update({k: v for k, v in rows})
    table.upsert(spark.createDataFrame([(1, "replayed")], "k BIGINT, v STRING"), 6)
    expected = {}
    for batch in range(6):
        expected.update({k: f"{k}@{batch}" if k is not None else f"null@{batch}"
                         for k in list(range(batch % 3, 6, 2)) + [None]})
    expected[1] = "replayed"
    assert {r.k: r.v for r in table.read(spark).collect()} == expected
    assert (tmp_path / "t" / "_snapshots" / "batch_id=3").exists()
    assert (tmp_path / "t" / "_snapshots" / "batch_id=6").exists()


def test_streams_keep_state_on_disk_and_leave_the_session_alone(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    landing = str(tmp_path / "landing")
    spark.createDataFrame([(1, 1, None)], "barcode BIGINT, order_id BIGINT, issued_at TIMESTAMP").write.parquet(landing)
    orders = spark.createDataFrame([(1, 10)], "order_id BIGINT, customer_id BIGINT")
    bs.stream_barcode_status_merge(spark, landing, orders, str(tmp_path / "work"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "work/barcode_status/_checkpoint/offsets/0").read_text()
    assert spark.conf.get(key) == before


def test_rejects_stream_tells_a_late_first_row_from_totals(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    orders = spark.createDataFrame([(1, 10)], "order_id BIGINT, customer_id BIGINT")
    # Made-up barcodes rows. First rows with order 0, without an order, and followed by rows without one.
    landings = [[(1, 0), (2, None), (3, 7), (4, 5)], [(1, 9), (2, 9), (3, None), (3, None)], [(1, 4), (2, 9), (5, 1)]]
    for rows in landings:
        (spark.createDataFrame([(b, o, None) for b, o in rows], "barcode BIGINT, order_id BIGINT, issued_at TIMESTAMP")
         .coalesce(1).write.mode("append").parquet(landing))
    got = [(r.barcode, r.order_id) for r in bs.stream_rejects_report(spark, landing, orders, work).collect()]
    want = [row for rows in landings for row in rows if row[0] < 4]
    assert sorted(got, key=str) == sorted(want, key=str)
    state = "".join(p.read_text(errors="replace") for p in (tmp_path / "work/rejects/_checkpoint/offsets").glob("[0-9]*"))
    assert "RocksDBStateStoreProvider" in state


def test_small_micro_batches_are_not_broadcast(spark, tmp_path, capsys):
    orders = spark.createDataFrame([(1, 10)], "order_id BIGINT, customer_id BIGINT")
    bs._tickets_stream(spark, str(tmp_path), orders, 1).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_micro_batches_neither_move_nor_sort_the_orders(spark, tmp_path, capsys):
    orders = spark.createDataFrame([(1, 10), (2, 20)], "order_id BIGINT, customer_id BIGINT")
    bs._tickets_stream(spark, str(tmp_path), orders, 1).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
