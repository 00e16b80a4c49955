"""Upload parsing and per-batch runs against a plain-Python reading of the same lines."""

from __future__ import annotations

import collections
import os

import pytest
from tests import upload_bruteforce as ref
from tests.oracle import rows_of, tables_in

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    data_dir = tables_in(data_root, request.param)
    return data_dir, ref.read_files(f"{data_dir}/upload_lines.parquet")


def test_lines_that_arrive_late_run_their_batch_again(spark, scratch):
    from ticketledger.streaming.upload_stream import stream_upload_batches

    # Made-up uploads: the barcodes file comes in two landings, with a restart between them.
    def land(rows):
        (spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/landing"))

    orders, barcodes = "orders_20260101_1.csv", "barcodes_20260101_1.csv"
    land([(orders, 1, "order_id,customer_id"), (orders, 2, "1,2"), (barcodes, 1, "barcode,order_id"), (barcodes, 2, "5,1")])
    first = stream_upload_batches(spark, f"{scratch}/landing", f"{scratch}/work")
    assert rows_of(first) == collections.Counter([("20260101_1", 2, 1, "[5]")])
    land([(barcodes, 3, "7,1"), (barcodes, 4, "6,1")])
    again = stream_upload_batches(spark, f"{scratch}/landing", f"{scratch}/work")
    assert rows_of(again) == collections.Counter([("20260101_1", 2, 1, "[5, 6, 7]")])
