"""CSV reading and writing, the whole run job and its written outputs."""

from __future__ import annotations

import collections
import os

import pytest
from ticketledger.plans import table_reports as tr
from tests.oracle import assert_same, rows_of, tables_in


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_report_job_writes_every_result(spark, data_root, scratch):
    data_dir = tables_in(data_root, "odd")
    out = f"{scratch}/run"
    result = tr.ticket_report_job(spark, data_dir, out)
    assert_same(result, data_dir, tr.ORDER_BARCODE_LISTS_SQL)
    names = os.listdir(out)
    lists = [n for n in names if n.startswith("ticket_orders_ticket_barcodes_") and n.endswith(".csv")]
    assert len(lists) == 1 and len(lists[0]) == len("ticket_orders_ticket_barcodes_YYYYmmddHHMMSS.csv")
    part = [f for f in os.listdir(f"{out}/{lists[0]}") if f.startswith("part-")][0]
    with open(f"{out}/{lists[0]}/{part}") as fh:
        header, body = fh.readline().strip(), fh.read().splitlines()
    assert header == "customer_id,order_id,barcodes"
    multi = [line for line in body if ", " in line]
    assert multi and all(line.endswith(']"') and ',"[' in line for line in multi)
    assert_same(spark.read.parquet(f"{out}/rejects"), data_dir, tr.REJECTS_REPORT_SQL)
    assert_same(spark.read.parquet(f"{out}/top_customers"), data_dir, tr.TOP_N_CUSTOMERS_SQL)
    assert_same(spark.read.parquet(f"{out}/unused_barcodes"), data_dir, tr.UNUSED_BARCODES_COUNT_SQL)


def test_drop_mode_job(spark, data_root, scratch):
    data_dir = tables_in(data_root, "odd")
    result = tr.ticket_report_job_drop_duplicates(spark, data_dir, f"{scratch}/drop")
    assert_same(result, data_dir, tr.ORDER_BARCODE_LISTS_DROP_DUPLICATES_SQL)
    assert_same(spark.read.parquet(f"{scratch}/drop/top_customers"), data_dir,
                tr.TOP_N_CUSTOMERS_DROP_DUPLICATES_SQL)


def test_export_round_trip_keeps_null_customers(spark, data_root, scratch):
    data_dir = tables_in(data_root, "odd")
    back = tr.order_lists_export(spark, data_dir, f"{scratch}/export")
    assert back.where("customer_id IS NULL").count() > 0
    assert rows_of(back) == rows_of(tr.order_barcode_lists(spark, data_dir))
