"""The salted join against a plain join, and the reports that use it with a
tiny hot-key limit, so that nearly every key is split over salts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketledger.operators import skew
from ticketledger.plans import clusters
from ticketledger.plans import table_reports as tr
from tests.oracle import assert_same, rows_of, tables_in


@pytest.fixture
def tiny_limit(monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_skew_join_equals_plain_join(spark, tiny_limit, how, null_safe):
    # Made-up rows: key 1 is hot, key None repeats, key 4 has no partner.
    left = spark.createDataFrame([(1, i) for i in range(40)] + [(None, 7), (None, 8), (2, 9), (4, 10)],
                                 "k BIGINT, v BIGINT")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n"), (3, "d")], "k BIGINT, w STRING")
    got = skew.skew_join(left, right, ["k"], how, null_safe=null_safe)
    cond = left.k.eqNullSafe(right.k) if null_safe else left.k == right.k
    plain = left.join(right, cond, how)
    plain = plain.select(left.k, left.v) if how.startswith("left_") else plain.select(left.k, left.v, right.w)
    assert rows_of(got) == rows_of(plain)
    assert skew.hot_keys(left, ["k"]).where(F.col("k") == 1).first()._salts == 14


REPORTS = [
    (tr.duplicate_barcodes, tr.DUPLICATE_BARCODES_SQL),
    (tr.unique_barcodes, tr.UNIQUE_BARCODES_SQL),
    (tr.validate_barcodes, tr.VALIDATE_BARCODES_SQL),
    (tr.foreign_key_violations_barcodes, tr.FOREIGN_KEY_VIOLATIONS_BARCODES_SQL),
    (tr.foreign_key_violations_orders, tr.FOREIGN_KEY_VIOLATIONS_ORDERS_SQL),
    (tr.barcode_status, tr.BARCODE_STATUS_SQL),
    (tr.order_lists_named, tr.ORDER_LISTS_NAMED_SQL),
    (tr.customer_ticket_profile, tr.CUSTOMER_TICKET_PROFILE_SQL),
    (tr.top_n_customers, tr.TOP_N_CUSTOMERS_SQL),
    (tr.rejects_report, tr.REJECTS_REPORT_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_with_every_key_split(spark, data_root, tiny_limit, report, sql):
    data_dir = tables_in(data_root, "odd")
    assert_same(report(spark, data_dir), data_dir, sql)


def test_clusters_with_every_key_split(spark, data_root, monkeypatch):
    data_dir = tables_in(data_root, "sf0.001")
    want = rows_of(clusters.customer_links_via_barcodes(spark, data_dir))
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    assert want and rows_of(clusters.customer_links_via_barcodes(spark, data_dir)) == want
