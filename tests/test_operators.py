"""Operators on small hand-built tables: rules, join, lists, counts, top N and reports.

Barcode values below are made up for the tests. `#n` in comments stands for
11111111100 + n.
"""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from ticketledger.operators import quality, reports, tickets
from tests.oracle import rows_of

B = 11111111100
ORDERS = "order_id BIGINT, customer_id BIGINT"
BARCODES = "barcode BIGINT, order_id BIGINT"


def weekend_sales(spark):
    """One weekend's sales: #3 is sold twice, #6 is listed unused twice, order 36 has two buyers,
    order 32 also has a ticket without a barcode, order 40 has none, and order 99 doesn't exist."""
    orders = [(31, 7), (32, 7), (35, 8), (36, 9), (36, 8), (40, 6)]
    codes = [(B + 1, 31), (B + 3, 35), (B + 2, 31), (B + 3, 32), (B + 4, 35), (None, 32), (B + 5, 36),
             (B + 6, None), (B + 6, None), (B + 7, 99)]
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(codes, BARCODES)


def as_list(*ns):
    return "[" + ", ".join(str(B + n) for n in ns) + "]"


@pytest.mark.parametrize("values,rejected", [
    (["gate-7"], []),
    (["k", "m", "k", "n"], ["k", "k"]),
    ([None, "q", "r", None, "q"], [None, None, "q", "q"]),
    (["q", None], []),
])
def test_uniqueness_rule(spark, values, rejected):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "barcode STRING, order BIGINT")
    result = quality.check_unique(df, "barcode")
    assert sorted(map(str, (r[0] for r in result.rejected.collect()))) == sorted(map(str, rejected))
    assert result.valid.count() + result.rejected.count() == len(values)
    flagged = quality.flag_unique(df, "barcode")
    assert flagged.where(~F.col("is_valid")).count() == len(rejected)


def test_uniqueness_rule_on_empty_typed_table_is_valid(spark):
    df = spark.createDataFrame([], "barcode STRING, order BIGINT")
    result = quality.check_unique(df, "barcode")
    assert result.valid.count() == 0 and result.rejected.count() == 0


def test_uniqueness_rule_quarantines_when_key_is_missing_or_untyped(spark):
    df = spark.createDataFrame([("row-4", 8), ("row-5", 8)], "barcode STRING, order BIGINT")
    missing = quality.check_unique(df, "ticket_code")
    assert missing.valid.count() == 0
    rows = missing.rejected.collect()
    assert len(rows) == 2 and all(r.error_message.startswith("Error occurred during validation: ") for r in rows)
    untyped = df.withColumn("nothing", F.lit(None))
    assert quality.check_unique(untyped, "nothing").valid.count() == 0


def test_repeated_order_credits_tickets_to_every_owner_and_copy(spark):
    orders = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (2, None)], ORDERS)
    barcodes = spark.createDataFrame([(B + 2, 1), (B + 1, 1), (B + 1, 1), (B + 5, 2)], BARCODES)
    lists = rows_of(tickets.order_barcode_lists(orders, barcodes))
    assert lists == collections.Counter({
        (10, 1, as_list(1, 1, 1, 1, 2, 2)): 1, (20, 1, as_list(1, 1, 2)): 1, (None, 2, as_list(5)): 1})
    counts = rows_of(tickets.customer_ticket_counts(orders, barcodes))
    assert counts == collections.Counter({(10, 6): 1, (20, 3): 1, (None, 1): 1})


def test_lists_span_many_barcode_ranges_in_order(spark):
    values = [B + 7 * 70_000 * k for k in range(30)][::-1] + [B]
    orders = spark.createDataFrame([(500, 1)], ORDERS)
    barcodes = spark.createDataFrame([(v, 500) for v in values], BARCODES)
    row = tickets.order_barcode_lists(orders, barcodes, with_counts=True).first()
    assert row.barcodes == "[" + ", ".join(map(str, sorted(values))) + "]"
    assert row.n_entries == len(values)


def test_top_n_ties_nulls_and_bounds(spark):
    counts = spark.createDataFrame([(5, 3), (3, 3), (None, 3), (9, 1)], "customer_id BIGINT, total_barcodes BIGINT")
    assert [tuple(r) for r in tickets.top_n(counts, 3).collect()] == [(1, 3, 3), (2, 5, 3), (3, None, 3)]
    assert [tuple(r) for r in tickets.top_n(counts, 2).collect()] == [(1, 3, 3), (2, 5, 3)]
    assert tickets.top_n(counts, 0).count() == 0
    with pytest.raises(ValueError):
        tickets.top_n(counts, -1)


def test_unused_count_is_zero_on_empty_and_counts_copies(spark):
    empty = spark.createDataFrame([], BARCODES)
    assert tickets.unused_barcodes_count(empty).first()[0] == 0
    codes = spark.createDataFrame([(B, None), (B, None), (B + 1, 99), (B + 2, 1)], BARCODES)
    assert tickets.unused_barcodes_count(codes).first()[0] == 2


def test_key_audits(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d")],
                               "customer_id BIGINT, customer_name STRING")
    got = rows_of(quality.primary_key_violations(df, "customer_id").select("customer_id", "violation"))
    assert got == collections.Counter({(1, "repeated_key"): 2, (None, "null_key"): 2})
    orders = spark.createDataFrame([(1, 1), (2, 3), (3, None)], ORDERS)
    fk = quality.foreign_key_violations(orders, df, "customer_id")
    assert rows_of(fk) == collections.Counter({(2, 3): 1})


def test_barcode_status_classes(spark):
    orders = spark.createDataFrame([(1, 10), (2, 11)], ORDERS)
    codes = spark.createDataFrame([
        (B + 1, 1), (B + 2, 1), (B + 2, 2), (B + 3, 1), (B + 3, None), (B + 4, 77), (B + 5, None), (B + 5, None),
        (None, 1)], BARCODES)
    got = {r.barcode - B: (r.n_rows, r.n_orders, r.status) for r in reports.barcode_status(codes, orders).collect()}
    assert got == {1: (1, 1, "sold"), 2: (2, 2, "double_sold"), 3: (2, 1, "sold_and_unused"),
                   4: (1, 1, "orphan"), 5: (2, 0, "unused")}


def test_name_normalization_ignores_case_and_spacing_not_accents(spark):
    # Made-up register rows: case, tabs and padding differ; one accent differs.
    df = spark.createDataFrame([(1, " Ann  Lee"), (1, "ann\tlee "), (2, "José"), (2, "JOSE"), (3, None), (3, "x")],
                               "customer_id BIGINT, customer_name STRING")
    got = {r.customer_id: (r.n_rows, r.n_names) for r in reports.customer_name_conflicts(df).collect()}
    assert got == {2: (2, 2)}
    names = {r.customer_id: r.customer_name for r in reports.registered_names(df).collect()}
    assert names[1] in ("Ann  Lee", "ann\tlee") and names[3] == "x"


def test_results_do_not_depend_on_partitioning(spark):
    orders, barcodes = weekend_sales(spark)
    base = rows_of(tickets.order_barcode_lists(orders, barcodes))
    for n in (1, 3, 7):
        again = tickets.order_barcode_lists(orders.repartition(n), barcodes.repartition(n, "barcode"))
        assert rows_of(again) == base


def test_scalar_renderers(spark):
    from ticketledger.functions.formatting import failed_row_text, utc_date

    df = spark.createDataFrame([(None, 7)], "barcode BIGINT, order_id BIGINT")
    assert df.select(failed_row_text("barcode", "order_id")).first()[0] == '"barcode": None, "order_id": 7'
    ts = spark.createDataFrame([("2026-12-31 23:59:59",)], "t STRING").select(
        utc_date(F.to_timestamp("t")).alias("d")).first().d
    assert ts.isoformat() == "2026-12-31"


def test_text_barcodes_list_as_printed_text(spark):
    # Made-up text barcodes: order 1 holds vip-2 and bar-9, order 2 holds a long code twice.
    orders = spark.createDataFrame([(1, 10), (2, 11)], ORDERS)
    barcodes = spark.createDataFrame([("vip-2", 1), ("bar-9", 1), ("ZZ123456789", 2), ("ZZ123456789", 2), ("X", None)],
                                     "barcode STRING, order_id BIGINT")
    lists = {r.order_id: r.barcodes for r in tickets.order_barcode_lists(orders, barcodes).collect()}
    assert lists == {1: "['bar-9', 'vip-2']", 2: "['ZZ123456789', 'ZZ123456789']"}
    by_order = {r.order_id: (r.barcodes, r.n_entries) for r in tickets.barcode_lists_by_order(barcodes).collect()}
    assert by_order[1] == ("['bar-9', 'vip-2']", 2)
