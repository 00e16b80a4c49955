"""Properties that hold for any input, checked on random small tables with
nulls, copies and repeated keys (made up by Hypothesis)."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketledger.operators import tickets
from tests.oracle import rows_of

small = st.one_of(st.none(), st.integers(1, 6))
orders_rows = st.lists(st.tuples(small, small), max_size=12)
barcode_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(100, 110)), small), max_size=25)


def frames(spark, orders, barcodes):
    return (spark.createDataFrame(orders, "order_id BIGINT, customer_id BIGINT"),
            spark.createDataFrame(barcodes, "barcode BIGINT, order_id BIGINT"))


@settings(max_examples=12, deadline=None)
@given(orders_rows, barcode_rows)
def test_list_entries_sum_to_ticket_counts(spark, orders, barcodes):
    o, b = frames(spark, orders, barcodes)
    entries = tickets.order_barcode_lists(o, b, with_counts=True).agg(F.sum("n_entries")).first()[0] or 0
    counted = tickets.customer_ticket_counts(o, b).agg(F.sum("total_barcodes")).first()[0] or 0
    brute = sum(1 for oo, _ in orders for code, bo in barcodes
                if oo is not None and bo == oo and code is not None)
    assert entries == counted == brute


@settings(max_examples=8, deadline=None)
@given(orders_rows, barcode_rows, st.integers(1, 5))
def test_repartitioning_changes_no_result(spark, orders, barcodes, parts):
    o, b = frames(spark, orders, barcodes)
    base = rows_of(tickets.order_barcode_lists(o, b))
    again = rows_of(tickets.order_barcode_lists(o.repartition(parts), b.repartition(parts, "barcode")))
    assert base == again
    counts = collections.Counter()
    for oo, cust in orders:
        for code, bo in barcodes:
            if oo is not None and bo == oo and code is not None:
                counts[(cust, oo)] += 1
    assert {k: v for k, v in counts.items()} == {
        (r.customer_id, r.order_id): r.n_entries
        for r in tickets.order_barcode_lists(o, b, with_counts=True).collect()}
