"""Approximate reports within their stated error against exact counts, and
file-order lists against a brute-force reading of the barcodes file."""

from __future__ import annotations

import collections

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.oracle import tables_in


from ticketledger.plans import table_reports as tr

FOLDERS = ["sf0.01", "odd"]


def q(sql):
    return duckdb.sql(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_barcodes_within_five_percent(spark, data_root, folder):
    path = f"{tables_in(data_root, folder)}/ticket_barcodes.parquet"
    exact_all, exact_sold = q(f"SELECT count(DISTINCT barcode), count(DISTINCT barcode) FILTER "
                              f"(WHERE order_id IS NOT NULL) FROM '{path}'")[0]
    row = tr.approx_distinct_barcodes(spark, tables_in(data_root, folder)).first()
    assert abs(row.distinct_barcodes - exact_all) <= 0.05 * exact_all
    assert abs(row.distinct_sold - exact_sold) <= 0.05 * exact_sold


@pytest.mark.parametrize("folder", FOLDERS)
def test_customers_per_month_within_five_percent(spark, data_root, folder):
    path = f"{tables_in(data_root, folder)}/ticket_orders.parquet"
    exact = {m: (c, n) for m, c, n in q(
        f"SELECT CAST(date_trunc('month', timezone('UTC', ordered_at)) AS DATE), count(DISTINCT customer_id), "
        f"count(*) FROM '{path}' GROUP BY 1")}
    got = {r.month: (r.active_customers, r.order_rows)
           for r in tr.approx_customers_per_month(spark, tables_in(data_root, folder)).collect()}
    assert set(got) == set(exact)
    for month, (est, rows) in got.items():
        assert rows == exact[month][1]
        assert abs(est - exact[month][0]) <= 0.05 * exact[month][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ticket_quantiles_within_rank_error(spark, data_root, folder):
    d = tables_in(data_root, folder)
    population = sorted(v for (v,) in q(
        f"SELECT coalesce(t.n, 0) FROM (SELECT DISTINCT order_id FROM '{d}/ticket_orders.parquet' "
        f"WHERE order_id IS NOT NULL) o LEFT JOIN (SELECT order_id, count(*) n FROM "
        f"'{d}/ticket_barcodes.parquet' WHERE barcode IS NOT NULL GROUP BY 1) t USING (order_id)"))
    size = len(population)
    for row in tr.approx_tickets_per_order_quantiles(spark, d).collect():
        target = row.q * size
        ranks = [i + 1 for i, v in enumerate(population) if v == row.tickets]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * size + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_customers_bounds(spark, data_root, folder):
    d = tables_in(data_root, folder)
    counts = dict(q(f"SELECT o.customer_id, count(*) FROM '{d}/ticket_orders.parquet' o JOIN "
                    f"'{d}/ticket_barcodes.parquet' b ON o.order_id = b.order_id WHERE b.barcode IS NOT NULL "
                    f"GROUP BY 1"))
    total = sum(counts.values())
    got = {r.customer_id: r.est_tickets for r in tr.approx_heavy_customers(spark, d).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.005 * total for c in got)
    assert all(abs(est - counts[c]) <= 0.005 * total for c, est in got.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_order_lists_follow_the_file(spark, data_root, folder):
    d = tables_in(data_root, folder)
    orders = pq.read_table(f"{d}/ticket_orders.parquet", columns=["order_id", "customer_id"]).to_pylist()
    codes = pq.read_table(f"{d}/ticket_barcodes.parquet", columns=["barcode", "order_id"]).to_pylist()
    owners = collections.defaultdict(list)
    for o in orders:
        if o["order_id"] is not None:
            owners[o["order_id"]].append(o["customer_id"])
    lists = collections.defaultdict(list)
    for b in codes:
        if b["barcode"] is None or b["order_id"] is None:
            continue
        for customer in owners.get(b["order_id"], []):
            lists[(customer, b["order_id"])].append(b["barcode"])
    want = collections.Counter((c, o, "[" + ", ".join(map(str, v)) + "]") for (c, o), v in lists.items())
    got = collections.Counter(tuple(r) for r in tr.order_barcode_lists_file_order(spark, d).collect())
    assert got == want
