"""Undeclared keys and repaired tickets against plain versions, on the test tables and on small rows made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os

import pyarrow.parquet as pq
import pytest
from ticketledger.operators.dependencies import determined_columns, referring_columns
from ticketledger.plans.table_repair import ticket_repair_job, undeclared_keys
from tests.oracle import tables_in

TABLES = ("customers", "ticket_orders", "ticket_barcodes", "customer_contacts")


def plain_determined(columns: dict[str, list]) -> dict:
    """All smallest column sets, each measured by itself."""
    found = {}
    for y in columns:
        others = sorted(c for c in columns if c != y)
        for size in range(1, len(columns)):
            for x in itertools.combinations(others, size):
                if any((part, y) in found for k in range(1, size) for part in itertools.combinations(x, k)):
                    continue
                groups = collections.defaultdict(collections.Counter)
                for key, value in zip(zip(*[columns[c] for c in x]), columns[y]):
                    if None not in key:
                        groups[key][value] += 1
                total = sum(sum(g.values()) for g in groups.values())
                wrong = total - sum(max(g.values()) for g in groups.values())
                if total and wrong / total <= 0.02:
                    found[x, y] = wrong / total
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_undeclared_keys_equal_a_plain_search(spark, data_root, folder):
    data_dir = tables_in(data_root, folder)
    read = {t: pq.read_table(os.path.join(data_dir, f"{t}.parquet")) for t in TABLES}
    data = {t: {c: table[c].to_pylist() for c in table.column_names} for t, table in read.items()}
    want = {("determines", t, ",".join(x), t, y): e for t in TABLES for (x, y), e in plain_determined(data[t]).items()}
    for a, b in itertools.permutations(TABLES, 2):
        for x, y in itertools.product(data[a], data[b]):
            values, known = [v for v in data[a][x] if v is not None], set(data[b][y])
            if values and read[a].schema.field(x).type == read[b].schema.field(y).type:
                lacking = sum(v not in known for v in values) / len(values)
                if lacking <= 0.02:
                    want["refers", a, x, b, y] = lacking
    got = undeclared_keys(spark, data_dir).collect()
    assert {tuple(r)[:5]: pytest.approx(r.error_share) for r in got} == want and len(got) == len(want)


def test_larger_keys_and_tables_without_rows(spark):
    rows = [(a, b, (a + b) % 7, None) for a in range(7) for b in range(7)]
    df = spark.createDataFrame(rows, "a int, b int, c int, empty string")
    found = determined_columns(df)
    assert {k for k in found if len(k[0]) == 2} == {(("a", "b"), "c"), (("a", "c"), "b"), (("b", "c"), "a")}
    assert {k for k in found if len(k[0]) == 1} == {((c,), "empty") for c in "abc"}
    assert determined_columns(df.limit(0)) == {} and referring_columns({"x": df.limit(0), "y": df}) == {}


def check_repair(orders: list[tuple], barcodes: list[tuple], replaced: list, repaired: list) -> None:
    known = {o for o, *_ in orders if o is not None}
    sold, uses = collections.defaultdict(dict), collections.defaultdict(set)
    for barcode, order, issued in barcodes:
        if barcode is not None:
            uses[barcode].add(order)
            if order in known:
                sold[barcode][order] = min(issued, sold[barcode].get(order, issued))
    withdrawn = collections.defaultdict(list)
    for barcode, at in sorted(sold.items()):
        keeper = min(at, key=lambda o: (at[o], o))
        for order in at.keys() - {keeper}:
            withdrawn[order].append(barcode)
    missing = collections.Counter(o for b, o, _ in set(barcodes) if b is None and o in known)
    missing.update(known - {o for _, o, _ in barcodes})
    assert {r.order_id: (r.withdrawn, r.missing) for r in replaced} == {
        o: (withdrawn.get(o, []), missing[o]) for o in withdrawn.keys() | missing.keys()}
    new = [b for r in replaced for b in r.new_barcodes]
    assert len(set(new)) == len(new) and all(uses[b] == {None} for b in new)
    assert all(len(r.new_barcodes) == len(r.withdrawn) + r.missing for r in replaced)
    # Afterwards both rules hold.
    assert sorted(r.barcode for r in repaired) == sorted(uses)
    after = {r.barcode: r.order_id for r in repaired}
    assert known <= set(after.values())
    assert all(after[b] == r.order_id for r in replaced for b in r.new_barcodes)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_tables_keep_both_rules(spark, data_root, scratch, folder):
    data_dir = tables_in(data_root, folder)
    rows = lambda t: [tuple(r.values()) for r in pq.read_table(os.path.join(data_dir, f"{t}.parquet")).to_pylist()]
    replaced = ticket_repair_job(spark, data_dir, f"{scratch}/out").collect()
    check_repair(rows("ticket_orders"), rows("ticket_barcodes"), replaced, spark.read.parquet(f"{scratch}/out/barcodes").collect())
