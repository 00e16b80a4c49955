"""Cluster reports against a union-find over the same rows, and the component
operator against brute force on small made-up graphs."""

from __future__ import annotations

import collections
import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketledger.operators.graph import connected_components
from ticketledger.plans import clusters
from tests.oracle import rows_of, tables_in


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def clusters_of(uf: UnionFind) -> collections.Counter:
    members = collections.defaultdict(list)
    for node in list(uf.parent):
        members[uf.find(node)].append(node)
    out = collections.Counter()
    for nodes in members.values():
        if len(nodes) >= 2:
            for n in nodes:
                out[(n, min(nodes), len(nodes))] += 1
    return out


def _rows(sql):
    return duckdb.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_double_sold_order_clusters(spark, data_root, folder):
    path = f"{tables_in(data_root, folder)}/ticket_barcodes.parquet"
    uf = UnionFind()
    by_barcode = collections.defaultdict(set)
    for barcode, order in _rows(f"SELECT barcode, order_id FROM '{path}' "
                                "WHERE barcode IS NOT NULL AND order_id IS NOT NULL"):
        by_barcode[barcode].add(order)
    for orders in by_barcode.values():
        orders = sorted(orders)
        for o in orders[1:]:
            uf.union(orders[0], o)
    want = clusters_of(uf)
    assert want
    assert rows_of(clusters.double_sold_order_clusters(spark, tables_in(data_root, folder))) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_links_via_barcodes(spark, data_root, folder):
    d = tables_in(data_root, folder)
    owners = collections.defaultdict(set)
    for order, cust in _rows(f"SELECT order_id, customer_id FROM '{d}/ticket_orders.parquet' "
                             "WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"):
        owners[order].add(cust)
    by_barcode = collections.defaultdict(set)
    for barcode, order in _rows(f"SELECT barcode, order_id FROM '{d}/ticket_barcodes.parquet' "
                                "WHERE barcode IS NOT NULL AND order_id IS NOT NULL"):
        by_barcode[barcode].add(order)
    uf = UnionFind()
    for custs in owners.values():
        custs = sorted(custs)
        for c in custs[1:]:
            uf.union(custs[0], c)
    for orders in by_barcode.values():
        if len(orders) < 2:
            continue
        custs = sorted({c for o in orders for c in owners.get(o, ())})
        for c in custs[1:]:
            uf.union(custs[0], c)
    want = clusters_of(uf)
    assert want
    assert rows_of(clusters.customer_links_via_barcodes(spark, d)) == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_match_union_find(spark, edges):
    uf = UnionFind()
    for a, b in edges:
        if a != b:
            uf.union(a, b)
    want = collections.Counter((n, c) for (n, c, _) in clusters_of(uf))
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert rows_of(connected_components(df)) == want


def test_chain_with_two_local_minima_is_one_component(spark):
    df = spark.createDataFrame([(1, 4), (4, 3), (3, 5), (5, 2)], "a bigint, b bigint")
    assert rows_of(connected_components(df)) == collections.Counter((n, 1) for n in range(1, 6))


def test_sparse_graphs_match_union_find(spark):
    rng = random.Random(11)
    edges, uf = [], UnionFind()
    for graph in range(150):  # many small graphs at once, each with ids of its own
        for _ in range(rng.randint(4, 12)):
            a, b = (graph * 100 + rng.randint(0, 12) for _ in "ab")
            edges.append((a, b))
            if a != b:
                uf.union(a, b)
    want = collections.Counter((n, c) for (n, c, _) in clusters_of(uf))
    assert rows_of(connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))) == want


def test_long_chain_converges(spark):
    # A path graph 0-1-2-...-300, given in shuffled order.
    pairs = [(i, i + 1) for i in range(300)]
    random.Random(7).shuffle(pairs)
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    comps = connected_components(df).collect()
    assert len(comps) == 301 and {r.component for r in comps} == {0}
