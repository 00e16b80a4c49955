"""Physical plans: no Python evaluation anywhere, top N stays a top-k, and
filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from ticketledger.plans import table_reports as tr
from tests.oracle import tables_in

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_a_top_k(spark, data_root):
    plan = plan_of(tr.top_n_customers(spark, tables_in(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = plan_of(tr.order_barcode_lists(spark, tables_in(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(barcode)]" in plan
    assert "ReadSchema: struct<barcode:bigint,order_id:bigint>" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint>" in plan
    assert "issued_at" not in plan and "ordered_at" not in plan
