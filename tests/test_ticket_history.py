"""As-of joins, slips and stored summaries on small rows made up for the tests, against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from ticketledger.operators import periods
from ticketledger.operators.asof import latest_version
from ticketledger.operators.typos import slip_pairs
from ticketledger.plans import ticket_history as th
from tests.oracle import sql_rows, tables_in


def test_a_key_spread_over_many_ranges_keeps_its_latest_version(spark):
    rng = random.Random(2)
    # Key 1 holds almost all rows, and ranges of it have no version of their own.
    versions = sorted({(1, t) for t in rng.sample(range(300), 40)} | {(2, 5), (3, 900), (4, 1)})
    rows = [(1, rng.randint(0, 1000), i) for i in range(3000)] + [(2, 4, -1), (2, 5, -2), (3, 1, -3), (5, 7, -4), (None, 7, -5)]
    rows += [(1, 500, 7)] * 400
    left = spark.createDataFrame(rows, "id long, seen long, n long").repartition(7)
    right = spark.createDataFrame([(k, t, f"v{k}-{t}") for k, t in versions] + [(None, 1, "x")], "id long, since long, name string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = latest_version(left, right, "id", "seen", "since").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = collections.Counter()
    for k, seen, n in rows:
        known = [t for key, t in versions if key == k and t <= seen]
        want[k, seen, n, f"v{k}-{max(known)}" if known else None] += 1
    assert collections.Counter((r.id, r.seen, r.n, r.version and r.version.name) for r in got) == want


def slip(a: str, b: str) -> str | None:
    if len(a) != len(b):
        return None
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    if len(apart) == 1:
        return "digit"
    swapped = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    return "swap" if swapped else None


def test_all_pairs_one_slip_apart_are_found(spark):
    rng = random.Random(4)
    numbers = list(range(1, 140)) + [9_223_372_036_854_775_807, 9_223_372_036_854_775_806, 9_223_372_036_854_775_087, 0, -12, -13, None]
    for _ in range(150):
        digits = list(str(rng.randint(10 ** 6, 10 ** 13)))
        numbers.append(int("".join(digits)))
        i = rng.randrange(len(digits) - 1)
        digits[i:i + 2] = rng.choice([digits[i:i + 2][::-1], [str(rng.randint(0, 9)), digits[i + 1]], [digits[i], "0"]])
        numbers.append(int("".join(digits)))
    known = sorted({n for n in numbers if n and n > 0})
    want = {(a, b, slip(str(a), str(b))) for a, b in itertools.combinations(known, 2) if slip(str(a), str(b))}
    got = slip_pairs(spark.createDataFrame([(n,) for n in numbers * 2], "n long"), "n").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


EXACT_DISTINCT_SQL = """
SELECT p.period, CAST(date_trunc(p.period, timezone('UTC', issued_at)) AS DATE) AS first_day, count(DISTINCT barcode) AS n
FROM ticket_barcodes, (SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS period) p
WHERE barcode IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_from_stored_summaries_are_close(spark, data_root, folder):
    data_dir = tables_in(data_root, folder)
    exact = {(period, day): n for period, day, n in sql_rows(data_dir, EXACT_DISTINCT_SQL)}
    got = {(r.period, ("date", r.first_day.isoformat())): r.distinct_barcodes for r in th.distinct_barcodes_any_period(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    errors = sorted(abs(got[k] / exact[k] - 1) for k in exact)
    assert errors[-1] <= 0.1 and errors[int(0.95 * len(errors))] <= 0.05


def test_deliveries_merge_into_one_summary_per_day(spark):
    day = dt.datetime(2026, 3, 31, 23, 30)
    rows = lambda numbers: spark.createDataFrame([(n, day) for n in numbers] + [(None, day)], "barcode long, issued_at timestamp")
    first, second = periods.daily_summaries(rows(range(100))), periods.daily_summaries(rows(range(50, 150)))
    merged = periods.merged_summaries(first, second)
    assert merged.count() == 1
    assert {r.period: round(r.distinct_barcodes) for r in periods.distinct_by_period(merged).collect()} == dict.fromkeys(periods.PERIODS, 150)


def test_reports_on_tables_without_rows(spark):
    orders = spark.createDataFrame([], "order_id long, customer_id long, ordered_at timestamp")
    barcodes = spark.createDataFrame([], "barcode long, order_id long, issued_at timestamp")
    assert periods.issuance_anomalies(barcodes).collect() == []
    assert periods.ticket_totals(orders, barcodes).collect() == []
    assert periods.distinct_by_period(periods.daily_summaries(barcodes)).collect() == []
