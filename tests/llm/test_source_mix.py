"""Source mixing: targets against repeated sharing, balance of the samples, equal reruns."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketledger.llm import source_mix
from ticketledger.llm.source_mix import flight, land, mix_sources


def shared_targets(sizes):
    """Share the total by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        open_ = sum(weight[s] for s in names if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else rest * weight[s] / open_ for s in names}
        above = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not above:
            return target
        capped |= above


@pytest.mark.parametrize("group", [10_000, 50])
def test_targets_and_balance(spark, monkeypatch, group):
    monkeypatch.setattr(source_mix, "GROUP_DOCUMENTS", group)
    rng = random.Random(group)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(3, 1))), rng.choice(["a"] * 12 + ["b", "é", "Z", "", None]))
            for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0 as size")
    got = mix_sources(df.repartition(5)).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in mix_sources(df.repartition(2)).collect()}
    sizes, taken, count = collections.Counter(), collections.Counter(), collections.Counter()
    source = {i: s for i, _, s in rows}
    for r in got:
        assert 0 <= r.copies <= 3
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        count[source[r.doc_id]] += r.copies
    targets = shared_targets(sizes)
    for r in got:
        assert r.target == pytest.approx(targets[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    for s, want in targets.items():
        docs = sum(1 for x in source.values() if x == s)
        assert abs(taken[s] - want) <= 0.01 * want
        assert abs(count[s] - docs * want / sizes[s]) <= 5


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(1, 1000, 500), rng.random(500)
    moved = flight(size, chance, 3)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(chance.sum()) and (moved * size).sum() == pytest.approx((chance * size).sum())


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b", "s"), (1, None, "s"), (1, "a b c", None), (1, "a b c", None), (2, "", None)]
    got = mix_sources(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 5 and all(0 <= r.copies <= 3 for r in got)


def test_landing_closes_the_gap_that_a_large_document_leaves():
    size = np.array([10_000, 9_000, *range(1, 200)])
    chance = np.concatenate([[0.4, 0.6], np.arange(199) % 2])
    taken = land(size, chance, size > 3)
    assert set(taken) == {0.0, 1.0} and abs((taken - chance) @ size) <= 1
    assert (taken[2:5] == chance[2:5]).all() and np.sum(taken != chance) < 40


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_source_meets_its_target(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    got = mix_sources(docs).withColumn("words", F.col("size") * F.col("copies"))
    totals = got.groupBy("target", "source_size").agg(F.sum("words").alias("taken"), F.count(F.lit(1)).alias("n")).collect()
    # A handful of documents can't add up to every number.
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in totals if r.n >= 8 and r.target), totals
