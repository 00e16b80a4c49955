"""Pipeline stages on rows with null and repeated ids."""

from __future__ import annotations

import collections
import os
import random
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

import corpus_pipeline
from pyspark.sql import functions as F
from test_toxicity import documents
from ticketledger.llm.tables import join_decisions, may_hold


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("a")), (None, text("a")), (2, text("a")), (None, text("b")), (None, text("b")), (3, text("c"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, text("b")), (1, text("a")), (3, text("c"))]


def test_toxic_rows_without_an_id_go(spark, scratch):
    known, others = documents(1, 1500), documents(2, 200)
    spark.createDataFrame([(i, toxic) for i, _, toxic in known], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(i, text) for i, text, _ in known] + [(None, text) for _, text, _ in others], "doc_id long, text string")
    left = {r.text for r in corpus_pipeline.drop_toxic(spark, docs, scratch).where("doc_id is null").collect()}
    assert sum((text in left) != bool(toxic) for _, text, toxic in others) >= 190


def odd_documents(spark):
    """Made-up documents: null and shared ids, and extra columns named like those the stages add."""
    rng = random.Random(7)
    run = "\n".join(f"line {i} of a licence" for i in range(5))
    rows = []
    for i in range(400):
        text = " ".join(f"w{rng.randint(0, 999)}" for _ in range(rng.randint(1, 80)))
        rows.append((rng.choice([None, i, i, i, 1000]), run + "\n" + text if i % 9 == 0 else text, "en", rng.choice(["a", "b", "c", None]), len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(4)
    return docs.select("*", *[F.lit(f"own {c}").alias(c) for c in ("gone", "copies", "copy", "row_key", "row_id")])


def test_mixed_rows_add_up_for_null_and_shared_ids(spark):
    docs = odd_documents(spark)
    got = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    source, taken = collections.Counter(), collections.Counter()
    for r in docs.collect():
        source[r.source] += len(r.text.split())
    for r in got:
        taken[r.source] += len(r.text.split())
        assert r.copies == "own copies" and r.copy == "own copy" and r.row_key == "own row_key"
    for rank, name in enumerate(["a", "b", "c", None]):
        want = sum(source.values()) * (1, 2, 3, 1)[rank] / 7
        assert abs(taken[name] - want) <= 0.01 * want


def test_stages_leave_extra_columns_and_rows_without_ids_alone(spark):
    docs = odd_documents(spark).where("doc_id is null or doc_id < 1000")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert {(r.gone, r.row_id) for r in kept.collect()} == {("own gone", "own row_id")}
    null_ids = lambda df: sorted(r.text for r in df.where("doc_id is null").collect())
    assert null_ids(kept) == null_ids(docs)
    assert kept.where("doc_id is not null and text like '%licence%'").count() == 1
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").columns == docs.columns


def test_joining_few_decisions_gives_what_a_plain_join_gives(spark):
    docs = spark.range(5000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("id"), F.lit("x").alias("text"))
    decisions = spark.range(0, 9000, 7).select("id", F.lit(1).alias("gone"))
    assert docs.where(may_hold(decisions, "id")(F.col("id"))).count() < 800
    for how in ("left", "left_anti", "left_semi"):
        got, want = join_decisions(docs, decisions, "id", how), docs.join(decisions, "id", how)
        assert got.columns == want.columns and collections.Counter(got.collect()) == collections.Counter(want.collect())
    assert join_decisions(docs, decisions.limit(0), "id", "left_anti").count() == 5000
