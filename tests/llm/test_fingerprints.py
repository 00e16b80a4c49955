"""Fingerprints against exact set similarity."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from brute import odd_texts, words
from ticketledger.llm.fingerprints import containment, edit_fingerprints, fingerprint, likeness, merged


def edited(rows):
    """Each text with its last third replaced from the next document's start."""
    order = sorted((r for r in rows if r[0] is not None), reverse=True)
    out = {}
    for k, (i, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        third = len(text) // 3
        out[i] = text[:len(text) - third] + after[:third]
    return out


def test_edited_texts_and_equal_fingerprints(spark):
    rows = [(i * i, t) for i, t in enumerate(odd_texts(8, 70))]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as stretch", "2 as id").repartition(5)
    got = {r.doc_id: r for r in edit_fingerprints(df).collect()}
    assert {i: r.edited_text for i, r in got.items()} == edited(rows)
    by_words = {}
    for i, text in rows:
        assert got[i].n_chars == len(text or "")
        assert by_words.setdefault(tuple(words(text)), got[i].sketch) == got[i].sketch
        assert bool(got[i].sketch) == bool(words(text))


def test_estimates_come_near_exact_similarity(spark):
    rng = random.Random(3)
    base = [f"v{rng.randint(0, 10**6)}" for _ in range(4000)]
    a, b = " ".join(base), " ".join(base[:2000] + [f"u{i}" for i in range(2000)])
    part = " ".join(base[1000:1400])
    df = spark.createDataFrame([(a, b, part)], "a string, b string, part string")
    sketch = {c: fingerprint(F.col(c)) for c in ("a", "b", "part")}
    row = df.select(likeness(sketch["a"], sketch["b"]).alias("near"), containment(sketch["part"], sketch["a"]).alias("held"),
                    likeness(merged(sketch["a"], sketch["b"]), sketch["a"]).alias("both")).first()
    assert abs(row.near - 1 / 3) < 0.05 and row.held == 1.0 and abs(row.both - 2 / 3) < 0.05


def test_short_excerpts_never_count_as_missing(spark):
    rng = random.Random(5)
    whole = [f"v{rng.randint(0, 10**6)}" for _ in range(3000)]
    rows = [(" ".join(whole), " ".join(whole[i:i + 6])) for i in range(0, 2000, 10)]
    df = spark.createDataFrame(rows, "whole string, part string")
    whole_print, part = fingerprint(F.col("whole")), fingerprint(F.col("part"))
    held = [r[0] for r in df.select(containment(part, whole_print)).collect()]
    assert set(held) == {None, 1.0} and held.count(1.0) > 50


def test_merging_gives_the_fingerprint_of_both_texts(spark):
    texts = [f"a{i} b{i} c{i} d{i} e{i}" for i in range(40)]
    # A text of one shingle each; the exact set of both is known.
    df = spark.createDataFrame([(x, y) for x in texts[:20] for y in texts[20:]], "x string, y string")
    limit = -2 ** 63 + 2 ** 62
    exact = lambda t: fingerprint(F.col(t), share=1.0)
    for r in df.select(merged(fingerprint(F.col("x")), fingerprint(F.col("y"))).alias("got"), exact("x").alias("x"), exact("y").alias("y")).collect():
        both = sorted(r.x + r.y)
        assert r.got == ([h for h in both if h <= limit] or both[:1])


def test_single_null_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert edit_fingerprints(spark.createDataFrame([], schema)).collect() == []
    one = edit_fingerprints(spark.createDataFrame([(5, "abcdef")], schema)).first()
    assert one.edited_text == "abcdab"
    rows = [(1, "abcdef"), (1, "abcdef"), (2, "xyzxyz"), (None, "abcdef"), (None, None)]
    got = edit_fingerprints(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.edited_text) for r in got) == [(0, ""), (0, "abcd"), (1, "abcdxy"), (1, "abcdxy"), (2, "xyzxab")]
