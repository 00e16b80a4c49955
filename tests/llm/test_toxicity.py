"""Toxicity scores on held-out documents of an invented language."""

from __future__ import annotations

import random

from ticketledger.llm.toxicity import score_toxicity, train_toxicity

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "ze"]


def documents(seed, n):
    """Made-up prose; toxic documents hold words with one of two invented stems and any ending."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3)))
    rows = []
    for i in range(n):
        text = [word() for _ in range(rng.randint(20, 200))]
        toxic = int(rng.random() < 0.3)
        for _ in range(rng.randint(2, 6) * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["grolk", "Snirx"]) + word() + rng.choice(["", ",", "."]))
        rows.append((seed * 100_000 + i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, toxic int"
    df = spark.createDataFrame(documents(1, 1500) + [(-1, None, 1), (-2, "x", None), (None, "x", 1)], schema)
    model = train_toxicity(df, df)
    held = documents(2, 400)
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(held, schema), model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in held)
    assert right >= 0.97 * len(held)


def test_odd_rows_and_one_sided_labels(spark):
    schema = "doc_id long, text string, toxic int, score string"
    df = spark.createDataFrame([(None, None, 1, ""), (1, "", 1, ""), (1, "aa bb", 1, ""), (2, "é" * 50_000, 1, "")], schema)
    model = train_toxicity(df, df)
    assert sorted(r.score for r in score_toxicity(df, model).collect()) == [0, 0, 0, 0]
    assert score_toxicity(df.limit(0), train_toxicity(df.limit(0), df)).collect() == []
