"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from brute import odd_texts, words
from ticketledger.llm.substring_dedup import elect, remove_repeated_passages
from ticketledger.llm.words import find_words, text_chunks


def expected(rows, window):
    owner = {}
    for i, t in rows:
        w = words(t)
        for p in range(len(w) - window + 1):
            key = tuple(w[p:p + window])
            owner[key] = min(owner.get(key, i), i)
    out = set()
    for i, t in rows:
        w = words(t)
        gone = set()
        for p in range(len(w) - window + 1):
            if owner[tuple(w[p:p + window])] < i:
                gone.update(range(p, p + window))
        out.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("seed,window,vocabulary", [(1, 50, 40), (2, 50, 3), (3, 20, 500)])
def test_matches_all_windows(spark, seed, window, vocabulary):
    rows = [(900 - i * 3, t) for i, t in enumerate(odd_texts(seed, 120, vocabulary))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), window=window)
    want = expected(rows, window)
    assert any(r[2] for r in want)
    assert {tuple(r) for r in got.collect()} == want


def test_equal_windows_elect_equal_contexts():
    rng = np.random.default_rng(5)
    passage = " ".join(f"p{i}" for i in rng.integers(0, 50, 400))
    texts = [" ".join(f"a{i}" for i in rng.integers(0, 99, 30)) + " " + passage, passage + " tail of other words"]
    (_, _, data, offsets), = text_chunks(pa.array(texts))
    found = elect(find_words(data, offsets), 50)
    context = {}
    for h, c in zip(found.hashes.tolist(), found.names[found.context].tolist()):
        assert context.setdefault(h, c) == c
    assert len(found.names) < 0.12 * len(found.starts)


def test_empty_table_nulls_and_repeated_rows(spark):
    schema = "doc_id long, text string, id int, at string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    long = " ".join(f"v{i}" for i in range(60))
    rows = [(2, long, 1, "x"), (2, long, 1, "x"), (None, long, None, None), (3, None, 0, ""), (4, long + " more", 0, "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 60, 0), (2, 60, 0), (2, 60, 0), (3, 0, 0), (4, 61, 60)]
