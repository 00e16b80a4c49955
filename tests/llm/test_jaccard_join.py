"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import pytest

from brute import odd_texts, words
from ticketledger.llm import jaccard_join
from ticketledger.llm.jaccard_join import similar_documents


def shingle_set(text, n):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def groups(rows, n, percent):
    sets = {i: shingle_set(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("n,percent,tile", [(3, 90, 512), (5, 80, 512), (2, 50, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, n, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", tile)
    rows = [(i * 3 + 1, t) for i, t in enumerate(odd_texts(n, 90))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = similar_documents(df, n=n, threshold=percent / 100).collect()
    assert {tuple(r) for r in got} == groups(rows, n, percent) and len(got) == len(rows)


def test_empty_table_null_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, id string, tile int, component_id int"
    assert similar_documents(spark.createDataFrame([], schema)).collect() == []
    text = "a b c d e f g"
    rows = [(7, text, "x", 1, 1), (7, text, "x", 1, 1), (None, text, "x", 1, 1), (None, None, "x", 1, 1), (9, text, None, None, None)]
    got = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got if r.n_shingles) == [
        (0, 3, 7), (7, 3, 7), (7, 3, 7), (9, 3, 7)]
