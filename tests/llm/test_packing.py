"""Packing: token ids and placement, checked piece by piece."""

from __future__ import annotations

import collections
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from brute import odd_texts
from ticketledger.llm import packing
from ticketledger.llm.packing import cut, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("capacity,pieces", [(4096, 50), (64, 10)])
def test_every_id_is_packed_once(spark, tokenizer, monkeypatch, capacity, pieces):
    monkeypatch.setattr(packing, "ROUND_PIECES", pieces)
    texts = odd_texts(6, 150) + ["I'LL don't ŒUVRE é ΑΣ Σ 12,5 km 　x <|endoftext|>a", "Zöe " * 3000]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "9 as length").repartition(4)
    plain = Tokenizer.from_file(tokenizer)
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    got = pack_documents(df, tokenizer, capacity=capacity).collect()
    docs, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert docs.keys() == ids.keys()
    for i, found in docs.items():
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids[i])
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[i][r.start:at], "<u4").tobytes())
        assert at == len(ids[i])
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    total = sum(map(len, ids.values()))
    assert len(sequences) * capacity <= 1.03 * total + capacity


def test_cuts_add_up():
    for n in range(1, 9000, 7):
        assert sum(cut(n, 4096)) == n and min(cut(n, 4096)) > 0


def test_empty_table_and_null_rows(spark, tokenizer):
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), tokenizer).collect() == []
    got = pack_documents(spark.createDataFrame([(None, None), (1, ""), (1, "")], schema), tokenizer).collect()
    assert sorted((r.doc_id or 0, r.start, r.length) for r in got) == [(0, 0, 1), (1, 0, 1), (1, 0, 1)]
