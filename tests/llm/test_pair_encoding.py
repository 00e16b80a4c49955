"""Byte-pair encoding by prefixes, against the tokenizers library's own merging."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from brute import odd_texts
from ticketledger.llm import pair_encoding
from ticketledger.llm.pair_encoding import PairVocabulary, decode, decode_ids, encode_texts, token_names


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts(count: int) -> list[str]:
    """Invented character runs: repeated letters, odd white space, other scripts and names of added tokens."""
    rng, letters = random.Random(5), "aaabbcdeéÉßΣİ'sSttllreve.,!!1234  \u3000\u200b\x1c\x85\u0301數😀<|>endoftext"
    texts = []
    for i in range(count):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))
        texts.append((rng.choice("ahoe!1") * rng.randint(1, 60), text + "<|endoftext|>" + text, text)[min(i % 7, 2)])
    return texts


def test_ids_equal_those_of_merging_by_rank(path, monkeypatch):
    monkeypatch.setattr(pair_encoding, "CACHED_WORDS", 500)
    texts = made_up_texts(4000) + ["ab" * 20000 + " " + "Zoë, " * 5000]
    plain, vocabulary, names = Tokenizer.from_file(path), PairVocabulary(path), token_names(path)
    for start in range(0, len(texts), 300):
        part = texts[start:start + 300]
        for text, ids in zip(part, vocabulary.encode([t.encode() for t in part])):
            want = plain.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
            assert decode(ids, names) == plain.decode(want, skip_special_tokens=False)


def test_documents_round_trip(spark, path):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts(3, 100))] + [(None, "no id", "x"), (1, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    plain = Tokenizer.from_file(path)
    want = sorted((i or 0, plain.decode(plain.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False))
                  for i, t, _ in rows)
    got = decode_ids(encode_texts(docs, path), path).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == want
    assert encode_texts(docs.limit(0), path).collect() == []
    unknown = spark.createDataFrame([(1, None), (2, bytearray(b"\xff\xff\xff\x7f"))], "doc_id long, ids binary")
    assert [r.text for r in decode_ids(unknown, path).collect()] == ["", ""]


def test_decoding_takes_ids_once(path):
    # Ids of a batch are as large as its texts, so they are not passed to Python a second time.
    batch = pa.record_batch({"id": [7], "ids": [PairVocabulary(path)[b"word"]]})
    (out,) = pair_encoding._decode(iter([batch]), path)
    assert out.schema.names == ["id", "ids", "text"] and out.column(1) == batch.column(1)


def test_vocabularies_with_other_rules_are_refused(tmp_path, path):
    text = open(path, encoding="utf-8").read()
    other = tmp_path / "other.json"
    other.write_text(text.replace('"dropout": null', '"dropout": 0.1').replace('"dropout":null', '"dropout":0.1'), encoding="utf-8")
    with pytest.raises(ValueError):
        PairVocabulary(str(other))
