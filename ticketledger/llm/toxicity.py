"""Toxicity by compression: does a passage compress better with toxic or with ordinary text at hand?

Two zstandard dictionaries are built from labelled documents: one of ordinary
words, and one that also has the words that mark toxic documents. A word is a
window: its gain is the number of bytes that the toxic dictionary saves on it. Ordinary words, also
unseen ones, compress alike with both. Variants of toxic words gain, as their stems match.

Windows are compressed as codes of overlapping letter triples instead of letters. A chance
match of two or three letters then saves nothing, while a match of a stem saves twice as much.

A document's score comes from how many of its windows gain how much. A logistic
model, fitted to labelled documents that the dictionaries have not seen, turns these counts into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import bounded_sample, work_tables
from ticketledger.llm.words import find_words, text_chunks

ORDINARY_BYTES = 60_000
TOXIC_BYTES = 16_000
PRIMER_BYTES = 128
LEVEL = 13
GAINS = (3, 5, 7, 9)
CACHED_WORDS = 300_000
_TOKEN = re.compile(r"[^\W_]+")


@lru_cache(maxsize=1 << 18)
def _triple(letters: str) -> bytes:
    return (zlib.crc32(letters.encode()) & 0xFFFF).to_bytes(2, "little")


def coded(word: str) -> bytes:
    """A word as codes of its overlapping letter triples, two bytes each."""
    word = f"  {word} "
    return b"".join(_triple(word[i:i + 3]) for i in range(len(word) - 2))


def _stems(word: str) -> list[str]:
    """All runs of four letters, a leading and a trailing space included."""
    word = f" {word} "
    return [word[i:i + 4] for i in range(len(word) - 3)]


def _content(words: list[str], size: int) -> bytes:
    """As many of the words, given from common to rare, as fit; the most common stand last, where matches cost least."""
    parts, used = [], 0
    for word in words:
        parts.append(coded(word))
        used += len(parts[-1])
        if used > size:
            break
    return b"".join(reversed(parts))


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    stems: frozenset[str] = frozenset()
    weights: np.ndarray | None = None

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False))
        return made

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(features))
        return 1 / (1 + np.exp(-np.clip(_design(features) @ self.weights, -30, 30)))


def _design(features: np.ndarray) -> np.ndarray:
    """Model inputs from (windows, windows with each gain): how many windows gained, and their share."""
    windows, gained = features[:, :1], features[:, 1:]
    return np.hstack([np.ones((len(features), 1)), np.log1p(windows), np.log1p(gained),
                      np.log1p(1000 * gained / np.maximum(windows, 1))])


def _features(batches: Iterator[pa.RecordBatch], model) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each chunk of rows, the first column and each text's number of windows and of those with each gain."""
    model = model.value
    ordinary, toxic = model.compressors()
    primer, gains = model.ordinary[-PRIMER_BYTES:], {}

    def gain(word: bytes) -> int:
        # A match pays from two letter triples on, so other words need no compression.
        windows = [primer + coded(w) for w in _TOKEN.findall(word.decode().lower()) if not model.stems.isdisjoint(_stems(w))]
        return max((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), default=0)

    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            words = find_words(data, offsets, lower=True)
            codes, distinct = pd.factorize(words.hashes)
            sample = np.zeros(len(distinct), np.int64)
            sample[codes] = np.arange(len(codes))
            raw = data.tobytes()
            if len(gains) > CACHED_WORDS:
                gains.clear()
            for h, a, b in zip(distinct.tolist(), words.starts[sample].tolist(), words.ends[sample].tolist()):
                if h not in gains:
                    gains[h] = gain(raw[a:b])
            found = np.array([gains[h] for h in distinct.tolist()], np.int64)[codes]
            level = np.searchsorted(GAINS, found, "right")
            counts = np.bincount(words.text_of_word() * (len(GAINS) + 1) + level, minlength=(end - row) * (len(GAINS) + 1))
            counts = counts.reshape(-1, len(GAINS) + 1)
            yield batch.column(0)[row:end], np.hstack([counts.sum(axis=1, keepdims=True), counts[:, 1:]]).astype(float)


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty that keeps separable data finite."""
    x = _design(features)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_documents: int = 20_000) -> ToxicityModel:
    """Fit the dictionaries and the score to at most max_documents labelled documents (1 toxic, 0 ordinary).

    labels has id_col and label_col. The documents are chosen by a hash of their id; by a hash of their
    text, two thirds make the dictionaries and the rest the score. Copies count once. Null ids, texts and labels are
    skipped. Unless there are both kinds of documents, the model scores every text 0.
    """
    spark = docs.sparkSession
    wanted = bounded_sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
                            .where("id is not null and label in (0, 1)"), max_documents, "id")
    # max_documents bounds the size of the broadcast.
    chosen = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
              .join(F.broadcast(wanted), "id").groupBy("text").agg(F.max("label").alias("label"))
              .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3))))
    chosen = work_tables(spark, "toxicity")(chosen, "labelled")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    totals = {r.label: r.n for r in chosen.where("part > 0").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel(b"", b"")
    counts = (chosen.where("part > 0").select("label", F.explode(words).alias("word")).where("word != ''")
              .groupBy("word").agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic")))
    # Coded words take at least four bytes, so these limits hold more words than fit in the dictionaries.
    common = [r.word for r in counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_BYTES // 4).select("word").collect()]
    marks = (F.col("toxic") >= max(3, totals[1] // 200)) & (
        F.col("toxic") / totals[1] > 20 * (F.col("ordinary") + 0.5) / totals[0])
    marking = [r.word for r in counts.where(marks).orderBy(F.desc("toxic"), "word").limit(TOXIC_BYTES // 4).select("word").collect()]
    model = ToxicityModel(_content(common, ORDINARY_BYTES), _content(marking, TOXIC_BYTES),
                          frozenset(x for w in marking for x in _stems(w)))

    shared = spark.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, features in _features(batches, shared):
            yield pa.record_batch({"label": labels, "features": pa.array(features.tolist(), pa.list_(pa.float64()))})

    rows = (chosen.where("part = 0").select("label", "text")
            .mapInArrow(measured, "label int, features array<double>").collect())
    if len({r.label for r in rows}) == 2:
        model.weights = _fit(np.array([r.features for r in rows]), np.array([r.label for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) for every row: the probability, 0 to 1, that its text is toxic.

    A null text counts as empty and gets the score of a text without signs. Rows with null or
    repeated ids are scored like any other. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, features in _features(batches, shared):
            yield pa.record_batch({"id": ids, "score": shared.value.scores(features)})

    return (docs.select(F.col(id_col).cast("long").alias("id"), text_col)
            .mapInArrow(scored, "id long, score double").withColumnRenamed("id", id_col))
