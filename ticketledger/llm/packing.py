"""Packing documents into training sequences of a fixed number of tokens.

Harmonic packing: a piece of at most 1/k of a sequence belongs to class k, and
every k pieces of a class fill a sequence. No task needs to know another's
pieces. Documents are cut so that this wastes little: into whole sequences, then
into exact 1/k parts, until a short tail remains whose class wastes a few tokens.

What a task has left of each class, less than one sequence, goes to the next
round with fewer tasks. The last round has one task, with a bounded number of
pieces however large the input, and puts them where they fit best.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables
from ticketledger.llm.words import find_words, text_chunks

END_ID = 2
TAIL_PARTS = 16
# Pieces per task of a later round, for each token of a sequence. A task leaves fewer
# than 6 for each, so every round has far fewer pieces than the one before.
ROUND_PIECES = 50
CACHED_WORDS = 300_000


class WordTokens:
    """Token ids of words. White space always ends a token of the word-level
    vocabularies this is for, so a text's ids are those of its words in turn."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.ignores_case = self._ids("A") == self._ids("a")
        self.clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(hashes))))
        self.first = np.concatenate((self.first, ends + self.first[-1]))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def learn(self, words: dict[int, str]) -> None:
        """Encode new words. Those of letters alone go many at a time, as each ends in one end-of-word token."""
        plain = [h for h, w in words.items() if w.isalpha()]
        groups = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        found = self.tokenizer.encode_batch_fast([" ".join(map(words.get, g)) for g in groups], add_special_tokens=False)
        done, ids, ends = [], [], []
        for group, encoded in zip(groups, found):
            end = np.flatnonzero(self.ends[encoded.ids]) + 1
            if len(end) == len(group) and end[-1] == len(encoded.ids):
                done += group
                ends.append(end + sum(map(len, ids)))
                ids.append(np.array(encoded.ids))
        if done:
            self._learn(done, np.concatenate(ids), np.concatenate(ends))
        rest = list(words.keys() - set(done))
        found = [e.ids for e in self.tokenizer.encode_batch_fast([words[h] for h in rest], add_special_tokens=False)]
        self._learn(rest, np.array([i for x in found for i in x]), np.cumsum([len(x) for x in found], dtype=np.int64))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, end_id after each, and where each text's begin and end."""
        words = find_words(data, offsets, lower=self.ignores_case)
        codes, distinct = pd.factorize(words.hashes)
        if len(self.known) > CACHED_WORDS:
            self.clear()
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        if new:
            sample = np.zeros(len(keys), np.int64)
            sample[codes] = np.arange(len(codes))
            raw = data.tobytes()
            spans = zip(new, words.starts[sample[new]].tolist(), words.ends[sample[new]].tolist())
            self.learn({keys[i]: raw[a:b].decode() for i, a, b in spans})
        entry = np.array([self.known[h] for h in keys], np.int64)[codes]
        start, size = self.first[entry], self.first[entry + 1] - self.first[entry]
        text = words.text_of_word()
        at = np.cumsum(size) - size + text
        total = np.append(0, np.cumsum(size))[words.first] + np.arange(len(offsets))
        ids = np.full(total[-1], end_id, np.uint32)
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        ids[np.repeat(at, size) + within] = self.ids[np.repeat(start, size) + within]
        return ids, total


# One tokenizer per worker process, kept with its words from task to task.
word_tokens = lru_cache(1)(WordTokens)


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces a document of so many tokens is cut into."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest > capacity // TAIL_PARTS:
        pieces.append(capacity // -(-capacity // rest))
        rest -= pieces[-1]
    return pieces + [rest] * (rest > 0)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    words = word_tokens(tokenizer)
    for batch in batches:
        ids = batch.column(0)
        for row, end, data, offsets in text_chunks(batch.column(1)):
            tokens, first = words.encode(data, offsets, end_id)
            raw = memoryview(tokens.astype("<u4").view(np.uint8))
            doc, start, length, crc = [], [], [], []
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                at = a
                for n in cut(b - a, capacity):
                    doc.append(i)
                    start.append(at - a)
                    length.append(n)
                    crc.append(zlib.crc32(raw[4 * at:4 * (at + n)]))
                    at += n
            yield pa.record_batch({"id": ids[row:end].take(pa.array(doc, pa.int64())), "start": pa.array(start, pa.int64()),
                                   "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                                   "doc_tokens": np.diff(first)[np.array(doc, np.int64)]})


def _best_fit(length: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece: longest first, each into the fullest sequence that has room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = np.zeros(capacity + 1, bool)
    out, made = np.zeros(len(length), np.int64), 0
    for i in np.argsort(-length, kind="stable").tolist():
        n = int(length[i])
        step = int(np.argmax(filled[n:]))
        left = n + step
        if filled[left]:
            out[i] = room[left].pop()
            filled[left] = bool(room[left])
        else:
            out[i], left, made = made, capacity, made + 1
        if left - n:
            room[left - n].append(int(out[i]))
            filled[left - n] = True
    return out


def _offsets(sequence: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Tokens before each piece in its sequence; pieces of a sequence are next to each other."""
    before = np.cumsum(length) - length
    fresh = np.ones(len(sequence), bool)
    fresh[1:] = sequence[1:] != sequence[:-1]
    return before - before[fresh][np.cumsum(fresh) - 1]


def _fill(batches: Iterator[pa.RecordBatch], capacity: int, turn: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Pieces with sequence and offset; those left over have none, unless this is the last round."""
    base, rest = (turn << 58) + (TaskContext.get().partitionId() << 36), None

    def placed(order: np.ndarray, sequence: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield from (pieces.take(pa.array(order)).append_column("sequence_id", pa.array(base + sequence))
                    .append_column("offset", pa.array(_offsets(sequence, length[order])))
                    .combine_chunks().to_batches())

    for batch in batches:
        pieces = pa.Table.from_batches([batch])
        pieces = pieces if rest is None else pa.concat_tables([rest, pieces])
        length = pieces["length"].to_numpy()
        order = np.argsort(capacity // length, kind="stable")
        parts = (capacity // length)[order]
        first = np.searchsorted(parts, parts)
        count = np.searchsorted(parts, parts, "right") - first
        rank = np.arange(len(parts)) - first
        full = rank < count - count % parts
        sequence = np.cumsum(full & (rank % parts == 0)) - 1
        yield from placed(order[full], sequence[full])
        base += int(sequence[-1]) + 1 if len(sequence) else 0
        rest = pieces.take(pa.array(order[~full]))
    if rest is not None and len(rest):
        pieces, length = rest, rest["length"].to_numpy()
        if last:
            sequence = _best_fit(length, capacity)
            order = np.argsort(sequence, kind="stable")
            yield from placed(order, sequence[order])
        else:
            none = pa.nulls(len(rest), pa.int64())
            yield from rest.append_column("sequence_id", none).append_column("offset", none).combine_chunks().to_batches()


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    tokenizer is the path of a word-level tokenizers file that every executor can
    read. A document's tokens are its text's ids and end_id. Columns: id_col, start (tokens of
    the document before the piece), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset (tokens before the piece in its sequence).

    A null or empty text is end_id alone. Rows with a null or repeated id are packed like any other.
    Other columns are ignored.
    """
    save = work_tables(docs.sparkSession, "packing")
    columns = "id long, start long, length long, ids_crc32 long, doc_tokens long"
    left = save(docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        lambda b: _pieces(b, tokenizer, capacity, end_id), columns), "pieces")
    placed, turn = [], 0
    while True:
        tasks = -(-left.count() // (ROUND_PIECES * capacity)) if turn else None
        last = tasks is not None and tasks <= 1
        dealt = left if tasks is None else left.repartition(max(1, tasks))
        done = save(dealt.mapInArrow(lambda b, t=turn, end=last: _fill(b, capacity, t, end),
                                     columns + ", sequence_id long, offset long"), f"round{turn}")
        placed.append(done.where("sequence_id is not null"))
        if last:
            break
        left, turn = done.where("sequence_id is null").select(left.columns), turn + 1
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("id", id_col)
