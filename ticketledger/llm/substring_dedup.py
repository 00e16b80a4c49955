"""Removal of long passages that an earlier document holds, found by recompression.

Recompression parses texts into ever longer symbols: a run of equal words gets
one name, then adjacent pairs of symbols get one name, round after round. Which
symbols pair up follows from their names alone, and names are hashes, so every
task parses equal passages alike, apart from a few symbols at their edges.

The parse records for each symbol its context: the words that led to it. Where
a context lies inside a window, every copy of the window holds the same symbol.
So each window elects the least-named such symbol, and only elected contexts
are compared across documents: about one for fifteen words. A window without
one stands for itself. Windows whose elected context occurs in one document only
are settled; the rest are verified by the hash of the whole window.

Names have 64 bits. A window is only removed when both its elected context and
itself match, which chance does to fewer than one in 10^7 windows of 10^13 words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables
from ticketledger.llm.words import Words, find_words, mix, span_hashes, text_chunks, windows

ROUNDS = 8
LONG_SYMBOL = 12
_FAR = 1 << 40


def _contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each top-level symbol's context, in text order."""
    n = len(words.hashes)
    edge = np.zeros(n + 1, bool)
    edge[words.first] = True
    # Runs: the words around a run decide where it ends, so they belong to its context.
    fresh = edge[:-1].copy()
    fresh[1:] |= words.hashes[1:] != words.hashes[:-1]
    start = np.flatnonzero(fresh)
    end = np.append(start[1:], n)
    size = end - start
    name = np.where(size > 1, mix(words.hashes[start] + size.astype(np.uint64)), words.hashes[start])
    left = np.where(edge[start], start - _FAR, start - 1)
    right = np.where(edge[end], end + _FAR, end + 1)
    opens, closes = edge[start], edge[end]
    for turn in range(ROUNDS):
        short = size < LONG_SYMBOL
        odd = (mix(name + np.uint64(turn * 2 + 1)) & np.uint64(1)).astype(bool)
        head, tail = short & odd, short & ~odd
        pair = np.zeros(len(name), bool)
        pair[:-1] = head[:-1] & tail[1:] & ~closes[:-1]
        second = np.zeros(len(name), bool)
        second[1:] = pair[:-1]
        # A symbol that stayed single did so because of the neighbour it could have joined.
        after = np.append(right[1:], 0)
        before = np.append(0, left[:-1])
        new_right = np.where(head, np.maximum(right, np.where(closes, right + _FAR, after)), right)
        new_left = np.where(tail & ~second, np.minimum(left, np.where(opens, left - _FAR, before)), left)
        at = np.flatnonzero(pair)
        name[at] = mix(name[at] * np.uint64(3) + name[at + 1])
        size[at] += size[at + 1]
        closes[at] = closes[at + 1]
        keep = ~second
        name, size, opens, closes = name[keep], size[keep], opens[keep], closes[keep]
        left, right = new_left[keep], new_right[keep]
    return left, right


@dataclass
class Elected:
    """Windows of a chunk, the context each one elects, and the contexts' names by text."""

    starts: np.ndarray
    hashes: np.ndarray
    context: np.ndarray
    names: np.ndarray
    first: np.ndarray


def elect(words: Words, window: int) -> Elected:
    starts, hashes = windows(words, window)
    left, right = _contexts(words)
    fits = right - left <= window
    left, right = left[fits], right[fits]
    names = span_hashes(words.hashes, left, right)
    low, high = np.searchsorted(left, starts), np.searchsorted(right, starts + window, "right")
    # Neighbouring windows mostly hold the same contexts: elect once for each stretch of them.
    turn = np.ones(len(starts), bool)
    turn[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    a, b = low[turn], high[turn]
    best = np.where(b > a, a, len(names))
    least = np.append(names, np.uint64(2 ** 64 - 1))[best]
    for step in range(1, int((b - a).max(initial=0))):
        at = np.minimum(a + step, len(names) - 1)
        better = (a + step < b) & (names[at] < least)
        best = np.where(better, at, best)
        least = np.where(better, names[at], least)
    elected = best[np.cumsum(turn) - 1] if len(starts) else starts
    alone = elected == len(names)
    elected = np.where(alone, len(names) + starts, elected)
    names = np.concatenate((names, np.zeros(len(words.hashes), np.uint64)))
    names[elected[alone]] = hashes[alone]
    used = np.zeros(len(names), bool)
    used[elected] = True
    used = np.flatnonzero(used)
    word = np.where(used < len(left), np.append(left, 0)[np.minimum(used, len(left))], used - len(left))
    text = np.searchsorted(words.first, word, "right") - 1
    order = np.argsort(text, kind="stable")
    rank = np.zeros(len(names), np.int64)
    rank[used[order]] = np.arange(len(used))
    return Elected(starts, hashes, rank[elected], names[used[order]],
                   np.searchsorted(text[order], np.arange(len(words.first))))


def _list(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(first.astype(np.int32), values)


def _scan(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            words = find_words(data, offsets)
            found = elect(words, window)
            name = [span_hashes(h, words.first[:-1], words.first[1:]).view(np.int64)
                    for h in (words.hashes, mix(words.hashes))]
            yield pa.record_batch({"id": batch.column(0)[row:end], "n_words": words.counts,
                                   "name_a": name[0], "name_b": name[1],
                                   "contexts": _list(found.names.view(np.int64), found.first)})


def _open_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows whose elected context is also in another document."""
    for batch in batches:
        ids, shared = batch.column(0).to_numpy(), batch.column(2)
        for row, end, data, offsets in text_chunks(batch.column(1)):
            words = find_words(data, offsets)
            found = elect(words, window)
            part = shared[row:end]
            base = np.repeat(found.first[:-1], part.value_lengths().to_numpy())
            open_ = np.zeros(len(found.names), bool)
            open_[base + part.flatten().to_numpy()] = True
            at = np.flatnonzero(open_[found.context])
            text = np.searchsorted(words.first, found.starts[at], "right") - 1
            yield pa.record_batch({"window": found.hashes[at].view(np.int64), "id": ids[row:end][text],
                                   "at": (found.starts[at] - words.first[text]).astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, total, kept = [], [], []
        for text, copied, starts in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3)):
            words = (text.as_py() or b"").split()
            total.append(len(words))
            if copied.as_py() and len(words) >= window:
                words = []
            elif starts.is_valid:
                edges = np.zeros(len(words) + 1, np.int32)
                at = starts.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                words = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch({"id": batch.column(0), "n_words": pa.array(total, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()),
                               "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50) -> DataFrame:
    """Each document without its repeated passages: (id_col, n_words, n_removed, kept_text).

    A word (a run of characters other than space and U+0009 to U+000D) goes when it
    lies in a run of `window` words of one document that also stands in a document
    with a smaller id. Passages are judged on the input texts. kept_text joins the
    remaining words by single spaces.

    A null text has no words. A row with a null id keeps all its words and takes none
    from others. Rows that repeat an id must repeat its text too; each comes back, and
    they don't count as copies of each other. Other columns are ignored.
    """
    save = work_tables(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scanned = save(texts.where("id is not null").mapInArrow(
        lambda b: _scan(b, window), "id long, n_words long, name_a long, name_b long, contexts array<long>"), "scanned")
    # Of documents with the same words, the first stands for all; the others go whole.
    name = ["n_words", "name_a", "name_b"]
    firsts = (scanned.where(F.col("n_words") >= window).groupBy(*name).agg(F.min("id").alias("least")))
    copies = save(scanned.select("id", *name).join(firsts, name).where("id > least").select("id").distinct(), "copies")
    seen = (scanned.join(copies, "id", "left_anti")
            .select("id", F.posexplode("contexts").alias("ordinal", "context")))
    # Both joins below meet a table, so that Spark can split the rows of a frequent passage over tasks.
    shared = save(seen.groupBy("context").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                  .where("low < high").select("context"), "shared")
    suspects = seen.join(shared, "context").groupBy("id").agg(F.collect_set("ordinal").alias("ordinals"))
    open_windows = save(texts.join(suspects, "id").select("id", "text", "ordinals").mapInArrow(
        lambda b: _open_windows(b, window), "window long, id long, at int"), "windows")
    owners = save(open_windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("high"))
                  .where("owner < high").select("window", "owner"), "owners")
    repeated = (open_windows.join(owners, "window").where("id > owner")
                .groupBy("id").agg(F.collect_set("at").alias("starts")))
    marks = repeated.join(copies.withColumn("copied", F.lit(True)), "id", "full")
    return (texts.join(marks, "id", "left").select("id", "text", "copied", "starts")
            .mapInArrow(lambda b: _cut(b, window), "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
