"""Words of many texts at once: positions and 64-bit hashes, computed with numpy inside a task.

A word is a run of characters other than space and U+0009 to U+000D. These are
single bytes in UTF-8, so words can be found in the encoded bytes of an Arrow
string column without decoding a single text. Hashes depend on the word alone,
so every task gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first n powers of an odd base, modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each span, from one running sum over all values."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(n), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(n + 1, pow(_BASE, -1, 1 << 64))[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and first[i]:first[i + 1] as the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def joined(self, keep: np.ndarray | None = None) -> Iterator[bytes]:
        """Each text's kept words, joined by one space."""
        size = self.ends - self.starts + 1
        chosen = np.arange(len(size)) if keep is None else np.flatnonzero(keep)
        size = size[chosen]
        ends = np.cumsum(size)
        shift = np.repeat(self.starts[chosen] - (ends - size), size)
        at = np.arange(len(shift)) + shift
        last = ends - 1
        at[last] = 0
        out = self.data[at] if len(at) else self.data[:0].copy()
        out[last] = 32
        raw = out.tobytes()
        bounds = np.concatenate(([0], ends))[np.searchsorted(chosen, self.first)]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield raw[a:max(a, b - 1)]


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about size bytes: (first row, end row, bytes, offsets).

    A null counts as an empty text. A text longer than size is a range of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]; lower treats A-Z as a-z in the hashes."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~_SPACE[data]
    after = np.empty(len(data) + 1, bool)
    after[0] = after[-1] = False
    after[1:-1] = inside[:-1]
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    before = np.empty(len(data) + 1, bool)
    before[-1] = False
    before[:-1] = inside
    before[offsets] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    hashes = span_hashes((_BYTE_LOWER if lower else _BYTE)[data], starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of n words that lies in one text."""
    last = np.repeat(words.first[1:], words.counts)
    starts = np.arange(len(words.hashes))
    starts = starts[starts + n <= last]
    return starts, span_hashes(words.hashes, starts, starts + n)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every n-word shingle; a shorter text with words is one shingle as a whole."""
    starts, hashes = windows(words, n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    text = np.concatenate((np.searchsorted(words.first, starts, "right") - 1, short))
    return text, np.concatenate((hashes, span_hashes(words.hashes, words.first[short], words.first[short + 1])))


def sets_by_text(text: np.ndarray, values: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, ascending: all values, and where each text's begin and end."""
    order = np.argsort(values)
    order = order[np.argsort(text[order].astype(np.uint16 if texts < 1 << 16 else np.int64), kind="stable")]
    text, values = text[order], values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[fresh], np.searchsorted(text[fresh], np.arange(texts + 1))
