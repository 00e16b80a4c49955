"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs by rank gives each prefix of a word one encoding, and so one last
token. That token is the only vocabulary entry at the end of the prefix that fits
what stands before it: the encoding of the prefix it leaves must end in a token
that is compatible with it. An automaton over the vocabulary finds all entries that are
suffixes of each prefix in one pass over the word, whatever its length. The
word's ids are read by following the last tokens back from its end.

Two tokens are compatible if merging their joint text gives the two back. Until some merge
crosses the border between them, each side goes through the same steps as alone.
So it suffices to look up the pairs of parts that meet at the border.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = 1 << 60
# Symbols that end a word are moved to this plane, so that they differ from the same ones within it.
END_PLANE = 0x10000
CACHED_WORDS = 200_000
CACHED_BYTES = 100
BATCH_TEXTS = 500


class _Pairs(dict):
    """Answers for pairs of tokens, remembered up to a limit."""

    def __init__(self, answer: Callable[[int, int], bool]):
        super().__init__()
        self.answer = answer

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[pair] = found = self.answer(*pair)
        return found


class PairVocabulary(dict):
    """Ids of words as little-endian 32-bit numbers, by the word's UTF-8 bytes.

    path is a byte-level BPE file of the tokenizers library whose tokens never cross white
    space. Its own normalizer and splitting rules are applied to each word.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")):
            raise ValueError(f"{path} is no plain BPE vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError(f"{path} has added tokens with rules of their own")
        self.added = {t["content"]: t["id"] for t in added}
        names = "|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or r"(?!)"
        self.added_pattern = re.compile(names)
        # Words with added tokens, or white space other than the kinds that separate words here, go one by one.
        self.special = re.compile(rf"[^\S ]|{names}")
        # The same rules without a vocabulary load in no time.
        bare = spec | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.rules = Tokenizer.from_str(json.dumps(bare))
        self._read_merges(model)
        self.compatible = _Pairs(self._meet)
        self.piece_ids = lru_cache(CACHED_WORDS)(self.encode_piece)
        self.older: dict[bytes, bytes] = {}

    def _read_merges(self, model: dict) -> None:
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.ends_words = bool(end)
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        symbols = {i: token for token, i in vocab.items() if len(token) == 1}
        if end:
            symbols |= {i: chr(ord(token[0]) + END_PLANE) for token, i in vocab.items() if token[1:] == end}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, merged = vocab[left], vocab[right], vocab[left + right]
            if merged in symbols or a not in symbols or b not in symbols:
                raise ValueError(f"merge {rank} gives a known token or uses one that comes later")
            self.ranks[a, b] = rank
            self.parts[merged] = (a, b, rank)
            symbols[merged] = symbols[a] + symbols[b]
        self.suffixes = ahocorasick.Automaton()
        sound: set[int] = set()
        for i, text in symbols.items():
            # A token that merging its own text doesn't give can't occur.
            a, b, _ = self.parts.get(i, (i, i, 0))
            if i not in self.parts or (a in sound and b in sound and self._meet(a, b, (a, b))):
                sound.add(i)
                self.suffixes.add_word(text, (i, len(text)))
        self.suffixes.make_automaton()

    def _border(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The parts of a token that touch its left (0) or right (1) border, and the rank that ends each."""
        until = NEVER
        while True:
            yield token, until
            if token not in self.parts:
                return
            until = self.parts[token][2]
            token = self.parts[token][side]

    def _meet(self, a: int, b: int, but: tuple[int, int] | None = None) -> bool:
        """Whether no merge crosses the border between a and b, other than the given one."""
        right = list(self._border(b, 0))
        for x, x_until in self._border(a, 1):
            for y, y_until in right:
                rank = self.ranks.get((x, y))
                # Of equal pairs the leftmost merges first.
                if rank is not None and rank < x_until and rank <= y_until and (x, y) != but:
                    return False
        return True

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece that tokens don't cross, in the vocabulary's byte characters."""
        if self.ends_words:
            piece = piece[:-1] + chr(ord(piece[-1]) + END_PLANE)
        # The last token of each prefix and how long it is; a length of 0 means that none is known yet.
        last, sizes, compatible = [0] * len(piece), [0] * len(piece), self.compatible
        for at, (token, size) in self.suffixes.iter(piece):
            if not sizes[at] and (at < size or compatible[last[at - size], token]):
                last[at], sizes[at] = token, size
        ids, at = [], len(piece) - 1
        while at >= 0:
            ids.append(last[at].to_bytes(4, "little"))
            at -= sizes[at]
        return b"".join(ids[::-1])

    def _plain(self, text: str) -> bytes:
        pieces = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text)) if text else []
        return b"".join([self.piece_ids(piece) for piece, _ in pieces])

    def __missing__(self, word: bytes) -> bytes:
        text, at, ids = word.decode(), 0, []
        for found in self.added_pattern.finditer(text):
            ids += [self._plain(text[at:found.start()]), self.added[found.group()].to_bytes(4, "little")]
            at = found.end()
        return b"".join(ids) + self._plain(text[at:])

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words. The rules run over all of them at a time, as calls cost more than words."""
        known = words & self.older.keys()
        self.update(zip(known, map(self.older.get, known)))
        new = [w for w in words - known if len(w) <= CACHED_BYTES]
        text = b" ".join(new).decode()
        if self.special.search(text):
            for word in [w for w in new if self.special.search(w.decode())]:
                self[word] = self.__missing__(word)
            new = [w for w in new if w not in self]
            text = b" ".join(new).decode()
        if new:
            joined = self.rules.normalizer.normalize_str(text)
            pieces, spans = zip(*self.rules.pre_tokenizer.pre_tokenize_str(joined))
            ids = list(map(self.piece_ids, pieces))
            starts = np.cumsum([0] + [len(w) + 1 for w in joined.split(" ")])
            first = np.searchsorted([start for start, _ in spans], starts).tolist()
            self.update((w, ids[a] if b - a == 1 else b"".join(ids[a:b])) for w, a, b in zip(new, first, first[1:]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of texts that are given in UTF-8."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        split = [t.split() for t in texts]
        self.learn(set().union(*split) - self.keys())
        return [b"".join(map(self.__getitem__, words)) for words in split]


def token_names(path: str) -> dict[int, str]:
    """The text of each id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode(ids: bytes, names: dict[int, str]) -> str:
    """The tokens' names with a space between them, as the library gives for files without a decoder."""
    return " ".join([name for name in map(names.get, np.frombuffer(ids, "<u4").tolist()) if name is not None])


# One vocabulary per worker process, kept with its words from task to task.
vocabulary, names_of = lru_cache(1)(PairVocabulary), lru_cache(1)(token_names)


def _by_text(batches: Iterator[pa.RecordBatch], keep: int, name: str, use: Callable[[list[bytes]], list], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The first columns of each batch, as many as keep says, and what use makes of the last one."""
    for batch in batches:
        for row in range(0, len(batch), BATCH_TEXTS):
            part = batch.slice(row, BATCH_TEXTS)
            values = [x or b"" for x in part.column(part.num_columns - 1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([*part.columns[:keep], pa.array(use(values), kind)], names=[*part.schema.names[:keep], name])


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    return _by_text(batches, 1, "ids", vocabulary(path).encode, pa.binary())


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    names = names_of(path)
    return _by_text(batches, 2, "text", lambda values: [decode(x, names) for x in values], pa.string())


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids: (id_col, ids), ids as little-endian 32-bit numbers.

    tokenizer is the path of a file that every executor can read; see PairVocabulary. A null or
    blank text has no ids. Rows with a null or repeated id are encoded like any other. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(lambda b: _encode(b, tokenizer), "id long, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of token ids from encode_texts: (id_col, ids, text).

    Null ids give an empty text, and so do numbers that the vocabulary lacks.
    """
    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
    return (rows.mapInArrow(lambda b: _decode(b, tokenizer), "id long, ids binary, text string")
            .withColumnRenamed("id", id_col))
