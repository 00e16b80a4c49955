"""Hard negatives for embedding training, found with Fagin's threshold algorithm.

An anchor's positives are the most similar vectors of its own label. A hard negative
of a positive has another label and a score just below the positive's. Scores are integer inner
products, so ties are real and the result doesn't depend on the order of additions.

Each block of vectors keeps a sorted list of its values per dimension. For an anchor the
lists are read from the top where its component is positive and from the bottom where it is negative.
Vectors met that way are scored in full. No vector that none of the lists has shown yet can
score more than the anchor's product with the values read last, the threshold. An anchor is done with a
block once its threshold lies strictly below the last score that each of its windows still needs
(Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2003).

In many dimensions the lists soon have shown most of a block. What is left is then scored at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables

# Anchors that one pass over the vectors serves; their vectors and windows are broadcast.
PASS_ANCHORS = 16_384
FIRST_DEPTH = 16
SCORED_ANCHORS = 128
LOWEST = -(1 << 62)
MAX_EXACT = 1 << 53

FOUND = "anchor long, positive long, positive_score long, id long, score long"


class Windows:
    """The best k vectors of each window. A window belongs to an anchor and takes scores from low to high.

    anchors holds id, label and vector arrays; windows holds anchor (its place there, in ascending order), low, high,
    positive and positive_score arrays. Every anchor has a window.
    """

    def __init__(self, anchors: dict[str, np.ndarray], windows: dict[str, np.ndarray], same_label: bool, k: int):
        self.ids, self.labels, self.vectors = anchors["id"], anchors["label"], anchors["vector"]
        self.windows, self.same_label, self.k = windows, same_label, k
        self.low, self.high = windows["low"].copy(), windows["high"]
        self.first = np.searchsorted(windows["anchor"], np.arange(len(self.ids) + 1))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.low)

    def needed(self) -> np.ndarray:
        """The least score by which a vector could still enter a window of each anchor."""
        return np.minimum.reduceat(self.low, self.first[:-1])

    def offer(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take the best of these vectors. The low end of a full window rises to its last score."""
        for w in range(self.first[anchor], self.first[anchor + 1]):
            known, points = self.best[w]
            fits = np.flatnonzero((scores >= self.low[w]) & (scores <= self.high[w]))
            fits = fits[~np.isin(ids[fits], known)]
            if len(fits):
                known, points = np.append(known, ids[fits]), np.append(points, scores[fits].astype(np.int64))
                order = np.lexsort((known, -points))[:self.k]
                self.best[w] = known[order], points[order]
                if len(order) == self.k:
                    self.low[w] = points[order[-1]]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.best]
        owner = self.ids[self.windows["anchor"]]
        columns = (owner, self.windows["positive"], self.windows["positive_score"])
        return pa.record_batch([pa.array(np.repeat(c, sizes)) for c in columns]
                               + [pa.array(np.concatenate([b[part] for b in self.best])) for part in (0, 1)],
                               names=["anchor", "positive", "positive_score", "id", "score"])


def search_block(found: Windows, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
    """Offer a block's vectors to the windows; returns how many scores that took."""
    size, dims = vectors.shape
    largest = [int(np.abs(m).max(initial=0)) for m in (vectors, found.vectors)]
    exact = np.float64 if largest[0] * largest[1] * dims < MAX_EXACT else np.int64
    block, anchors = vectors.astype(exact), found.vectors.astype(exact)
    order = np.argsort(vectors, axis=0, kind="stable")

    depths = [0]
    while max(FIRST_DEPTH, 4 * depths[-1]) * dims < size:
        depths.append(max(FIRST_DEPTH, 4 * depths[-1]))
    # The values read last at each depth, from the top and from the bottom of the lists.
    last, column = np.maximum(np.array(depths) - 1, 0), np.arange(dims)
    threshold = (np.maximum(anchors, 0) @ block[order[size - 1 - last], column].T
                 + np.minimum(anchors, 0) @ block[order[last], column].T)
    # No score in a window exceeds this, so reading can't end before the threshold is below it.
    length = lambda m: np.sqrt((m.astype(np.float64) ** 2).sum(axis=1))
    most = np.minimum(length(anchors) * length(block).max() + 1, np.maximum.reduceat(found.high, found.first[:-1]))

    def offer(a: int, rows: np.ndarray, scores: np.ndarray) -> None:
        fits = ((labels[rows] == found.labels[a]) == found.same_label) & (ids[rows] != found.ids[a])
        found.offer(a, ids[rows[fits]], scores[fits])

    scored = 0
    active = np.flatnonzero(threshold[:, 0] >= found.needed())
    for step, depth in list(enumerate(depths))[1:]:
        for a in active[threshold[active, step] < most[active]].tolist():
            met = np.unique(np.append(order[size - depth:, anchors[a] > 0], order[:depth, anchors[a] < 0]))
            offer(a, met, block[met] @ anchors[a])
            scored += len(met)
        active = active[threshold[active, step] >= found.needed()[active]]
    for start in range(0, len(active), SCORED_ANCHORS):
        part = active[start:start + SCORED_ANCHORS]
        scores, needed = anchors[part] @ block.T, found.needed()
        scored += scores.size
        for a, row in zip(part.tolist(), scores):
            rows = np.flatnonzero(row >= needed[a])
            offer(a, rows, row[rows])
    return scored


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _search(batches: Iterator[pa.RecordBatch], found: Windows) -> Iterator[pa.RecordBatch]:
    """The best vectors of a task's rows for every window."""
    for batch in batches:
        if len(batch):
            search_block(found, batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2)))
    yield found.rows()


def _best(found: DataFrame, k: int) -> DataFrame:
    """The best k of each window over all tasks, ranked from 1. Each task gave k rows at most."""
    window = ("anchor", "positive", "positive_score")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, k)
    return (found.groupBy(*window).agg(ranked.alias("best")).select(*window, F.posexplode("best").alias("at", "b"))
            .select(*window, (F.col("at") + 1).alias("rank"), F.col("b.id").alias("id"), (-F.col("b.minus")).alias("score")))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 5,
                        percent: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows where is_anchor holds.

    A vector's components are multiplied by scale and rounded down; scores are inner products of the
    results. An anchor's positives are its best other vectors of its label. A positive's negatives are the best
    vectors of other labels whose score lies within percent of the positive's. Equal scores go by the smaller id.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Of rows that repeat an id one counts, that with the least label and vector. Shorter vectors count as if
    zeros followed. Other columns are ignored.
    """
    spark = rows.sparkSession
    save = work_tables(spark, "hard-negatives")
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    clean = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
             .select(F.col(id_col).cast("long").alias("id"), F.struct(
                 F.col(label_col).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row"))
             .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    vectors = save(clean, "vectors")
    dims, anchors = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if("anchor")).first()
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), dims - F.size("vector"))).alias("vector")
    table = vectors.select("id", "label", padded)

    def search(queries: dict[str, np.ndarray], windows: dict[str, np.ndarray], same: bool, k: int, name: str) -> DataFrame:
        shared = spark.sparkContext.broadcast(Windows(queries, windows, same, k))
        return save(_best(table.mapInArrow(lambda b: _search(b, shared.value), FOUND), k), name)

    out = spark.createDataFrame([], "anchor long, positive long, positive_score long, rank int, id long, score long")
    passes = -(-anchors // PASS_ANCHORS) if dims else 0
    for turn in range(passes):
        # A bounded number of anchors; all passes together serve every anchor.
        part = (vectors.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn)
                .select("id", "label", padded).orderBy("id").toArrow().combine_chunks())
        if not len(part):
            continue
        queries = {"id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "vector": _matrix(part["vector"].chunk(0))}
        each = np.full(len(part), 0, np.int64)
        own = search(queries, {"anchor": np.arange(len(part)), "low": each + LOWEST, "high": each - LOWEST,
                               "positive": each, "positive_score": each}, True, positives, f"positives{turn}")
        pairs = own.orderBy("anchor", "rank").toArrow()
        score = pairs["score"].to_numpy()
        # Percentages of a score, rounded into the window, without numbers much larger than the score.
        hundreds, rest = score // 100, score % 100
        low = percent[0] * hundreds - (-percent[0] * rest // 100)
        high = percent[1] * hundreds + percent[1] * rest // 100
        use = low <= high
        kept, place = np.unique(np.searchsorted(queries["id"], pairs["anchor"].to_numpy()[use]), return_inverse=True)
        if len(kept):
            out = out.unionByName(search(
                {name: values[kept] for name, values in queries.items()},
                {"anchor": place, "low": low[use], "high": high[use], "positive": pairs["id"].to_numpy()[use],
                 "positive_score": score[use]}, False, negatives, f"negatives{turn}"))
    return out.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                      F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
