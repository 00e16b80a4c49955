"""Mixing sources to target weights by balanced (cube method) sampling.

Each source gets a target size, and so a number of copies per document: a whole
part, and a fraction that is the probability of one more copy. The cube method
(Deville and Tille, "Efficient balanced sampling: the cube method", 2004) turns
these probabilities into 0 or 1 while it keeps two totals where they are: the
number of documents and the number of words. It moves three documents at a time
along the one direction that changes neither total, until one of them is decided.

Every group of documents runs this on its own and leaves at most two undecided.
These meet in the next level's groups, so a source of any size ends in one small
group. Settling its last two leaves a gap to the word total, as they may be large. That is the landing problem: the gap
is closed by changing the decision on the few documents that fit it best. Where a source has very few, every choice of them is tried.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables
from ticketledger.llm.text_columns import word_count

GROUP_DOCUMENTS = 10_000
MAX_COPIES = 3
# Up to so many documents, all their combinations are compared.
FEW_DOCUMENTS = 12
_EDGE = 1e-9


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, target) from rows with source and size.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn, and
    share the size of all documents. A target stops at MAX_COPIES times its source's
    size; the others share what is left by weight. There is one row per source, which a single task orders.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    sources = (sources.withColumn("weight", F.pmod(rank - 1, F.lit(3)) + 1)
               .withColumn("cap", F.col("source_size") * float(MAX_COPIES)))
    # In order of cap per weight, the sources that reach their cap come first.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    here, every = order.rowsBetween(Window.currentRow, Window.unboundedFollowing), Window.partitionBy()
    before = F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    sources = sources.withColumn("level", (F.sum("source_size").over(every) - before) / F.sum("weight").over(here))
    open_ = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("cap") / F.col("weight"))
    level = F.min_by("level", open_).over(every)
    return sources.select("source", "source_size", F.least(
        "cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def flight(size: np.ndarray, chance: np.ndarray, seed: int) -> np.ndarray:
    """Move chances to 0 or 1 with their sum and their sum weighted by size unchanged. Up to two stay undecided."""
    draw = np.random.Generator(np.random.PCG64(seed)).random(len(size)).tolist()
    z, p = size.astype(float).tolist(), chance.astype(float).tolist()
    turn, active = 0, []
    for i in range(len(z)):
        if _EDGE < p[i] < 1 - _EDGE:
            active.append(i)
        while len(active) == 3:
            a, b, c = active
            move = (z[b] - z[c], z[c] - z[a], z[a] - z[b])
            if move == (0.0, 0.0, 0.0):
                move = (1.0, -1.0, 0.0)
            up = min(((1 - p[k]) if u > 0 else p[k]) / abs(u) for k, u in zip(active, move) if u)
            down = min((p[k] if u > 0 else (1 - p[k])) / abs(u) for k, u in zip(active, move) if u)
            step = up if draw[turn] * (up + down) < down else -down
            turn += 1
            for k, u in zip(active, move):
                p[k] += step * u
            active = [k for k in active if _EDGE < p[k] < 1 - _EDGE]
    out = np.array(p)
    return np.where(out < 2 * _EDGE, 0.0, np.where(out > 1 - 2 * _EDGE, 1.0, out))


def land(size: np.ndarray, chance: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Settle the last open chances, and change free decisions as long as that brings the total size closer to its target."""
    taken = np.round(chance)
    few = np.flatnonzero(free)
    if len(few) <= FEW_DOCUMENTS:
        choices = (np.arange(1 << len(few))[:, None] >> np.arange(len(few))) & 1
        apart = np.abs((choices - chance[few]) @ size[few])
        taken[few] = choices[np.lexsort((np.abs((choices - taken[few])).sum(axis=1), np.round(apart, 6)))[0]]
        return taken
    gap = float(size @ (chance - taken))
    while True:
        # Taking a document closes a positive gap, leaving one out a negative gap.
        fits = np.flatnonzero(free & (taken == (gap < 0)) & (size < 2 * abs(gap)))
        if not len(fits):
            return taken
        best = fits[np.argmin(np.abs(size[fits] - abs(gap)))]
        gap += size[best] * (1 if gap < 0 else -1)
        taken[best] = 1 - taken[best]


def _decide(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["turn", "id"], ignore_index=True)
    size, chance = rows["size"].to_numpy(), rows["chance"].to_numpy()
    moved = flight(size, chance, int(rows["turn"].iloc[0]) & (2 ** 63 - 1))
    rows["chance"] = land(size, moved, (chance > 0) & (chance < 1)) if rows["groups"].iloc[0] == 1 else moved
    return rows[["id", "source", "size", "chance"]]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: (id_col, size, source_size, target, copies).

    size is the document's number of words (runs of characters other than space and
    U+0009 to U+000D; a null text has none), target the words its source should give.
    The same input gives the same mix, however it is partitioned.

    Documents without words are taken as often as their source's whole part says. Rows that
    repeat an id are taken alike, as one document of their joint size. A row with a null id takes the
    whole part too, without a further copy. Other columns are ignored.
    """
    save = work_tables(docs.sparkSession, "source-mix")
    sized = save(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                             word_count(F.col(text_col)).alias("size")), "sized")
    targets = save(source_targets(sized), "targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = (targets.withColumnRenamed("source", "of").withColumn("whole", F.floor(copies))
             .withColumn("chance", copies - F.floor(copies)))
    of_source = F.col("source").eqNullSafe(F.col("of"))

    units = sized.where("id is not null and size > 0").groupBy("id", "source").agg(F.sum("size").alias("size"))
    open_ = units.join(rates, of_source).where(f"chance > {_EDGE}").select("id", "source", "size", "chance")
    extra, level = None, 0
    while True:
        groups = F.ceil(F.count(F.lit(1)) / GROUP_DOCUMENTS).alias("groups")
        counts = open_.groupBy(F.col("source").alias("of")).agg(groups)
        dealt = (open_.join(counts, of_source).withColumn("turn", F.xxhash64(F.lit(level), "id"))
                 .select("id", "source", "size", "chance", "groups", "turn", F.pmod("turn", "groups").alias("part")))
        done = save(dealt.groupBy("source", "part").applyInPandas(
            _decide, "id long, source string, size long, chance double"), f"level{level}")
        chosen = done.where("chance = 1").select(F.col("id").alias("taken"), F.col("source").alias("from"), F.lit(1).alias("extra"))
        extra = chosen if extra is None else extra.unionByName(chosen)
        open_, level = done.where("chance > 0 and chance < 1"), level + 1
        if open_.isEmpty():
            break
    taken = (F.col("id") == F.col("taken")) & F.col("source").eqNullSafe(F.col("from"))
    return (sized.join(rates, of_source).join(extra, taken, "left")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies")))
