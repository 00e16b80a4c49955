"""Documents linked by the Jaccard similarity of their word shingles, as a blocked sparse matrix product.

Rows of the matrix are documents, columns are shingles. The product of the
matrix with its transpose holds the number of shingles that two documents
share; a pair counts as a link when that reaches the bound that follows from
the two set sizes. Most of the product is never computed:

1. Documents with equal sets become one row, which stands for all of them.
2. Shingles are ranked from rare to common, by counts per hash bucket over all
   documents. Of two sets that are similar enough, the few rarest shingles (the
   prefixes) overlap, so only these are shuffled. Prefixes are half as long again
   as one common shingle needs, so links have more than one. Their shingles are then counted exactly: a document
   whose prefix is its own, but for fewer shingles than a link has, is settled. Any ranking gives
   the same links, a good one settles more.
3. Documents of similar set size that share a prefix shingle belong to the block
   led by the least id among them. A large block is cut into tiles of bounded size, and each
   tile multiplies its part of the matrix and keeps a spanning forest of its links.

Every pair above the threshold meets in a tile, and no list of pairs is made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables
from ticketledger.llm.words import find_words, mix, sets_by_text, shingles, text_chunks
from ticketledger.operators.graph import connected_components

BUCKETS = 1 << 20
SLICE = 1 << 12
TILE_DOCUMENTS = 512
TILE_SHINGLES = 1 << 20


def _count_buckets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            _, hashes = shingles(find_words(data, offsets, lower=True), n)
            counts += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    yield pa.record_batch({"slice": np.arange(BUCKETS // SLICE), "counts": [c.tobytes() for c in counts.reshape(-1, SLICE)]})


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.record_batch({"slice": pa.array(total, pa.int64()),
                           "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})


def _levels(texts: DataFrame, n: int) -> np.ndarray:
    """How common each hash bucket's shingles are, on a fine logarithmic scale that fits in 16 bits."""
    schema = "slice long, counts binary"
    rows = (texts.mapInArrow(lambda b: _count_buckets(b, n), schema)
            .repartition("slice").mapInArrow(_sum_slices, schema).collect())  # BUCKETS counts, whatever the input
    counts = np.zeros(BUCKETS)
    for r in rows:
        counts[r.slice * SLICE:(r.slice + 1) * SLICE] = np.frombuffer(r.counts, np.int64)
    return (np.log2(counts + 1) * 1000).astype(np.uint16)


def _describe(batches: Iterator[pa.RecordBatch], n: int, threshold: Fraction, levels) -> Iterator[pa.RecordBatch]:
    """Each document's set size, two sums that name the set, and its rarest shingles."""
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            text, hashes = shingles(find_words(data, offsets, lower=True), n)
            ranked = levels.value[(hashes % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64) << np.uint64(48)
            values, first = sets_by_text(text, ranked | (hashes >> np.uint64(16)), end - row)
            sizes = np.diff(first)
            total = np.zeros((2, len(values) + 1), np.uint64)
            np.cumsum(mix(values), out=total[0, 1:])
            np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=total[1, 1:])
            names = (total[:, first[1:]] - total[:, first[:-1]]).view(np.int64)
            least = -(-sizes * threshold.numerator // threshold.denominator)
            prefix = sizes - least + 1
            prefix = np.minimum(prefix + prefix // 2, sizes)
            # The smallest set that can link with this one has the smallest prefix, and so the smallest reserve.
            spare = (least + -least * threshold.numerator // threshold.denominator + 1) // 2
            at = np.arange(prefix.sum()) - np.repeat(np.cumsum(prefix) - prefix - first[:-1], prefix)
            yield pa.record_batch({
                "id": batch.column(0)[row:end], "n_shingles": sizes, "name_a": names[0], "name_b": names[1], "spare": spare,
                "prefix": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(prefix))).astype(np.int32),
                                                   values[at].view(np.int64))})


def _forest(hashes: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each set of a tile, the first set of its linked group: overlap counts by matrix product."""
    sizes = np.array([len(h) for h in hashes])
    row = np.repeat(np.arange(len(hashes)), sizes)
    _, column, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    shared = counts > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(hashes), len(hashes)))
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(hashes), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = overlap * threshold.denominator >= union * threshold.numerator
    np.fill_diagonal(linked, True)
    group = np.arange(len(hashes))
    while True:
        least = np.where(linked, group[None, :], len(hashes)).min(axis=1)
        if (least == group).all():
            return group
        group = least


def _link_tiles(batches: Iterator[pa.RecordBatch], n: int, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Links within each tile. Rows arrive sorted by tile, so only the last tile of a batch waits for the next."""
    rest = None

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, tile = rows["id"].to_numpy(), rows["tile"].to_numpy()
        sets = []
        for row, end, data, offsets in text_chunks(rows["text"]):
            values, first = sets_by_text(*shingles(find_words(data, offsets, lower=True), n), end - row)
            sets += [values[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
        root = np.concatenate([a + _forest(sets[a:b], threshold) for a, b in zip(cuts[:-1], cuts[1:]) if b > a])
        found = ids != ids[root]
        return pa.record_batch({"a": ids[found], "b": ids[root][found]})

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        tile = rows["tile"].to_numpy()
        whole = int(np.argmax(tile == tile[-1])) if len(tile) else 0
        rest = rows.slice(whole)
        if whole:
            yield links(rows.slice(0, whole))
    if rest is not None and len(rest):
        yield links(rest)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every row's set size and group: (id_col, n_shingles, component_id).

    Words are runs of characters other than space and U+0009 to U+000D, with
    A-Z lower-cased. A text's set holds its distinct shingles of n words; a text
    with fewer words is one shingle. Two documents link when their sets' Jaccard
    similarity reaches the threshold, and component_id is the least id that links lead to.

    A null or wordless text has an empty set, links with nothing and is its own
    component. Rows with the same id are one document to the links, and each comes
    back. Rows with a null id make no links. Ids are integers; other columns are ignored.
    """
    spark, share = docs.sparkSession, Fraction(str(threshold))
    save = work_tables(spark, "similar-documents")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    levels = spark.sparkContext.broadcast(_levels(texts.select("text"), n))
    described = save(texts.mapInArrow(
        lambda b: _describe(b, n, share, levels),
        "id long, n_shingles long, name_a long, name_b long, spare long, prefix array<long>"), "described")

    name = ["n_shingles", "name_a", "name_b"]
    known = described.where("id is not null and n_shingles > 0")
    firsts = save(known.groupBy(*name).agg(F.min("id").alias("first")), "firsts")
    copies = save(known.select("id", *name).join(firsts, name).where("id > first").select("id").distinct(), "copies")
    distinct = known.join(copies, "id", "left_anti")
    # As tables, the grouped sides of these joins let Spark split the rows of a frequent shingle over tasks.
    entries = distinct.select("id", F.explode("prefix").alias("shingle"))
    common = save(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common")
    found = entries.join(common, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    # Sizes that allow a link differ by one class at most; a little slack covers rounding.
    size_class = F.floor(F.log("n_shingles") / max(1e-9, -1.001 * math.log(threshold)))
    entries = save(distinct.select("id", "n_shingles", "spare").distinct().join(found, "id").where(F.size("found") > F.col("spare"))
                   .select("id", "n_shingles", F.explode(F.transform(
                       F.slice("found", F.lit(1), (F.size("found") - F.col("spare")).cast("int")),
                       lambda x: x["shingle"])).alias("shingle")), "entries")
    entries = entries.withColumn("size_class", F.explode(F.array(size_class, size_class + 1)))
    ends = [F.min("id").alias("lead"), F.max("id").alias("last")]
    leads = save(entries.groupBy("shingle", "size_class").agg(*ends).where("lead < last").drop("last"), "leads")
    blocks = save(entries.join(leads, ["shingle", "size_class"]).select("lead", "id", "n_shingles").distinct(), "blocks")
    parts = (blocks.groupBy("lead").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_shingles").alias("size"))
             .select("lead", F.greatest(F.ceil(F.col("rows") / TILE_DOCUMENTS),
                                        F.ceil(F.col("size") / TILE_SHINGLES)).alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    tiles = (blocks.join(parts, "lead")
             .select("lead", "id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("id", F.xxhash64("lead", F.least("part", "other"), F.greatest("part", "other")).alias("tile")))
    # The list of tiles grows with the corpus, so it is never broadcast, not even when it is small.
    links = save(texts.join(tiles.hint("merge"), "id").repartition("tile").sortWithinPartitions("tile", "id")
                 .mapInArrow(lambda b: _link_tiles(b, n, share), "a long, b long"), "links")
    groups = connected_components(links)

    found = save(firsts.join(groups.withColumnRenamed("node", "first"), "first", "left")
                 .select(*name, F.coalesce("component", "first").alias("component_id")), "found")
    return (described.join(found, name, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
