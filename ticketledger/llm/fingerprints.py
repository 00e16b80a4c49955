"""Threshold-scaled fingerprints of documents: every shingle hash below a fixed share of the hash range.

Whether a hash is kept depends on the hash alone. So the fingerprint of two
texts together is the union of theirs, and the share of one text's shingles
that another holds can be estimated even when one is far longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables
from ticketledger.llm.text_columns import bind, word_array

SHINGLE_WORDS = 5
SHARE = 0.25


def _limit(share: float) -> int:
    """The largest hash that belongs to the lowest `share` of the range."""
    return int(-2 ** 63 + share * 2 ** 64) if share < 1 else 2 ** 63 - 1


def _lowest(hashes: Column, share: float) -> Column:
    """The hashes up to the limit, or the lowest one if none is."""
    return bind(F.filter(hashes, lambda x: x <= _limit(share)), lambda low: F.when(
        (F.size(low) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(F.sort_array(F.array_distinct(low))))


def fingerprint(text: Column, n: int = SHINGLE_WORDS, share: float = SHARE) -> Column:
    """Sorted 64-bit hashes of the text's n-word shingles that fall in the lowest `share` of the range.

    A text with fewer words is one shingle. If no hash is low enough, the lowest
    one is kept, so only a text without words has an empty fingerprint. Equal
    texts have equal fingerprints.
    """
    def shingles(h: Column) -> Column:
        return (F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
                .when(F.size(h) < n, F.array(F.xxhash64(h)))
                .otherwise(F.transform(F.sequence(F.lit(0), F.size(h) - n),
                                       lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(n)]))))

    return bind(bind(F.transform(word_array(text), lambda w: F.xxhash64(w)), shingles), lambda s: _lowest(s, share))


def merged(a: Column, b: Column, share: float = SHARE) -> Column:
    """The fingerprint of two texts together (shingles across their seam aside), given the share both were made with."""
    return bind(F.array_union(a, b), lambda both: _lowest(both, share))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1; texts without words are alike."""
    shared, union = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(shared / F.greatest(union, F.lit(1)))


def containment(a: Column, b: Column, share: float = SHARE) -> Column:
    """Estimated share of a's shingles that b holds, 0 to 1; a text without words is held by any.

    Null, for unknown, if none of a's hashes is below the limit: a longer text doesn't keep the one
    that stands in for them, whether it holds that shingle or not. Equal fingerprints hold each other.
    """
    return (F.when((F.size(a) == 0) | (a == b), 1.0)
            .when(F.get(a, F.lit(0)) <= _limit(share), F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1))))


def as_text(sketch: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(sketch, lambda x: F.hex(x)), " ")


def _next_ids(sizes: DataFrame, save) -> DataFrame:
    """Rows of (id, third) with next_id, the next smaller id; the smallest leads to the largest.

    Ids are dealt out by range, so each task orders its own stretch, and only the
    stretches' largest ids are ordered together.
    """
    ids = save(sizes.repartitionByRange(F.desc("id")).withColumn("stretch", F.spark_partition_id()), "ids")
    heads = ids.groupBy("stretch").agg(F.max("id").alias("head"))
    every = Window.orderBy(F.desc("head"))
    after = heads.select("stretch", F.coalesce(F.lead("head").over(every), F.max("head").over(Window.partitionBy())).alias("after"))
    within = Window.partitionBy("stretch").orderBy(F.desc("id"))
    return (ids.withColumn("next_id", F.lead("id").over(within)).join(F.broadcast(after), "stretch")
            .select("id", "third", F.coalesce("next_id", "after").alias("next_id")))


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited version, to show how well they tell edits from strangers.

    The edited text has its last third of characters replaced by as many from the
    start of the next document (in descending order of id; the first follows the
    last), or by all of it if that is shorter.

    Returns id_col, n_chars, edited_text, sketch, edited_sketch and next_sketch (arrays of
    hashes; next_sketch is empty without a next document). A null text counts as empty. A row with a null id has no next document: its last
    third is only cut off. Rows that repeat an id each come back; as a next document, one of them counts.
    Other columns are ignored.
    """
    save = work_tables(docs.sparkSession, "edit-fingerprints")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    # Both joins below take the texts by id, so Spark moves them once.
    named = texts.where("id is not null")
    sizes = named.groupBy("id").agg(F.max(third).alias("third"))
    wanted = _next_ids(sizes, save).select(F.col("id").alias("to"), "third", F.col("next_id").alias("id"))
    given = (named.join(wanted, "id")
             .select(F.col("to").alias("id"), F.expr("left(text, third)").alias("given"),
                     fingerprint(F.col("text")).alias("next_sketch"))
             .dropDuplicates(["id"]))
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"),
                      F.coalesce(F.expr("left(given, cast(floor(length(text) / 3) as int))"), F.lit("")))
    alone = texts.where("id is null").select("*", F.lit(None).cast("string").alias("given"),
                                             F.lit(None).cast("array<bigint>").alias("next_sketch"))
    return (named.join(given, "id", "left").unionByName(alone)
            .select("id", "text", edited.alias("edited_text"), "next_sketch")
            .select(F.col("id").alias(id_col), F.length("text").cast("long").alias("n_chars"), "edited_text",
                    fingerprint(F.col("text")).alias("sketch"), fingerprint(F.col("edited_text")).alias("edited_sketch"),
                    F.coalesce("next_sketch", F.array().cast("array<bigint>")).alias("next_sketch")))
