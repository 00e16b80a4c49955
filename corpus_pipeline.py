"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. run writes every
stage's result as a table and hands it to the next. All but the last return
documents with their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.llm.jaccard_join import similar_documents
from ticketledger.llm.line_dedup import drop_lines, line_count, repeated_lines
from ticketledger.llm.packing import pack_documents
from ticketledger.llm.source_mix import mix_sources
from ticketledger.llm.tables import free_name, join_decisions, read_corpus, work_tables
from ticketledger.llm.toxicity import score_toxicity, train_toxicity


def _decided(spark: SparkSession, decisions: DataFrame) -> DataFrame:
    """A stage's decisions as a table, so that Spark knows their size before it joins them with the texts."""
    return work_tables(spark, "corpus-decisions")(decisions, "decisions")


def _keyed(docs: DataFrame, *columns: str) -> tuple[DataFrame, str]:
    """The documents with a hash of these columns as their key, so that rows without an id, or with a shared one, are told apart."""
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.xxhash64(*columns)), key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic.

    Every row is judged by its own text, also those with null or repeated ids.
    """
    model = train_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    keyed, key = _keyed(docs, "doc_id", "text")
    toxic = _decided(spark, score_toxicity(keyed, model, key).where("score >= 0.5").select(key))
    return join_decisions(keyed, toxic, key, "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one holds; those with nothing else go.

    Rows without an id keep all their lines. Rows that repeat an id must repeat its text; each loses the same lines.
    """
    places = free_name(docs, "gone")
    text, gone = F.col("text"), F.col(places)
    return (join_decisions(docs, repeated_lines(docs).withColumnRenamed("gone", places), "doc_id", "left")
            .where(gone.isNull() | (F.size(gone) < line_count(text)))
            .withColumn("text", drop_lines(text, gone))
            .withColumn("n_chars", F.when(gone.isNull(), F.col("n_chars")).otherwise(F.length("text")))
            .select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents without an id come after all others (ids are below 2^62). Of rows that repeat both id and text
    one stays. Different texts must not share an id: they would stay or go together.
    """
    row_id = free_name(docs, "row_id")
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed, key = _keyed(docs.withColumn(row_id, F.coalesce("doc_id", from_text)), row_id, "text")
    copies = _decided(spark, similar_documents(keyed, row_id).where(F.col(row_id) != F.col("component_id")).select(row_id))
    repeated = _decided(spark, keyed.groupBy(key).count().where("count > 1").select(key))
    # Only repeated rows are grouped.
    single = join_decisions(keyed, repeated, key, "left_anti")
    firsts = join_decisions(keyed, repeated, key, "left_semi").dropDuplicates([key])
    return join_decisions(single.unionByName(firsts), copies, row_id, "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them.

    Rows that repeat id, source and text are taken alike. Rows without an id, or of different sources or texts, are decided one by one.
    """
    copies, copy = free_name(docs, "copies"), free_name(docs, "copy")
    keyed, key = _keyed(docs, "doc_id", "source", "text")
    taken = _decided(spark, mix_sources(keyed, key).where("copies > 0").select(key, F.col("copies").cast("int").alias(copies)).distinct())
    return keyed.join(taken, key).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last stage's table."""
    save = work_tables(spark, "corpus-pipeline")
    docs = read_corpus(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save(stage(spark, docs, data_dir), f"stage{number}")
    return docs
