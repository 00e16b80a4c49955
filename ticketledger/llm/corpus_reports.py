"""The corpus operators applied to the tables of a data folder.

Every function takes a Spark session and the folder and returns a DataFrame
with one row per document or piece of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.llm.fingerprints import as_text, edit_fingerprints, likeness
from ticketledger.llm.jaccard_join import similar_documents
from ticketledger.llm.line_dedup import remove_repeated_lines
from ticketledger.llm.line_frequency import quality_verdicts
from ticketledger.llm.packing import pack_documents
from ticketledger.llm.pair_encoding import decode_ids, encode_texts
from ticketledger.llm.personal_data import find_personal_data, span_list
from ticketledger.llm.source_mix import mix_sources
from ticketledger.llm.substring_dedup import remove_repeated_passages
from ticketledger.llm.tables import read_corpus
from ticketledger.llm.toxicity import score_toxicity, train_toxicity


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, compared with those of an edited version and of the next document."""
    return edit_fingerprints(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and symbol measures of each document, whether the quality rules keep it, and a digest of its text without frequent lines."""
    judged = quality_verdicts(read_corpus(spark, data_dir, "documents"))
    return judged.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size and a digest of what remains once passages of earlier documents are removed."""
    kept = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer's file.
    """
    return pack_documents(read_corpus(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document. A fifth of the documents, by a checksum of the id, is held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without runs of lines that stand earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_corpus(spark, data_dir, "documents"), n=3, threshold=0.9)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text that they decode to.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer's file.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_ids(encode_texts(read_corpus(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
