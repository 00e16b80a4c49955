"""Quality rules: repetition within a document, and lines that many documents of a host share.

A host's boilerplate (menus, notices, licences) shows as lines that many of its
documents hold. Such lines go, and a document that has little else is depleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import split_by_keys, work_tables
from ticketledger.llm.text_columns import SPACE, bind, word_array

SYMBOLS = "#*$%&|<>"
MAX_DOCUMENTS = 10
MIN_LEFT = 0.3


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    def positions(found: Column) -> Column:
        """Starts of the windows that occur again, from windows sorted by hash."""
        return F.sort_array(F.transform(
            F.filter(found, lambda x, i: (F.get(found, i - 1)["h"] == x["h"]) | (F.get(found, i + 1)["h"] == x["h"])),
            lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    triples = F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + k) for k in range(3)]).alias("h"), i.alias("at"))))
    return F.coalesce(bind(bind(F.sort_array(triples), positions), covered), F.lit(0).cast("bigint"))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the text (a null has none)."""
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return (docs.withColumn("_words", word_array(F.col(text_col)))
            .withColumns({
                "n_words": F.size("_words").cast("bigint"),
                "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
                "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
                "n_repeat_words": repeated_words(F.col("_words")),
            }).drop("_words"))


def _even(line: Column) -> Column:
    """A line in lower case, with digits as 0 and spacing evened out."""
    return F.btrim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), r"[ \t-\r]+", " "))


def frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                   max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(id_col, frequent, line_words, left_words) of documents with frequent lines: the hashes of these, and the words with and without them.

    Lines are compared in lower case, with digits as 0 and spacing evened out. A
    line is frequent when more than max_documents documents with different texts
    hold it on one host; exact copies count once. It goes from all of these but the first (by id).
    """
    lines = work_tables(docs.sparkSession, "line-frequency")(docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                     F.xxhash64(text_col).alias("copy"), F.explode(F.split(text_col, "\n")).alias("line"))
             .select("id", "host", "copy", _even(F.col("line")).alias("line")).where("line != ''")
             .select("id", "host", "copy", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("words")), "lines")
    frequent = (lines.groupBy("host", "line", "copy").agg(F.min("id").alias("first"))
                .groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("first"))
                .where(F.col("documents") > max_documents).select("host", "line", "first"))
    gone = (lines.join(frequent, ["host", "line"]).where("id != first")
            .groupBy("id").agg(F.collect_set("line").alias("frequent"), F.sum("words").alias("gone")))
    total = lines.groupBy("id").agg(F.sum("words").alias("line_words"))
    return total.join(gone, "id").select(F.col("id").alias(id_col), "frequent", "line_words",
                                         (F.col("line_words") - F.col("gone")).alias("left_words"))


def _depleted(min_left: float) -> Column:
    return F.col("left_words") < min_left * F.col("line_words")


def depleted_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                       max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """(id_col, line_words, left_words) of documents that keep less than min_left of their words without frequent_lines."""
    return frequent_lines(docs, id_col, text_col, host_col, max_documents).where(_depleted(min_left)).drop("frequent")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Each document's measures, whether they fail the basic rules (base_failed), whether it is kept, and its kept_text.

    A document fails with fewer than min_words words, or when more than max_repeated
    of them are repeated. It is also not kept when it is depleted (depleted_documents).
    kept_text is the text without its frequent_lines, also for documents that are not kept.

    A null text has no words and fails. A null host counts as one without a name. A row with
    a null id is judged by the basic rules alone. Rows that repeat an id each come back, and their lines count together.
    """
    marks = work_tables(docs.sparkSession, "quality")(frequent_lines(docs, id_col, text_col, host_col).select(
        F.col(id_col).alias("id"), "frequent", _depleted(MIN_LEFT).alias("depleted")), "marks")
    # Only texts that may hold frequent lines move to meet the list of them.
    near, far = split_by_keys(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), marks, "id")
    measured = text_measures(near.join(marks, "id", "left").unionByName(far, allowMissingColumns=True))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("frequent", F.xxhash64(_even(line))))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("depleted", F.lit(False)))
            .withColumn("kept_text", F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .drop("text", "frequent", "depleted").withColumnRenamed("id", id_col))
