"""Removal of repeated runs of lines, found by winnowing.

Each document is a sequence of line hashes. From every few neighbouring pairs of
lines the least hash is kept as a fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003), so any run of
min_lines lines has one, whichever document it stands in. Fingerprints that occur
more than once mark where runs may repeat. From these places matches are extended both ways: every run of
min_lines lines around them is compared by its own hash, and the later copies go.

A long paragraph is a single line, so a passage may repeat without filling min_lines
lines. Shorter runs therefore count too once they hold min_words words. They are so few
that each is its own fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import join_decisions, work_tables

PAIR = 2


def _lines(text: Column) -> Column:
    """(at, hash, words) of a text's lines that hold more than white space, compared without case and spacing."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        i.alias("at"), F.btrim(F.regexp_replace(F.lower(x), r"[ \t-\r]+", " ")).alias("line")))
    return F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash"), F.size(F.split(x["line"], " ")).alias("words")))


def _runs(lines: Column, n: int) -> Column:
    """Hash of every run of n lines."""
    return F.when(F.size(lines) >= n, F.transform(F.sequence(F.lit(0), F.size(lines) - n), lambda i: F.xxhash64(
        *[F.get(lines, i + k)["hash"] for k in range(n)]))).otherwise(F.array().cast("array<bigint>"))


def _wordy_runs(lines: str, n: int, min_words: int) -> Column:
    """(at, size, run) of every run of n lines that holds min_words words: its first line, n and its hash."""
    part = lambda i, name: [F.get(lines, i + k)[name] for k in range(n)]
    # The sum is null, and the run left out, where fewer than n lines remain.
    starts = F.filter(F.transform(lines, lambda x, i: i), lambda i: sum(part(i, "words")) >= min_words)
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(n).alias("size"), F.xxhash64(*part(i, "hash")).alias("run")))


def line_count(text: Column) -> Column:
    """How many lines hold more than white space."""
    return F.coalesce(F.size(_lines(text)), F.lit(0)).cast("long")


def drop_lines(text: Column, gone: Column) -> Column:
    """The text without the lines at the given places; all of it for a null list."""
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(gone, i))
    return F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 3,
                   min_words: int = 50) -> DataFrame:
    """(id_col, gone) for documents with repeated lines: the places, from 0, of the lines to drop; see remove_repeated_lines."""
    save = work_tables(docs.sparkSession, "repeated-lines")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lines = save(texts.where("id is not null and text is not null").select("id", _lines(F.col("text")).alias("lines"))
                 .groupBy("id").agg(F.first("lines").alias("lines")), "lines")

    pairs = lines.where(F.size("lines") >= min_lines).select("id", "lines", _runs(F.col("lines"), PAIR).alias("pairs"))
    window = min_lines - PAIR + 1
    least = lambda i: F.array_min(F.slice("pairs", i + 1, window))
    prints = pairs.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size("pairs") - window), least)).alias("at", "fingerprint"))
    # One row for each time the least hash changes; at is the first run of lines it stands for.
    common = save(prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint"), "fingerprints")
    suspects = prints.join(common, "fingerprint").groupBy("id").agg(F.collect_set("at").alias("starts"))

    wordy = (lines.select("id", F.explode(F.concat(*[_wordy_runs("lines", n, min_words) for n in range(1, min_lines)])).alias("r"))
             .select("id", "r.*"))
    runs = save(lines.join(suspects, "id").select("id", "starts", _runs(F.col("lines"), min_lines).alias("runs"))
                .select("id", "runs", F.explode("starts").alias("at"))
                .select("id", "at", F.lit(min_lines).alias("size"), F.get("runs", F.col("at")).alias("run"))
                .unionByName(wordy), "runs")
    owners = save(runs.groupBy("run").agg(F.min(F.struct("id", "at")).alias("owner"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select("run", "owner"), "owners")
    later = (runs.join(owners, "run").where(F.struct("id", "at") > F.col("owner"))
             .groupBy("id").agg(F.collect_set(F.struct("at", "size")).alias("later")))
    covered = F.array_distinct(F.flatten(F.transform("later", lambda p: F.transform(
        F.slice("lines", p["at"] + 1, p["size"]), lambda x: x["at"]))))
    return save(lines.join(later, "id").select(F.col("id").alias(id_col), covered.alias("gone")), "gone")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 3,
                          min_words: int = 50) -> DataFrame:
    """Each document without its repeated lines: (id_col, n_lines, n_removed, kept_text).

    A line goes when it lies in a run of lines that also stands earlier and has min_lines
    lines (2 at least) or min_words words. Earlier means in a
    document with a smaller id, or further up in the same one. Blank lines don't count
    and stay. Lines are compared without case and spacing, and are judged on the input texts.

    A null text stays null and has no lines. A row with a null id keeps all its lines. Rows that
    repeat an id must repeat its text; they count as one document, and each comes back. Other columns are ignored.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    return (join_decisions(texts, repeated_lines(docs, id_col, text_col, min_lines, min_words), id_col, "left")
            .select(id_col, line_count(text).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                    drop_lines(text, F.col("gone")).alias("kept_text")))
