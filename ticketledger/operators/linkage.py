"""Record linkage: contact cards that probably belong to one person.

Cards are compared only if they agree in at least two details, so there are few pairs for each card. A
comparison is a short list of levels, one per detail. How much each level says is learned from the table
itself by expectation maximisation over the counts of these lists (Fellegi and Sunter, "A theory for
record linkage", 1969; Winkler, "Using the EM algorithm for weight computation", 1988). Pairs come in three
kinds: cards of one person, of relatives who share a household, and of strangers who agree by chance.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.session import new_run_dir

# Levels of a comparison: 0 if one side is null, which says nothing, then from different to equal.
UNKNOWN, DIFFERENT, CLOSE, SAME = range(4)
DETAILS = ("first_name", "surname", "email", "phone", "postcode", "born_on")
KINDS = ("person", "relatives", "strangers")

# Expected shares of different, close and equal values by kind of pair. Learning starts here, and they count
# as much as PRIOR_PAIRS pairs, so that a small table doesn't lead astray.
EXPECTED = {
    "person": {"first_name": (0.02, 0.13, 0.85), "surname": (0.08, 0.12, 0.8), "email": (0.2, 0.0, 0.8),
               "phone": (0.25, 0.0, 0.75), "postcode": (0.2, 0.0, 0.8), "born_on": (0.02, 0.08, 0.9)},
    "relatives": {"first_name": (0.93, 0.05, 0.02), "surname": (0.05, 0.05, 0.9), "email": (0.99, 0.0, 0.01),
                  "phone": (0.1, 0.0, 0.9), "postcode": (0.05, 0.0, 0.95), "born_on": (0.95, 0.04, 0.01)},
    "strangers": {"first_name": (0.5, 0.05, 0.45), "surname": (0.45, 0.05, 0.5), "email": (0.99, 0.0, 0.01),
                  "phone": (0.97, 0.0, 0.03), "postcode": (0.8, 0.0, 0.2), "born_on": (0.4, 0.1, 0.5)},
}
PRIOR_PAIRS = 50
ROUNDS = 100


def comparable_cards(cards: DataFrame) -> DataFrame:
    """Cards with names split and in order, and no case, white space or separators; empty details are null."""
    name = F.lower(F.trim(F.regexp_replace("full_name", r"(?U)\s+", " ")))
    name = F.when(name.contains(","), F.concat_ws(" ", F.trim(F.regexp_extract(name, "^[^,]*,(.*)$", 1)),
                                                  F.trim(F.regexp_extract(name, "^([^,]*),", 1)))).otherwise(name)
    bare = lambda column, drop: F.nullif(F.lower(F.regexp_replace(column, drop, "")), F.lit(""))
    return cards.select(
        F.col("contact_id").alias("id"), F.nullif(F.regexp_extract(name, r"^(\S+) ", 1), F.lit("")).alias("first_name"),
        F.nullif(F.regexp_extract(name, r"(?:^\S+ )?(.*)$", 1), F.lit("")).alias("surname"), bare("email", r"(?U)\s").alias("email"),
        bare("phone", r"[^0-9+]").alias("phone"), bare("postcode", r"(?U)\s").alias("postcode"), "born_on")


def _same(a: Column, b: Column, name: str) -> Column:
    return F.when(a[name].isNull() | b[name].isNull(), UNKNOWN).when(a[name] == b[name], SAME).otherwise(DIFFERENT)


def _name_level(a: Column, b: Column, name: str) -> Column:
    """Close names differ in one letter or the order of letters, or one is the other's initial or a part of it."""
    x, y = F.regexp_replace(a[name], r"\.", ""), F.regexp_replace(b[name], r"\.", "")
    letters = lambda text: F.array_sort(F.split(text, ""))
    part = x.startswith(y) | y.startswith(x) | x.endswith(y) | y.endswith(x)
    close = part | (F.levenshtein(x, y, 1) >= 0) | (letters(x) == letters(y))
    level = _same(a, b, name)
    return F.when((level == DIFFERENT) & close, CLOSE).otherwise(level)


def _date_level(a: Column, b: Column) -> Column:
    """Close dates agree in two of year, month and day."""
    agree = sum((part(a["born_on"]) == part(b["born_on"])).cast("int") for part in (F.year, F.month, F.day))
    level = _same(a, b, "born_on")
    return F.when((level == DIFFERENT) & (agree == 2), CLOSE).otherwise(level)


def compared_pairs(cards: DataFrame) -> DataFrame:
    """(id, other, levels) once for every two cards that agree in two details at least, id being the lower."""
    shared = ("email", "phone", "postcode", "born_on", "first_name", "surname")
    # Equal names alone make no pair: many people share a name.
    keys = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(
        F.lit(f"{a} {b}").alias("of"), F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b")))
        for a, b in itertools.combinations(shared, 2) if (a, b) != ("first_name", "surname")]
    card = F.struct("id", *DETAILS)
    groups = (cards.select(card.alias("card"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
              .groupBy("key").agg(F.array_sort(F.collect_list("card")).alias("cards")).where(F.size("cards") > 1))
    a, b = F.col("a"), F.col("b")
    levels = [_name_level(a, b, "first_name"), _name_level(a, b, "surname"), *[_same(a, b, n) for n in ("email", "phone", "postcode")],
              _date_level(a, b)]
    return (groups.select("cards", F.posexplode("cards").alias("at", "a"))
            .select("a", F.explode(F.slice("cards", F.col("at") + 2, F.size("cards"))).alias("b"))
            .select(F.col("a.id").alias("id"), F.col("b.id").alias("other"), F.array(*levels).alias("levels"))
            .dropDuplicates(["id", "other"]))


def match_probabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a pair with each pattern of levels is one person, learned from how often the patterns occur."""
    prior = np.array([[EXPECTED[kind][d] for d in DETAILS] for kind in KINDS]) + 1e-4
    prior /= prior.sum(axis=2, keepdims=True)
    share, chance = np.full(len(KINDS), 1 / len(KINDS)), prior
    for _ in range(ROUNDS):
        likely = np.tile(np.log(share), (len(patterns), 1))
        for d in range(len(DETAILS)):
            known = patterns[:, d] != UNKNOWN
            likely[known] += np.log(chance[:, d, patterns[known, d] - 1]).T
        kind = np.exp(likely - likely.max(axis=1, keepdims=True))
        kind /= kind.sum(axis=1, keepdims=True)
        weight = kind * counts[:, None]
        share = (weight.sum(axis=0) + PRIOR_PAIRS / len(KINDS)) / (counts.sum() + PRIOR_PAIRS)
        chance = PRIOR_PAIRS * prior
        for d, level in itertools.product(range(len(DETAILS)), (DIFFERENT, CLOSE, SAME)):
            chance[:, d, level - 1] += weight[patterns[:, d] == level].sum(axis=0)
        chance = chance / chance.sum(axis=2, keepdims=True)
    return kind[:, 0]


def same_person(cards: DataFrame) -> DataFrame:
    """(contact_id, other_contact_id, probability) for cards that are more likely one person's than not.

    The compared pairs are written once to the session's shared folder. The driver only sees how often each
    pattern of levels occurs, at most a few thousand numbers whatever the table's size.
    """
    spark, path = cards.sparkSession, new_run_dir(cards.sparkSession, "compared-cards")
    compared_pairs(comparable_cards(cards)).write.parquet(path)
    pairs = spark.read.schema("id long, other long, levels array<int>").parquet(path)
    found = pairs.groupBy("levels").count().collect()
    if not found:
        return spark.createDataFrame([], "contact_id long, other_contact_id long, probability double")
    patterns = np.array([r["levels"] for r in found])
    chance = match_probabilities(patterns, np.array([r["count"] for r in found], float))
    learned = spark.createDataFrame([(r["levels"], float(p)) for r, p in zip(found, chance) if p > 0.5] or [([], 0.0)],
                                    "levels array<int>, probability double")
    return (pairs.join(F.broadcast(learned), "levels")
            .select(F.col("id").alias("contact_id"), F.col("other").alias("other_contact_id"), "probability"))
