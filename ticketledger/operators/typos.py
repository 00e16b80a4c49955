"""Numbers one wrong digit or one swap of neighbouring digits apart, found without comparing all pairs.

Two such numbers agree outside a block of five digits. So numbers first meet by the digits
outside each of their blocks, which leaves almost every number on its own. Where some do meet,
they meet again by everything but one digit, or by everything but the order of two neighbours. What a
key leaves open bounds its group: 100,000 numbers for a block, ten for a digit and two for a swap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.operators.skew import skew_join

# Each block owns four digits and reaches one further, so that every pair of neighbours lies in one.
OWNED = 4


def _masked(digits: Column, at: Column, size: int) -> Column:
    """The digits with up to size of them, from place at (counted from 0), replaced by question marks."""
    return F.concat(F.substring(digits, F.lit(1), at), F.repeat(F.lit("?"), F.least(F.lit(size), F.length(digits) - at)),
                    F.substring(digits, at + size + 1, F.lit(20)))


def slip_pairs(numbers: DataFrame, column: str) -> DataFrame:
    """(number, other, slip) for all pairs of different positive numbers one slip apart, number being the lower.

    slip is 'digit' or 'swap'. Both numbers have equally many digits.
    """
    digits, at, i = F.col("digits"), F.col("at"), F.col("i")
    values = numbers.where(F.col(column) > 0).select(F.col(column).cast("string").alias("digits")).distinct()
    blocks = values.select("digits", F.explode(F.sequence(F.lit(0), F.length(digits) - 1, F.lit(OWNED))).alias("at"))
    near = (blocks.groupBy("at", _masked(digits, at, OWNED + 1).alias("rest")).agg(F.collect_list("digits").alias("near"))
            .where(F.size("near") > 1).select("at", F.explode("near").alias("digits")))
    places = near.select("digits", F.explode(F.sequence(at, F.least(at + OWNED, F.length(digits)) - 1)).alias("i"))
    one, two = F.substring(digits, i + 1, F.lit(1)), F.substring(digits, i + 2, F.lit(1))
    # Of two neighbours only their order is left open.
    unordered = F.concat(F.substring(digits, F.lit(1), i), F.lit("<"), F.least(one, two), F.greatest(one, two), F.lit(">"),
                         F.substring(digits, i + 3, F.lit(20)))
    keys = F.array(F.struct(F.lit("digit").alias("slip"), _masked(digits, i, 1).alias("rest")),
                   F.struct(F.lit("swap").alias("slip"), F.when((two != "") & (one != two), unordered).alias("rest")))
    groups = (places.select("digits", F.inline(keys)).where("rest IS NOT NULL").groupBy("slip", "rest")
              .agg(F.array_sort(F.collect_set(F.col("digits").cast("bigint"))).alias("n")).where(F.size("n") > 1))
    pairs = F.flatten(F.transform("n", lambda a, k: F.transform(
        F.slice("n", k + 2, F.size("n")), lambda b: F.struct(a.alias("number"), b.alias("other")))))
    return groups.select("slip", F.inline(pairs)).select("number", "other", "slip")


def barcode_typo_candidates(barcodes: DataFrame) -> DataFrame:
    """Pairs of barcodes one slip apart, and whether some order holds both."""
    pairs = slip_pairs(barcodes, "barcode").select(F.col("number").alias("barcode"), F.col("other").alias("other_barcode"), "slip")
    sold = barcodes.where("barcode > 0 AND order_id IS NOT NULL").select("barcode", "order_id").distinct()
    # A barcode is in few pairs but may be in many orders.
    firsts = skew_join(sold, pairs, ["barcode"])
    shared = (skew_join(sold.withColumnRenamed("barcode", "other_barcode"), firsts.drop("slip"), ["other_barcode", "order_id"])
              .select("barcode", "other_barcode").distinct().withColumn("same_order", F.lit(True)))
    return (pairs.join(shared, ["barcode", "other_barcode"], "left")
            .select("barcode", "other_barcode", "slip", F.coalesce("same_order", F.lit(False)).alias("same_order")))
