"""Reports over the calendar: stored daily summaries, unusual days, and totals with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.functions.formatting import utc_date, utc_month
from ticketledger.operators.skew import skew_join

# Sketches of 2^14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
PERIODS = ("day", "week", "month", "quarter", "year")
UNUSUAL = 4.5


def daily_summaries(barcodes: DataFrame) -> DataFrame:
    """(day, sketch): one mergeable sketch of the distinct non-null barcodes issued on each UTC date."""
    return (barcodes.where("barcode IS NOT NULL").groupBy(utc_date("issued_at").alias("day"))
            .agg(F.hll_sketch_agg("barcode", SKETCH_BITS).alias("sketch")))


def merged_summaries(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Stored daily summaries with those of a later delivery added, again one per day."""
    return stored.unionByName(delivery).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct barcodes of every day, week (from Monday), month, quarter and year, from daily summaries."""
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("first_day"))
                                 for p in PERIODS])).alias("p")
    return (summaries.select("sketch", period).groupBy("p.period", "p.first_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_barcodes")))


def issuance_anomalies(barcodes: DataFrame) -> DataFrame:
    """Barcodes issued on each UTC date, the usual number for its weekday, and whether the date is unusual.

    The usual number is the weekday's median. A date is unusual if it differs from that by more than
    UNUSUAL times the median difference. Dates without barcodes count as well; there are as many rows as dates.
    """
    counts = barcodes.groupBy(utc_date("issued_at").alias("day")).agg(F.count(F.lit(1)).alias("issued"))
    dates = counts.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    days = dates.join(counts, "day", "left").select("day", F.coalesce("issued", F.lit(0)).alias("issued"), F.weekday("day").alias("weekday"))
    usual = days.groupBy("weekday").agg(F.median("issued").alias("expected"))
    compared = days.join(usual, "weekday").withColumn("apart", F.abs(F.col("issued") - F.col("expected")))
    limit = compared.agg(UNUSUAL * F.median("apart")).scalar()
    return compared.select("day", "issued", "expected", (F.col("apart") > limit).alias("is_unusual"))


def ticket_totals(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Tickets by month of issue, customer and barcode status, with every subtotal and the grand total.

    Rows are reduced before each join: barcodes rows to counts per order, month and status, orders rows to copies per customer.
    """
    sold = (barcodes.where("barcode IS NOT NULL AND order_id IS NOT NULL")
            .groupBy("barcode", "order_id", utc_month("issued_at").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    # A ticket's barcode is sold; only few are also unused or in a second order.
    marked = (barcodes.where("barcode IS NOT NULL").groupBy("barcode").agg(
        (F.min("order_id") < F.max("order_id")).alias("twice"), F.bool_or(F.col("order_id").isNull()).alias("unused"))
        .where("twice OR unused"))
    status = F.when(F.col("twice"), "double_sold").when(F.col("unused"), "sold_and_unused").otherwise("sold")
    per_order = (skew_join(sold, marked, ["barcode"], "left").groupBy("order_id", "month", status.alias("status"))
                 .agg(F.sum("n").alias("n")))
    owners = orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("copies"))
    cells = (owners.join(per_order, "order_id").groupBy("month", "customer_id", "status")
             .agg(F.sum(F.col("n") * F.col("copies")).alias("tickets")))
    return (cells.cube("month", "customer_id", "status")
            .agg(F.sum("tickets").alias("tickets"), F.grouping("month").alias("m"), F.grouping("customer_id").alias("c"),
                 F.grouping("status").alias("s"))
            .select("month", "customer_id", "status", (F.col("m") == 1).alias("all_months"),
                    (F.col("c") == 1).alias("all_customers"), (F.col("s") == 1).alias("all_statuses"), "tickets"))
