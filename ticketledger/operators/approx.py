"""Approximate reports for very large tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both are mergeable partial aggregates, so each
task sends one small sketch per group to the shuffle regardless of how many
rows share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.functions.formatting import utc_month
from ticketledger.operators.tickets import customer_ticket_counts, tickets_per_order

# Relative standard deviation of the distinct-count sketches (1%: an
# estimate within 5% of the truth is a five-sigma event).
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summaries: 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000

TICKET_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_barcodes(barcodes: DataFrame) -> DataFrame:
    """Estimated distinct non-null barcodes, and of those with an order."""
    sold = F.when(F.col("order_id").isNotNull(), F.col("barcode"))
    return barcodes.agg(
        F.approx_count_distinct("barcode", DISTINCT_RSD).cast("double").alias("distinct_barcodes"),
        F.approx_count_distinct(sold, DISTINCT_RSD).cast("double").alias("distinct_sold"))


def approx_customers_per_month(orders: DataFrame) -> DataFrame:
    """Per UTC month of ordered_at: estimated distinct customers and exact order rows."""
    return (orders.groupBy(utc_month("ordered_at").alias("month"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("active_customers"),
                 F.count(F.lit(1)).alias("order_rows")))


def tickets_per_order_population(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Tickets of every distinct non-null order id of the orders table, 0 when none."""
    order_ids = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return (order_ids.join(tickets_per_order(barcodes), "order_id", "left")
            .select("order_id", F.coalesce("tickets", F.lit(0)).alias("tickets")))


def approx_tickets_per_order_quantiles(orders: DataFrame, barcodes: DataFrame,
                                       quantiles=TICKET_QUANTILES) -> DataFrame:
    """Approximate quantiles of tickets per order, one row per quantile."""
    qs = list(quantiles)
    values = tickets_per_order_population(orders, barcodes).agg(
        F.percentile_approx("tickets", qs, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("t"))
    return (values.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.t").cast("double").alias("tickets")))


def heavy_customers(orders: DataFrame, barcodes: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least `share` of all tickets, with their ticket counts.

    Counts are exact: the grouped count is already combined map-side, so a
    sketch would save no shuffle.
    """
    counts = customer_ticket_counts(orders, barcodes)
    total = counts.agg(F.coalesce(F.sum("total_barcodes"), F.lit(0))).scalar()
    return (counts.where(F.col("total_barcodes") >= share * total)
            .select("customer_id", F.col("total_barcodes").cast("double").alias("est_tickets")))
