"""Reports over the three tables: barcode status, order and customer profiles,
daily issuance, free barcodes, customer names and rule counts.

Each report groups first and joins second, so the joins see one row per key
on at least one side and hot keys are combined map-side before any shuffle.
Where a key can still be hot (the bulk order behind many barcodes, a big
customer behind many lists) the join's other side is an aggregate, which
adaptive execution cannot split against, so those joins salt the hot keys
(see skew_join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.functions.formatting import normalized_name, stripped_name, utc_date, utc_month
from ticketledger.operators.skew import key_counts, skew_join
from ticketledger.operators.tickets import order_owners, tickets_per_order, top_n

DOUBLE_SOLD = "double_sold"
SOLD_AND_UNUSED = "sold_and_unused"
ORPHAN = "orphan"
SOLD = "sold"
UNUSED = "unused"


def _by(by: Sequence[str]) -> list[str]:
    return list(by or ())


def order_keys(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null order ids of the orders table."""
    return orders.where(F.col("order_id").isNotNull()).select(*_by(by), "order_id").distinct()


def status_label(n_orders: F.Column, has_unused: F.Column, order_known: F.Column) -> F.Column:
    """How a barcode is used, from its distinct orders, a row without order and
    whether its single order is in the orders table."""
    return (F.when(n_orders >= 2, F.lit(DOUBLE_SOLD))
            .when((n_orders == 1) & has_unused, F.lit(SOLD_AND_UNUSED))
            .when((n_orders == 1) & ~F.coalesce(order_known, F.lit(False)), F.lit(ORPHAN))
            .when(n_orders == 1, F.lit(SOLD))
            .otherwise(F.lit(UNUSED)))


def barcode_status(barcodes: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct non-null barcode: n_rows, n_orders and a usage status."""
    per_barcode = (barcodes.where(F.col("barcode").isNotNull())
                   .groupBy("barcode")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.countDistinct("order_id").alias("n_orders"),
                        F.max("order_id").alias("_some_order"),
                        F.max(F.col("order_id").isNull().cast("int")).alias("_has_unused")))
    known = order_keys(orders).select(F.col("order_id").alias("_some_order"), F.lit(True).alias("_known"))
    status = status_label(F.col("n_orders"), F.col("_has_unused") == 1, F.col("_known"))
    # Rows per order bound the barcodes per order, and are cheaper to count.
    counts = key_counts(barcodes.select(F.col("order_id").alias("_some_order")), ["_some_order"])
    return (skew_join(per_barcode, known, ["_some_order"], "left", counts=counts)
            .select("barcode", "n_rows", F.col("n_orders").cast("bigint").alias("n_orders"),
                    status.alias("status")))


def repeated_order_fanout(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Order ids held by two or more customers, with the tickets the join credits to each."""
    shared = (orders.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.countDistinct("customer_id").alias("n_customers"),
                   F.count(F.lit(1)).alias("order_rows"))
              .where(F.col("n_customers") >= 2))
    tickets = F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint")
    return (shared.join(tickets_per_order(barcodes), "order_id", "left")
            .select("order_id", F.col("n_customers").cast("bigint").alias("n_customers"), "order_rows",
                    tickets.alias("tickets"), (F.col("order_rows") * tickets).alias("credited_tickets")))


def customer_ticket_profile(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Per customer: orders, ticketless orders, tickets, first and last order time."""
    pairs = (orders.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "order_id")
             .agg(F.count(F.lit(1)).alias("owner_copies"),
                  F.min("ordered_at").alias("first_at"), F.max("ordered_at").alias("last_at")))
    with_tickets = skew_join(pairs, tickets_per_order(barcodes), ["order_id"], "left")
    return (with_tickets.groupBy("customer_id")
            .agg(F.count("order_id").alias("n_orders"),
                 F.count(F.when(F.col("order_id").isNotNull() & F.col("tickets").isNull(), F.lit(1)))
                 .alias("ticketless_orders"),
                 F.coalesce(F.sum(F.col("owner_copies") * F.col("tickets")), F.lit(0)).alias("n_tickets"),
                 F.min("first_at").alias("first_order_at"), F.max("last_at").alias("last_order_at"))
            .select("customer_id", F.col("n_orders").cast("bigint"),
                    F.col("ticketless_orders").cast("bigint"), F.col("n_tickets").cast("bigint"),
                    "first_order_at", "last_order_at"))


def largest_orders(barcodes: DataFrame, n: int = 10) -> DataFrame:
    """The n orders holding the most barcodes rows, ties by order_id ascending."""
    sizes = (barcodes.where(F.col("order_id").isNotNull())
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("barcode").alias("n_barcodes")))
    ranked = top_n(sizes, n, value="n_rows", key="order_id", carry=["n_barcodes"])
    return ranked.select("rank", "order_id", "n_rows", F.col("n_barcodes").cast("bigint").alias("n_barcodes"))


def customer_ticket_trend(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Tickets per customer per UTC month of the order's ordered_at, with the orders behind them.

    Both sides are reduced first: orders to (order, customer, month, copies)
    and barcodes to tickets per order, so a bulk order is one row per task.
    """
    owners = (orders.where(F.col("order_id").isNotNull())
              .groupBy("order_id", "customer_id", utc_month("ordered_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    credited = owners.join(tickets_per_order(barcodes), "order_id")
    return (credited.groupBy("customer_id", "month")
            .agg(F.countDistinct("order_id").alias("orders_with_tickets"),
                 F.sum(F.col("_copies") * F.col("tickets")).alias("tickets"))
            .select("customer_id", "month", F.col("orders_with_tickets").cast("bigint"),
                    F.col("tickets").cast("bigint")))


def customer_name_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids whose rows hold two or more different names, ignoring case and spacing."""
    return (customers.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(normalized_name("customer_name")).alias("n_names"))
            .where(F.col("n_names") >= 2)
            .select("customer_id", "n_rows", F.col("n_names").cast("bigint").alias("n_names")))


def registered_names(customers: DataFrame) -> DataFrame:
    """One name per customer id, surrounding whitespace removed; null when none is set."""
    return customers.groupBy("customer_id").agg(F.max(stripped_name("customer_name")).alias("customer_name"))


def with_names(df: DataFrame, customers: DataFrame, small: bool = False) -> DataFrame:
    """Add customer_name to rows keyed by customer_id; never adds rows.

    With small=True the rows are a bounded report (a top list): the register
    is first cut down to those ids with a broadcast semi join.
    """
    register = customers
    if small:
        register = customers.join(F.broadcast(df.select("customer_id").distinct()), "customer_id", "left_semi")
    return skew_join(df, registered_names(register), ["customer_id"], "left")


def tickets_per_day(barcodes: DataFrame) -> DataFrame:
    """Barcodes issued, sold and unused per UTC calendar day of issued_at."""
    return (barcodes.groupBy(utc_date("issued_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("issued"),
                 F.count("order_id").alias("sold"),
                 F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("unused")))


def unused_barcode_list(barcodes: DataFrame) -> DataFrame:
    """Barcodes never attached to any order: every row has a null order_id."""
    return (barcodes.where(F.col("barcode").isNotNull())
            .groupBy("barcode")
            .agg(F.min("issued_at").alias("first_issued_at"), F.count(F.lit(1)).alias("n_rows"),
                 F.count("order_id").alias("_sold_rows"))
            .where(F.col("_sold_rows") == 0)
            .select("barcode", "first_issued_at", "n_rows"))


def barcode_rows_per_order(barcodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(order_id, rows, null_barcode_rows) over barcodes rows with an order id."""
    return (barcodes.where(F.col("order_id").isNotNull())
            .groupBy(*_by(by), "order_id")
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count(F.when(F.col("barcode").isNull(), F.lit(1))).alias("_null_rows")))


def join_counts(orders: DataFrame, barcodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts of the orders-left-join-barcodes table without building it.

    joined_rows: an order row with no match counts 1, else its matches.
    ticketless_rows: joined rows with a null barcode.
    """
    keys = [*_by(by), "order_id"]
    owners = orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    per_order = owners.join(barcode_rows_per_order(barcodes, by), keys, "left")
    joined = F.sum(F.col("_copies") * F.coalesce(F.col("_rows"), F.lit(1)))
    ticketless = F.sum(F.col("_copies") * F.when(F.col("_rows").isNull(), F.lit(1))
                       .otherwise(F.col("_null_rows")))
    aggs = [F.coalesce(joined, F.lit(0)).cast("bigint").alias("joined_rows"),
            F.coalesce(ticketless, F.lit(0)).cast("bigint").alias("ticketless_rows")]
    return per_order.groupBy(*_by(by)).agg(*aggs) if by else per_order.agg(*aggs)
