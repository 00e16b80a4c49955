"""Clusters of orders and of customers linked by shared barcodes.

A barcode held by several orders links them all; rather than emitting every
pair of those orders, each is linked to the least of them (a star), which
keeps the edge count linear in the number of (barcode, order) pairs. The
same holds for the customers of one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.operators.graph import component_sizes, connected_components
from ticketledger.operators.skew import skew_join


def _star_edges(pairs: DataFrame, group: str, member: str) -> DataFrame:
    """Link each member of a group to the group's least member; groups of one give no edge."""
    least = pairs.groupBy(group).agg(F.min(member).alias("_least"), F.count(F.lit(1)).alias("_n"))
    hubs = least.where(F.col("_n") >= 2).select(group, "_least")
    return (skew_join(pairs, hubs, [group], "inner").where(F.col(member) != F.col("_least"))
            .select(F.col(member).alias("a"), F.col("_least").alias("b")))


def barcode_order_pairs(barcodes: DataFrame) -> DataFrame:
    """Distinct (barcode, order_id) pairs with both set."""
    return (barcodes.where(F.col("barcode").isNotNull() & F.col("order_id").isNotNull())
            .select("barcode", "order_id").distinct())


def shared_barcode_pairs(barcodes: DataFrame) -> DataFrame:
    """(barcode, order_id) pairs of barcodes held by two or more distinct orders."""
    pairs = barcode_order_pairs(barcodes)
    shared = (pairs.groupBy("barcode").agg(F.count(F.lit(1)).alias("_orders"))
              .where(F.col("_orders") >= 2).select("barcode"))
    return pairs.join(shared, "barcode", "left_semi")


def double_sold_order_clusters(barcodes: DataFrame) -> DataFrame:
    """Orders linked, directly or through other orders, by sharing a barcode.

    One row per order in a cluster of two or more: cluster_id is the least
    order id of the cluster, cluster_size its number of orders.
    """
    edges = _star_edges(shared_barcode_pairs(barcodes), "barcode", "order_id")
    return component_sizes(connected_components(edges), "order_id", "cluster_id", "cluster_size")


def customer_links_via_barcodes(barcodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers linked through one order or through orders sharing a barcode.

    An order belongs to every non-null customer on its orders rows. One row
    per customer in a cluster of two or more customers.
    """
    owners = (orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id").distinct())
    by_order = _star_edges(owners, "order_id", "customer_id")
    barcode_customers = (skew_join(shared_barcode_pairs(barcodes), owners, ["order_id"], "inner")
                         .select("barcode", "customer_id").distinct())
    by_barcode = _star_edges(barcode_customers, "barcode", "customer_id")
    edges = by_order.unionByName(by_barcode)
    return component_sizes(connected_components(edges), "customer_id", "cluster_id", "cluster_size")
