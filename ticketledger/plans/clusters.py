"""Cluster reports of (spark, data_dir): orders and customers linked by shared barcodes, and cards of one buyer.

They have no reference SQL; their tests compare them with a union-find over
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketledger.operators import links
from ticketledger.operators.linkage import same_person
from ticketledger.sources import tables


def double_sold_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders linked by sharing barcodes, with the cluster's least order id and size."""
    return links.double_sold_order_clusters(tables.read_barcodes(spark, data_dir))


def customer_links_via_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared orders or barcodes, with the cluster's least id and size."""
    return links.customer_links_via_barcodes(tables.read_barcodes(spark, data_dir),
                                             tables.read_orders(spark, data_dir))


def customer_register_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact cards that probably belong to the same buyer, with the probability."""
    return same_person(tables.read_table(spark, data_dir, tables.CONTACTS))
