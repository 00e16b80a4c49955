"""Loading customers, orders and barcodes into tables with primary and foreign keys.

A row is loaded when its key is set and on no other row, its reference is
null or names a loaded row, and its name fits. Every other row is written to the
table's rejects with the first rule it breaks. Parents load first, so a
rejected customer also keeps out their orders, and those keep out their barcodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.operators.quality import NULL_KEY, REPEATED_KEY, value_counts
from ticketledger.session import new_run_dir
from ticketledger.sources import tables

NAME_CHARACTERS = 255
LONG_NAME = "name_too_long"
UNKNOWN_PARENT = "unknown_parent"
ROW = ["id", "parent_id", "customer_name"]


def judged(rows: DataFrame, parents: DataFrame | None) -> DataFrame:
    """Rows of (id, parent_id, customer_name) with the rule each breaks, null for rows to load."""
    repeated = value_counts(rows.where("id is not null"), "id").where("_rows > 1").select(
        F.col("id").alias("_repeated"))
    rows = rows.join(repeated, F.col("id") == F.col("_repeated"), "left")
    if parents is None:
        rows = rows.withColumn("_known", F.lit(None).cast("bigint"))
    else:
        rows = rows.join(parents.select(F.col("id").alias("_known")), F.col("parent_id") == F.col("_known"), "left")
    rule = (F.when(F.col("id").isNull(), NULL_KEY).when(F.col("_repeated").isNotNull(), REPEATED_KEY)
            .when(F.length("customer_name") > NAME_CHARACTERS, LONG_NAME)
            .when(F.col("parent_id").isNotNull() & F.col("_known").isNull(), UNKNOWN_PARENT))
    return rows.select(*ROW, rule.alias("rule"))


def load_relational_tables(customers: DataFrame, orders: DataFrame, barcodes: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each table's loaded rows to out_dir/{table} and the others to out_dir/rejected/table_name={table}."""
    spark, out_dir = customers.sparkSession, out_dir.rstrip("/")
    none = F.lit(None)
    inputs = {
        "customers": customers.select(F.col("customer_id").alias("id"), none.cast("bigint").alias("parent_id"), "customer_name"),
        "orders": orders.select(F.col("order_id").alias("id"), F.col("customer_id").alias("parent_id"),
                                none.cast("string").alias("customer_name")),
        "barcodes": barcodes.select(F.col("barcode").alias("id"), F.col("order_id").alias("parent_id"),
                                    none.cast("string").alias("customer_name")),
    }
    parents, paths = None, {}
    for name, rows in inputs.items():
        # Judged once: both outputs read the verdicts back.
        judged(rows, parents).write.parquet(f"{out_dir}/judged/{name}")
        verdicts = spark.read.parquet(f"{out_dir}/judged/{name}")
        paths[name] = f"{out_dir}/{name}"
        verdicts.where("rule is null").drop("rule").write.parquet(paths[name])
        verdicts.where("rule is not null").write.parquet(f"{out_dir}/rejected/table_name={name}")
        parents = spark.read.parquet(paths[name])
    return paths


def relational_tables_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the three tables and return their rows, each with its table's name."""
    paths = load_relational_tables(tables.read_customers(spark, data_dir), tables.read_orders(spark, data_dir),
                                   tables.read_barcodes(spark, data_dir), out_dir or new_run_dir(spark, "relational"))
    loaded = [spark.read.parquet(path).select(F.lit(name).alias("table_name"), *ROW) for name, path in paths.items()]
    return loaded[0].unionByName(loaded[1]).unionByName(loaded[2])


RELATIONAL_TABLES_LOAD_SQL = """
WITH c AS (
  SELECT customer_id, any_value(customer_name) AS customer_name FROM customers WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(*) = 1 AND coalesce(max(length(customer_name)), 0) <= 255),
o AS (
  SELECT order_id, any_value(customer_id) AS customer_id FROM ticket_orders WHERE order_id IS NOT NULL
  GROUP BY order_id HAVING count(*) = 1 AND (max(customer_id) IS NULL OR max(customer_id) IN (SELECT customer_id FROM c))),
b AS (
  SELECT barcode, any_value(order_id) AS order_id FROM ticket_barcodes WHERE barcode IS NOT NULL
  GROUP BY barcode HAVING count(*) = 1 AND (max(order_id) IS NULL OR max(order_id) IN (SELECT order_id FROM o)))
SELECT 'customers' AS table_name, customer_id AS id, NULL AS parent_id, customer_name FROM c
UNION ALL SELECT 'orders', order_id, customer_id, NULL FROM o
UNION ALL SELECT 'barcodes', barcode, order_id, NULL FROM b
"""
