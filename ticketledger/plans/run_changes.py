"""What changed since the last run: input rows, and the order lists a receiver has to update.

The last run's files lie beside this run's as last_ticket_orders and
last_ticket_barcodes. Both runs' rows are stacked and grouped once, so null
values compare as equal and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.operators.tickets import order_barcode_lists
from ticketledger.plans.reconciliation import require_rows
from ticketledger.session import new_run_dir, run_stamp
from ticketledger.sources import tables
from ticketledger.sources.csv_files import output_name, read_csv, write_csv

LIST_KEYS = ["customer_id", "order_id"]
LIST_SCHEMA = "customer_id BIGINT, order_id BIGINT, barcodes STRING"


def row_changes(now: DataFrame, before: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of the columns whose number of rows differs: (columns, rows_before, rows_now)."""
    def counted(df: DataFrame, n_before: int, n_now: int) -> DataFrame:
        return df.select(*columns, F.lit(n_before).alias("_before"), F.lit(n_now).alias("_now"))

    return (counted(before, 1, 0).unionByName(counted(now, 0, 1)).groupBy(*columns)
            .agg(F.sum("_before").alias("rows_before"), F.sum("_now").alias("rows_now"))
            .where("rows_before != rows_now"))


def input_changes_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of values in either input file that more or fewer rows hold than in the last run."""
    def changes(table: str, columns: list[str]) -> DataFrame:
        def value(name: str) -> Column:
            return (F.col(name) if name in columns else F.lit(None).cast("bigint")).alias(name)

        found = row_changes(tables.read_table(spark, data_dir, table), tables.read_table(spark, data_dir, f"last_{table}"), columns)
        return found.select(F.lit(table).alias("table_name"), *map(value, ("barcode", "order_id", "customer_id")),
                            "rows_before", "rows_now")

    return changes(tables.ORDERS, ["order_id", "customer_id"]).unionByName(changes(tables.BARCODES, ["barcode", "order_id"]))


def changed_lists(now: DataFrame, before: DataFrame) -> DataFrame:
    """Lists that differ between two runs, by customer and order; barcodes is null where this run has none."""
    def tagged(df: DataFrame, run: str) -> DataFrame:
        other = "_now" if run == "_before" else "_before"
        return df.select(*LIST_KEYS, F.col("barcodes").alias(run), F.lit(None).cast("string").alias(other))

    return (tagged(now, "_now").unionByName(tagged(before, "_before")).groupBy(*LIST_KEYS)
            .agg(F.max("_now").alias("barcodes"), F.max("_before").alias("_before"))
            .where(~F.col("barcodes").eqNullSafe(F.col("_before"))).drop("_before"))


def export_changed_lists(orders: DataFrame, barcodes: DataFrame, last_lists: DataFrame, out_dir: str,
                         orders_name: str = tables.ORDERS, barcodes_name: str = tables.BARCODES) -> dict[str, str]:
    """Write the changed lists as headed CSV, and all of this run's lists for the next run to compare with.

    An input without rows stops the export, so that a failed delivery doesn't delete the receiver's copy.
    """
    require_rows(barcodes, barcodes_name)
    require_rows(orders, orders_name)
    out_dir = out_dir.rstrip("/")
    paths = {"lists": f"{out_dir}/lists", "changes": f"{out_dir}/{output_name(orders_name, barcodes_name, run_stamp())}"}
    order_barcode_lists(orders, barcodes).write.parquet(paths["lists"])
    lists = orders.sparkSession.read.schema(LIST_SCHEMA).parquet(paths["lists"])
    write_csv(changed_lists(lists, last_lists), paths["changes"])
    return paths


def order_lists_incremental_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the order lists that changed since the last run, and return them as written."""
    last = order_barcode_lists(tables.read_table(spark, data_dir, tables.LAST_ORDERS),
                               tables.read_table(spark, data_dir, tables.LAST_BARCODES))
    paths = export_changed_lists(tables.read_orders(spark, data_dir), tables.read_barcodes(spark, data_dir), last,
                                 out_dir or new_run_dir(spark, "changed-lists"))
    return read_csv(spark, paths["changes"], LIST_SCHEMA)


INPUT_CHANGES_SINCE_LAST_RUN_SQL = """
WITH pairs AS (
  SELECT 'ticket_orders' AS table_name, NULL AS barcode, order_id, customer_id, 0 AS b, 1 AS n FROM ticket_orders
  UNION ALL SELECT 'ticket_orders', NULL, order_id, customer_id, 1, 0 FROM last_ticket_orders
  UNION ALL SELECT 'ticket_barcodes', barcode, order_id, NULL, 0, 1 FROM ticket_barcodes
  UNION ALL SELECT 'ticket_barcodes', barcode, order_id, NULL, 1, 0 FROM last_ticket_barcodes)
SELECT table_name, barcode, order_id, customer_id, sum(b) AS rows_before, sum(n) AS rows_now
FROM pairs GROUP BY ALL HAVING sum(b) <> sum(n)
"""

_LISTS = """
  SELECT o.customer_id, o.order_id, '[' || string_agg(CAST(b.barcode AS VARCHAR), ', ' ORDER BY b.barcode) || ']' AS barcodes
  FROM {0}ticket_orders o JOIN {0}ticket_barcodes b ON o.order_id = b.order_id
  WHERE b.barcode IS NOT NULL GROUP BY o.customer_id, o.order_id
"""

ORDER_LISTS_INCREMENTAL_EXPORT_SQL = f"""
SELECT coalesce(n.customer_id, l.customer_id) AS customer_id, coalesce(n.order_id, l.order_id) AS order_id, n.barcodes
FROM ({_LISTS.format('')}) n FULL JOIN ({_LISTS.format('last_')}) l
  ON n.order_id = l.order_id AND n.customer_id IS NOT DISTINCT FROM l.customer_id
WHERE n.barcodes IS DISTINCT FROM l.barcodes
"""
