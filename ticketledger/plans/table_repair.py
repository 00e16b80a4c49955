"""Jobs that look for faults which no rule names yet, and mend those that the rules report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketledger.operators.dependencies import determined_columns, referring_columns
from ticketledger.operators.repair import repair_tickets
from ticketledger.session import new_run_dir
from ticketledger.sources import tables

KEY_COLUMNS = "kind string, table_name string, column_names string, other_table string, other_column string, error_share double"


def undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that hold for at least 98% of the rows, declared or not, to tell which audits a table deserves.

    kind "determines": the columns fix the value of another column of their table. kind "refers": nearly all values
    of the column stand in a column of another table. There is one row per key, however large the tables are.
    """
    inputs = {name: tables.read_table(spark, data_dir, name)
              for name in (tables.CUSTOMERS, tables.ORDERS, tables.BARCODES, tables.CONTACTS)}
    rows = [("determines", name, ",".join(x), name, y, share)
            for name, df in inputs.items() for (x, y), share in determined_columns(df).items()]
    rows += [("refers", *key, share) for key, share in referring_columns(inputs).items()]
    return spark.createDataFrame(rows, KEY_COLUMNS)


def ticket_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the barcodes so that no ticket belongs to two orders and every order has one.

    Writes the repaired barcodes to out_dir/barcodes and returns the orders that get replacements.
    """
    replacements, _ = repair_tickets(tables.read_orders(spark, data_dir), tables.read_barcodes(spark, data_dir),
                                     (out_dir or new_run_dir(spark, "ticket-repair")).rstrip("/"))
    return replacements
