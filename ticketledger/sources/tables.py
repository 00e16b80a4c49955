"""The reconciliation tables and their declared schemas.

A data folder holds one Parquet data set per table, named after the table.
Schemas are declared rather than inferred so that every job sees the same
types, and only the columns a plan needs are read (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = "ticket_orders"
BARCODES = "ticket_barcodes"
CUSTOMERS = "customers"
UPLOAD_LINES = "upload_lines"
LAST_ORDERS = "last_ticket_orders"
LAST_BARCODES = "last_ticket_barcodes"
CONTACTS = "customer_contacts"
VENUE_BARCODES = "venue_barcodes"

SCHEMAS = {
    ORDERS: "order_id BIGINT, customer_id BIGINT, ordered_at TIMESTAMP",
    BARCODES: "barcode BIGINT, order_id BIGINT, issued_at TIMESTAMP",
    CUSTOMERS: "customer_id BIGINT, customer_name STRING",
    LAST_ORDERS: "order_id BIGINT, customer_id BIGINT",
    LAST_BARCODES: "barcode BIGINT, order_id BIGINT",
    CONTACTS: "contact_id BIGINT, full_name STRING, email STRING, phone STRING, postcode STRING, born_on DATE",
    VENUE_BARCODES: "barcode BIGINT, order_id BIGINT",
    UPLOAD_LINES: "file_name STRING, line_no INT, line STRING",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDERS)


def read_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BARCODES)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS)


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_LINES)


def with_file_position(df: DataFrame, name: str = "file_position") -> DataFrame:
    """Add the row's place in its input file: struct(file path, row index in the file).

    Must be applied to a DataFrame read straight from Parquet files, whose
    hidden _metadata column carries both values.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))
