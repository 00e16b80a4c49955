"""Reports on when tickets were issued and to whom they belonged then, and on barcodes typed by hand.

Each report is a function of (spark, data_dir). The constants ending in _SQL state the same results in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.functions.formatting import utc_month
from ticketledger.operators import periods, typos
from ticketledger.operators.asof import latest_version
from ticketledger.plans.table_reports import BARCODE_STATUS_SQL
from ticketledger.session import new_run_dir
from ticketledger.sources import tables

TICKETS_BY_VALID_ORDER_SQL = """
WITH versions AS (
  SELECT order_id, ordered_at, min(customer_id) AS customer_id FROM ticket_orders WHERE order_id IS NOT NULL GROUP BY ALL),
tickets AS (
  SELECT * FROM ticket_barcodes WHERE barcode IS NOT NULL AND order_id IN (SELECT order_id FROM versions))
SELECT t.barcode, t.order_id, t.issued_at, v.customer_id, v.ordered_at
FROM tickets t ASOF LEFT JOIN versions v ON t.order_id = v.order_id AND t.issued_at >= v.ordered_at
"""

BARCODE_TYPO_CANDIDATES_SQL = """
WITH typed AS (SELECT DISTINCT barcode, CAST(barcode AS VARCHAR) AS s FROM venue_barcodes WHERE barcode > 0),
places AS (SELECT *, unnest(range(1, length(s) + 1)) AS i FROM typed),
pairs AS (
  SELECT a.barcode, b.barcode AS other_barcode, 'digit' AS slip
  FROM places a JOIN places b ON a.i = b.i AND length(a.s) = length(b.s) AND a.s[:a.i - 1] = b.s[:b.i - 1] AND a.s[a.i + 1:] = b.s[b.i + 1:]
  WHERE a.barcode < b.barcode
  UNION ALL
  SELECT a.barcode, b.barcode, 'swap'
  FROM places a JOIN typed b ON b.s = a.s[:a.i - 1] || a.s[a.i + 1] || a.s[a.i] || a.s[a.i + 2:]
  WHERE a.i < length(a.s) AND a.barcode < b.barcode)
SELECT *, EXISTS (
  SELECT 1 FROM venue_barcodes x JOIN venue_barcodes y ON x.order_id = y.order_id
  WHERE x.barcode = pairs.barcode AND y.barcode = pairs.other_barcode) AS same_order
FROM pairs
"""

ISSUANCE_ANOMALIES_SQL = """
WITH issues AS (SELECT CAST(timezone('UTC', issued_at) AS DATE) AS day FROM ticket_barcodes),
dates AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM issues),
counts AS (SELECT d.day, count(i.day) AS issued FROM dates d LEFT JOIN issues i USING (day) GROUP BY d.day),
usual AS (SELECT *, median(issued) OVER (PARTITION BY isodow(day)) AS expected FROM counts)
SELECT day, issued, expected, abs(issued - expected) > 4.5 * (SELECT median(abs(issued - expected)) FROM usual) AS is_unusual
FROM usual
"""

TICKET_TOTALS_WITH_SUBTOTALS_SQL = f"""
WITH status AS ({BARCODE_STATUS_SQL}),
tickets AS (
  SELECT CAST(date_trunc('month', timezone('UTC', b.issued_at)) AS DATE) AS month, o.customer_id, s.status
  FROM ticket_orders o JOIN ticket_barcodes b ON o.order_id = b.order_id JOIN status s ON s.barcode = b.barcode)
SELECT month, customer_id, status, grouping(month) = 1 AS all_months, grouping(customer_id) = 1 AS all_customers,
       grouping(status) = 1 AS all_statuses, count(*) AS tickets
FROM tickets GROUP BY CUBE (month, customer_id, status) HAVING count(*) > 0
"""


def tickets_by_valid_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket with the orders row that was valid when it was issued.

    An order id may come again with another customer. The row counts that was placed last before the
    ticket's issue; of rows with the same time, that of the lowest customer. Tickets issued before every row
    of their order have no customer. Barcodes of unknown orders are left out.
    """
    orders = tables.read_orders(spark, data_dir).where("order_id IS NOT NULL")
    placed = orders.groupBy("order_id", "ordered_at").agg(F.min("customer_id").alias("customer_id")).withColumn("since", F.col("ordered_at"))
    # Every known order also has a version without a customer from the start of time.
    unplaced = orders.select("order_id").distinct().select("order_id", F.timestamp_micros(F.lit(-(2 ** 55))).alias("since"))
    tickets = tables.read_barcodes(spark, data_dir).where("barcode IS NOT NULL AND order_id IS NOT NULL")
    found = latest_version(tickets, placed.unionByName(unplaced, allowMissingColumns=True), "order_id", "issued_at", "since")
    return found.where("version IS NOT NULL").select("barcode", "order_id", "issued_at", "version.customer_id", "version.ordered_at")


def barcode_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue barcodes one wrong digit or one swap apart: tickets entered twice or sold under a wrong number."""
    return typos.barcode_typo_candidates(tables.read_table(spark, data_dir, tables.VENUE_BARCODES))


def distinct_barcodes_any_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct barcodes of every calendar period, from daily summaries stored under out_dir.

    The newest month is added to the stored summaries as a later delivery. Reports read the
    summaries alone, so further periods or deliveries never need the barcodes already summarized.
    """
    out_dir = out_dir or new_run_dir(spark, "daily_summaries")
    barcodes = tables.read_barcodes(spark, data_dir)
    newest = barcodes.agg(F.max(utc_month("issued_at"))).scalar()
    is_new = utc_month("issued_at") == newest
    periods.daily_summaries(barcodes.where(~is_new)).write.parquet(f"{out_dir}/delivery=1")
    stored = spark.read.parquet(f"{out_dir}/delivery=1")
    periods.merged_summaries(stored, periods.daily_summaries(barcodes.where(is_new))).write.parquet(f"{out_dir}/delivery=2")
    return periods.distinct_by_period(spark.read.parquet(f"{out_dir}/delivery=2"))


def issuance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which unusually many or few barcodes were issued for their weekday."""
    return periods.issuance_anomalies(tables.read_barcodes(spark, data_dir))


def ticket_totals_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets by month, customer and barcode status, with all subtotals."""
    return periods.ticket_totals(tables.read_orders(spark, data_dir), tables.read_barcodes(spark, data_dir))
