"""Reports over a data folder holding ticket_orders, ticket_barcodes and customers.

Each report is a function of (spark, data_dir) returning a lazy DataFrame.
Beside each sits reference SQL in DuckDB's dialect (a constant ending in
_SQL) that states the same result over views named after the tables; the
test suite runs both and compares them. The Spark plans never run that text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketledger.functions.formatting import failed_row_text
from ticketledger.operators import approx, joins, quality, reports, tickets
from ticketledger.plans import reconciliation as recon
from ticketledger.session import new_run_dir, run_stamp
from ticketledger.sources import tables
from ticketledger.sources.csv_files import output_name, read_csv, write_csv

ORDER_LIST_SCHEMA = "customer_id BIGINT, order_id BIGINT, barcodes STRING"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_orders(spark, data_dir)


def _barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_barcodes(spark, data_dir)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_customers(spark, data_dir)

# A ticket: a joined (orders row, barcodes row) pair with a non-null barcode.
TICKETS = """
  SELECT o.order_id, o.customer_id, b.barcode
  FROM ticket_orders o JOIN ticket_barcodes b ON o.order_id = b.order_id
  WHERE b.barcode IS NOT NULL
"""

# Barcodes rows whose value is held by that row alone (null is one value).
UNIQUE_BARCODE_ROWS = """
  SELECT barcode, order_id, issued_at FROM (
    SELECT *, count(*) OVER (PARTITION BY barcode) AS n FROM ticket_barcodes) WHERE n = 1
"""

ORDER_BARCODE_LISTS_SQL = f"""
SELECT customer_id, order_id,
       '[' || string_agg(CAST(barcode AS VARCHAR), ', ' ORDER BY barcode) || ']' AS barcodes
FROM ({TICKETS}) GROUP BY customer_id, order_id
"""

ORDER_BARCODE_LISTS_DROP_DUPLICATES_SQL = f"""
WITH kept AS ({UNIQUE_BARCODE_ROWS})
SELECT o.customer_id, o.order_id,
       '[' || string_agg(CAST(b.barcode AS VARCHAR), ', ' ORDER BY b.barcode) || ']' AS barcodes
FROM ticket_orders o JOIN kept b ON o.order_id = b.order_id
WHERE b.barcode IS NOT NULL GROUP BY o.customer_id, o.order_id
"""

JOINED = """
  SELECT o.order_id, o.customer_id, o.ordered_at, b.barcode, b.issued_at
  FROM ticket_orders o LEFT JOIN ticket_barcodes b ON o.order_id = b.order_id
"""

ORDERS_BARCODES_JOIN_SQL = JOINED

ORDERS_WITH_BARCODES_SQL = f"SELECT * FROM ({JOINED}) WHERE barcode IS NOT NULL"

ORDERS_WITHOUT_BARCODES_SQL = f"SELECT * FROM ({JOINED}) WHERE barcode IS NULL"

VALIDATE_ORDERS_SQL = f"SELECT *, barcode IS NOT NULL AS is_valid FROM ({JOINED})"

FORMAT_BARCODE_LIST_SQL = """
SELECT order_id,
       '[' || coalesce(string_agg(CAST(barcode AS VARCHAR), ', ' ORDER BY barcode), '') || ']' AS barcodes,
       count(barcode) AS n_entries
FROM ticket_barcodes WHERE order_id IS NOT NULL GROUP BY order_id
"""

FORMAT_FAILED_ROWS_SQL = """
SELECT barcode, order_id,
       '"barcode": ' || coalesce(CAST(barcode AS VARCHAR), 'None')
       || ', "order_id": ' || coalesce(CAST(order_id AS VARCHAR), 'None') AS failed_row
FROM ticket_barcodes
"""

CUSTOMER_TICKET_COUNTS_SQL = f"""
SELECT customer_id, count(*) AS total_barcodes FROM ({TICKETS}) GROUP BY customer_id
"""


def _top5(counts: str) -> str:
    return f"""
SELECT rank, customer_id, total_barcodes FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_barcodes DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
         customer_id, total_barcodes
  FROM ({counts})) WHERE rank <= 5
"""


TOP_N_CUSTOMERS_SQL = _top5(CUSTOMER_TICKET_COUNTS_SQL)

TOP_N_CUSTOMERS_DROP_DUPLICATES_SQL = _top5(f"""
  SELECT o.customer_id, count(*) AS total_barcodes
  FROM ticket_orders o JOIN ({UNIQUE_BARCODE_ROWS}) b ON o.order_id = b.order_id
  WHERE b.barcode IS NOT NULL GROUP BY o.customer_id
""")

UNUSED_BARCODES_COUNT_SQL = """
SELECT count(*) FILTER (WHERE order_id IS NULL) AS unused_barcodes FROM ticket_barcodes
"""

UNUSED_BARCODES_COUNT_DROP_DUPLICATES_SQL = f"""
SELECT count(*) FILTER (WHERE order_id IS NULL) AS unused_barcodes FROM ({UNIQUE_BARCODE_ROWS})
"""

DUPLICATE_BARCODES_SQL = """
SELECT barcode, order_id, issued_at FROM (
  SELECT *, count(*) OVER (PARTITION BY barcode) AS n FROM ticket_barcodes) WHERE n > 1
"""

UNIQUE_BARCODES_SQL = UNIQUE_BARCODE_ROWS

VALIDATE_BARCODES_SQL = """
SELECT barcode, order_id, issued_at, n = 1 AS is_valid FROM (
  SELECT *, count(*) OVER (PARTITION BY barcode) AS n FROM ticket_barcodes)
"""

QUARANTINE_ON_ERROR_SQL = """
SELECT 'Error occurred during validation: column ''ticket_code'' is not among the table''s columns '
       || 'barcode, order_id, issued_at' AS error_message, barcode, order_id, issued_at
FROM ticket_barcodes
"""

VALIDATION_SUMMARY_SQL = f"""
WITH rules AS (
  SELECT 'unique_barcode' AS rule, count(*) AS failed_rows FROM ({DUPLICATE_BARCODES_SQL})
  UNION ALL
  SELECT 'order_has_barcode', count(*) FROM ({JOINED}) WHERE barcode IS NULL)
SELECT rule, failed_rows = 0 AS is_valid, failed_rows FROM rules
"""


def _pk(table: str, key: str, cols: str) -> str:
    return f"""
SELECT {cols}, CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation
FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS n FROM {table})
WHERE {key} IS NULL OR n > 1
"""


PRIMARY_KEY_VIOLATIONS_CUSTOMERS_SQL = _pk("customers", "customer_id", "customer_id, customer_name")
PRIMARY_KEY_VIOLATIONS_ORDERS_SQL = _pk("ticket_orders", "order_id", "order_id, customer_id, ordered_at")
PRIMARY_KEY_VIOLATIONS_BARCODES_SQL = _pk("ticket_barcodes", "barcode", "barcode, order_id, issued_at")

FOREIGN_KEY_VIOLATIONS_BARCODES_SQL = """
SELECT barcode, order_id, issued_at FROM ticket_barcodes b
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ticket_orders o WHERE o.order_id = b.order_id)
"""

FOREIGN_KEY_VIOLATIONS_ORDERS_SQL = """
SELECT order_id, customer_id, ordered_at FROM ticket_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

# One name per customer id: the greatest after removing surrounding whitespace.
NAMES = r"""
  SELECT customer_id, max(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) AS customer_name
  FROM customers GROUP BY customer_id
"""

TOP_N_CUSTOMERS_NAMED_SQL = f"""
SELECT t.rank, t.customer_id, n.customer_name, t.total_barcodes
FROM ({TOP_N_CUSTOMERS_SQL}) t LEFT JOIN ({NAMES}) n ON t.customer_id = n.customer_id
"""

ORDER_LISTS_NAMED_SQL = f"""
SELECT l.customer_id, l.order_id, n.customer_name, l.barcodes
FROM ({ORDER_BARCODE_LISTS_SQL}) l LEFT JOIN ({NAMES}) n ON l.customer_id = n.customer_id
"""

BARCODE_STATUS_SQL = """
WITH per AS (
  SELECT barcode, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
         max(order_id) AS some_order, bool_or(order_id IS NULL) AS has_unused
  FROM ticket_barcodes WHERE barcode IS NOT NULL GROUP BY barcode)
SELECT barcode, n_rows, n_orders,
       CASE WHEN n_orders >= 2 THEN 'double_sold'
            WHEN n_orders = 1 AND has_unused THEN 'sold_and_unused'
            WHEN n_orders = 1 AND NOT EXISTS (
              SELECT 1 FROM ticket_orders o WHERE o.order_id = per.some_order) THEN 'orphan'
            WHEN n_orders = 1 THEN 'sold'
            ELSE 'unused' END AS status
FROM per
"""

TICKETS_PER_ORDER = """
  SELECT order_id, count(*) AS tickets FROM ticket_barcodes
  WHERE order_id IS NOT NULL AND barcode IS NOT NULL GROUP BY order_id
"""

REPEATED_ORDER_FANOUT_SQL = f"""
WITH shared AS (
  SELECT order_id, count(DISTINCT customer_id) AS n_customers, count(*) AS order_rows
  FROM ticket_orders WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING count(DISTINCT customer_id) >= 2)
SELECT s.order_id, s.n_customers, s.order_rows, coalesce(t.tickets, 0) AS tickets,
       s.order_rows * coalesce(t.tickets, 0) AS credited_tickets
FROM shared s LEFT JOIN ({TICKETS_PER_ORDER}) t ON s.order_id = t.order_id
"""

CUSTOMER_TICKET_PROFILE_SQL = f"""
WITH t AS ({TICKETS_PER_ORDER}),
c AS ({CUSTOMER_TICKET_COUNTS_SQL})
SELECT o.customer_id, count(DISTINCT o.order_id) AS n_orders,
       count(DISTINCT CASE WHEN t.order_id IS NULL THEN o.order_id END) AS ticketless_orders,
       coalesce(max(c.total_barcodes), 0) AS n_tickets,
       min(o.ordered_at) AS first_order_at, max(o.ordered_at) AS last_order_at
FROM ticket_orders o
LEFT JOIN t ON o.order_id = t.order_id
LEFT JOIN c ON o.customer_id = c.customer_id
WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
"""

LARGEST_ORDERS_SQL = """
SELECT rank, order_id, n_rows, n_barcodes FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, order_id) AS INTEGER) AS rank, *
  FROM (SELECT order_id, count(*) AS n_rows, count(DISTINCT barcode) AS n_barcodes
        FROM ticket_barcodes WHERE order_id IS NOT NULL GROUP BY order_id)) WHERE rank <= 10
"""

CUSTOMER_TICKET_TREND_SQL = f"""
SELECT o.customer_id, CAST(date_trunc('month', timezone('UTC', o.ordered_at)) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders_with_tickets, count(*) AS tickets
FROM ticket_orders o JOIN ticket_barcodes b ON o.order_id = b.order_id
WHERE b.barcode IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_NAME_CONFLICTS_SQL = r"""
SELECT customer_id, count(*) AS n_rows,
       count(DISTINCT lower(regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'),
                                           '\s+', ' ', 'g'))) AS n_names
FROM customers GROUP BY customer_id
HAVING n_names >= 2
"""

TICKETS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', issued_at) AS DATE) AS day, count(*) AS issued,
       count(order_id) AS sold, count(*) FILTER (WHERE order_id IS NULL) AS unused
FROM ticket_barcodes GROUP BY 1
"""

UNUSED_BARCODE_LIST_SQL = """
SELECT barcode, min(issued_at) AS first_issued_at, count(*) AS n_rows
FROM ticket_barcodes WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(order_id) = 0
"""

DATA_QUALITY_SCORECARD_SQL = f"""
SELECT 'duplicate_barcode' AS rule, 'ticket_barcodes' AS table_name, count(*) AS failed_rows
  FROM ({DUPLICATE_BARCODES_SQL})
UNION ALL SELECT 'null_barcode', 'ticket_barcodes', count(*) FILTER (WHERE barcode IS NULL) FROM ticket_barcodes
UNION ALL SELECT 'unused_barcode', 'ticket_barcodes', count(*) FILTER (WHERE order_id IS NULL) FROM ticket_barcodes
UNION ALL SELECT 'orphan_barcode', 'ticket_barcodes', count(*) FROM ({FOREIGN_KEY_VIOLATIONS_BARCODES_SQL})
UNION ALL SELECT 'ticketless_order', 'ticket_orders', count(*) FROM ({JOINED}) WHERE barcode IS NULL
UNION ALL SELECT 'repeated_order', 'ticket_orders', count(*) FROM ({PRIMARY_KEY_VIOLATIONS_ORDERS_SQL})
UNION ALL SELECT 'unknown_customer', 'ticket_orders', count(*) FROM ({FOREIGN_KEY_VIOLATIONS_ORDERS_SQL})
UNION ALL SELECT 'null_customer', 'ticket_orders', count(*) FILTER (WHERE customer_id IS NULL) FROM ticket_orders
UNION ALL SELECT 'repeated_customer', 'customers', count(*) FROM ({PRIMARY_KEY_VIOLATIONS_CUSTOMERS_SQL})
UNION ALL SELECT 'null_customer_name', 'customers', count(*) FILTER (WHERE customer_name IS NULL) FROM customers
"""


def _summary(mode: str, barcodes: str) -> str:
    joined = f"""SELECT o.order_id, o.customer_id, b.barcode
                 FROM ticket_orders o LEFT JOIN ({barcodes}) b ON o.order_id = b.order_id"""
    counts = f"""SELECT customer_id, count(*) AS total_barcodes FROM ({joined})
                 WHERE barcode IS NOT NULL GROUP BY customer_id"""
    return f"""
SELECT '{mode}' AS mode,
  (SELECT count(*) FROM ({joined})) AS joined_rows,
  (SELECT count(*) FROM ({DUPLICATE_BARCODES_SQL})) AS duplicate_rows,
  (SELECT count(*) FROM ({joined}) WHERE barcode IS NULL) AS ticketless_rows,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_id FROM ({joined}) WHERE barcode IS NOT NULL))
    AS order_lists,
  (SELECT count(*) FROM ({joined}) WHERE barcode IS NOT NULL) AS tickets_listed,
  (SELECT count(*) FILTER (WHERE order_id IS NULL) FROM ({barcodes})) AS unused_barcodes,
  (SELECT customer_id FROM ({counts}) ORDER BY total_barcodes DESC, customer_id ASC NULLS LAST LIMIT 1)
    AS top_customer_id,
  (SELECT total_barcodes FROM ({counts}) ORDER BY total_barcodes DESC, customer_id ASC NULLS LAST LIMIT 1)
    AS top_customer_tickets
"""


TICKET_RUN_SUMMARY_SQL = (_summary("report", "SELECT * FROM ticket_barcodes") + " UNION ALL "
                          + _summary("drop", UNIQUE_BARCODE_ROWS))

INPUT_ROW_COUNTS_SQL = """
SELECT 'ticket_barcodes' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM ticket_barcodes
UNION ALL
SELECT 'ticket_orders', count(*), count(*) = 0 FROM ticket_orders
"""

REJECTS_REPORT_SQL = f"""
SELECT 'Duplicate barcodes found' AS error_message, barcode, order_id, CAST(NULL AS BIGINT) AS customer_id,
       '"barcode": ' || coalesce(CAST(barcode AS VARCHAR), 'None')
       || ', "order_id": ' || coalesce(CAST(order_id AS VARCHAR), 'None') AS failed_row
FROM ({DUPLICATE_BARCODES_SQL})
UNION ALL
SELECT 'Orders without barcodes found', barcode, order_id, customer_id,
       '"order_id": ' || coalesce(CAST(order_id AS VARCHAR), 'None')
       || ', "customer_id": ' || coalesce(CAST(customer_id AS VARCHAR), 'None')
       || ', "barcode": ' || coalesce(CAST(barcode AS VARCHAR), 'None')
FROM ({JOINED}) WHERE barcode IS NULL
"""


# ---------------------------------------------------------------------------
# Report functions of (spark, data_dir).
# ---------------------------------------------------------------------------

def order_barcode_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's ticket barcodes, one row per (customer_id, order_id); see ORDER_BARCODE_LISTS_SQL."""
    return tickets.order_barcode_lists(_orders(spark, data_dir), _barcodes(spark, data_dir))


def order_barcode_lists_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order barcode lists with barcodes in the order their rows stand in the barcodes file."""
    barcodes = tables.with_file_position(_barcodes(spark, data_dir))
    return tickets.order_barcode_lists(_orders(spark, data_dir), barcodes, order_by="file_position")


def orders_barcodes_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders left-joined to their barcodes; see ORDERS_BARCODES_JOIN_SQL."""
    return joins.join_orders_barcodes(_orders(spark, data_dir), _barcodes(spark, data_dir))


def orders_with_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows that carry a ticket."""
    return quality.rows_with_value(orders_barcodes_join(spark, data_dir), "barcode")


def orders_without_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows without a ticket: ticketless orders and null barcodes of a real order."""
    return quality.rows_without_value(orders_barcodes_join(spark, data_dir), "barcode")


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness rule on the joined table: is_valid is false where the barcode is null."""
    return quality.flag_present(orders_barcodes_join(spark, data_dir), "barcode")


def format_barcode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id of the barcodes table: its barcodes as '[a, b]' and the list length."""
    return tickets.barcode_lists_by_order(_barcodes(spark, data_dir))


def format_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each barcodes row rendered as the text line used in validation findings."""
    return _barcodes(spark, data_dir).select(
        "barcode", "order_id", failed_row_text("barcode", "order_id").alias("failed_row"))


def customer_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per customer over matched orders."""
    return tickets.customer_ticket_counts(_orders(spark, data_dir), _barcodes(spark, data_dir))


def top_n_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top n customers by tickets, ties by customer_id ascending with null last."""
    return tickets.top_n_customers(_orders(spark, data_dir), _barcodes(spark, data_dir), n)


def top_n_customers_drop_duplicates(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top n customers after every row of a repeated barcode is removed."""
    kept = quality.unique_rows(_barcodes(spark, data_dir), "barcode")
    return tickets.top_n_customers(_orders(spark, data_dir), kept, n)


def unused_barcodes_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes rows with a null order_id."""
    return tickets.unused_barcodes_count(_barcodes(spark, data_dir))


def unused_barcodes_count_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unused barcodes rows after every row of a repeated barcode is removed."""
    return tickets.unused_barcodes_count(quality.unique_rows(_barcodes(spark, data_dir), "barcode"))


def duplicate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every barcodes row whose barcode value is held by more than one row."""
    return quality.duplicate_rows(_barcodes(spark, data_dir), "barcode")


def unique_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes rows whose value occurs exactly once."""
    return quality.unique_rows(_barcodes(spark, data_dir), "barcode")


def validate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness rule on barcodes: is_valid is false for rows of a repeated value."""
    return quality.flag_unique(_barcodes(spark, data_dir), "barcode")


def quarantine_on_error(spark: SparkSession, data_dir: str, key: str = "ticket_code") -> DataFrame:
    """The uniqueness rule asked for a column the table lacks: every row is rejected."""
    return quality.check_unique(_barcodes(spark, data_dir), key).rejected


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per validation rule with its failed row count."""
    return recon.validation_summary(_orders(spark, data_dir), _barcodes(spark, data_dir))


def primary_key_violations_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer register rows whose customer_id is null or repeated."""
    return quality.primary_key_violations(_customers(spark, data_dir), "customer_id")


def primary_key_violations_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders rows whose order_id is null or repeated."""
    return quality.primary_key_violations(_orders(spark, data_dir), "order_id")


def primary_key_violations_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes rows whose barcode is null or repeated."""
    return quality.primary_key_violations(_barcodes(spark, data_dir), "barcode")


def foreign_key_violations_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes rows whose non-null order_id matches no orders row."""
    return quality.foreign_key_violations(_barcodes(spark, data_dir), _orders(spark, data_dir), "order_id")


def foreign_key_violations_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders rows whose non-null customer_id is not in the customer register."""
    return quality.foreign_key_violations(_orders(spark, data_dir), _customers(spark, data_dir), "customer_id")


def top_n_customers_named(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top n customers with their registered names."""
    top = top_n_customers(spark, data_dir, n)
    named = reports.with_names(top, _customers(spark, data_dir), small=True)
    return named.select("rank", "customer_id", "customer_name", "total_barcodes")


def order_lists_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order barcode lists with the buyer's registered name."""
    named = reports.with_names(order_barcode_lists(spark, data_dir), _customers(spark, data_dir))
    return named.select("customer_id", "order_id", "customer_name", "barcodes")


def barcode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the barcodes table uses each barcode value."""
    return reports.barcode_status(_barcodes(spark, data_dir), _orders(spark, data_dir))


def repeated_order_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids claimed by several customers and the tickets credited to each."""
    return reports.repeated_order_fanout(_orders(spark, data_dir), _barcodes(spark, data_dir))


def customer_ticket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, ticketless orders, tickets, first and last order time."""
    return reports.customer_ticket_profile(_orders(spark, data_dir), _barcodes(spark, data_dir))


def largest_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The orders holding the most barcodes rows."""
    return reports.largest_orders(_barcodes(spark, data_dir), n)


def customer_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per customer per UTC month of ordering, to follow resellers over the year."""
    return reports.customer_ticket_trend(_orders(spark, data_dir), _barcodes(spark, data_dir))


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose register rows disagree on the name."""
    return reports.customer_name_conflicts(_customers(spark, data_dir))


def tickets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes issued, sold and unused per UTC day."""
    return reports.tickets_per_day(_barcodes(spark, data_dir))


def unused_barcode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes never attached to any order."""
    return reports.unused_barcode_list(_barcodes(spark, data_dir))


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One failed-row count per data-quality rule across the three tables."""
    return recon.data_quality_scorecard(_customers(spark, data_dir), _orders(spark, data_dir),
                                        _barcodes(spark, data_dir))


def ticket_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a run in report and in drop mode."""
    return recon.run_summaries(_orders(spark, data_dir), _barcodes(spark, data_dir))


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each run input and whether it is empty."""
    return recon.input_row_counts(_orders(spark, data_dir), _barcodes(spark, data_dir))


def rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row rejected by the two rules of a report-mode run."""
    return recon.reconcile(_orders(spark, data_dir), _barcodes(spark, data_dir), recon.REPORT).rejects


def approx_distinct_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct barcodes, issued and sold."""
    return approx.approx_distinct_barcodes(_barcodes(spark, data_dir))


def approx_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per UTC month."""
    return approx.approx_customers_per_month(_orders(spark, data_dir))


def approx_tickets_per_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tickets per order."""
    return approx.approx_tickets_per_order_quantiles(_orders(spark, data_dir), _barcodes(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least one percent of all tickets."""
    return approx.heavy_customers(_orders(spark, data_dir), _barcodes(spark, data_dir))


def _run_job(spark: SparkSession, data_dir: str, mode: str, out_dir: str | None) -> tuple[dict, DataFrame]:
    out_dir = out_dir or new_run_dir(spark, f"ticket_report_{mode}")
    _, paths = recon.run_job(_orders(spark, data_dir), _barcodes(spark, data_dir), out_dir, mode,
                             orders_name=tables.table_path(data_dir, tables.ORDERS),
                             barcodes_name=tables.table_path(data_dir, tables.BARCODES))
    return paths, read_csv(spark, paths["order_lists"], ORDER_LIST_SCHEMA)


def ticket_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole report-mode run: writes every result and returns the written order lists."""
    return _run_job(spark, data_dir, recon.REPORT, out_dir)[1]


def ticket_report_job_drop_duplicates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole drop-mode run: repeated barcodes removed first; returns the written order lists."""
    return _run_job(spark, data_dir, recon.DROP, out_dir)[1]


def order_lists_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order lists alone as one headed CSV data set and read it back."""
    out_dir = out_dir or new_run_dir(spark, "order_lists_export")
    path = write_csv(order_barcode_lists(spark, data_dir), f"{out_dir}/{output_name(tables.ORDERS, tables.BARCODES, run_stamp())}")
    return read_csv(spark, path, ORDER_LIST_SCHEMA)


TICKET_REPORT_JOB_SQL = ORDER_BARCODE_LISTS_SQL
TICKET_REPORT_JOB_DROP_DUPLICATES_SQL = ORDER_BARCODE_LISTS_DROP_DUPLICATES_SQL
ORDER_LISTS_EXPORT_SQL = ORDER_BARCODE_LISTS_SQL
