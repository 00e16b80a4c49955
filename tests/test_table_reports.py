"""Every table report against its reference SQL, on the small scale and the odd tables.

The odd tables carry nulls, repeated rows and repeated keys in every column
the reports read.
"""

from __future__ import annotations

import pytest

from ticketledger.plans import relational_load as rl
from ticketledger.plans import run_changes as rc
from ticketledger.plans import table_reports as tr
from ticketledger.plans import ticket_history as th
from tests.oracle import assert_same, tables_in

REPORTS = [
    ("order_barcode_lists", tr.order_barcode_lists, tr.ORDER_BARCODE_LISTS_SQL),
    ("orders_barcodes_join", tr.orders_barcodes_join, tr.ORDERS_BARCODES_JOIN_SQL),
    ("orders_with_barcodes", tr.orders_with_barcodes, tr.ORDERS_WITH_BARCODES_SQL),
    ("orders_without_barcodes", tr.orders_without_barcodes, tr.ORDERS_WITHOUT_BARCODES_SQL),
    ("validate_orders", tr.validate_orders, tr.VALIDATE_ORDERS_SQL),
    ("format_barcode_list", tr.format_barcode_list, tr.FORMAT_BARCODE_LIST_SQL),
    ("format_failed_rows", tr.format_failed_rows, tr.FORMAT_FAILED_ROWS_SQL),
    ("customer_ticket_counts", tr.customer_ticket_counts, tr.CUSTOMER_TICKET_COUNTS_SQL),
    ("top_n_customers", tr.top_n_customers, tr.TOP_N_CUSTOMERS_SQL),
    ("top_n_customers_drop_duplicates", tr.top_n_customers_drop_duplicates,
     tr.TOP_N_CUSTOMERS_DROP_DUPLICATES_SQL),
    ("unused_barcodes_count", tr.unused_barcodes_count, tr.UNUSED_BARCODES_COUNT_SQL),
    ("unused_barcodes_count_drop_duplicates", tr.unused_barcodes_count_drop_duplicates,
     tr.UNUSED_BARCODES_COUNT_DROP_DUPLICATES_SQL),
    ("duplicate_barcodes", tr.duplicate_barcodes, tr.DUPLICATE_BARCODES_SQL),
    ("unique_barcodes", tr.unique_barcodes, tr.UNIQUE_BARCODES_SQL),
    ("validate_barcodes", tr.validate_barcodes, tr.VALIDATE_BARCODES_SQL),
    ("quarantine_on_error", tr.quarantine_on_error, tr.QUARANTINE_ON_ERROR_SQL),
    ("validation_summary", tr.validation_summary, tr.VALIDATION_SUMMARY_SQL),
    ("primary_key_violations_customers", tr.primary_key_violations_customers,
     tr.PRIMARY_KEY_VIOLATIONS_CUSTOMERS_SQL),
    ("primary_key_violations_orders", tr.primary_key_violations_orders, tr.PRIMARY_KEY_VIOLATIONS_ORDERS_SQL),
    ("primary_key_violations_barcodes", tr.primary_key_violations_barcodes,
     tr.PRIMARY_KEY_VIOLATIONS_BARCODES_SQL),
    ("foreign_key_violations_barcodes", tr.foreign_key_violations_barcodes,
     tr.FOREIGN_KEY_VIOLATIONS_BARCODES_SQL),
    ("foreign_key_violations_orders", tr.foreign_key_violations_orders, tr.FOREIGN_KEY_VIOLATIONS_ORDERS_SQL),
    ("top_n_customers_named", tr.top_n_customers_named, tr.TOP_N_CUSTOMERS_NAMED_SQL),
    ("order_lists_named", tr.order_lists_named, tr.ORDER_LISTS_NAMED_SQL),
    ("barcode_status", tr.barcode_status, tr.BARCODE_STATUS_SQL),
    ("repeated_order_fanout", tr.repeated_order_fanout, tr.REPEATED_ORDER_FANOUT_SQL),
    ("customer_ticket_profile", tr.customer_ticket_profile, tr.CUSTOMER_TICKET_PROFILE_SQL),
    ("largest_orders", tr.largest_orders, tr.LARGEST_ORDERS_SQL),
    ("customer_name_conflicts", tr.customer_name_conflicts, tr.CUSTOMER_NAME_CONFLICTS_SQL),
    ("customer_ticket_trend", tr.customer_ticket_trend, tr.CUSTOMER_TICKET_TREND_SQL),
    ("tickets_per_day", tr.tickets_per_day, tr.TICKETS_PER_DAY_SQL),
    ("unused_barcode_list", tr.unused_barcode_list, tr.UNUSED_BARCODE_LIST_SQL),
    ("data_quality_scorecard", tr.data_quality_scorecard, tr.DATA_QUALITY_SCORECARD_SQL),
    ("ticket_run_summary", tr.ticket_run_summary, tr.TICKET_RUN_SUMMARY_SQL),
    ("input_row_counts", tr.input_row_counts, tr.INPUT_ROW_COUNTS_SQL),
    ("rejects_report", tr.rejects_report, tr.REJECTS_REPORT_SQL),
    ("input_changes_since_last_run", rc.input_changes_since_last_run, rc.INPUT_CHANGES_SINCE_LAST_RUN_SQL),
    ("order_lists_incremental_export", rc.order_lists_incremental_export, rc.ORDER_LISTS_INCREMENTAL_EXPORT_SQL),
    ("tickets_by_valid_order", th.tickets_by_valid_order, th.TICKETS_BY_VALID_ORDER_SQL),
    ("barcode_typo_candidates", th.barcode_typo_candidates, th.BARCODE_TYPO_CANDIDATES_SQL),
    ("issuance_anomalies", th.issuance_anomalies, th.ISSUANCE_ANOMALIES_SQL),
    ("ticket_totals_with_subtotals", th.ticket_totals_with_subtotals, th.TICKET_TOTALS_WITH_SUBTOTALS_SQL),
    ("relational_tables_load", rl.relational_tables_load, rl.RELATIONAL_TABLES_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,report,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_reference_sql(spark, data_root, folder, name, report, sql):
    data_dir = tables_in(data_root, folder)
    assert_same(report(spark, data_dir), data_dir, sql)
