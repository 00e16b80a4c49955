"""Column expressions shared by the operators: list and row rendering, names, dates."""

from ticketledger.functions.formatting import (
    failed_row_text,
    normalized_name,
    stripped_name,
    utc_date,
    utc_month,
)

__all__ = ["failed_row_text", "normalized_name", "stripped_name", "utc_date", "utc_month"]
