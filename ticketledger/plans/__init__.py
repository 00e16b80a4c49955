"""Runs that compose the operators: the reconciliation job, its summaries and
the per-batch runs over uploaded CSV files."""
