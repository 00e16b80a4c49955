"""Structured Streaming versions of the reconciliation reports.

Barcodes rows (or upload files) arrive as files in a folder. Running totals
live in Spark's fault-tolerant state store; each micro-batch's changed rows
are upserted into a result table written under the query's own folder, and
progress is saved in the query's checkpoint, so a stopped query resumes
where it left off with no row lost or counted twice.
"""
