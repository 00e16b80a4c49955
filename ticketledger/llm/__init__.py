"""Operators for preparing text corpora: archives, fingerprints, filters, deduplication, mixing and packing.

Each operator takes and returns Spark DataFrames and keeps to one module. The
functions of corpus_reports apply them to the tables of a data folder.
"""
