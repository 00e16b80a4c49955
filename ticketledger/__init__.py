"""Ticket reconciliation on Spark.

Reconciles ticket orders with the barcodes issued against them: finds
repeated barcodes, ticketless orders and broken keys, lists each order's
barcodes, ranks customers by tickets bought and counts unused barcodes.
Every step is a DataFrame transformation built from Spark's own functions,
so the same code runs on a laptop and on a cluster.
"""

__all__ = []
