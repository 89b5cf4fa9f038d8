"""ledgerlens: household ledger analytics on Spark.

Statement files and loaded ledger rows go in; a deduplicated, anchored and
categorised transaction fact comes out, and budget, cash-flow, spending,
merchant, wealth, forecast, suggestion, review and reconciliation reports are
built on it with the DataFrame API. Every report is keyed by ``household_id``
so one job serves any number of households.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
