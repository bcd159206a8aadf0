"""mercato: retail analytics on Spark.

A library of DataFrame operators for a multi-store retail service: it validates
and cleans raw sales uploads, merges them into a keyed sales table, computes
store KPIs and rankings, fits per-series demand and outlier models in
parallel, keeps the product catalog, order book and stock ledger, and searches
sales records by vector similarity.  Every operator takes and returns Spark
DataFrames, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
