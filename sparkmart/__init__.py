"""sparkmart: a Spark-native courier-delivery warehouse.

Landed API pages are decoded into append-only staging tables, loaded into a
star schema with stable surrogate keys and saved load marks, and summarised
into a monthly courier payout mart in exact decimal arithmetic.  Every job is
a DataFrame plan; nothing is pulled through the Spark driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
