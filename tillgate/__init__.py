"""tillgate: multi-channel commerce data loads, checks and analytics on Apache Spark.

The package turns raw retail feeds (web-shop order and customer drops, marketplace
API responses, store receipts, wholesale order versions, stock snapshots and
lookups) into contract-checked raw tables and analytics tables.  Every job is a
DataFrame plan; Spark partitions, shuffles and writes the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
