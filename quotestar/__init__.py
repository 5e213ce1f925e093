"""quotestar: a Spark-native warehouse for daily crypto-market snapshots.

Market data arrives as landed API responses and CSV snapshot files. The
library parses and validates them, keeps the top N assets per day, stages the
rows in a date-partitioned Parquet table, extends an asset and a date dimension
with consecutive surrogate keys, loads a snapshot fact table that is safe to
reload, and runs price, market-cap and volume reports over the result.

Every job is a DataFrame plan: Catalyst prunes columns and partitions, and the
heavy work runs in the JVM on the executors.
"""

__version__ = "0.1.0"
