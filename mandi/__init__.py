"""mandi: order and customer analytics for retail order tables, built on Spark.

Every analysis is a function from DataFrames to a lazy DataFrame made of built-in
Spark expressions, so Catalyst plans, prunes and pushes filters for it. The
subpackages are:

- ``sources``: reading the order table, raw CSV export lines and lookup tables,
  and writing order tables and reports.
- ``functions``: shared column expressions (exact rounding, month keys, measures).
- ``operators``: the analyses themselves (sales reports, customer analytics,
  exploratory statistics, dashboard views, data quality, table generation).
- ``plans``: multi-output jobs that run many analyses and write each result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one entry point per analysis taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
