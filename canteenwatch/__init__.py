"""canteenwatch: daily food-safety indicators for school canteens on Apache Spark.

Raw database change records (health checks, food samples, deliveries) are
cleaned into daily fact tables, joined to dimensions built from daily
snapshots, and published as district summaries, per-school rows and JSON
boards.  The same DataFrame functions serve batch backfills and Structured
Streaming jobs.
"""

__all__ = ["config", "session"]
