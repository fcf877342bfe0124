"""pitwall: a Spark-native motorsport results lake.

Raw API tables (every column a string, nested objects as JSON text) are cleaned
into typed tables, combined into per-race facts, rolled up into marts and
exported as reports, all as lazy Spark DataFrame plans.

Sub-packages:

* ``functions`` - column expressions (clock-time parsing, durations, ids, casts).
* ``operators`` - domain-free DataFrame operators (keep-first, arg-extreme,
  histogram ranks, rolling windows, z-scores, pairs, merges, quality checks).
* ``sources`` - raw tables, landed API pages, the Parquet lake and CSV export.
* ``plans`` - the table transforms of each lake layer.
* ``streaming`` - Structured Streaming versions of the running aggregates.
* ``jobs`` - one ``(spark, raw_dir)`` entry point per published query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
