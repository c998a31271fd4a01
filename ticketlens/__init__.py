"""Spark-native analytics for support-ticket tables.

The package turns ticket exports (CSV files, Parquet tables, JDBC tables) into
distributions, resolution-time statistics, team workload, trends, backlog
bottlenecks and rule-based insights. Every operator is a function from
DataFrame to DataFrame built from Spark's own functions, so Catalyst plans the
whole computation and nothing passes through the driver.

Layout:

* ``functions``  -- column expressions and reusable building blocks
  (durations, status predicates, ranking, exact and approximate quantiles).
* ``sources``    -- readers and writers: ticket tables, raw CSV exports,
  staging, incremental loads, JDBC.
* ``operators``  -- the analyses, one module per report section.
* ``plans``      -- whole reports assembled from the operators.
* ``streaming``  -- Structured Streaming jobs over the update feed.
* ``jobs``       -- one ``(spark, tables_dir)`` entry point per query.
"""

__version__ = "0.1.0"
