"""Spark-native cleaning, consolidation and KPI analytics for federal contract transactions.

The package is organised by role:

* ``sources``   - reading raw extract tables, file listings and CSV folders, writing tables.
* ``functions`` - column expressions (trimming, null tokens, number and date parsing, fiscal years).
* ``operators`` - DataFrame -> DataFrame building blocks (dedup, aggregates, profiles, KPIs).
* ``plans``     - multi-step jobs: cleaning, the master tables, reports and SQL views.
* ``streaming`` - incremental ingestion of arriving extract files with Structured Streaming.
* ``jobs``      - one function per named query, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
