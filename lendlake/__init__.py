"""lendlake: lending-library data work on Apache Spark.

The package turns the day-to-day data work of a lending library (catalogue,
members, staff, branches, loans, returns and desk requests) into Spark
DataFrame jobs: typed ingest of CSV uploads, key and reference checks,
set-based inserts, updates and deletes, bulk issue and return processing,
circulation reports, audits and dashboards.

Layout:

* ``sources``   - table schemas, loading, CSV line parsing, CSV export, sinks.
* ``functions`` - column expressions shared by the operators (dates, fines, text).
* ``operators`` - DataFrame -> DataFrame building blocks (reports, integrity, ...).
* ``plans``     - multi-step batch jobs (desk-request processing, load and constrain).
* ``streaming`` - Structured Streaming jobs over the desk-request feed.
* ``jobs``      - one runnable job per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
