"""claimflow: claim payment and general-ledger reconciliation jobs on Apache Spark.

The package is organised by layer:

* ``sources``   - readers with declared schemas (Parquet tables, landed JSON documents).
* ``functions`` - column expressions: money rounding, cents, keys, names, calendars, ACH fields.
* ``operators`` - ``DataFrame -> DataFrame`` transforms; no storage access.
* ``sinks``     - writers: partition overwrite, insert-if-absent, single text file.
* ``plans``     - the jobs and queries, each a function of ``(spark, tables_dir, ...)``.
* ``streaming`` - Structured Streaming jobs over landed responses and decisions.
"""

__version__ = "0.1.0"
