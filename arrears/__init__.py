"""arrears: debt-collection and loan-portfolio reporting on Apache Spark.

Every report is a function from DataFrames to a lazy DataFrame, built from
built-in Spark SQL expressions so Catalyst can push filters into the Parquet
scans, prune columns and pick join strategies at run time.

Layout:

* ``arrears.sources``   declared table schemas, readers, writers and exports
* ``arrears.functions`` column expressions shared by reports (names, money
  text, exact half-up ratios, aging buckets, period labels)
* ``arrears.operators`` the reports and table-maintenance operators
* ``arrears.plans``     jobs: read the tables from a folder, run a report with
  its parameters and, where the job stores results, write them
* ``arrears.streaming`` Structured Streaming ingestion and running totals
"""

__version__ = "0.1.0"
