"""storeledger: retail sales analytics and table maintenance on Spark.

The package computes a daily sales summary per date, vendor and store and
keeps it current (one-day refresh, range backfill, streaming upkeep); cleans
purchase records while keeping the rejects with a reason; maintains
customer-product totals; copies, dumps and overwrites tables; and answers
reporting questions over sales transactions, sales lines, purchases, shoppers
and stock levels.

Layout:

* ``functions``  column expressions (UTC dates, strict integer parsing, codes)
* ``operators``  DataFrame -> DataFrame transforms
* ``sources``    typed reads of tables and landing folders
* ``sinks``      table creation, append, overwrite and partition replacement
* ``plans``      queries over a folder of tables, one function per question
* ``streaming``  Structured Streaming jobs over landing folders
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
