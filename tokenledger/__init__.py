"""tokenledger: token prices, wallet positions and balances on Spark.

The library turns raw exchange swaps and token transfer logs into USD token
prices (per leg, hourly, daily, as of a date), wallet positions and their
value, token balances (now and in the past) and wallet net worth, and keeps
those tables current with restartable batch jobs and Structured Streaming.

Layout:

* ``functions``  column expressions shared by every operator (UTC day, hour
  bucket, guarded price division, raw amount validation, "keep last row").
* ``sources``    typed reads of the inputs, ingest with quarantine, table
  writers and JDBC access.
* ``operators``  pure DataFrame -> DataFrame operators (prices, positions,
  ledger, merges, audits).
* ``plans``      named queries over a folder of input tables, and the
  incremental jobs that maintain a store of derived tables.
* ``streaming``  Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
