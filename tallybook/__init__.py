"""tallybook: income-and-expense ledger analytics on Apache Spark.

The package ingests and cleans a shared transaction ledger (from typed tables,
spreadsheet exports, command tables or streams), applies corrections in bulk,
and computes balances, period totals, category summaries and shares, recent
history and gap-free daily running balances for every user in one job.

Layout:

* ``tallybook.functions`` - column expressions (parsing, money, calendar, text).
* ``tallybook.sources``   - table readers and the spreadsheet export format.
* ``tallybook.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``tallybook.plans``     - runnable jobs that read a table folder and return
  or write results.
* ``tallybook.streaming`` - Structured Streaming versions of the ingest and
  report jobs.
"""

__version__ = "0.1.0"
