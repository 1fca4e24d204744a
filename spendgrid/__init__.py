"""spendgrid: spend analytics for project budgets and expense ledgers, on Spark.

The library loads expense ledgers (uploaded CSV files and workbooks), and answers
the questions a finance team asks of them: totals and breakdowns, monthly trends,
vendor and staff-cost analysis, fiscal-calendar forecasts with confidence bands,
a least-squares monthly trend forecast, and budget-cut rankings.  Every answer is
computed for every project and budget line at once, as Spark DataFrame plans.

Layout:

- ``functions``  column expressions (periods, staff rules, vendor keys, money text)
- ``sources``    readers and writers (stored tables, upload decoding, snapshots, exports)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      named end-to-end jobs taking ``(spark, tables_dir)``
- ``streaming``  Structured Streaming jobs over arriving uploads and ledger rows
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
