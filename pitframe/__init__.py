"""Point-in-time financial data on Spark.

pitframe turns landed vendor data (daily bars, macro vintages, holdings CSV text,
quote and filing JSON, option chains, fetch outcome logs and progress ledgers)
into typed, keyed tables, loads them incrementally and idempotently, and answers
"what was known on this date?" with validity intervals, revision chains and
as-of joins.

Layout:

* ``pitframe.functions``  column expressions shared by every operator
* ``pitframe.sources``    readers and writers for landed files and keyed stores
* ``pitframe.operators``  DataFrame -> DataFrame transforms, one module per domain
* ``pitframe.plans``      jobs that read a landing folder and compose operators
* ``pitframe.streaming``  Structured Streaming versions of ingest and streak state
"""

__version__ = "0.1.0"
