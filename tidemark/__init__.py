"""tidemark: event-stream analytics on Spark.

Click counts in time windows, top-N rankings, two-stream joins, payment
reconciliation, per-key running state and timers, watermark audits and
sequence detection, written as functions from DataFrames to DataFrames.

Layout:

- ``sources``: readers for the click-stream tables, text lines and generators.
- ``functions``: column-level helpers (time buckets, text splitting, string
  hashing, record formatting) and the SQL functions they register.
- ``operators``: the batch operators (windows, joins, running aggregates,
  timers, patterns, watermark audits, routing).
- ``streaming``: Structured Streaming forms of the operators.
- ``sinks``: shaping plus executor-side writers for files and external stores.
- ``plans``: ready-made jobs over the click-stream tables, each a function of
  ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
