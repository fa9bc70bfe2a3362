"""lakesmith: batch and streaming ETL for a customer data lake, written as Spark jobs.

The library lands customer CSV drops, labels rows with age and salary bands and a
processing stamp, publishes a partitioned detail table and per-city statistics,
keeps a keyed current-state table and its change history, and checks what the
object store holds. Every operator is a plain function over DataFrames built from
Spark's own expressions, so Catalyst plans it and the same code runs on a laptop
or a cluster.
"""

__version__ = "0.1.0"
