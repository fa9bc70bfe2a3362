"""Jobs and reports over a lake tables folder.

Each report is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns its result lazily; the jobs
(``customer_etl``, the daily run, the monthly refresh, the snapshot upsert)
also write and read back tables.
"""
