"""Ready-made jobs over a folder of Parquet tables.

Every job is a function ``(spark, tables_dir) -> DataFrame``; ``tables_dir``
holds ``txn_landing.parquet``, ``commit_log.parquet`` and the other tables.
Where a job's result can be stated in SQL, the SQL sits beside it as a
constant (DuckDB dialect, one view per table) and the tests compare the two.
"""
