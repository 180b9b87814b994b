"""Named queries over a directory of tables stored as ``<name>.parquet``.

Each query takes (spark, data_dir) and returns a DataFrame. Intermediate output is written to a new
directory under spark.checkpoint.dir. Where a query can be expressed in SQL, the adjacent ``*_sql``
module provides a DuckDB equivalent, and the tests compare the two results.
"""
