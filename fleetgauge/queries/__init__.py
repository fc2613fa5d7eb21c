"""Entry points exposing every job and view as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a read-only folder of input tables, each named ``<name>.parquet``. Queries that write use a new
folder under ``spark.checkpoint.dir`` and return the written data. Streaming jobs replay their input table.
"""
