"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the feeds' tables as ``<name>.parquet``. Jobs that
materialise tables write them under the session's ``spark.checkpoint.dir`` and return
the table read back.
"""
