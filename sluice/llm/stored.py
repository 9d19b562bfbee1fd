"""Intermediate tables written to the cluster's shared folder, which cut lineage: a lost
executor costs only the reading of a file, not the work before it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import work_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table once and read it back. Tables with whole texts are much smaller as ``zstd``."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
