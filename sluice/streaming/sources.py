"""Streaming reads of raw envelope tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.tables import RAW_SCHEMA


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw envelopes landing as Parquet files under ``path``, a folder or a pattern, with a fixed
    schema so nothing is inferred."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path).select("payload", "ingested_at")
