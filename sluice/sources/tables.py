"""Reading the feeds' tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw envelope layout shared by the three feeds.
RAW_SCHEMA = "payload string, ingested_at timestamp"
# Logical feed names and their raw tables.
FEED_TABLES = {"transactions": "raw_api", "boxes": "raw_api_box", "partners": "raw_api_vp"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A pattern that only the table's path matches, for streams: they read a pattern's match
    whether it is a file or a folder, but take a plain path for a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table ``name`` stored as ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_columns(df: DataFrame) -> DataFrame:
    """Envelope columns, keeping the landing partition column when the table has one so
    arrival lookbacks can prune landing days."""
    keep = ["payload", "ingested_at"] + (["ingest_date"] if "ingest_date" in df.columns else [])
    return df.select(*keep)


def read_raw(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A feed's raw envelopes (``payload``, ``ingested_at`` and, for landed tables, ``ingest_date``)."""
    return raw_columns(read_table(spark, tables_dir, FEED_TABLES[feed]))
