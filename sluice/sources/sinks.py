"""Writing raw envelopes and derived tables as partitioned Parquet."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.time import instant

# Bounds file sizes; large partitions are split into several files.
MAX_RECORDS_PER_FILE = 1_000_000


def raw_envelope(records: DataFrame, as_of, payload: str = "payload") -> DataFrame:
    """Wrap records as ``(payload, ingested_at)`` with one landing time per run."""
    return records.select(F.col(payload).alias("payload"), instant(as_of).alias("ingested_at"))


def append_sink(df: DataFrame, path: str) -> int:
    """Append raw envelopes partitioned by UTC ingestion day; returns the rows landed.

    No deduplication: repeats are expected and removed downstream. The count is observed
    during the write, so the input is evaluated once. Empty input writes nothing.
    """
    seen = Observation("landed")
    (
        df.withColumn("ingest_date", F.to_date("ingested_at"))
        .observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("ingest_date")
        .parquet(path)
    )
    return int(seen.get.get("rows", 0))


def partitioned_sink(
    df: DataFrame,
    path: str,
    day_of: Column,
    cluster_by: Sequence[str] = (),
    mode: str = "errorifexists",
    partition_column: str = "day",
) -> None:
    """Write ``df`` partitioned by a day column derived from ``day_of``, clustered inside.

    Rows are rebalanced on the day: one shuffle in which adaptive execution splits a busy
    day over several tasks and merges small days, so each task writes few, well-sized
    files and no task receives a whole hot day. Rows are then sorted within each task by
    the cluster columns, so Parquet statistics let readers skip row groups. The schema is
    written beside the table, as a table without rows has no file to read it from.
    """
    df.sparkSession.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.mode(mode).text(f"{path}_schema")
    order = [F.col(partition_column)] + [F.col(c) for c in cluster_by]
    (
        df.withColumn(partition_column, day_of)
        .hint("rebalance", partition_column)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition_column)
        .parquet(path)
    )


def read_partitioned(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a table written by ``partitioned_sink`` back with its own columns, also when it
    has no row."""
    schema = StructType.fromJson(json.loads(spark.read.text(f"{path}_schema").first()[0]))
    return spark.read.schema(schema).parquet(path).select(*columns)
