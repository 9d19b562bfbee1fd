"""Compaction of the append-only raw feeds.

The feeds repeat themselves: deliveries are retried and every snapshot lands each unchanged
profile again. Staging keeps the latest arrival of equal documents, so one row per distinct
payload, with its latest arrival, stages to the same tables from fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.sinks import partitioned_sink, read_partitioned

COLUMNS = ("payload", "ingested_at", "first_ingested_at", "deliveries")


def compact(raw: DataFrame) -> DataFrame:
    """One row per distinct payload text: its latest and first arrival and how often it came.

    Payloads are compared byte for byte; each task combines its own repeats before the shuffle.
    """
    arrived = F.col("ingested_at")
    return raw.groupBy("payload").agg(
        F.max(arrived).alias("ingested_at"), F.min(arrived).alias("first_ingested_at"), F.count("*").alias("deliveries")
    )


def compact_feeds(spark: SparkSession, raws: dict, root: str) -> dict:
    """Write each feed's compacted rows as ``<root>/<feed>``, by day of arrival; read them back.
    The raw feeds stay as they are."""
    for feed, raw in raws.items():
        partitioned_sink(compact(raw), f"{root}/{feed}", F.to_date("ingested_at"), ("ingested_at",))
    return {feed: read_partitioned(spark, f"{root}/{feed}", COLUMNS) for feed in raws}
