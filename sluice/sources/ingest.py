"""Ingestion from the service's API into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import drop_object_field
from sluice.sources import api
from sluice.sources.pages import STRIPPED_FIELD, STRIPPED_PARENT
from sluice.sources.sinks import append_sink

# How each feed is read: paging or one whole-collection response, and where records sit.
FEED_READS = {
    "transactions": {"mode": "paged", "records_path": "result"},
    "boxes": {"mode": "snapshot", "records_path": ""},
    "partners": {"mode": "snapshot", "records_path": "result"},
}


def read_feed(spark: SparkSession, feed: str, options: dict, source: type[api.FeedSource] = api.FeedSource) -> DataFrame:
    """Records of one feed as raw envelopes ``(payload, ingested_at)``; transaction records
    lose their large embedded image before landing."""
    spark.dataSource.register(source)
    opts = {**FEED_READS[feed], "feed": feed, **{k: str(v) for k, v in options.items()}}
    rows = spark.read.format(source.name()).options(**opts).load()
    payload = F.col("payload")
    if feed == "transactions":
        payload = drop_object_field(F.parse_json(payload), STRIPPED_PARENT, STRIPPED_FIELD)
    return rows.select(payload.alias("payload"), F.col("fetched_at").alias("ingested_at"))


def ingest(
    spark: SparkSession, feed: str, options: dict, raw_path: str, source: type[api.FeedSource] = api.FeedSource
) -> int:
    """Append a feed's fetched records to its raw table; returns the rows landed."""
    return append_sink(read_feed(spark, feed, options, source), raw_path)
