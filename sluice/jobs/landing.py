"""Jobs that land saved API responses and report on fetch runs."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import fresh_root, prepare, raw_feeds
from sluice.plans.compaction import compact_feeds
from sluice.sources import pages as saved
from sluice.sources.sinks import append_sink
from sluice.sources.tables import RAW_SCHEMA, read_table

log = logging.getLogger(__name__)


def _land(spark: SparkSession, tables_dir: str, feed: str, name: str) -> DataFrame:
    prepare(spark)
    rows = saved.land_pages(read_table(spark, tables_dir, "api_pages"))[feed]
    path = f"{fresh_root(spark, name)}/raw"
    landed = append_sink(rows.select("payload", "ingested_at"), path)
    log.info("%s: %d rows landed", name, landed)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def land_transaction_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved paged transaction responses landed as raw envelopes, image field removed."""
    return _land(spark, tables_dir, "transactions", "land_transaction_pages")


def land_box_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved whole-collection box responses landed as raw box envelopes."""
    return _land(spark, tables_dir, "boxes", "land_box_pages")


def land_partner_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved partner responses landed as raw partner envelopes."""
    return _land(spark, tables_dir, "partners", "land_partner_pages")


def fetch_attempts_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, attempts, failures and landed records per fetch run."""
    prepare(spark)
    return saved.fetch_attempts_report(read_table(spark, tables_dir, "api_pages"))


def compact_raw_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct payload of the three raw feeds once, written as new tables."""
    prepare(spark)
    tables = compact_feeds(spark, raw_feeds(spark, tables_dir), fresh_root(spark, "compact_raw_feeds"))
    named = [table.select(F.lit(feed).alias("feed"), "*") for feed, table in tables.items()]
    return reduce(DataFrame.unionByName, named)
