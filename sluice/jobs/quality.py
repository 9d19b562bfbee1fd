"""Quarantine and drift jobs. Quarantined rows are also written to a side table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.common import fresh_root, prepare, raw_feeds
from sluice.plans import quality
from sluice.sources.tables import read_raw


def _quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{fresh_root(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def malformed_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw envelopes of all feeds whose payload is not a JSON object, quarantined."""
    prepare(spark)
    return _quarantine(spark, quality.malformed_payloads(raw_feeds(spark, tables_dir)), "malformed_payloads")


def partner_strict_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner values a strict conversion would reject, quarantined."""
    prepare(spark)
    rows = quality.partner_strict_violations(read_raw(spark, tables_dir, "partners"))
    return _quarantine(spark, rows, "partner_strict_violations")


def unknown_payload_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields the staging field lists do not read, per feed."""
    prepare(spark)
    return quality.unknown_payload_fields(raw_feeds(spark, tables_dir))
