"""Shared pieces of the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluice.session import configure, work_dir
from sluice.sources.tables import read_raw, read_table


def prepare(spark: SparkSession) -> SparkSession:
    return configure(spark)


def raw_feeds(spark: SparkSession, tables_dir: str) -> dict:
    return {feed: read_raw(spark, tables_dir, feed) for feed in ("transactions", "boxes", "partners")}


def run_time(spark: SparkSession, tables_dir: str):
    """The run time of a job: the start of the last scheduled refresh run."""
    row = read_table(spark, tables_dir, "refresh_runs").agg(F.max(F.unix_micros("started_at")).alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError("no scheduled refresh run to take the run time from")
    return datetime.fromtimestamp(row["t"] / 1_000_000, tz=timezone.utc)


def fresh_root(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)
