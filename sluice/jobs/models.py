"""Jobs that build the staged tables and the reporting table in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.common import fresh_root, prepare, raw_feeds
from sluice.plans.refresh import build_full, read_model, write_model
from sluice.plans.staging import stage_boxes, stage_partners, stage_transactions, stage_users
from sluice.sources.tables import read_raw


def _one(spark: SparkSession, tables_dir: str, name: str, builder, feed: str) -> DataFrame:
    prepare(spark)
    root = fresh_root(spark, name)
    write_model(builder(read_raw(spark, tables_dir, feed)), root, name)
    return read_model(spark, root, name)


def stage_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest typed version of every transaction, written partitioned by day of update."""
    return _one(spark, tables_dir, "stage_transactions", stage_transactions, "transactions")


def stage_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user embedded in each transaction, one row per transaction key."""
    return _one(spark, tables_dir, "stage_users", stage_users, "transactions")


def stage_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of every box with its error codes and messages as text."""
    return _one(spark, tables_dir, "stage_boxes", stage_boxes, "boxes")


def stage_partners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profile of every partner, converted strictly."""
    return _one(spark, tables_dir, "stage_partners", stage_partners, "partners")


def enriched_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting table: staged tables first, then their enrichment."""
    prepare(spark)
    root = fresh_root(spark, "enriched_transactions")
    return build_full(spark, raw_feeds(spark, tables_dir), root)["enriched_transactions"]


def refresh_cycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch cycle from saved responses: land, stage, check, report, record history.

    Returns the reporting table; the other outputs are written beside it.
    """
    from sluice.jobs.common import run_time
    from sluice.plans.cycle import run_cycle
    from sluice.sources.tables import read_table

    prepare(spark)
    root = fresh_root(spark, "refresh_cycle")
    tables = run_cycle(
        spark, raw_feeds(spark, tables_dir), read_table(spark, tables_dir, "api_pages"), root, run_time(spark, tables_dir)
    )
    return tables["enriched_transactions"]
