"""Streaming jobs over a folder of tables: each runs its stream until every file present
has been processed (``availableNow``), then returns the table it maintains.

In production the same streams run with a processing-time trigger over the landing
folders; the checkpoint lets them stop and resume without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import fresh_root, prepare
from sluice.plans import specs
from sluice.plans.reporting import ENRICHED_COLUMNS
from sluice.plans.staging import TRANSACTION_COLUMNS, stage_boxes
from sluice.sources.tables import FEED_TABLES, read_raw, table_pattern
from sluice.streaming import daily, landing, latest
from sluice.streaming.refresh import read_refreshed, read_status_history, refresh_batch, status_history_batch
from sluice.streaming.sources import raw_stream
from sluice.streaming.tables import read_current


def _feed_stream(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return raw_stream(spark, table_pattern(tables_dir, FEED_TABLES[feed]))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keyed(spark, tables_dir, name, feed, build, key, columns):
    prepare(spark)
    root = fresh_root(spark, name)
    state = build(_feed_stream(spark, tables_dir, feed))
    _run(latest.start(state, f"{root}/checkpoint", latest.to_changelog(f"{root}/state")))
    return read_current(spark, f"{root}/state", key, state.schema).select(*columns)


def stream_latest_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest typed version of every transaction, kept up to date from the raw stream."""
    return _keyed(
        spark, tables_dir, "stream_latest_transactions", "transactions", latest.latest_transactions, ["ta_id"], TRANSACTION_COLUMNS
    )


def stream_latest_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of every box, kept up to date from the poll stream."""
    return _keyed(spark, tables_dir, "stream_latest_boxes", "boxes", latest.latest_boxes, ["box_id"], specs.BOX_COLUMNS)


def stream_hourly_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes, distinct transactions and late envelopes per arrival hour."""
    state = _keyed(
        spark,
        tables_dir,
        "stream_hourly_arrivals",
        "transactions",
        latest.hourly_arrival_counts,
        ["hour", "ta_id"],
        ["hour", "ta_id", "envelopes", "late_envelopes"],
    )
    return latest.hourly_arrivals(state)


def stream_leak_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per box state that reports a leak."""
    return _keyed(
        spark,
        tables_dir,
        "stream_leak_alerts",
        "boxes",
        latest.leak_alerts,
        ["box_id", "updatedat"],
        ["box_id", "updatedat", "polls", "first_seen", "last_seen", "status"],
    )


def stream_daily_box_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume per box maintained from the transaction stream; boxes are static."""
    prepare(spark)
    root = fresh_root(spark, "stream_daily_box_volume")
    stage_boxes(read_raw(spark, tables_dir, "boxes")).write.parquet(f"{root}/boxes")
    boxes = spark.read.parquet(f"{root}/boxes")
    changes = daily.contribution_changes(_feed_stream(spark, tables_dir, "transactions"))
    _run(latest.start(changes, f"{root}/checkpoint", daily.to_daily_changes(f"{root}/daily")))
    return daily.current_daily(spark, f"{root}/daily", boxes)


def stream_status_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast lane: staged boxes and their history refreshed on each batch of polls."""
    prepare(spark)
    root = fresh_root(spark, "stream_status_history")
    polls = _feed_stream(spark, tables_dir, "boxes")
    _run(latest.start(polls, f"{root}/checkpoint", status_history_batch(spark, root), output_mode="append"))
    return read_status_history(spark, root)


def stream_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full lane: landed rows of all feeds folded into staging and the reporting table."""
    prepare(spark)
    root = fresh_root(spark, "stream_refresh")
    feeds = None
    for feed in ("transactions", "boxes", "partners"):
        s = _feed_stream(spark, tables_dir, feed).withColumn("feed", F.lit(feed))
        feeds = s if feeds is None else feeds.unionByName(s)
    _run(latest.start(feeds, f"{root}/checkpoint", refresh_batch(spark, root), output_mode="append"))
    return read_refreshed(spark, root)["enriched_transactions"].select(*ENRICHED_COLUMNS)


def stream_transaction_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of paged transaction responses, landed in request order while responses stream in."""
    prepare(spark)
    root = fresh_root(spark, "stream_transaction_landing")
    responses = landing.page_stream(spark, table_pattern(tables_dir, "api_pages"))
    _run(latest.start(responses, f"{root}/checkpoint", landing.land_in_order(spark, root), output_mode="append"))
    return landing.landed_records(spark, root)
