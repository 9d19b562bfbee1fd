"""One batch refresh cycle: land saved responses, build staging, run the key checks,
build the reporting table and record the box status history.

Raw tables are append-only: landed rows go to a landing folder per feed, partitioned by
ingestion day, and each model reads the given raw rows together with the landed ones.
With no prior state every model builds in full; with a prior cycle's root the staged and
reporting tables refresh incrementally and the history carries on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.history import box_status_history
from sluice.plans.refresh import build_full, build_incremental
from sluice.plans.reports import transaction_key_checks
from sluice.sources.api import FeedSource
from sluice.sources.pages import land_pages
from sluice.sources.sinks import append_sink
from sluice.sources.tables import RAW_SCHEMA


def land(spark: SparkSession, pages: DataFrame, root: str) -> dict:
    """Append each feed's landed envelopes under ``<root>/raw/<feed>``; returns the counts."""
    counts = {}
    for feed, rows in land_pages(pages).items():
        counts[feed] = append_sink(rows.select("payload", "ingested_at"), f"{root}/raw/{feed}")
    return counts


def landing_run(spark: SparkSession, pages: DataFrame, raw_paths: dict) -> DataFrame:
    """Append the records of saved responses to the raw tables at ``raw_paths`` (feed -> folder),
    and report per feed how many rows ``landed`` and how many the table then has.

    Nothing is deduplicated: the same responses land again in a second run.
    """
    rows = land_pages(pages)
    counts = [(feed, append_sink(rows[feed].select("payload", "ingested_at"), path)) for feed, path in raw_paths.items()]
    report = [(feed, n, spark.read.parquet(raw_paths[feed]).count()) for feed, n in counts]
    return spark.createDataFrame(report, "feed string, landed bigint, table_rows bigint")


def landed(spark: SparkSession, root: str, feed: str, counts: dict) -> DataFrame:
    if counts.get(feed, 0) == 0:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.parquet(f"{root}/raw/{feed}").select("payload", "ingested_at")


def run_cycle(
    spark: SparkSession,
    raws: dict,
    pages: DataFrame,
    root: str,
    as_of,
    prior_root: str | None = None,
) -> dict:
    """Run one cycle into ``root``; returns the written tables read back, plus ``checks``
    (warnings only: a failed check never stops the other tables) and ``landed`` counts."""
    counts = land(spark, pages, root)
    extended = {feed: raw.unionByName(landed(spark, root, feed, counts)) for feed, raw in raws.items()}
    if prior_root is None:
        tables = build_full(spark, extended, root)
        prior_history = None
    else:
        tables = build_incremental(spark, extended, prior_root, root, as_of)
        prior_history = spark.read.parquet(f"{prior_root}/box_status_history")

    checks = transaction_key_checks(tables["stage_transactions"], tables["stage_users"])
    checks.write.mode("errorifexists").parquet(f"{root}/quality_report")
    tables["checks"] = spark.read.parquet(f"{root}/quality_report")

    history = box_status_history(tables["stage_boxes"], as_of, prior_history)
    history.write.mode("errorifexists").parquet(f"{root}/box_status_history")
    tables["box_status_history"] = spark.read.parquet(f"{root}/box_status_history")
    tables["landed"] = counts
    return tables


def next_window(spark: SparkSession, staged_transactions: DataFrame | None, as_of) -> tuple[str, str]:
    """The transaction API window of a run: the newest staged update minus the overlap (the
    default start when nothing is staged) up to ``as_of``. One row reaches the driver."""
    from pyspark.sql import functions as F

    from sluice.functions.time import as_utc, format_api_time
    from sluice.plans import specs

    end = as_utc(as_of).strftime("%Y-%m-%dT%H:%M:%S")
    if staged_transactions is None:
        return specs.DEFAULT_CURSOR_START, end
    row = staged_transactions.agg(
        format_api_time(F.max("updated_at") - F.expr(f"INTERVAL {specs.CURSOR_OVERLAP_MINUTES} MINUTES")).alias("s")
    ).first()
    return (row["s"] or specs.DEFAULT_CURSOR_START), end


def run_live_cycle(
    spark: SparkSession,
    raw_paths: dict,
    api_options: dict,
    root: str,
    as_of,
    prior_root: str | None = None,
    slices: int = 8,
    source: type[FeedSource] = FeedSource,
) -> dict:
    """One cycle against the live API: fetch the transaction window after the staged
    cursor (split into ``slices`` overlapping parallel requests) and whole box and partner
    snapshots, append them to the raw tables at ``raw_paths`` (feed -> folder), then build
    as ``run_cycle`` does. ``api_options`` maps each feed to its source options (url,
    token, ...), and ``source`` is the data source that fetches them."""
    from datetime import datetime, timedelta

    from sluice.functions.time import as_utc
    from sluice.plans import specs
    from sluice.plans.refresh import build_full, build_incremental, read_model
    from sluice.sources.api import API_TIME, overlapping_windows
    from sluice.sources.ingest import ingest
    from sluice.sources.tables import raw_columns

    staged = read_model(spark, prior_root, "stage_transactions") if prior_root else None
    start, end = next_window(spark, staged, as_of)
    windows = overlapping_windows(
        datetime.strptime(start, API_TIME), datetime.strptime(end, API_TIME), slices,
        timedelta(minutes=specs.CURSOR_OVERLAP_MINUTES),
    )
    landed = {
        "transactions": ingest(spark, "transactions", {**api_options["transactions"], "windows": windows}, raw_paths["transactions"], source),
        "boxes": ingest(spark, "boxes", api_options["boxes"], raw_paths["boxes"], source),
        "partners": ingest(spark, "partners", api_options["partners"], raw_paths["partners"], source),
    }
    raws = {feed: raw_columns(spark.read.parquet(path)) for feed, path in raw_paths.items()}
    if prior_root is None:
        tables = build_full(spark, raws, root)
        prior_history = None
    else:
        tables = build_incremental(spark, raws, prior_root, root, as_utc(as_of))
        prior_history = spark.read.parquet(f"{prior_root}/box_status_history")
    checks = transaction_key_checks(tables["stage_transactions"], tables["stage_users"])
    checks.write.mode("errorifexists").parquet(f"{root}/quality_report")
    history = box_status_history(tables["stage_boxes"], as_of, prior_history)
    history.write.mode("errorifexists").parquet(f"{root}/box_status_history")
    tables["checks"] = spark.read.parquet(f"{root}/quality_report")
    tables["box_status_history"] = spark.read.parquet(f"{root}/box_status_history")
    tables["landed"] = landed
    return tables
