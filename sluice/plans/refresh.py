"""Full and incremental builds of the staged tables and the reporting table.

A build reads raw envelope tables and writes each model as partitioned Parquet under a
root folder: ``<root>/<table>``. An incremental build reads the prior state from one root
and writes the next state to another, since Parquet tables cannot be merged in place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import as_utc, instant
from sluice.operators.merge import ambiguous_keys, bounded_upsert, sync_columns, upsert
from sluice.plans import specs
from sluice.plans.reporting import ENRICHED_COLUMNS, enriched_transactions
from sluice.plans.staging import (
    TRANSACTION_COLUMNS,
    stage_boxes,
    stage_partners,
    stage_transactions,
    stage_users,
)
from sluice.sources.sinks import partitioned_sink, read_partitioned

STAGING_TABLES = ("stage_transactions", "stage_users", "stage_boxes", "stage_partners")
REPORTING_TABLE = "enriched_transactions"
PARTNER_COLUMNS = [f.column for f in specs.PARTNER_FIELDS]


@dataclass(frozen=True)
class Layout:
    """How a model is stored: its columns, the day it is partitioned by, its clustering."""

    columns: tuple
    day_of: str
    cluster_by: tuple = ()


LAYOUTS = {
    "stage_transactions": Layout(tuple(TRANSACTION_COLUMNS), "updated_at", ("ta_id",)),
    "stage_users": Layout(tuple(specs.USER_COLUMNS), "updated_at", ("ta_id",)),
    "stage_boxes": Layout(tuple(specs.BOX_COLUMNS), "updatedat"),
    "stage_partners": Layout(tuple(PARTNER_COLUMNS), "updatedat"),
    "enriched_transactions": Layout(
        tuple(ENRICHED_COLUMNS), "ta_start_time_wib", ("name", "region", "username", "group_name")
    ),
}


def write_model(df: DataFrame, root: str, name: str) -> None:
    layout = LAYOUTS[name]
    partitioned_sink(
        df.select(*layout.columns), f"{root}/{name}", F.to_date(F.col(layout.day_of)), layout.cluster_by
    )


def read_model(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    return read_partitioned(spark, f"{root}/{name}", columns or LAYOUTS[name].columns)


def full_staging(raws: dict) -> dict:
    """The four staged tables built from all history."""
    from sluice.plans.staging import stage_boxes, stage_partners, stage_transactions, stage_users

    return {
        "stage_transactions": stage_transactions(raws["transactions"]),
        "stage_users": stage_users(raws["transactions"]),
        "stage_boxes": stage_boxes(raws["boxes"]),
        "stage_partners": stage_partners(raws["partners"]),
    }


def staging_bound(as_of) -> Column:
    """Staged rows a merge may touch: updated within the staging merge bound."""
    return F.col("updated_at") >= instant(as_of_minus(as_of, specs.STAGING_MERGE_BOUND_HOURS))


def as_of_minus(as_of, hours: float):
    return as_utc(as_of) - timedelta(hours=hours)


def merge_model(name: str, prior: DataFrame, delta: DataFrame, as_of) -> DataFrame:
    """Merge a staged table's delta into its prior state with the table's merge rule."""
    if name in ("stage_transactions", "stage_users"):
        return bounded_upsert(prior, delta, "ta_id", staging_bound(as_of))
    return upsert(prior, delta, "box_id" if name == "stage_boxes" else "_id")


def incremental_model(name: str, raws: dict, prior: DataFrame, as_of) -> DataFrame:
    """Next state of one staged table: its lookback delta merged into the prior state.

    Transactions and users merge only into rows updated within the bound (a key stored
    outside it is inserted again); boxes and partners upsert without a bound.
    """
    if name == "stage_transactions":
        delta = stage_transactions(raws["transactions"], as_of)
        return bounded_upsert(prior, delta, "ta_id", staging_bound(as_of))
    if name == "stage_users":
        delta = stage_users(raws["transactions"], as_of)
        return bounded_upsert(prior, delta, "ta_id", staging_bound(as_of))
    if name == "stage_boxes":
        return upsert(prior, stage_boxes(raws["boxes"], as_of), "box_id")
    if name == "stage_partners":
        return upsert(prior, stage_partners(raws["partners"], as_of), "_id")
    raise ValueError(f"unknown staged table {name!r}")


def incremental_staging(raws: dict, prior: dict, as_of) -> dict:
    """Next states of the four staged tables."""
    return {name: incremental_model(name, raws, prior[name], as_of) for name in STAGING_TABLES}


FULL_BUILDERS = {
    "stage_transactions": ("transactions", stage_transactions),
    "stage_users": ("transactions", stage_users),
    "stage_boxes": ("boxes", stage_boxes),
    "stage_partners": ("partners", stage_partners),
}


def full_model(name: str, raws: dict) -> DataFrame:
    feed, builder = FULL_BUILDERS[name]
    return builder(raws[feed])


def reporting_bound(as_of) -> Column:
    """Reporting rows a merge may touch: local start time at or after the run's UTC wall
    time minus one day (the comparison mixes local and UTC wall time on purpose, matching
    the table's established behaviour)."""
    wall = as_utc(as_of).replace(tzinfo=None) - timedelta(hours=specs.REPORTING_MERGE_BOUND_HOURS)
    return F.col("ta_start_time_wib") >= F.lit(wall.isoformat()).cast("timestamp_ntz")


def recently_updated(as_of) -> Column:
    """Staged transactions that a run reports anew: updated within the update lookback."""
    return F.col("updated_at") >= instant(as_of_minus(as_of, specs.UPDATE_LOOKBACK_HOURS))


def is_settled(name: str, as_of) -> Column:
    """Rows of a model that incremental runs at ``as_of`` or later neither change nor report anew,
    as their bounds only move on. Boxes and partners are merged without a bound."""
    if name == REPORTING_TABLE:
        needed = reporting_bound(as_of)
    elif name == "stage_transactions":
        needed = staging_bound(as_of) | recently_updated(as_of)
    elif name == "stage_users":
        needed = staging_bound(as_of)
    else:
        needed = F.lit(True)
    return ~F.coalesce(needed, F.lit(False))


def reporting_delta(staged: dict, as_of) -> DataFrame:
    """Enrichment of transactions updated within the update lookback."""
    recent = staged["stage_transactions"].where(recently_updated(as_of))
    return enriched_transactions(
        recent, staged["stage_users"], staged["stage_boxes"], staged["stage_partners"]
    )


def merge_reporting(prior: DataFrame, delta: DataFrame, as_of) -> DataFrame:
    """Next state of the reporting table: the delta merged on ``ta_id`` within the bound.

    The prior state first follows the delta's columns (added ones NULL, removed ones dropped).
    """
    return bounded_upsert(sync_columns(prior, delta), delta, "ta_id", reporting_bound(as_of))


def reporting_conflicts(prior: DataFrame, delta: DataFrame, as_of) -> DataFrame:
    """Transactions whose open reporting rows a merge replaces by several delta rows, as happens
    to users with more than one partner profile."""
    return ambiguous_keys(sync_columns(prior, delta), delta, "ta_id", reporting_bound(as_of))


def refresh_reporting(spark: SparkSession, prior_root: str, root: str, as_of) -> DataFrame:
    """Merge the reporting table of ``prior_root`` with what the staged tables under ``root``
    changed, and write its next state there; the delta and the conflicting keys are written
    beside it as ``reporting_delta`` and ``reporting_conflicts``."""
    reporting_delta(read_models(spark, root), as_of).write.parquet(f"{root}/reporting_delta")
    delta = spark.read.parquet(f"{root}/reporting_delta")
    prior = read_model(spark, prior_root, REPORTING_TABLE)
    write_model(merge_reporting(prior, delta, as_of), root, REPORTING_TABLE)
    reporting_conflicts(prior, delta, as_of).write.parquet(f"{root}/reporting_conflicts")
    return read_model(spark, root, REPORTING_TABLE)


def read_models(spark: SparkSession, root: str, names=STAGING_TABLES) -> dict:
    return {name: read_model(spark, root, name) for name in names}


def write_models(tables: dict, root: str) -> None:
    """Write independent tables as concurrent Spark jobs, so the scheduler can overlap one
    table's straggling stage with the others' work."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for job in [pool.submit(write_model, df, root, name) for name, df in tables.items()]:
            job.result()


def build_full(spark: SparkSession, raws: dict, root: str, reporting: bool = True) -> dict:
    """Write the four staged tables, then the reporting table from them; read them back.

    Staged tables are written first, so a strict conversion error fails the run before
    anything downstream, and the reporting join reads compact typed tables.
    """
    write_models(full_staging(raws), root)
    staged = read_models(spark, root)
    if reporting:
        gold = enriched_transactions(
            staged["stage_transactions"], staged["stage_users"], staged["stage_boxes"], staged["stage_partners"]
        )
        write_model(gold, root, REPORTING_TABLE)
        staged[REPORTING_TABLE] = read_model(spark, root, REPORTING_TABLE)
    return staged


def build_incremental(spark: SparkSession, raws: dict, prior_root: str, root: str, as_of) -> dict:
    """Write the next states of all models from the prior root's state and the raw lookbacks."""
    prior = read_models(spark, prior_root)
    write_models(incremental_staging(raws, prior, as_of), root)
    staged = read_models(spark, root)
    staged[REPORTING_TABLE] = refresh_reporting(spark, prior_root, root, as_of)
    return staged


def build_model(
    spark: SparkSession,
    name: str,
    raws: dict,
    root: str,
    prior_root: str | None = None,
    as_of=None,
    full_refresh: bool = False,
) -> DataFrame:
    """Write one staged table: in full when there is no prior state or on ``full_refresh``
    (lookbacks off, all history), otherwise as the prior state merged with the delta."""
    if prior_root is None or full_refresh:
        df = full_model(name, raws)
    else:
        df = incremental_model(name, raws, read_model(spark, prior_root, name), as_of)
    write_model(df, root, name)
    return read_model(spark, root, name)
