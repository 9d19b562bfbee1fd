"""Report jobs. Each reads the raw feeds, builds the staged rows it needs in full (without
writing them) and aggregates; Catalyst prunes every JSON path the report does not use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.common import fresh_root, prepare, raw_feeds, run_time
from sluice.plans import reports
from sluice.plans.fill_cycles import fill_cycles, reconciled
from sluice.plans.overlaps import DEPOSIT, overlapping_deposits
from sluice.plans.partner_changes import partner_changes
from sluice.plans.reporting import deposits
from sluice.plans.staging import (
    parse_boxes,
    parse_transactions,
    stage_boxes,
    stage_partners,
    stage_transactions,
    stage_users,
)
from sluice.sources.tables import read_raw


def _t(spark, tables_dir):
    prepare(spark)
    return stage_transactions(read_raw(spark, tables_dir, "transactions"))


def _e(spark, tables_dir):
    prepare(spark)
    raw = raw_feeds(spark, tables_dir)
    return deposits(
        stage_transactions(raw["transactions"]),
        stage_users(raw["transactions"]),
        stage_boxes(raw["boxes"]),
        stage_partners(raw["partners"]),
    )


def _b(spark, tables_dir):
    prepare(spark)
    return stage_boxes(read_raw(spark, tables_dir, "boxes"))


def approval_rate_by_box_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of decided deposits that were approved, per box."""
    return reports.approval_rate_by_box(_t(spark, tables_dir))


def approx_distinct_users_by_box_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct depositing users per box and local day."""
    return reports.approx_distinct_users_by_box_day(_e(spark, tables_dir))


def approx_top_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users holding at least one percent of all deposits, with their counts."""
    t = _t(spark, tables_dir)
    total = t.where(F.col("user_id").isNotNull()).count()
    return reports.heavy_users(t, total)


def approx_volume_quantiles_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deposit volume per box region."""
    return reports.approx_volume_quantiles_by_region(_e(spark, tables_dir))


def box_error_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each box error code occurs across distinct box states."""
    from sluice.functions.json import variant_scalar
    from sluice.operators.flatten import DOC, field_columns, parse_documents
    from sluice.plans import specs

    prepare(spark)
    raw = read_raw(spark, tables_dir, "boxes")
    keys = [f for f in specs.BOX_FIELDS if f.column in ("box_id", "updatedat")]
    parsed = parse_documents(raw, keys, arrays=[specs.BOX_ERROR_ARRAY_PATH])
    codes = F.transform(F.col(f"{DOC}.{specs.BOX_ERROR_ARRAY_PATH}"), lambda e: variant_scalar(e, "code"))
    occurrences = parsed.select(*field_columns(keys), "ingested_at", F.explode(codes).alias("code")).where(
        F.col("code").isNotNull()
    )
    return reports.box_error_frequency(occurrences)


def box_fill_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current fill level of every box against its capacity and limit."""
    return reports.box_fill_levels(_b(spark, tables_dir))


def box_group_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes, boxes online, boxes with errors and oil held per box group."""
    return reports.box_group_summary(_b(spark, tables_dir))


def box_poll_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches longer than 13 hours in which a box was absent from the polls."""
    prepare(spark)
    return reports.box_poll_gaps(parse_boxes(read_raw(spark, tables_dir, "boxes")))


def brand_partner_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits and volume by app brand and box brand."""
    return reports.brand_partner_breakdown(_e(spark, tables_dir))


def daily_box_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deposits, volume, weight, value and approvals per box."""
    return reports.daily_box_volume(_e(spark, tables_dir))


def daily_region_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deposits, volume, active boxes and active users per box region."""
    return reports.daily_region_volume(_e(spark, tables_dir))


def deposit_duration_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of deposit durations per box."""
    return reports.deposit_duration_stats(_e(spark, tables_dir))


def duplicate_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and re-landed payloads per feed and ingestion day."""
    prepare(spark)
    return reports.duplicate_deliveries(raw_feeds(spark, tables_dir))


def hourly_deposit_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit load by local hour of day per box region."""
    return reports.hourly_deposit_profile(_e(spark, tables_dir))


def idle_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes with no deposit started in the final seven days before the run time."""
    prepare(spark)
    as_of = run_time(spark, tables_dir)
    return reports.idle_boxes(_b(spark, tables_dir), _t(spark, tables_dir), as_of)


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction versions that arrived too late for the twelve-hour update window."""
    prepare(spark)
    return reports.late_arrivals(parse_transactions(read_raw(spark, tables_dir, "transactions")))


def negative_duration_deposits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits whose end time precedes their start time."""
    return reports.negative_duration_deposits(_e(spark, tables_dir))


def partner_duplicate_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users owning more than one partner profile."""
    prepare(spark)
    return reports.partner_duplicate_owners(stage_partners(read_raw(spark, tables_dir, "partners")))


def partner_volume_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected volume of each partner's user against its expected volume."""
    prepare(spark)
    p = stage_partners(read_raw(spark, tables_dir, "partners"))
    return reports.partner_volume_summary(p, _t(spark, tables_dir))


def referral_code_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, deposits and volume per referral code."""
    return reports.referral_code_summary(_e(spark, tables_dir))


def repeat_deposit_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical time between consecutive deposits of each returning user."""
    return reports.repeat_deposit_intervals(_t(spark, tables_dir))


def top_boxes_by_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten boxes that collected the most oil."""
    return reports.top_boxes_by_volume(_e(spark, tables_dir))


def top_users_by_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users who deposited the most oil."""
    return reports.top_users_by_volume(_t(spark, tables_dir))


def transaction_version_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, deliveries and spans per transaction."""
    prepare(spark)
    return reports.transaction_version_stats(parse_transactions(read_raw(spark, tables_dir, "transactions")))


def user_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohort retention of depositing users."""
    return reports.user_cohort_retention(_t(spark, tables_dir))


def user_deposit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime deposit totals per depositing user."""
    return reports.user_deposit_summary(_t(spark, tables_dir))


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per depositing user."""
    prepare(spark)
    raw = read_raw(spark, tables_dir, "transactions")
    return reports.user_profiles(stage_users(raw), stage_transactions(raw))


def vp_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each local day's volume from volume partners."""
    return reports.vp_share_daily(_e(spark, tables_dir))


def extract_cursor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next request window of the transaction API."""
    from sluice.plans import specs

    prepare(spark)
    as_of = run_time(spark, tables_dir)
    parsed = parse_transactions(read_raw(spark, tables_dir, "transactions"))
    return reports.extract_cursor(parsed, as_of, specs.CURSOR_OVERLAP_MINUTES, specs.DEFAULT_CURSOR_START)


def user_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depositing users grouped into identity clusters by shared phone or e-mail."""
    from sluice.plans.identity import identity_clusters
    from sluice.session import checkpoint_root

    prepare(spark)
    checkpoint_root(spark)
    raw = read_raw(spark, tables_dir, "transactions")
    return identity_clusters(stage_transactions(raw), stage_users(raw))


def density_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits whose density deviates from their box's normal range."""
    from sluice.plans.forecasts import density_anomaly_scores

    return density_anomaly_scores(_t(spark, tables_dir))


def deposit_volume_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each box's collected volume forecast for the next seven local days."""
    from sluice.plans.forecasts import deposit_volume_forecast

    return deposit_volume_forecast(_t(spark, tables_dir), run_time(spark, tables_dir))


def box_fill_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each box will reach its fill limit."""
    from sluice.plans.forecasts import box_fill_forecast

    prepare(spark)
    polls = parse_boxes(read_raw(spark, tables_dir, "boxes"))
    return box_fill_forecast(polls, _t(spark, tables_dir), run_time(spark, tables_dir))


def approval_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that undecided deposits will be approved, learnt from decided ones."""
    from sluice.plans.forecasts import approval_prediction

    return approval_prediction(_t(spark, tables_dir))


def box_fill_cycles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each box measured between two emptyings against the deposits booked there."""
    prepare(spark)
    polls = parse_boxes(read_raw(spark, tables_dir, "boxes")).select("box_id", "ingested_at", "ucohold")
    path = f"{fresh_root(spark, 'box_fill_cycles')}/cycles"
    fill_cycles(polls).write.parquet(path)
    return reconciled(spark.read.parquet(path), _t(spark, tables_dir))


def overlapping_deposits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits that can't all be true: two at one box at once, or one user at two boxes at once."""
    path = f"{fresh_root(spark, 'overlapping_deposits')}/deposits"
    _t(spark, tables_dir).select(*DEPOSIT).write.parquet(path)
    return overlapping_deposits(spark.read.parquet(path))


def partner_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner field that changed between snapshots, with its old and new value."""
    prepare(spark)
    return partner_changes(read_raw(spark, tables_dir, "partners"))
