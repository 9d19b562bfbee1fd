"""Reports over the staged tables and the per-transaction reporting rows.

Every report is a DataFrame function of its inputs: ``t`` staged transactions, ``u``
staged users, ``b`` staged boxes, ``p`` staged partners, ``e`` the reporting table
reduced to one row per transaction (``plans.reporting.deposits``). Sums ignore NULLs and
are NULL when every value is NULL, as SQL ``SUM`` is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import as_utc, instant

HOUR_MICROS = 3_600_000_000.0


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(HOUR_MICROS)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _local_day(e: DataFrame) -> Column:
    return F.to_date(F.col("ta_start_time_wib"))


def approval_rate_by_box(t: DataFrame) -> DataFrame:
    """Share of decided deposits (``uco_approved`` not NULL) that were approved, per box."""
    return (
        t.where(F.col("box_id").isNotNull())
        .groupBy("box_id")
        .agg(
            F.count("uco_approved").alias("decided"),
            _count_if(F.col("uco_approved")).alias("approved"),
        )
        .select(
            "box_id",
            "decided",
            "approved",
            F.when(F.col("decided") > 0, F.col("approved") / F.col("decided")).alias("rate"),
        )
    )


def approx_distinct_users_by_box_day(e: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct depositing users per box and local day (HyperLogLog++ sketches,
    merged map-side, so a busy box never gathers its users in one place)."""
    return e.groupBy("name", _local_day(e).alias("day")).agg(
        F.approx_count_distinct("username", relative_error).cast("double").alias("users")
    )


def heavy_users(t: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of the ``total`` deposits with a user, and their counts.

    Counting is a partially aggregated group-by, so counts are exact and a hot user is
    combined on every map partition before the shuffle.
    """
    return (
        t.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("deposits"))
        .where(F.col("deposits") >= F.lit(share * total))
    )


def approx_volume_quantiles_by_region(e: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deposit volume per box region.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    n / accuracy), merged map-side.
    """
    q = F.percentile_approx("ta_uco_volume", [0.5, 0.9, 0.99], accuracy)
    return (
        e.groupBy("region")
        .agg(F.count("ta_uco_volume").alias("n"), q.alias("_q"))
        .where(F.col("n") > 0)
        .select("region", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])
    )


def box_error_frequency(polls_with_codes: DataFrame) -> DataFrame:
    """How often each error code occurs across distinct box states (box_id, updatedat).

    Input: one row per (poll, code occurrence) with ``box_id``, ``updatedat``, ``code``,
    ``ingested_at``. Repeated polls of one state count once; NULL ids and times group
    together. Two partially aggregated group-bys, no distinct over raw rows.
    """
    states = polls_with_codes.groupBy("code", "box_id", "updatedat").agg(
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen")
    )
    return states.groupBy("code").agg(
        F.count(F.lit(1)).alias("states"),
        F.countDistinct("box_id").alias("boxes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def box_fill_levels(b: DataFrame) -> DataFrame:
    """Current fill level of every box against its capacity and limit."""
    return b.where(F.col("box_id").isNotNull()).select(
        "box_id",
        "name",
        "status",
        "ucohold",
        "capacity_uco",
        "capacity_limit",
        F.when(F.col("capacity_uco") != 0, F.col("ucohold") / F.col("capacity_uco")).alias("fill_ratio"),
        (F.col("ucohold") >= F.col("capacity_limit")).alias("at_limit"),
    )


def box_group_summary(b: DataFrame) -> DataFrame:
    """Per box group: boxes, boxes online, boxes reporting errors, oil held."""
    return b.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("boxes"),
        _count_if(F.col("status") == "online").alias("online"),
        _count_if(F.col("box_error_code") != "").alias("with_errors"),
        F.sum("ucohold").alias("uco_held"),
    )


def box_poll_gaps(polls: DataFrame, hours: float = 13.0) -> DataFrame:
    """Stretches longer than ``hours`` between consecutive distinct poll times of a box.

    Skew-safe: poll times are first reduced to the first and last poll of each (box,
    hour) with a partially aggregated group-by. Two polls inside one hour are less than
    an hour apart, so every longer gap runs from one non-empty hour's last poll to the
    next non-empty hour's first poll, and only a box's non-empty hours (bounded by the
    time span, not by its number of polls) are ordered per box.
    """
    per_hour = (
        polls.where(F.col("box_id").isNotNull())
        .groupBy("box_id", F.date_trunc("hour", "ingested_at").alias("_hour"))
        .agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"))
    )
    w = Window.partitionBy("box_id").orderBy("_hour")
    return (
        per_hour.select("box_id", F.lag("_last").over(w).alias("gap_start"), F.col("_first").alias("gap_end"))
        .withColumn("gap_hours", _hours_between(F.col("gap_end"), F.col("gap_start")))
        .where(F.col("gap_hours") > hours)
    )


def box_status_durations(history: DataFrame, as_of) -> DataFrame:
    """Hours each box spent in each status over its history, up to ``as_of``."""
    end = F.least(F.col("valid_to"), instant(as_of))
    return (
        history.where(F.col("box_id").isNotNull())
        .groupBy("box_id", "status")
        .agg(
            F.sum(_hours_between(end, F.col("valid_from"))).alias("hours"),
            F.count(F.lit(1)).alias("versions"),
        )
    )


def box_offline_incidents(history: DataFrame, status: str = "offline") -> DataFrame:
    """Maximal runs of consecutive ``status`` versions per box, as incidents.

    Gaps and islands: a run id counts status changes along each box's versions; the
    versions of a box are bounded by its refresh runs.
    """
    w = Window.partitionBy("box_id").orderBy("valid_from")
    off = F.coalesce(F.col("status") == status, F.lit(False))
    marked = (
        history.where(F.col("box_id").isNotNull())
        .select("box_id", "valid_from", "valid_to", off.alias("_off"))
        .withColumn("_change", (F.lag("_off").over(w) != F.col("_off")) | F.lag("_off").over(w).isNull())
        .withColumn("_run", F.sum(F.col("_change").cast("int")).over(w))
    )
    from sluice.functions.time import open_end

    return (
        marked.where("_off")
        .groupBy("box_id", "_run")
        .agg(
            F.min("valid_from").alias("started_at"),
            F.max_by("valid_to", "valid_from").alias("_end"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(
            "box_id",
            "started_at",
            F.when(F.col("_end") != open_end(), F.col("_end")).alias("ended_at"),
            "versions",
        )
    )


def brand_partner_breakdown(e: DataFrame) -> DataFrame:
    return e.groupBy("user_type_apps", "box_brand_partner").agg(
        F.count(F.lit(1)).alias("deposits"), F.sum("ta_uco_volume").alias("uco_volume")
    )


def daily_box_volume(e: DataFrame) -> DataFrame:
    """Daily deposits, volume, weight, value and approvals per box and local day."""
    return e.groupBy("name", _local_day(e).alias("day")).agg(
        F.count("ta_id").alias("deposits"),
        F.sum("ta_uco_volume").alias("uco_volume"),
        F.sum("ta_uco_weight").alias("uco_weight"),
        F.sum("amount").alias("amount"),
        _count_if(F.col("uco_approved")).alias("approved"),
    )


def daily_region_volume(e: DataFrame) -> DataFrame:
    return e.groupBy("region", _local_day(e).alias("day")).agg(
        F.count(F.lit(1)).alias("deposits"),
        F.sum("ta_uco_volume").alias("uco_volume"),
        F.countDistinct("name").alias("boxes"),
        F.countDistinct("username").alias("users"),
    )


def deposit_duration_stats(e: DataFrame) -> DataFrame:
    """Count, median, 90th percentile (linear interpolation), least and greatest duration per box."""
    d = F.col("duration_minute")
    return (
        e.where(d.isNotNull())
        .groupBy("name")
        .agg(
            F.count(d).alias("deposits"),
            F.percentile(d, F.lit(0.5)).alias("median_minutes"),
            F.percentile(d, F.lit(0.9)).alias("p90_minutes"),
            F.min(d).alias("min_minutes"),
            F.max(d).alias("max_minutes"),
        )
    )


def duplicate_deliveries(raw_by_feed: dict) -> DataFrame:
    """Repeated deliveries per feed and UTC ingestion day.

    ``exact_repeats`` = rows minus distinct (payload, ingested_at); ``payload_repeats`` =
    rows minus distinct payload texts. Rows are first counted per (day, payload,
    ingested_at), then per (day, payload), then per day: three partially aggregated steps.
    """
    out = None
    for feed, raw in raw_by_feed.items():
        day = F.to_date("ingested_at").alias("ingest_date")
        pairs = raw.groupBy(day, "payload", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
        texts = pairs.groupBy("ingest_date", "payload").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs")
        )
        daily = texts.groupBy("ingest_date").agg(
            F.sum("n").alias("rows"), F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("texts")
        )
        part = daily.select(
            F.lit(feed).alias("feed"),
            "ingest_date",
            F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") - F.col("pairs")).cast("bigint").alias("exact_repeats"),
            (F.col("rows") - F.col("texts")).cast("bigint").alias("payload_repeats"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def hourly_deposit_profile(e: DataFrame) -> DataFrame:
    start = F.col("ta_start_time_wib")
    return (
        e.where(start.isNotNull())
        .groupBy("region", F.hour(start).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("deposits"),
            F.countDistinct(F.to_date(start)).alias("days"),
            F.sum("ta_uco_volume").alias("uco_volume"),
        )
    )


def idle_boxes(b: DataFrame, t: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Boxes with no deposit started in the last ``days`` before ``as_of``, with their last start."""
    recent_since = instant(as_utc(as_of) - timedelta(days=days))
    per_box = (
        t.where(F.col("box_id").isNotNull())
        .groupBy(F.col("box_id").alias("_box"))
        .agg(
            F.max("ta_start_time").alias("last_start"),
            F.max((F.col("ta_start_time") >= recent_since).cast("int")).alias("_recent"),
        )
    )
    return (
        b.where(F.col("box_id").isNotNull())
        .join(per_box, F.col("box_id") == F.col("_box"), "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("box_id", "name", "status", "last_start")
    )


def late_arrivals(parsed: DataFrame, hours: float = 12.0) -> DataFrame:
    """Transaction versions that arrived more than ``hours`` after their update."""
    lag = _hours_between(F.col("ingested_at"), F.col("updated_at"))
    return (
        parsed.where(F.col("ta_id").isNotNull())
        .select("ta_id", "updated_at", "ingested_at", lag.alias("lag_hours"))
        .where(F.col("lag_hours") > hours)
    )


def negative_duration_deposits(e: DataFrame) -> DataFrame:
    return e.where(F.col("duration_minute") < 0).select(
        "ta_id", "name", "username", "ta_start_time_wib", "ta_end_time_wib", "duration_minute"
    )


def partner_duplicate_owners(p: DataFrame) -> DataFrame:
    """Users owning more than one partner profile, with the profiles' ids in binary order."""
    return (
        p.where(F.col("user__id").isNotNull() & F.col("_id").isNotNull())
        .groupBy("user__id")
        .agg(F.count(F.lit(1)).alias("partners"), F.array_sort(F.collect_list("_id")).alias("partner_ids"))
        .where(F.col("partners") > 1)
    )


def partner_volume_summary(p: DataFrame, t: DataFrame) -> DataFrame:
    """Collected volume of each partner's user against the partner's expected volume."""
    per_user = (
        t.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("_user"))
        .agg(F.count(F.lit(1)).alias("_deposits"), F.sum("ta_uco_volume").alias("_collected"))
    )
    collected = F.coalesce(F.col("_collected"), F.lit(0.0))
    expected = F.col("expected_volume")
    return (
        p.where(F.col("_id").isNotNull())
        .join(per_user, F.col("user__id") == F.col("_user"), "left")
        .select(
            "_id",
            "user__id",
            "expected_volume",
            F.coalesce(F.col("_deposits"), F.lit(0)).cast("bigint").alias("deposits"),
            collected.alias("collected"),
            F.when(expected != 0, collected / expected).alias("ratio"),
        )
    )


def referral_code_summary(e: DataFrame) -> DataFrame:
    return e.groupBy("referral_code_user").agg(
        F.countDistinct("username").alias("users"),
        F.count(F.lit(1)).alias("deposits"),
        F.sum("ta_uco_volume").alias("uco_volume"),
    )


def with_previous(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Add ``_prev``: the ``value`` of the row before each row in ``ts`` order within its
    ``key``, without ordering all of a key's rows in one window partition.

    Rows are ordered within (key, hour) buckets; the first row of a bucket takes the last
    value of the key's previous non-empty hour, found by ordering per-hour summaries
    (bounded by the hours spanned, not by rows). Ties in ``ts`` keep an arbitrary order.
    """
    hour = F.date_trunc("hour", F.col(ts))
    bucketed = rows.withColumn("_hour", hour)
    in_hour = Window.partitionBy(key, "_hour").orderBy(ts)
    ranked = bucketed.withColumn("_prev_in", F.lag(value).over(in_hour))
    ranked = ranked.withColumn("_first", F.row_number().over(in_hour) == 1)
    last = bucketed.groupBy(key, "_hour").agg(F.max_by(value, ts).alias("_hour_last"))
    by_hour = Window.partitionBy(key).orderBy("_hour")
    carried = last.select(key, "_hour", F.lag("_hour_last").over(by_hour).alias("_before"))
    joined = ranked.join(carried, [key, "_hour"])
    prev = F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_prev_in"))
    return joined.withColumn("_prev", prev).drop("_hour", "_prev_in", "_first", "_before")


def consecutive_gaps(times: DataFrame, key: str, ts: str) -> DataFrame:
    """Differences in hours between consecutive ``ts`` values of each ``key`` (equal times
    give 0), without ordering all of a key's rows in one window partition.

    Rows are ordered within (key, hour) buckets; each bucket's first row takes its
    predecessor from the last time of the key's previous non-empty hour, found by
    ordering per-hour bounds (bounded by the hours spanned, not by rows).
    """
    day = F.date_trunc("hour", F.col(ts))
    rows = times.select(key, ts, day.alias("_day"))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    ranked = rows.select("*", F.lag(ts).over(in_day).alias("_prev"))
    bounds = rows.groupBy(key, "_day").agg(F.max(ts).alias("_day_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    carried = bounds.select(key, "_day", F.lag("_day_last").over(by_day).alias("_before"))
    joined = ranked.join(carried, [key, "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return joined.where(prev.isNotNull()).select(key, _hours_between(F.col(ts), prev).alias("_gap"))


def repeat_deposit_intervals(t: DataFrame) -> DataFrame:
    """Count and median (mean of the middle two when even) of the hours between a user's
    consecutive deposit starts. Consecutive pairs are found per (user, hour) bucket, so a
    very active user is spread over many window partitions."""
    gaps = consecutive_gaps(
        t.where(F.col("user_id").isNotNull() & F.col("ta_start_time").isNotNull()).select("user_id", "ta_start_time"),
        "user_id",
        "ta_start_time",
    )
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("intervals"), F.percentile("_gap", F.lit(0.5)).alias("median_hours")
    )


def _top(df: DataFrame, key: str, n: int, extra=()) -> DataFrame:
    ranked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("ta_uco_volume").alias("uco_volume"), *extra)
        .where(F.col("uco_volume").isNotNull())
        .orderBy(F.col("uco_volume").desc(), F.col(key).asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("uco_volume").desc(), F.col(key).asc())
    return ranked.withColumn("rank", F.row_number().over(order))


def top_boxes_by_volume(e: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` boxes that collected the most oil; the top-k is taken per partition first."""
    return _top(e, "name", n).select("rank", "name", "uco_volume")


def top_users_by_volume(t: DataFrame, n: int = 10) -> DataFrame:
    return _top(t, "user_id", n, [F.count(F.lit(1)).alias("deposits")]).select(
        "rank", "user_id", "uco_volume", "deposits"
    )


def transaction_version_stats(parsed: DataFrame) -> DataFrame:
    """Per transaction: deliveries, distinct versions and the update and arrival spans."""
    return (
        parsed.where(F.col("ta_id").isNotNull())
        .groupBy("ta_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("updated_at").alias("versions"),
            F.min("updated_at").alias("first_updated"),
            F.max("updated_at").alias("last_updated"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
    )


def user_cohort_retention(t: DataFrame) -> DataFrame:
    """Weekly cohorts (ISO weeks starting Monday, UTC) and their activity in later weeks."""
    active = (
        t.where(F.col("user_id").isNotNull() & F.col("ta_start_time").isNotNull())
        .select("user_id", F.to_date(F.date_trunc("week", F.col("ta_start_time"))).alias("week"))
        .distinct()
    )
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active")


def user_deposit_summary(t: DataFrame) -> DataFrame:
    return t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("deposits"),
        F.sum("ta_uco_volume").alias("uco_volume"),
        F.sum("amount").alias("amount"),
        F.countDistinct("box_id").alias("boxes"),
        F.min("ta_start_time").alias("first_start"),
        F.max("ta_start_time").alias("last_start"),
    )


def user_profiles(u: DataFrame, t: DataFrame) -> DataFrame:
    """Current profile per depositing user from the newest transaction embedding one.

    A max over a struct (update time, arrival, profile) is an aggregate, so each map
    partition keeps one candidate per user before the shuffle: a hot user is reduced
    early instead of being sorted in one window partition.
    """
    fields = ["username", "full_name", "user_type", "email", "phone_number", "city", "region", "referral_code"]
    joined = u.join(t.select("ta_id", "user_id").where(F.col("user_id").isNotNull()), "ta_id")
    best = F.max(F.struct(F.col("updated_at"), F.col("ingested_at"), *[F.col(c) for c in fields]))
    return (
        joined.groupBy("user_id")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("transactions"))
        .select(
            "user_id",
            *[F.col(f"_best.{c}").alias(c) for c in fields],
            F.col("_best.updated_at").alias("as_of_update"),
            "transactions",
        )
    )


def vp_share_daily(e: DataFrame) -> DataFrame:
    """Share of each local day's collected volume that comes from volume partners."""
    vp = F.coalesce(F.sum(F.when(F.col("vp_status") == "Yes", F.col("ta_uco_volume"))), F.lit(0.0))
    return (
        e.groupBy(_local_day(e).alias("day"))
        .agg(F.sum("ta_uco_volume").alias("uco_volume"), vp.alias("vp_volume"))
        .withColumn(
            "share",
            F.when(F.col("uco_volume") != 0, F.col("vp_volume") / F.col("uco_volume")),
        )
    )


def extract_cursor(parsed: DataFrame, as_of, overlap_minutes: int, default_start: str) -> DataFrame:
    """Next API window: newest staged update minus the overlap (or the default), to ``as_of``.

    The newest update of the staged table is the newest update among keyed rows, so no
    de-duplication is needed: one partially aggregated max.
    """
    from sluice.functions.time import format_api_time

    newest = parsed.where(F.col("ta_id").isNotNull()).agg(F.max("updated_at").alias("m"))
    return newest.select(
        F.coalesce(
            format_api_time(F.col("m") - F.expr(f"INTERVAL {int(overlap_minutes)} MINUTES")),
            F.lit(default_start),
        ).alias("start_date"),
        format_api_time(instant(as_of)).alias("end_date"),
    )


def duplicate_transaction_keys(t: DataFrame) -> DataFrame:
    """Transaction keys held by more than one staged row, with their update span."""
    return (
        t.where(F.col("ta_id").isNotNull())
        .groupBy("ta_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("updated_at").alias("oldest_updated_at"),
            F.max("updated_at").alias("newest_updated_at"),
        )
        .where(F.col("rows") > 1)
    )


def transaction_key_checks(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """The uniqueness and not-null checks on ``ta_id`` of both transaction staging tables,
    reported as warnings (they never stop other jobs)."""
    from sluice.operators.checks import key_checks, quality_report

    return quality_report(
        key_checks(transactions, "transactions", "ta_id"), key_checks(users, "users", "ta_id")
    )
