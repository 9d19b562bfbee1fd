"""Scores and forecasts built from Spark aggregates: robust density anomaly scores, daily
volume forecasts per box, time to a box's fill limit, and approval scoring.

Per-box statistics are partially aggregated group-bys (``percentile_approx`` sketches,
``regr_slope``/``regr_intercept`` sums), so a busy box is combined map-side; the small
per-box results meet the facts again through joins that adaptive execution broadcasts
when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.time import instant, local_datetime

# Consistency constant turning a median absolute deviation into a standard deviation.
MAD_TO_SIGMA = 1.4826
HOUR_MICROS = 3_600_000_000.0
MOST_HOURS = 24 * 365 * 5000


def density_anomaly_scores(t: DataFrame, threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Robust z-score of each deposit's measured density against its box's median and
    median absolute deviation; ``flagged`` when beyond ``threshold`` (adulterated oil
    reads lighter or heavier than the box's normal range)."""
    d = t.where(F.col("box_id").isNotNull() & F.col("density").isNotNull()).select(
        "ta_id", "box_id", "ta_start_time", "density"
    )
    medians = d.groupBy(F.col("box_id").alias("_b")).agg(
        F.percentile_approx("density", 0.5, accuracy).alias("box_median"), F.count(F.lit(1)).alias("box_deposits")
    )
    centred = d.join(medians, F.col("box_id") == F.col("_b")).drop("_b")
    mads = centred.groupBy(F.col("box_id").alias("_b")).agg(
        F.percentile_approx(F.abs(F.col("density") - F.col("box_median")), 0.5, accuracy).alias("box_mad")
    )
    scored = centred.join(mads, F.col("box_id") == F.col("_b")).drop("_b")
    sigma = F.col("box_mad") * F.lit(MAD_TO_SIGMA)
    score = F.when(sigma > 0, (F.col("density") - F.col("box_median")) / sigma)
    return scored.select(
        "ta_id", "box_id", "ta_start_time", "density", "box_median", "box_mad", "box_deposits",
        score.alias("score"), F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("flagged"),
    )


def deposit_volume_forecast(t: DataFrame, as_of, horizon_days: int = 7) -> DataFrame:
    """Forecast each box's collected volume for the ``horizon_days`` local days after the
    day of the run: a least-squares trend over all its days since its first deposit (days
    without deposits count as 0), floored at zero."""
    today = F.to_date(local_datetime(instant(as_of)))
    daily = (
        t.where(F.col("box_id").isNotNull() & F.col("ta_start_time").isNotNull())
        .groupBy("box_id", F.to_date(local_datetime(F.col("ta_start_time"))).alias("day"))
        .agg(F.coalesce(F.sum("ta_uco_volume"), F.lit(0.0)).alias("volume"))
        .where(F.col("day") <= today)
    )
    calendar = daily.groupBy("box_id").agg(F.min("day").alias("first_day")).select(
        "box_id", F.explode(F.sequence("first_day", today)).alias("day")
    )
    filled = calendar.join(daily, ["box_id", "day"], "left").withColumn("volume", F.coalesce("volume", F.lit(0.0)))
    x = F.datediff("day", today).cast("double")
    fit = filled.groupBy("box_id").agg(
        F.regr_slope("volume", x).alias("slope"), F.regr_intercept("volume", x).alias("intercept"), F.avg("volume").alias("mean")
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("step"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"), F.col("mean"))
    return ahead.select(
        "box_id", F.date_add(today, F.col("step")).alias("day"), F.greatest(trend, F.lit(0.0)).alias("forecast_volume")
    )


def box_fill_forecast(polls: DataFrame, t: DataFrame, as_of) -> DataFrame:
    """When each box reaches its fill limit: the fill rate is the slope of ``ucohold`` over
    the polls since the box was last emptied (a drop in ``ucohold``), or else the box's
    deposited volume per hour since then (since its first poll if it never was emptied).

    Skew-safe: each poll's previous reading comes from (box, hour) buckets, the last
    emptying per box is an aggregate, and the slope is a partially aggregated
    regression, so no box's polls are ordered in one window partition.
    """
    from sluice.plans.reports import with_previous

    p = polls.where(F.col("box_id").isNotNull() & F.col("ucohold").isNotNull()).select(
        "box_id", "ingested_at", "ucohold", "capacity_limit"
    )
    prev = with_previous(p, "box_id", "ingested_at", "ucohold")
    emptied = (
        prev.where(F.col("ucohold") < F.col("_prev"))
        .groupBy(F.col("box_id").alias("_b"))
        .agg(F.max("ingested_at").alias("_emptied_at"))
    )
    current = p.join(emptied, F.col("box_id") == F.col("_b"), "left").where(
        F.col("_emptied_at").isNull() | (F.col("ingested_at") >= F.col("_emptied_at"))
    )
    hours = F.unix_micros("ingested_at") / F.lit(HOUR_MICROS)
    fit = current.groupBy("box_id").agg(
        F.regr_slope("ucohold", hours).alias("poll_rate"),
        F.max_by("ucohold", "ingested_at").alias("ucohold"),
        F.max_by("capacity_limit", "ingested_at").alias("capacity_limit"),
        F.max("ingested_at").alias("observed_at"),
    )
    since = current.groupBy(F.col("box_id").alias("_b")).agg(F.min("ingested_at").alias("_since"))
    elapsed = (F.unix_micros(instant(as_of)) - F.unix_micros("_since")) / F.lit(HOUR_MICROS)
    deposits = (
        t.join(since, F.col("box_id") == F.col("_b"))
        .where((F.col("ta_start_time") >= F.col("_since")) & (F.col("ta_start_time") <= instant(as_of)))
        .groupBy("_b", "_since")
        .agg(F.coalesce(F.sum("ta_uco_volume"), F.lit(0.0)).alias("_volume"))
        .select("_b", F.when(elapsed > 0, F.col("_volume") / elapsed).alias("deposit_rate"))
    )
    joined = fit.join(deposits, F.col("box_id") == F.col("_b"), "left")
    rate = F.when(F.col("poll_rate") > 0, F.col("poll_rate")).otherwise(F.col("deposit_rate"))
    remaining = F.col("capacity_limit") - F.col("ucohold")
    hours_left = F.when(remaining <= 0, F.lit(0.0)).when(rate > 0, remaining / rate)
    return joined.select(
        "box_id", "ucohold", "capacity_limit", "observed_at", rate.alias("fill_rate_per_hour"),
        hours_left.alias("hours_to_limit"),
        # A nearly flat level may take longer than a timestamp can tell.
        F.when(
            hours_left < MOST_HOURS, F.timestamp_micros((F.unix_micros("observed_at") + hours_left * HOUR_MICROS).cast("long"))
        ).alias("predicted_full_at"),
    )


APPROVAL_FEATURES = (
    "ta_uco_volume", "ta_slops_volume", "ta_uco_weight", "ta_slops_weight", "density",
    "density_blackbox", "density_config", "amount", "bonus", "fare", "uco_price_per_liter",
)


def approval_feature_columns() -> list:
    """Numeric features with missing values as 0, plus a missing-value indicator each."""
    cols = []
    for c in APPROVAL_FEATURES:
        cols.append((f"_v_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
        cols.append((f"_m_{c}", F.col(c).isNull().cast("double")))
    return cols


def approval_features(t: DataFrame) -> DataFrame:
    """Decided deposits as (label, feature vector) for fitting."""
    from pyspark.ml.feature import VectorAssembler

    cols = approval_feature_columns()
    framed = t.select("ta_id", "box_id", "uco_approved", *[c.alias(n) for n, c in cols])
    return VectorAssembler(inputCols=[n for n, _ in cols], outputCol="features").transform(framed)


def approval_model(t: DataFrame):
    """Logistic regression (standardised internally) fitted on decided deposits; MLlib
    aggregates the gradient over partitions, so only the coefficients reach the driver."""
    from pyspark.ml.classification import LogisticRegression

    decided = approval_features(t.where(F.col("uco_approved").isNotNull())).withColumn(
        "label", F.col("uco_approved").cast("double")
    )
    return LogisticRegression(maxIter=50, regParam=0.01, standardization=True).fit(decided)


def approval_scores(model, t: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Chance of approval from a fitted ``approval_model``, as a built-in expression:
    sigmoid(intercept + sum of coefficient * feature), evaluated in generated code
    without vector conversions."""
    weights = model.coefficients.toArray().tolist()
    score = F.lit(float(model.intercept))
    for (_, column), weight in zip(approval_feature_columns(), weights):
        if weight:
            score = score + F.lit(float(weight)) * column
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    return t.select(
        "ta_id", "box_id", probability.alias("approval_probability"), (probability > threshold).alias("predicted_approved")
    )


def approval_prediction(t: DataFrame) -> DataFrame:
    """Fit on decided deposits, score the undecided ones."""
    model = approval_model(t)
    return approval_scores(model, t.where(F.col("uco_approved").isNull()))
