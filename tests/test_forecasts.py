"""Scores and forecasts: robust density scores, trends, fill times and approval scoring."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.plans import forecasts
from sluice.plans.staging import stage_transactions
from sluice.session import configure
from sluice.sources.tables import read_raw


def test_density_scores_flag_outliers(spark):
    configure(spark)
    # Made-up deposits: one box with a steady density and one clearly adulterated reading.
    rows = [(f"t{i}", "b1", datetime(2026, 1, 1, i), 0.90 + 0.01 * (i % 3)) for i in range(9)]
    rows += [("bad", "b1", datetime(2026, 1, 1, 10), 0.60), ("x", None, datetime(2026, 1, 1), 0.1), ("y", "b2", None, None)]
    t = spark.createDataFrame(rows, "ta_id string, box_id string, ta_start_time timestamp, density double")
    out = {r["ta_id"]: r for r in forecasts.density_anomaly_scores(t).collect()}
    assert set(out) == {f"t{i}" for i in range(9)} | {"bad"}
    assert out["bad"]["flagged"] and not any(out[f"t{i}"]["flagged"] for i in range(9))
    assert out["t0"]["box_median"] == pytest.approx(0.91)


def test_volume_forecast_follows_a_linear_trend(spark):
    """All days since the first deposit count, and the forecast starts after the run's day."""
    configure(spark)
    rows = [("box", datetime(2026, 1, d, 3), float(d)) for d in range(1, 29)] + [("idle", datetime(2026, 1, 1, 3), 28.0)]
    t = spark.createDataFrame(rows, "box_id string, ta_start_time timestamp, ta_uco_volume double")
    got = {(r["box_id"], r["day"].day): r["forecast_volume"] for r in forecasts.deposit_volume_forecast(t, "2026-01-28T10:00:00Z").collect()}
    assert len(got) == 14 and {d for _, d in got} == {29, 30, 31, 1, 2, 3, 4}
    assert got["box", 29] == pytest.approx(29.0) and got["box", 31] == pytest.approx(31.0)
    assert 0 <= got["idle", 29] < 1


def test_a_nearly_flat_level_has_no_fill_time(spark):
    configure(spark)
    polls = spark.createDataFrame(
        [("b", datetime(2026, 1, 1, h), 10 + h * 1e-13, 100.0) for h in range(3)],
        "box_id string, ingested_at timestamp, ucohold double, capacity_limit double",
    )
    t = spark.createDataFrame([], "box_id string, ta_start_time timestamp, ta_uco_volume double")
    assert forecasts.box_fill_forecast(polls, t, "2026-01-01T05:00:00Z").collect()[0]["predicted_full_at"] is None


def test_fill_forecast_uses_the_current_cycle(spark):
    configure(spark)
    polls = spark.createDataFrame(
        [("b", datetime(2026, 1, 1, h), float(v), 100.0) for h, v in [(0, 50), (1, 90), (2, 10), (3, 20), (4, 30)]],
        "box_id string, ingested_at timestamp, ucohold double, capacity_limit double",
    )
    t = spark.createDataFrame([], "box_id string, ta_start_time timestamp, ta_uco_volume double")
    row = forecasts.box_fill_forecast(polls, t, "2026-01-01T05:00:00Z").collect()[0]
    assert row["fill_rate_per_hour"] == pytest.approx(10.0)
    assert row["hours_to_limit"] == pytest.approx(7.0)
    assert row["predicted_full_at"] == datetime(2026, 1, 1, 11)


def test_approval_model_beats_the_majority_class_on_held_out_rows(spark, small_dir):
    configure(spark)
    t = stage_transactions(read_raw(spark, small_dir, "transactions")).where(F.col("uco_approved").isNotNull())
    train, test = t.randomSplit([0.7, 0.3], seed=11)
    model = forecasts.approval_model(train)
    scored = forecasts.approval_scores(model, test).join(test.select("ta_id", "uco_approved"), "ta_id")
    n = scored.count()
    accuracy = scored.where(F.col("predicted_approved") == F.col("uco_approved")).count() / n
    majority = max(test.where("uco_approved").count(), test.where("not uco_approved").count()) / n
    assert accuracy >= majority - 0.02
    probs = [r["approval_probability"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_expression_scores_equal_the_fitted_model(spark, small_dir):
    configure(spark)
    t = stage_transactions(read_raw(spark, small_dir, "transactions"))
    model = forecasts.approval_model(t)
    ours = {r["ta_id"]: r["approval_probability"] for r in forecasts.approval_scores(model, t).collect()}
    for r in forecasts.approval_features(t).limit(50).collect():
        assert ours[r["ta_id"]] == pytest.approx(model.predictProbability(r["features"])[1], abs=1e-9)


def test_fill_forecast_matches_brute_force_on_polls(spark, small_dir, odd_dir):
    import brute
    from test_staging import raw_rows

    from sluice.plans.staging import parse_boxes

    configure(spark)
    for folder in (small_dir, odd_dir):
        polls = [r for r in brute.boxes(raw_rows(folder, "raw_api_box")) if r["box_id"] is not None and r["ucohold"] is not None]
        per_box = {}
        for r in sorted(polls, key=lambda r: r["ingested_at"]):
            per_box.setdefault(r["box_id"], []).append(r)
        want = {}
        for box, rows in per_box.items():
            drops = [b["ingested_at"] for a, b in zip(rows, rows[1:]) if b["ucohold"] < a["ucohold"]]
            cycle = [r for r in rows if not drops or r["ingested_at"] >= max(drops)]
            xs = [r["ingested_at"].timestamp() / 3600 for r in cycle]
            ys = [r["ucohold"] for r in cycle]
            n = len(xs)
            slope = None
            if n > 1:
                mx, my = sum(xs) / n, sum(ys) / n
                sxx = sum((x - mx) ** 2 for x in xs)
                slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx if sxx else None
            want[box] = (rows[-1]["ucohold"], slope)
        t = stage_transactions(read_raw(spark, folder, "transactions"))
        got = forecasts.box_fill_forecast(parse_boxes(read_raw(spark, folder, "boxes")), t, "2026-01-31T00:00:00Z").collect()
        assert {r["box_id"] for r in got} == set(want)
        for r in got:
            latest, slope = want[r["box_id"]]
            assert r["ucohold"] == pytest.approx(latest)
            if slope is not None and slope > 1e-9:
                assert r["fill_rate_per_hour"] == pytest.approx(slope, rel=1e-6)
