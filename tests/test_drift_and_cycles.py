"""Drift of incremental refreshes, fill cycles, compacted feeds and landing runs, against loops."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from compare import diff, rows_of
from pyspark.sql import functions as F
from sluice.plans.compaction import compact_feeds
from sluice.plans.cycle import landing_run
from sluice.plans.drift import transaction_drift
from sluice.plans.fill_cycles import fill_cycles, reconciled
from sluice.plans.refresh import FULL_BUILDERS, full_model, merge_model
from sluice.plans.staging import stage_transactions
from sluice.session import configure
from sluice.sources.sinks import append_sink
from sluice.sources.tables import read_raw, read_table

FEEDS = ("transactions", "boxes", "partners")


def test_drift_equals_a_loop_over_runs(spark, small_dir):
    configure(spark)
    start = datetime(2026, 1, 12, 1, tzinfo=timezone.utc)
    # A made-up schedule: close runs, a late one, a full one in the midst, a box run between.
    hours = [(0, False), (2, False), (5, False), (14, False), (16, True), (19, False), (22, False), (40, False)]
    runs = [(i, start + timedelta(hours=h), "all", full) for i, (h, full) in enumerate(hours)]
    table = spark.createDataFrame(
        [*runs, (99, start + timedelta(hours=3), "box_status", True)], "run_id bigint, started_at timestamp, lane string, full_refresh boolean"
    )
    raw = read_raw(spark, small_dir, "transactions").coalesce(1)
    found = {r["run_id"]: tuple(r)[3:] for r in transaction_drift(raw, table).collect()}
    held = None
    for run_id, at, _, full in runs:
        seen = raw.where(F.col("ingested_at") <= F.lit(at))
        rebuilt = stage_transactions(seen)
        held = rebuilt if held is None or full else merge_model("stage_transactions", held, stage_transactions(seen, at), at)
        held = held.checkpoint()
        newest = {r["ta_id"]: r["updated_at"] or datetime.min for r in rebuilt.collect()}
        rows = defaultdict(list)
        for r in held.collect():
            rows[r["ta_id"]].append(r["updated_at"] or datetime.min)
        assert rows.keys() <= newest.keys()
        stale = sum(max(updates) < newest[key] for key, updates in rows.items())
        assert found[run_id] == (len(newest), len(newest.keys() - rows.keys()), stale, sum(len(u) > 1 for u in rows.values())), run_id
    assert len(found) == len(runs) and any(sum(f[1:]) for f in found.values())


def test_drift_without_rows_or_runs(spark, small_dir):
    configure(spark)
    raw, runs = read_raw(spark, small_dir, "transactions"), read_table(spark, small_dir, "refresh_runs")
    assert transaction_drift(raw, runs.limit(0)).count() == 0
    empty = transaction_drift(raw.limit(0), runs)
    assert empty.count() == runs.where("lane = 'all'").count() and empty.where("keys > 0").count() == 0


def test_fill_cycles_equal_a_loop(spark):
    configure(spark)
    rng = random.Random(3)
    start = datetime(2026, 1, 1)
    at = lambda: start + timedelta(hours=rng.randint(0, 20 * 24))
    # Made-up polls and deposits; one box has a tenth of all, some lack a box or a measure.
    box = lambda: rng.choice(["busy"] * 5 + [f"b{i}" for i in range(12)] + [None])
    polls = [(box(), at(), rng.choice([None, *map(float, range(8))])) for _ in range(900)] * 2
    deposits = [(box(), at(), rng.choice([None, 0.5, 2.0])) for _ in range(600)]
    cycles = fill_cycles(spark.createDataFrame(polls, "box_id string, ingested_at timestamp, ucohold double"))
    found = reconciled(cycles, spark.createDataFrame(deposits, "box_id string, ta_start_time timestamp, ta_uco_volume double"))

    readings = defaultdict(dict)
    for name, time, held in polls:
        if name and held is not None:
            readings[name][time] = max(held, readings[name].get(time, held))
    expected = []
    for name, held in readings.items():
        times, first = sorted(held), 0
        for i, time in enumerate(times):
            following = times[i + 1] if i + 1 < len(times) else None
            if following is None or held[following] < held[time]:
                gained = held[time] - held[times[first]]
                booked = [d[2] or 0.0 for d in deposits if d[0] == name and times[first] < d[1] <= time]
                ratio = sum(booked) / gained if gained else None
                expected.append((name, times[first], time, following, gained, len(booked), sum(booked), ratio))
                first = i + 1
    assert len(expected) > 100
    assert diff(rows_of(found), [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected]) == ([], [])


def test_compacted_feeds_stage_to_the_same_tables(spark, small_dir, tmp_path):
    configure(spark)
    raws = {feed: read_raw(spark, small_dir, feed) for feed in FEEDS}
    compacted = compact_feeds(spark, raws, str(tmp_path / "compacted"))
    for feed, table in compacted.items():
        rows = table.agg(F.sum("deliveries").alias("n"), F.count("*").alias("kept"), F.count_distinct("payload").alias("distinct")).first()
        assert rows["n"] == raws[feed].count() and rows["kept"] == rows["distinct"] <= rows["n"]
    for name in FULL_BUILDERS:
        full, less = (rows_of(full_model(name, feeds)) for feeds in (raws, compacted))
        assert diff(full, less) == ([], []), name


def test_landing_run_appends_and_counts(spark, small_dir, tmp_path):
    configure(spark)
    paths = {feed: str(tmp_path / feed) for feed in FEEDS}
    before = {feed: append_sink(read_raw(spark, small_dir, feed), path) for feed, path in paths.items()}
    pages = read_table(spark, small_dir, "api_pages")
    first = {r["feed"]: r for r in landing_run(spark, pages, paths).collect()}
    assert first.keys() == set(FEEDS) and first["transactions"]["landed"] > 0
    again = {r["feed"]: r for r in landing_run(spark, pages, paths).collect()}
    for feed in FEEDS:
        assert first[feed]["table_rows"] == before[feed] + first[feed]["landed"]
        assert again[feed]["table_rows"] == before[feed] + 2 * first[feed]["landed"]
    nothing = {r["feed"]: r["landed"] for r in landing_run(spark, pages.limit(0), paths).collect()}
    assert nothing == dict.fromkeys(FEEDS, 0)
