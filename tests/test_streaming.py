"""Streams over raw rows split into files, with a stop, a restart and a replayed batch:
the final state equals the batch build over all rows."""

import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, rows_of
from sluice.plans import reports, specs
from sluice.plans.reporting import ENRICHED_COLUMNS, deposits, enriched_transactions
from sluice.plans.staging import TRANSACTION_COLUMNS, stage_boxes, stage_partners, stage_transactions, stage_users
from sluice.jobs import streams
from sluice.session import configure
from sluice.sources.tables import RAW_SCHEMA, read_raw, table_path
from sluice.streaming import daily, latest
from sluice.streaming.refresh import read_refreshed, refresh_batch
from sluice.streaming.sources import raw_stream
from sluice.streaming.tables import read_current


def split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, one sub-folder write per part, in arrival order."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "payload")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sluice-stream-")


def test_latest_transactions_survive_restart_and_replay(spark, small_dir, odd_dir, scratch):
    configure(spark)
    raw = read_raw(spark, small_dir, "transactions").unionByName(read_raw(spark, odd_dir, "transactions"))
    first, second = raw.randomSplit([0.6, 0.4], seed=7)
    src, ck, state = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/state"
    split_files(spark, first, src, 3)

    def go():
        s = latest.latest_transactions(raw_stream(spark, src, max_files_per_trigger=1))
        run(latest.start(s, ck, latest.to_changelog(state)))
        return s.schema

    schema = go()
    split_files(spark, second, src, 2)
    go()
    drop_last_commit(ck)
    go()
    got = read_current(spark, state, ["ta_id"], schema).select(*TRANSACTION_COLUMNS)
    want = stage_transactions(raw)
    assert diff(rows_of(got), rows_of(want)) == ([], [])


def test_daily_box_volume_stream_moves_contributions(spark, small_dir, odd_dir, scratch):
    configure(spark)
    for folder in (small_dir, odd_dir):
        raw = read_raw(spark, folder, "transactions")
        root = f"{scratch}/{os.path.basename(folder)}"
        src, ck = f"{root}/src", f"{root}/ck"
        first, second = raw.randomSplit([0.5, 0.5], seed=3)
        boxes = stage_boxes(read_raw(spark, folder, "boxes")).cache()

        def go():
            changes = daily.contribution_changes(raw_stream(spark, src, max_files_per_trigger=1))
            run(latest.start(changes, ck, daily.to_daily_changes(f"{root}/daily")))

        split_files(spark, first, src, 2)
        go()
        split_files(spark, second, src, 2)
        go()
        drop_last_commit(ck)
        go()
        got = daily.current_daily(spark, f"{root}/daily", boxes)
        e = deposits(stage_transactions(raw), stage_users(raw), boxes, stage_partners(read_raw(spark, folder, "partners")))
        want = reports.daily_box_volume(e)
        cols = ["name", "day", "deposits", "uco_volume", "uco_weight", "amount", "approved"]
        assert diff(rows_of(got, cols), rows_of(want, cols)) == ([], [])


def test_daily_volume_follows_a_moved_transaction(spark, scratch):
    configure(spark)
    # Made-up transaction: corrected from a huge volume to a small one, then moved to the next day.
    payload = lambda volume, day, version: json.dumps(
        {"TA_ID": "T1", "TA_Start_Time": f"2026-01-{day}T03:00:00.000Z", "TA_UCO_Volume": volume, "updatedAt": f"2026-01-05T0{version}:00:00.000Z"}
    )
    versions = [payload(1e15, "01", 1), payload(0.1, "01", 2), payload(0.1, "02", 3), payload(7.0, "01", 2)]
    boxes = spark.createDataFrame([], "box_id string, name string")
    seen = []
    for i, text in enumerate(versions):
        rows = spark.createDataFrame([(text,)], "payload string").selectExpr("payload", f"timestamp'2026-01-06 0{i}:00:00' AS ingested_at")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        changes = daily.contribution_changes(raw_stream(spark, f"{scratch}/src"))
        run(latest.start(changes, f"{scratch}/ck", daily.to_daily_changes(f"{scratch}/daily")))
        seen.append([(r.day.day, r.deposits, r.uco_volume, r.amount) for r in daily.current_daily(spark, f"{scratch}/daily", boxes).collect()])
    assert seen == [[(1, 1, 1e15, None)], [(1, 1, 0.1, None)], [(2, 1, 0.1, None)], [(2, 1, 0.1, None)]]


def test_refresh_stream_equals_full_build(spark, small_dir, scratch):
    configure(spark)
    feeds = {f: read_raw(spark, small_dir, f) for f in ("transactions", "boxes", "partners")}
    for feed, df in feeds.items():
        split_files(spark, df, f"{scratch}/{feed}", 2)
    union = None
    for feed in feeds:
        s = raw_stream(spark, f"{scratch}/{feed}", max_files_per_trigger=1).withColumn("feed", F.lit(feed))
        union = s if union is None else union.unionByName(s)
    run(latest.start(union, f"{scratch}/ck", refresh_batch(spark, f"{scratch}/out"), output_mode="append"))
    got = read_refreshed(spark, f"{scratch}/out")
    t, u = stage_transactions(feeds["transactions"]), stage_users(feeds["transactions"])
    b, p = stage_boxes(feeds["boxes"]), stage_partners(feeds["partners"])
    assert diff(rows_of(got["stage_transactions"]), rows_of(t)) == ([], [])
    assert diff(rows_of(got["stage_boxes"], specs.BOX_COLUMNS), rows_of(b, specs.BOX_COLUMNS)) == ([], [])
    want = enriched_transactions(t, u, b, p)
    assert diff(rows_of(got["enriched_transactions"], ENRICHED_COLUMNS), rows_of(want, ENRICHED_COLUMNS)) == ([], [])


def test_unchanged_polls_write_no_reporting_rows(spark, small_dir, scratch):
    configure(spark)
    feeds = {f: read_raw(spark, small_dir, f).withColumn("feed", F.lit(f)) for f in ("transactions", "boxes", "partners")}
    handler = refresh_batch(spark, scratch)
    handler(feeds["transactions"].unionByName(feeds["boxes"]).unionByName(feeds["partners"]), 0)

    newest = stage_boxes(feeds["boxes"]).where("name IS NOT NULL").join(stage_transactions(feeds["transactions"]).select("box_id"), "box_id", "left_semi")
    box = newest.orderBy("box_id").first()
    # Made-up polls an hour later: the same name and address, then a new name.
    poll = {"id": box.box_id, "name": box.name, "updatedAt": "2030-01-01T00:00:00.000Z"}
    again = feeds["boxes"].withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 HOUR"))
    handler(again, 1)
    written = lambda n: spark.read.parquet(f"{scratch}/reporting").where(F.col("batch_id") == n)
    assert written(1).count() == 0
    renamed = spark.createDataFrame([(json.dumps({**poll, "name": "Moved"}),)], "payload string")
    handler(renamed.selectExpr("payload", "timestamp'2030-01-01 00:00:00' AS ingested_at", "'boxes' AS feed"), 2)
    moved = stage_transactions(feeds["transactions"]).where(F.col("box_id") == box.box_id).select("ta_id").distinct()
    assert {r.name for r in written(2).collect()} == {"Moved"}
    assert written(2).select("ta_id").distinct().count() == moved.count()


def test_live_report_streams_equal_batch(spark, small_dir, odd_dir, scratch):
    from collections import defaultdict

    import brute
    from test_staging import raw_rows

    configure(spark)
    for folder in (small_dir, odd_dir):
        root = tempfile.mkdtemp(prefix="sluice-live-")
        split_files(spark, read_raw(spark, folder, "transactions"), f"{root}/tx", 3)
        split_files(spark, read_raw(spark, folder, "boxes"), f"{root}/box", 3)
        hourly = latest.hourly_arrival_counts(raw_stream(spark, f"{root}/tx", max_files_per_trigger=1))
        run(latest.start(hourly, f"{root}/ck1", latest.to_changelog(f"{root}/hourly")))
        leaks = latest.leak_alerts(raw_stream(spark, f"{root}/box", max_files_per_trigger=1))
        run(latest.start(leaks, f"{root}/ck2", latest.to_changelog(f"{root}/leaks")))

        state = read_current(spark, f"{root}/hourly", ["hour", "ta_id"], hourly.schema)
        got = {r["hour"]: (r["envelopes"], r["transactions"], r["late_envelopes"]) for r in latest.hourly_arrivals(state).collect()}
        want = defaultdict(lambda: [0, set(), 0])
        for r in brute.transactions(raw_rows(folder, "raw_api")):
            h = r["ingested_at"].replace(minute=0, second=0, microsecond=0).replace(tzinfo=None)
            want[h][0] += 1
            if r["ta_id"] is not None:
                want[h][1].add(r["ta_id"])
            if r["updated_at"] is not None and (r["ingested_at"] - r["updated_at"]).total_seconds() > 12 * 3600:
                want[h][2] += 1
        assert got == {h: (v[0], len(v[1]), v[2]) for h, v in want.items()}

        alerts = read_current(spark, f"{root}/leaks", ["box_id", "updatedat"], leaks.schema)
        groups = defaultdict(list)
        for r in brute.boxes(raw_rows(folder, "raw_api_box")):
            if r["leakage"] is True:
                groups[(r["box_id"], r["updatedat"])].append(r)
        assert alerts.count() == len(groups)
        assert sorted(r["polls"] for r in alerts.collect()) == sorted(len(v) for v in groups.values())


@pytest.mark.parametrize("as_folders", [True, False])
def test_stream_jobs_read_tables_stored_as_files_or_folders(spark, small_dir, scratch, as_folders):
    configure(spark)
    tables = small_dir
    if as_folders:
        tables = f"{scratch}/tables"
        for name in ("raw_api", "raw_api_box", "raw_api_vp"):
            spark.read.parquet(table_path(small_dir, name)).repartition(2).write.parquet(table_path(tables, name))
    t, boxes = stage_transactions(read_raw(spark, small_dir, "transactions")), stage_boxes(read_raw(spark, small_dir, "boxes"))
    u, p = stage_users(read_raw(spark, small_dir, "transactions")), stage_partners(read_raw(spark, small_dir, "partners"))
    got = streams.stream_refresh_job(spark, tables)
    assert diff(rows_of(got), rows_of(enriched_transactions(t, u, boxes, p).select(*ENRICHED_COLUMNS))) == ([], [])
    history = streams.stream_status_history_job(spark, tables)
    assert diff(rows_of(history, specs.BOX_COLUMNS), rows_of(boxes, specs.BOX_COLUMNS)) == ([], [])


def test_stream_jobs_give_empty_tables_for_feeds_without_rows(spark, small_dir, scratch):
    configure(spark)
    for name in ("raw_api", "raw_api_box", "raw_api_vp"):
        rows = spark.createDataFrame([], RAW_SCHEMA)
        rows.write.parquet(table_path(f"{scratch}/none", name))
        if name == "raw_api":
            rows = spark.read.parquet(table_path(small_dir, name))
        rows.write.parquet(table_path(f"{scratch}/some", name))
    assert streams.stream_status_history_job(spark, f"{scratch}/none").count() == 0
    refreshed = streams.stream_refresh_job(spark, f"{scratch}/none")
    assert refreshed.columns == ENRICHED_COLUMNS and refreshed.count() == 0
    staged = stage_transactions(read_raw(spark, small_dir, "transactions"))
    assert streams.stream_refresh_job(spark, f"{scratch}/some").count() == staged.count()
