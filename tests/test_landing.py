"""Landing saved API responses, against reading the same pages in Python."""

import json

import pyarrow.parquet as pq

from sluice.sources.pages import fetch_attempts_report, land_pages
from sluice.session import configure
from sluice.sources.tables import read_table, table_path


def as_json(text):
    """Canonical text of a JSON document: numbers compared by value (1000 equals 1000.0)."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def python_landing(pages):
    out = {"transactions": [], "boxes": [], "partners": []}
    by_fetch = {}
    for p in pages:
        if p["feed"] == "transactions":
            by_fetch.setdefault(p["fetch_id"], []).append(p)
    for fetch, items in by_fetch.items():
        for skip in sorted({p["skip"] for p in items}):
            good = [p for p in sorted(items, key=lambda p: (p["attempt"], p["page_id"]))
                    if p["skip"] == skip and p["status_code"] == 200]
            body = None
            for p in good:
                try:
                    doc = json.loads(p["body"])
                except ValueError:
                    continue
                if isinstance(doc, dict):
                    body = (doc, p["fetched_at"])
                    break
            if body is None or not isinstance(body[0].get("result"), list) or not body[0]["result"]:
                break
            for rec in body[0]["result"]:
                if isinstance(rec, dict) and isinstance(rec.get("extraData"), dict):
                    rec["extraData"].pop("image", None)
                out["transactions"].append((as_json(json.dumps(rec)), body[1]))
    for p in pages:
        if p["status_code"] != 200 or p["feed"] == "transactions":
            continue
        try:
            doc = json.loads(p["body"])
        except ValueError:
            continue
        if p["feed"] == "boxes" and isinstance(doc, list):
            out["boxes"] += [(as_json(json.dumps(r)), p["fetched_at"]) for r in doc]
        if p["feed"] == "partners" and isinstance(doc, dict) and isinstance(doc.get("result"), list):
            out["partners"] += [(as_json(json.dumps(r)), p["fetched_at"]) for r in doc["result"]]
    return out


def test_landing_matches_python(spark, small_dir, odd_dir):
    configure(spark)
    for folder in (small_dir, odd_dir):
        pages = pq.read_table(table_path(folder, "api_pages")).to_pylist()
        want = python_landing(pages)
        got = land_pages(read_table(spark, folder, "api_pages"))
        for feed, df in got.items():
            have = sorted((as_json(r["payload"]), r["ingested_at"].replace(tzinfo=None)) for r in df.collect())
            expect = sorted((t, f.replace(tzinfo=None)) for t, f in want[feed])
            assert have == expect, feed


def test_fetch_report_counts(spark, small_dir):
    configure(spark)
    pages = read_table(spark, small_dir, "api_pages")
    report = fetch_attempts_report(pages)
    assert report.count() == pages.select("fetch_id").distinct().count()
    total = sum(r["records"] for r in report.collect())
    assert total == sum(df.count() for df in land_pages(pages).values())


def test_raw_envelope_and_append_sink_round_trip(spark, tmp_path):
    from pyspark.sql import functions as F

    from sluice.sources.sinks import append_sink, raw_envelope

    configure(spark)
    records = spark.createDataFrame([('{"id":"b1"}',), ('{"id":"b2"}',)], "payload string")
    rows = raw_envelope(records, "2026-01-30T23:00:00Z")
    assert append_sink(rows, str(tmp_path / "raw")) == 2
    assert append_sink(rows.where(F.lit(False)), str(tmp_path / "raw")) == 0
    back = spark.read.parquet(str(tmp_path / "raw"))
    assert sorted(r["payload"] for r in back.collect()) == ['{"id":"b1"}', '{"id":"b2"}']
    assert {str(r["ingest_date"]) for r in back.collect()} == {"2026-01-30"}
