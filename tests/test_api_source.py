"""The API data source: paging, retries and snapshots, against saved responses only."""

import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sluice.session import configure
from sluice.sources import api
from sluice.sources.ingest import read_feed
from sluice.sources.pages import land_pages
from sluice.sources.tables import read_table, table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers cannot import the tests


class SavedTransport:
    """Replays saved responses: a request for a window and ``skip`` answers with that
    request's saved attempts in order, then with an empty page; snapshot requests answer
    with the saved attempts of each snapshot fetch in turn."""

    def __init__(self, options: dict):
        import pyarrow.parquet as pq

        feed = options["feed"]
        rows = pq.read_table(options["pages_path"], filters=[("feed", "=", feed)]).to_pylist()
        self.answers: dict = {}
        for r in sorted(rows, key=lambda r: (r["fetch_id"], r["attempt"], r["page_id"])):
            key = (r["start_date"], r["end_date"], r["skip"])
            self.answers.setdefault(key, []).append((r["status_code"], r["body"]))
        self.calls: dict = {}

    def get(self, url: str, params: dict) -> tuple[int, str]:
        key = (params.get("startDate"), params.get("endDate"), params.get("skip"))
        n = self.calls.get(key, 0)
        self.calls[key] = n + 1
        saved = self.answers.get(key, [])
        if n < len(saved):
            return saved[n]
        return 200, json.dumps({"result": []}) if params else "[]"


class SavedSource(api.FeedSource):
    transport = SavedTransport

    @classmethod
    def name(cls) -> str:
        return "saved_feed"


def write_pages(spark, folder, rows):
    schema = ("page_id bigint, fetch_id bigint, feed string, start_date string, end_date string, skip int, "
              "page_rows int, attempt int, status_code int, body string, fetched_at timestamp")
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(folder)


def page(records):
    return json.dumps({"result": records})


def test_paging_stops_at_the_first_empty_page_and_retries(spark, tmp_path):
    configure(spark)
    w = ("2026-01-01T00:00:00", "2026-01-02T00:00:00")
    # Made-up transaction records: pages of 2, 2 (after one failure), 1, then an empty page.
    recs = [{"TA_ID": f"T{i}", "extraData": {"image": "xxxx", "density": 0.9}} for i in range(5)]
    rows = [
        (1, 1, "transactions", *w, 0, 2, 1, 200, page(recs[0:2]), None),
        (2, 1, "transactions", *w, 2, 2, 1, 503, "<html>busy</html>", None),
        (3, 1, "transactions", *w, 2, 2, 2, 200, page(recs[2:4]), None),
        (4, 1, "transactions", *w, 4, 2, 1, 200, page(recs[4:5]), None),
        (5, 1, "transactions", *w, 6, 2, 1, 200, page([]), None),
    ]
    folder = str(tmp_path / "pages")
    write_pages(spark, folder, rows)
    opts = {"pages_path": folder, "windows": f"{w[0]}/{w[1]}", "page_size": 2,
            "page_pause": 0, "retry_pause": 0, "url": "https://api.invalid/tx"}
    got = [json.loads(r["payload"]) for r in read_feed(spark, "transactions", opts, SavedSource).collect()]
    assert sorted(r["TA_ID"] for r in got) == [f"T{i}" for i in range(5)]
    assert all("image" not in r["extraData"] and r["extraData"]["density"] == 0.9 for r in got)


def test_exhausted_retries_fail_the_job(spark, tmp_path):
    configure(spark)
    w = ("2026-01-01T00:00:00", "2026-01-02T00:00:00")
    rows = [(i, 1, "transactions", *w, 0, 2, i, 500, "{}", None) for i in range(1, 6)]
    folder = str(tmp_path / "pages")
    write_pages(spark, folder, rows)
    opts = {"pages_path": folder, "windows": f"{w[0]}/{w[1]}", "page_size": 2,
            "page_pause": 0, "retry_pause": 0, "url": "https://api.invalid/tx"}
    with pytest.raises(Exception, match="giving up"):
        read_feed(spark, "transactions", opts, SavedSource).collect()


def test_snapshots(spark, tmp_path):
    configure(spark)
    rows = [
        (1, 1, "boxes", None, None, None, None, 1, 200, json.dumps([{"id": "b1"}, {"id": "b2"}]), None),
        (2, 2, "partners", None, None, None, None, 1, 200, json.dumps({"result": [{"_id": "p1"}]}), None),
    ]
    folder = str(tmp_path / "pages")
    write_pages(spark, folder, rows)
    base = {"pages_path": folder, "retry_pause": 0}
    assert read_feed(spark, "boxes", {**base, "url": "u"}, SavedSource).count() == 2
    assert read_feed(spark, "partners", {**base, "url": "u"}, SavedSource).count() == 1


def test_fetched_transactions_equal_landed_pages(spark, small_dir):
    configure(spark)
    pages = read_table(spark, small_dir, "api_pages")
    windows = pages.where(F.col("feed") == "transactions").select("start_date", "end_date").distinct().collect()
    opts = {"pages_path": table_path(small_dir, "api_pages"), "windows": ",".join(f"{w[0]}/{w[1]}" for w in windows),
            "page_pause": 0, "retry_pause": 0, "url": "https://api.invalid/tx"}
    canon = lambda rows: sorted(json.dumps(json.loads(r["payload"], parse_int=float), sort_keys=True) for r in rows)
    fetched = canon(read_feed(spark, "transactions", opts, SavedSource).collect())
    assert fetched and fetched == canon(land_pages(pages)["transactions"].collect())


def test_overlapping_windows_cover_the_span():
    from datetime import datetime, timedelta

    out = api.overlapping_windows(datetime(2026, 1, 1), datetime(2026, 1, 2), 4, timedelta(minutes=10))
    parts = [w.split("/") for w in out.split(",")]
    assert parts[0][0] == "2026-01-01T00:00:00" and parts[-1][1] == "2026-01-02T00:00:00"
    assert parts[1][0] == "2026-01-01T05:50:00"
