"""Streamed responses land in request order, against a plain loop over all of them."""

import json
import random
import tempfile

import pyarrow.parquet as pq

from sluice.session import configure
from sluice.sources.tables import table_path
from sluice.streaming import landing, latest
from test_landing import as_json
from test_streaming import drop_last_commit, run


def expected(pages, size=50):
    good = {}
    for p in pages:
        if p["feed"] != "transactions" or p["status_code"] != 200 or p["skip"] is None:
            continue
        try:
            doc = json.loads(p["body"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("result"), list) and doc["result"]:
            good.setdefault((p["fetch_id"], p["skip"]), []).append((p["page_id"], doc["result"]))
    out = []
    for fetch in {f for f, _ in good}:
        skip = 0
        while (fetch, skip) in good:
            for page_id, records in good[fetch, skip]:
                for i, record in enumerate(records):
                    if isinstance(record, dict) and isinstance(record.get("extraData"), dict):
                        record["extraData"].pop("image", None)
                    out.append((page_id, i, as_json(json.dumps(record))))
            skip += size
    return sorted(out)


def land(spark, batches, size):
    root = tempfile.mkdtemp(prefix="sluice-landing-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, landing.PAGES).coalesce(1).write.mode("append").parquet(f"{root}/src")
        for _ in range(1 + (i == len(batches) // 2)):  # one batch is repeated after a stop
            stream = landing.page_stream(spark, f"{root}/src", max_files_per_trigger=1)
            run(latest.start(stream, f"{root}/ck", landing.land_in_order(spark, root, size), output_mode="append"))
            if i == len(batches) // 2:
                drop_last_commit(f"{root}/ck")
    return sorted((r.page_id, r.position, as_json(r.payload)) for r in landing.landed_records(spark, root).collect())


def test_pages_wait_for_the_ones_before_them(spark):
    configure(spark)
    # Made-up responses: fetch 1 arrives backwards with a repeated page, fetch 2 lacks its second page,
    # fetch 3 its first; one answer failed, one is empty, one was asked for at an odd place.
    body = lambda *ids: json.dumps({"result": [{"TA_ID": i, "extraData": {"image": "x", "k": 1}} for i in ids]})
    row = lambda page_id, fetch, skip, text, status=200: (page_id, fetch, "transactions", skip, status, text, None)
    batches = [
        [row(1, 1, 4, body("e")), row(2, 2, 0, body("p", "q")), row(3, 3, 2, body("x"))],
        [row(4, 1, 2, body("c", "d")), row(5, 2, 4, body("t")), row(6, 2, 2, body("r"), 500), row(7, 1, 3, body("odd"))],
        [row(8, 1, 0, body("a", "b")), row(9, 1, 6, '{"result": []}'), row(10, 1, 8, body("late"))],
        [row(11, 1, 2, body("c", "d")), row(12, 3, 4, body("y")), (13, 1, "boxes", None, 200, "[]", None)],
    ]
    names = ("page_id", "fetch_id", "feed", "skip", "status_code", "body")
    pages = [dict(zip(names, r)) for b in batches for r in b]
    got = land(spark, batches, 2)
    assert got == expected(pages, 2)
    assert {page_id for page_id, *_ in got} == {1, 2, 4, 8, 11}


def test_saved_responses_in_any_order(spark, small_dir, odd_dir):
    configure(spark)
    names = [c.split()[0] for c in landing.PAGES.split(", ")]
    pages = [p for p in pq.read_table(table_path(odd_dir, "api_pages"), columns=names).to_pylist()]
    rows = [tuple(p[n] for n in names) for p in pages]
    random.Random(5).shuffle(rows)
    third = len(rows) // 3 + 1
    got = land(spark, [rows[:third], rows[third : 2 * third], rows[2 * third :]], 50)
    assert got and got == expected(pages)
