"""JSON that parsers read too leniently or rewrite; all documents are made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from sluice.functions import casts
from sluice.plans.quality import malformed_payloads
from sluice.plans.refresh import build_full
from sluice.plans.staging import stage_transactions, stage_users
from sluice.session import configure
from sluice.sources.pages import land_box_pages, land_transaction_pages

AT = datetime(2026, 1, 1)
DOCUMENTS = {
    "repeated": '{"TA_ID": "repeated", "x": 1, "x": 2, "method": "[a] b", "user": [{"_id": "u", "name": "a", "name": "b"}]}',
    "small": '{"TA_ID": "small", "extraData": {"alcohol_level": 0.0005}}',
    "large": '{"TA_ID": "large", "extraData": {"alcohol_level": 12345678.90}}',
    "trailing": '{"TA_ID": "trailing"} junk',
    "closed": '{"TA_ID": "closed"}}',
    "quoted": "{'TA_ID': 'quoted'}",
}


def test_odd_documents_are_staged_or_quarantined(spark):
    configure(spark)
    raw = spark.createDataFrame([(d, AT) for d in DOCUMENTS.values()], "payload string, ingested_at timestamp")
    staged = {r["ta_id"]: r for r in stage_transactions(raw).collect() if r["ta_id"]}
    assert set(staged) == {"repeated", "small", "large"}
    assert staged["repeated"]["method"] == "[a] b"
    assert float(staged["small"]["alcohol_level"]) == 0.0005 and "E" not in str(staged["small"]["alcohol_level"])
    assert "E" not in str(staged["large"]["alcohol_level"])
    assert [r["ta_id"] for r in stage_users(raw).collect() if r["full_name"] == "b"] == ["repeated"]
    none = raw.limit(0)
    bad = malformed_payloads({"transactions": raw, "boxes": none, "partners": none})
    assert {r["payload"] for r in bad.collect()} == {DOCUMENTS[k] for k in ("trailing", "closed", "quoted")}


def test_pages_with_repeated_keys_and_leading_newlines_land(spark):
    configure(spark)
    schema = (
        "page_id long, fetch_id long, feed string, start_date string, end_date string, skip int, page_rows int, attempt int, "
        "status_code int, body string, fetched_at timestamp"
    )
    pages = spark.createDataFrame(
        [
            (1, 1, "transactions", "a", "b", 0, 50, 1, 200, '{"result": [{"_id": 1, "k": 1, "k": 2}, {"_id": 2}]}', AT),
            (2, 1, "transactions", "a", "b", 50, 50, 1, 200, '{"result": [{"_id": 3}]}', AT),
            (3, 2, "boxes", None, None, None, None, 1, 200, '\n[{"id": 1}, {"id": 2}]', AT),
        ],
        schema,
    )
    assert land_transaction_pages(pages).count() == 3
    assert land_box_pages(pages).count() == 2


def test_numbers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("1.5\n",), ("1.5",)], "t string")
    assert [r[0] for r in texts.select(casts.to_double(F.col("t"))).collect()] == [None, 1.5]


def test_the_first_run_may_have_empty_feeds(spark, tmp_path):
    configure(spark)
    raw = spark.createDataFrame([('{"TA_ID": "t"}', AT)], "payload string, ingested_at timestamp")
    feeds = {"transactions": raw, "boxes": raw.limit(0), "partners": raw.limit(0)}
    built = build_full(spark, feeds, str(tmp_path / "first"))
    assert [r["ta_id"] for r in built["enriched_transactions"].collect()] == ["t"]
    assert built["stage_partners"].count() == 0
