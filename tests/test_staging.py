"""Staged tables against the brute-force reading of the same rules."""

import pyarrow.parquet as pq
import pytest

import brute
from compare import diff, dict_rows, rows_of
from sluice.plans import staging
from sluice.plans.reporting import ENRICHED_COLUMNS, enriched_transactions
from sluice.plans.staging import TRANSACTION_COLUMNS
from sluice.plans import specs
from sluice.session import configure
from sluice.sources.tables import read_raw, table_path


def raw_rows(tables_dir, name):
    t = pq.read_table(table_path(tables_dir, name), columns=["payload", "ingested_at"]).to_pylist()
    return [(r["payload"], r["ingested_at"]) for r in t]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


def check(df, expected, columns):
    got = rows_of(df, columns)
    want = dict_rows(expected, columns)
    assert diff(got, want) == ([], [])


def test_stage_transactions(spark, folder):
    configure(spark)
    df = staging.stage_transactions(read_raw(spark, folder, "transactions"))
    check(df, brute.stage_transactions(raw_rows(folder, "raw_api")), TRANSACTION_COLUMNS)


def test_stage_users(spark, folder):
    configure(spark)
    df = staging.stage_users(read_raw(spark, folder, "transactions"))
    check(df, brute.stage_users(raw_rows(folder, "raw_api")), specs.USER_COLUMNS)


def test_stage_boxes(spark, folder):
    configure(spark)
    df = staging.stage_boxes(read_raw(spark, folder, "boxes"))
    check(df, brute.stage_boxes(raw_rows(folder, "raw_api_box")), specs.BOX_COLUMNS)


def test_stage_partners(spark, folder):
    configure(spark)
    df = staging.stage_partners(read_raw(spark, folder, "partners"))
    cols = [f.column for f in specs.PARTNER_FIELDS]
    check(df, brute.stage_partners(raw_rows(folder, "raw_api_vp")), cols)


def test_enriched_transactions(spark, folder):
    configure(spark)
    tx = read_raw(spark, folder, "transactions")
    df = enriched_transactions(
        staging.stage_transactions(tx),
        staging.stage_users(tx),
        staging.stage_boxes(read_raw(spark, folder, "boxes")),
        staging.stage_partners(read_raw(spark, folder, "partners")),
    )
    t = brute.stage_transactions(raw_rows(folder, "raw_api"))
    u = brute.stage_users(raw_rows(folder, "raw_api"))
    b = brute.stage_boxes(raw_rows(folder, "raw_api_box"))
    p = brute.stage_partners(raw_rows(folder, "raw_api_vp"))
    check(df, brute.enriched(t, u, b, p), ENRICHED_COLUMNS)
