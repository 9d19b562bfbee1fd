"""Generic operators: latest-by, keyed merges, column sync, type-2 history, key checks."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators.checks import key_checks
from sluice.operators.dedup import latest_by, newest_first

T0 = datetime(2026, 1, 31)


def rows(df, *cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def test_latest_by_prefers_update_then_arrival_and_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, "old"), ("a", 2, 1, "new"), ("a", 2, 2, "newer"), ("b", None, 9, "null"), ("b", 1, 0, "x"),
         (None, 1, 1, "n1"), (None, 2, 1, "n2")],
        "k string, u int, i int, v string",
    )
    out = latest_by(df, "k", newest_first("u", "i"))
    assert rows(out, "k", "v") == sorted([("a", "newer"), ("b", "x"), (None, "n2")], key=repr)


@settings(max_examples=15, deadline=None)
@given(st.permutations(list(range(6))))
def test_latest_by_ignores_input_order(spark, order):
    base = [("k", i % 3, i, f"v{i}") for i in range(6)]
    df = spark.createDataFrame([base[i] for i in order], "k string, u int, i int, v string").repartition(3)
    assert rows(latest_by(df, "k", newest_first("u", "i")), "v") == [("v5",)]


def test_key_checks_count_duplicates_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "ta_id string")
    out = {(r["test"]): (r["failures"], r["status"]) for r in key_checks(df, "m", "ta_id").collect()}
    assert out == {"unique": (1, "warn"), "not_null": (2, "warn")}
