"""Scalar semantics: JSON scalars, conversions, trimming, local time and durations."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.functions.casts import safe_cast, strict_cast
from sluice.functions.labels import default_if_null, flag_label, fold_category
from sluice.functions.text import trim_key
from sluice.functions.time import duration_minutes, format_api_time, local_datetime
from sluice.operators.flatten import flatten_json
from sluice.plans.specs import Field
from sluice.session import configure


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_json_scalar_semantics(spark):
    configure(spark)
    docs = ['{"a":"x"}', '{"a":7}', '{"a":true}', '{"a":null}', '{"a":{"b":1}}', '{"a":[1]}', '{"a":"[1]"}',
            '{"b":1}', '{"a": tru', '', '[1]', '{"a":"{\\"k\\":1}"}', '{"A":"upper"}']
    df = spark.createDataFrame([(d, None) for d in docs], "payload string, ingested_at timestamp")
    got = [r["a"] for r in flatten_json(df, [Field("a", "a")], keep=()).collect()]
    assert got == ["x", "7", "true", None, None, None, "[1]", None, None, None, None, '{"k":1}', None]


def test_nested_path_and_wrong_shape_keeps_siblings(spark):
    configure(spark)
    docs = ['{"o":{"p":"v"},"s":"keep"}', '{"o":"text","s":"keep"}', '{"o":[1],"s":"keep"}']
    df = spark.createDataFrame([(d, None) for d in docs], "payload string, ingested_at timestamp")
    rows = flatten_json(df, [Field("p", "o.p"), Field("s", "s")], keep=()).collect()
    assert [(r["p"], r["s"]) for r in rows] == [("v", "keep"), (None, "keep"), (None, "keep")]


def test_safe_double_and_boolean(spark):
    assert one_col(spark, ["1.5", "n/a", "1.5d", "", "-2", "1e3", ".5", None], lambda c: safe_cast(c, "double")) == [
        1.5, None, None, None, -2.0, 1000.0, 0.5, None]
    assert one_col(spark, ["TRUE", "false", "yes", "1", None], lambda c: safe_cast(c, "boolean")) == [
        True, False, None, None, None]


def test_timestamps_are_utc_without_offset(spark):
    configure(spark)
    got = one_col(spark, ["2026-01-01T07:00:00+07:00", "2026-01-01T00:00:00", "2026-01-01T00:00:00.123456Z",
                          "2026", "10:00:00", "junk", ""], lambda c: safe_cast(c, "timestamp"))
    assert got[:3] == [datetime(2026, 1, 1), datetime(2026, 1, 1), datetime(2026, 1, 1, 0, 0, 0, 123456)]
    assert got[3:] == [None, None, None, None]


def test_strict_conversion_fails_the_job(spark):
    with pytest.raises(Exception, match="cannot convert"):
        one_col(spark, ["1.5"], lambda c: strict_cast(c, "bigint", "fixed_price"))
    with pytest.raises(Exception, match="cannot convert"):
        one_col(spark, [""], lambda c: strict_cast(c, "timestamp", "disableAt"))
    assert one_col(spark, [None, "12"], lambda c: strict_cast(c, "bigint", "fixed_price")) == [None, 12]


def test_trim_key_strips_unicode_white_space(spark):
    assert one_col(spark, [" A\t", "  ", "\nB ", None, "a b"], trim_key) == ["A", "", "B", None, "a b"]


def test_local_time_and_duration(spark):
    configure(spark)
    df = spark.createDataFrame(
        [("2026-01-01T17:00:00Z", "2026-01-01T17:01:40Z"), ("2026-01-01T00:00:00.900Z", "2026-01-01T00:00:01.100Z"),
         ("2026-01-01T00:01:30Z", "2026-01-01T00:00:00Z"), ("2026-01-01T00:00:00Z", None)],
        "s string, e string",
    ).select(safe_cast(F.col("s"), "timestamp").alias("s"), safe_cast(F.col("e"), "timestamp").alias("e"))
    rows = df.select(local_datetime(F.col("s")).alias("l"), duration_minutes(F.col("s"), F.col("e")).alias("d")).collect()
    assert rows[0]["l"] == datetime(2026, 1, 2, 0, 0)
    assert [r["d"] for r in rows] == [1.67, 0.02, -1.5, None]


def test_labels(spark):
    assert one_col(spark, [True, False, None], flag_label, "boolean") == ["Yes", "No", "No"]
    assert one_col(spark, [None, "artotel", "ARTOTEL", "x"], lambda c: fold_category(c, ["artotel", "greenbooks"], "own")) == [
        "own", "own", "ARTOTEL", "x"]
    assert one_col(spark, [None, ""], lambda c: default_if_null(c, "none")) == ["none", ""]


def test_api_time_format(spark):
    configure(spark)
    got = one_col(spark, ["2026-03-01T00:05:30.9Z"], lambda c: format_api_time(safe_cast(c, "timestamp")))
    assert got == ["2026-03-01T00:05:30"]


def test_box_error_arrays_join_scalars_in_order(spark):
    from sluice.plans.staging import parse_boxes

    configure(spark)
    docs = ['{"id":"a","box_error_message":{"code":"E1","message":"m"}}', '{"id":"b","box_error_message":"E1"}',
            '{"id":"c","box_error_message":[{"code":"E1"},"bare",{"code":null,"message":"x"},{"code":{"o":1}},{"code":"E2"}]}',
            '{"id":"d"}', '{"id":"e","box_error_message":[]}']
    df = spark.createDataFrame([(d, None) for d in docs], "payload string, ingested_at timestamp")
    got = [(r["box_id"], r["box_error_code"], r["box_error_messages"]) for r in parse_boxes(df).collect()]
    assert got == [("a", "", ""), ("b", "", ""), ("c", "E1 | E2", "x"), ("d", "", ""), ("e", "", "")]
