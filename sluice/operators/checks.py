"""Data-quality checks reported as warnings: they never block other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("model", "column_name", "test", "failures", "status")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def key_checks(df: DataFrame, model: str, column: str, severity: str = "warn") -> DataFrame:
    """The ``unique`` and ``not_null`` checks of one column as two report rows.

    One aggregation pass: rows are first counted per value (partial aggregation on each
    map partition, so a hot value is combined before the shuffle), then folded into
    both failure counts.
    """
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    totals = per_value.agg(
        F.coalesce(
            F.sum(F.when(F.col(column).isNotNull() & (F.col("rows") > 1), 1)), F.lit(0)
        ).cast("bigint").alias("unique"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("not_null"),
    )
    tests = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("unique").alias("test"), F.col("unique").alias("failures")),
                F.struct(F.lit("not_null").alias("test"), F.col("not_null").alias("failures")),
            )
        )
    )
    return tests.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        "test",
        "failures",
        F.when(F.col("failures") > 0, F.lit(severity)).otherwise(F.lit("pass")).alias("status"),
    )


def quality_report(*reports: DataFrame) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
