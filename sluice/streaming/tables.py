"""Tables written by streams: changelogs and versioned snapshots.

A *changelog* holds, per micro-batch, the rows whose value changed, partitioned by
``batch_id``; a replayed batch overwrites its own partition only. The current table is
the newest row per key. Keyed state itself lives in the stream's state store, so each
batch writes only the keys it touched.

A *versioned* table holds whole snapshots of a small table (boxes and their history), one
``version`` partition per micro-batch; a batch reads the newest version before its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_changes(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_changes(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Every row of a changelog, optionally of the batches before ``before``, for logs whose rows
    all count."""
    log = _read(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    return (log if before is None else log.where(F.col("batch_id") < before)).drop("batch_id")


def read_current(
    spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The newest row per key of a changelog (NULL keys form one key), optionally as of
    the batches before ``before``."""
    log = _read(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return (
        log.withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") == 1)
        .select(*schema.fieldNames())
    )


def write_version(df: DataFrame, version: int, path: str) -> None:
    (
        df.withColumn("version", F.lit(int(version)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )


def read_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot (before ``before`` when given), or None when there is none."""
    table = _read(spark, path)
    if table is None:
        return None
    if before is not None:
        table = table.where(F.col("version") < before)
    newest = table.agg(F.max("version").alias("v")).first()["v"]
    if newest is None:
        return None
    return table.where(F.col("version") == newest).drop("version")


def read_current_groups(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """A changelog whose batches hold every current row of each key they touch (a key may
    have several rows): the rows of each key from the newest batch that wrote it."""
    log = _read(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    newest = F.max("batch_id").over(Window.partitionBy(*key))
    return log.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).select(*schema.fieldNames())
