"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Row 1 per key under ``order`` (NULL keys form one group).

    ``row_number() == 1`` is planned as a window group limit: each map partition first
    keeps its own top row per key, so a hot key is reduced before the shuffle, and only
    the survivors are exchanged and ranked again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rn", F.row_number().over(window))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def newest_first(*columns: str) -> list[Column]:
    """Descending order with NULLs last for each column."""
    return [F.col(c).desc_nulls_last() for c in columns]
