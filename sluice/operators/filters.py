"""Row filters of incremental runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.time import as_utc, instant


def since(df: DataFrame, column: str, as_of: datetime, hours: float) -> DataFrame:
    """Rows whose ``column`` is at or after ``as_of - hours`` (NULL is dropped)."""
    return df.where(F.col(column) >= instant(as_utc(as_of) - timedelta(hours=hours)))


# Landing partition column of raw tables written by ``sources.sinks.append_sink``.
INGEST_DATE = "ingest_date"


def ingest_lookback(df: DataFrame, as_of: datetime, hours: float, column: str = "ingested_at") -> DataFrame:
    """Arrival lookback: only rows landed in the last ``hours``; no upper bound.

    When the rows still carry their landing partition column, the same bound is also
    stated on it, so only the landing days inside the lookback are listed and read (a
    timestamp filter alone prunes row groups, not partition folders).
    """
    if INGEST_DATE in df.columns:
        first_day = (as_utc(as_of) - timedelta(hours=hours)).date()
        df = df.where(F.col(INGEST_DATE) >= F.lit(first_day))
    return since(df, column, as_of, hours)


def recency_filter(df: DataFrame, as_of: datetime, hours: float, column: str = "updated_at") -> DataFrame:
    """Update lookback: only rows updated in the last ``hours``; NULL update times drop."""
    return since(df, column, as_of, hours)


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a NULL key; an empty string is a key."""
    return df.where(F.col(key).isNotNull())
