"""Streams that keep keyed state: latest rows per key and live reports.

Each is a streaming aggregation in update mode: the state store keeps one row per key
across micro-batches (checkpointed, partitioned by key like a batch aggregation, and
combined map-side), and each batch's changed keys go to a changelog table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.staging import parse_boxes, parse_transactions
from sluice.streaming.tables import write_changes

HOUR_MICROS = 3_600_000_000


def newest_state(rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Streaming latest-by: per key, the row greatest in ``order`` (NULLs lowest) then by
    every column, kept in the state store so an older row processed later never wins."""
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in columns]))
    return rows.groupBy(*key).agg(best.alias("_best")).select(*[F.col(f"_best.{c}").alias(c) for c in columns])


def start(
    df: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def to_changelog(path: str) -> Callable[[DataFrame, int], None]:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, path)

    return on_batch


def latest_transactions(raw: DataFrame) -> DataFrame:
    """Streaming latest typed version per ``ta_id`` (NULL keys dropped)."""
    rows = parse_transactions(raw).where(F.col("ta_id").isNotNull())
    return newest_state(rows, ["ta_id"], ["updated_at", "ingested_at"], rows.columns)


def latest_boxes(raw: DataFrame) -> DataFrame:
    """Streaming latest state per ``box_id`` (NULL ids form one key)."""
    rows = parse_boxes(raw)
    columns = [c for c in rows.columns if c != "ingested_at"]
    return newest_state(rows, ["box_id"], ["updatedat", "ingested_at"], columns)


def hourly_arrival_counts(raw: DataFrame) -> DataFrame:
    """Streaming per (arrival hour, ``ta_id``) envelope and late-envelope counts.

    Rows are never dropped as late: a row arriving after its hour was emitted updates
    that hour's key. Distinct transactions per hour are counted from these keys.
    """
    rows = parse_transactions(raw)
    late = (F.unix_micros("ingested_at") - F.unix_micros("updated_at")) > 12 * HOUR_MICROS
    return rows.groupBy(F.date_trunc("hour", "ingested_at").alias("hour"), "ta_id").agg(
        F.count(F.lit(1)).alias("envelopes"), F.count(F.when(late, F.lit(1))).alias("late_envelopes")
    )


def hourly_arrivals(state: DataFrame) -> DataFrame:
    return state.groupBy("hour").agg(
        F.sum("envelopes").cast("bigint").alias("envelopes"),
        F.count("ta_id").alias("transactions"),
        F.sum("late_envelopes").cast("bigint").alias("late_envelopes"),
    )


def leak_alerts(raw: DataFrame) -> DataFrame:
    """Streaming one alert per box state (box_id, updatedat) whose polls report a leak."""
    polls = parse_boxes(raw).where(F.col("leakage"))
    return polls.groupBy("box_id", "updatedat").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.max(F.struct("ingested_at", "status")).getField("status").alias("status"),
    )
