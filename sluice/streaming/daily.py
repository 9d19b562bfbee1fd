"""Daily volume per box, kept up to date by differences.

The stream's state remembers what each transaction last counted for. A newer version takes
the earlier contribution back and adds its own, so a micro-batch writes one small row per box
and day it touched and reads nothing that earlier batches wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.time import local_datetime
from sluice.plans.staging import parse_transactions
from sluice.streaming.tables import read_changes, write_changes

MEASURES = {"uco_volume": "ta_uco_volume", "uco_weight": "ta_uco_weight", "amount": "amount"}
CONTRIBUTION = "box_id string, day date, uco_volume double, uco_weight double, amount double, approved boolean"
# Sums are kept as decimals: taking back what was added leaves exactly nothing.
EXACT = "decimal(28,10)"
NO_TIME = -(2**62)  # sorts below every instant


def replaced_values(rows: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """``value`` and ``sign``: the streaming difference of a latest-by.

    Whenever a key's newest row (by two timestamps in ``order``, NULLs lowest, then by value)
    brings another value, the earlier value comes out with sign -1 and the new one with 1.
    """

    def update(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = tuple(state.get) if state.exists else None
        newest = before
        for frame in frames:
            best = max(zip(frame["first"].tolist(), frame["second"].tolist(), frame["value"].tolist()))
            newest = best if newest is None else max(newest, best)
        if newest != before:
            state.update(newest)
        old = before[2] if before else None
        if newest[2] != old:
            changes = [(newest[2], 1)] if old is None else [(old, -1), (newest[2], 1)]
            yield pd.DataFrame(changes, columns=["value", "sign"])

    instants = [F.coalesce(F.unix_micros(c), F.lit(NO_TIME)).alias(name) for c, name in zip(order, ("first", "second"), strict=True)]
    return (
        rows.select(key, *instants, F.col(value).alias("value"))
        .groupBy(key)
        .applyInPandasWithState(
            update, "value string, sign int", "first bigint, second bigint, value string", "update", GroupStateTimeout.NoTimeout
        )
    )


def contribution_changes(raw: DataFrame) -> DataFrame:
    """Streaming contributions (box, local day, measures) that transactions gain or lose."""
    rows = parse_transactions(raw).where(F.col("ta_id").isNotNull())
    counted = F.to_json(
        F.struct(
            "box_id",
            F.to_date(local_datetime(F.col("ta_start_time"))).alias("day"),
            *[F.col(source).alias(name) for name, source in MEASURES.items()],
            F.col("uco_approved").alias("approved"),
        )
    )
    changes = replaced_values(rows.withColumn("counted", counted), "ta_id", ["updated_at", "ingested_at"], "counted")
    return changes.select("sign", F.from_json("value", CONTRIBUTION).alias("c")).select("sign", "c.*")


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    numbers = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in numbers])


def to_daily_changes(path: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: the batch's net change per box and day."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sign = F.col("sign").cast("bigint")
        signed = batch.select(
            "box_id",
            "day",
            sign.alias("deposits"),
            F.when(F.col("approved"), sign).otherwise(0).alias("approved"),
            *[(F.col(m).try_cast(EXACT) * F.col("sign")).cast(EXACT).alias(m) for m in MEASURES],
            *[F.when(F.col(m).isNotNull(), sign).otherwise(0).alias(f"n_{m}") for m in MEASURES],
        )
        write_changes(_summed(signed, ["box_id", "day"]), batch_id, path)

    return on_batch


def current_daily(spark: SparkSession, path: str, boxes: DataFrame) -> DataFrame:
    """Daily totals per box name. Days that every deposit has left are gone; a measure that no
    deposit of a day has is NULL."""
    counts = ", ".join(f"n_{m} bigint" for m in MEASURES)
    sums = ", ".join(f"{m} {EXACT}" for m in MEASURES)
    changes = read_changes(spark, path, f"box_id string, day date, deposits bigint, approved bigint, {sums}, {counts}")
    names = boxes.where(F.col("box_id").isNotNull()).select("box_id", "name")
    totals = _summed(_summed(changes, ["box_id", "day"]).join(names, "box_id", "left").drop("box_id"), ["name", "day"])
    return totals.where("deposits > 0").select(
        "name", "day", "deposits", *[F.when(F.col(f"n_{m}") > 0, F.col(m).cast("double")).alias(m) for m in MEASURES], "approved"
    )
