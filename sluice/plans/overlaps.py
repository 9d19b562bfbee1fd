"""Deposits that can't all be true: one box serving two at once, or one user at two boxes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEPOSIT = ["ta_id", "box_id", "user_id", "ta_start_time", "ta_end_time"]


def overlapping_deposits(transactions: DataFrame) -> DataFrame:
    """Deposits that overlap others, with how many of the ``same_box`` and how many of the
    ``same_user`` at another box.

    Deposits that don't start before they end, or lack a time, take no part; one that starts the
    instant another ends doesn't overlap it. Pairs are never formed: a deposit overlaps all that
    started before its end, but for those that ended by its start. Both are running counts over
    the moments of a box or user, taken day by day with the sums of earlier days added, so that a
    busy one is spread over its days.
    """
    rows = transactions.where("ta_start_time < ta_end_time").select(*DEPOSIT)
    no_id, both = F.lit(None).cast("string"), F.col("box_id").isNotNull() & F.col("user_id").isNotNull()
    group = lambda of, box, user: F.struct(F.lit(of).alias("of"), box.alias("box_id"), user.alias("user_id"))
    groups = F.array(
        F.when(F.col("box_id").isNotNull(), group("box", F.col("box_id"), no_id)),
        F.when(both, group("user", no_id, F.col("user_id"))),
        F.when(both, group("user at box", F.col("box_id"), F.col("user_id"))),
    )
    moment = lambda at, starts: F.struct(F.col(at).alias("at"), F.lit(starts).alias("starts"), F.lit(1 - starts).alias("ends"))
    moments = rows.select("*", F.explode(F.array_compact(groups)).alias("group")).select(
        "*", F.inline(F.array(moment("ta_start_time", 1), moment("ta_end_time", 0)))
    )

    sums = [F.sum(c).alias(c) for c in ("starts", "ends")]
    by_time = moments.groupBy("group", "at").agg(*sums).withColumn("day", F.to_date("at"))
    days, inside = Window.partitionBy("group").orderBy("day"), Window.partitionBy("group", "day").orderBy("at")
    earlier = by_time.groupBy("group", "day").agg(*sums).select(
        "group", "day", *[(F.sum(c).over(days) - F.col(c)).alias(f"earlier_{c}") for c in ("starts", "ends")]
    )
    running = by_time.join(earlier, ["group", "day"]).select(
        "group", "at",
        (F.col("earlier_starts") + F.sum("starts").over(inside) - F.col("starts")).alias("started_before"),
        (F.col("earlier_ends") + F.sum("ends").over(inside)).alias("ended_by"),
    )

    # A deposit itself is among those that started before its end.
    part = F.when(F.col("starts") == 1, -F.col("ended_by")).otherwise(F.col("started_before") - 1)
    total = lambda of: F.coalesce(F.sum(F.when(F.col("group.of") == of, part)), F.lit(0))
    counted = moments.join(running, ["group", "at"]).groupBy(*DEPOSIT).agg(
        total("box").alias("same_box"), (total("user") - total("user at box")).alias("same_user")
    )
    return counted.where("same_box > 0 OR same_user > 0")
