"""Fill cycles of collection boxes: what a box measured between two emptyings against the
deposits booked there, to find losses and faulty sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_cycles(polls: DataFrame) -> DataFrame:
    """``box_id``, ``first_poll``, ``last_poll``, ``emptied_by`` and ``gained`` per cycle.

    A cycle is a maximal run of a box's polls in which the oil held never falls. Of polls of one
    box at one time the one with the most oil counts; polls without a box or measure don't.
    Polls are compared and cycles numbered day by day, with what earlier days add joined to
    each day, so that only a box's days and its cycles are ever ordered as a whole.
    """
    readings = (
        polls.where("box_id IS NOT NULL AND ucohold IS NOT NULL")
        .groupBy("box_id", "ingested_at").agg(F.max("ucohold").alias("held"))
        .withColumn("day", F.to_date("ingested_at"))
    )
    days = Window.partitionBy("box_id").orderBy("day")
    inside = Window.partitionBy("box_id", "day").orderBy("ingested_at")
    endings = readings.groupBy("box_id", "day").agg(F.max_by("held", "ingested_at").alias("held_last"))
    evening_before = endings.select("box_id", "day", F.lag("held_last").over(days).alias("held_before"))
    falls = readings.join(evening_before, ["box_id", "day"]).withColumn(
        "fell", F.coalesce(F.coalesce(F.lag("held").over(inside), F.col("held_before")) > F.col("held"), F.lit(False)).cast("int")
    )
    earlier = falls.groupBy("box_id", "day").agg(F.sum("fell").alias("n")).select(
        "box_id", "day", (F.sum("n").over(days) - F.col("n")).alias("falls_before")
    )
    numbered = falls.join(earlier, ["box_id", "day"]).withColumn("cycle", F.col("falls_before") + F.sum("fell").over(inside))
    cycles = numbered.groupBy("box_id", "cycle").agg(
        F.min("ingested_at").alias("first_poll"), F.max("ingested_at").alias("last_poll"),
        (F.max_by("held", "ingested_at") - F.min_by("held", "ingested_at")).alias("gained"),
    )
    following = F.lead("first_poll").over(Window.partitionBy("box_id").orderBy("cycle"))
    return cycles.select("box_id", "first_poll", "last_poll", following.alias("emptied_by"), "gained")


def reconciled(cycles: DataFrame, transactions: DataFrame) -> DataFrame:
    """The cycles with the number and volume of ``deposits`` begun after their first and by their
    last poll, and the ``ratio`` of the volume deposited to the volume gained.

    Deposits meet cycles on box and day, so a busy box is spread over its days.
    """
    day = lambda at: F.to_date(at)
    spans = cycles.select("box_id", "first_poll", "last_poll", F.explode(F.sequence(day("first_poll"), day("last_poll"))).alias("day"))
    started: Column = F.col("ta_start_time")
    booked = transactions.where("box_id IS NOT NULL").select("box_id", "ta_start_time", "ta_uco_volume", day("ta_start_time").alias("day"))
    within = booked.join(spans, ["box_id", "day"]).where((started > F.col("first_poll")) & (started <= F.col("last_poll")))
    sums = within.groupBy("box_id", "first_poll").agg(F.count("*").alias("deposits"), F.sum("ta_uco_volume").alias("deposited"))
    deposited = F.coalesce("deposited", F.lit(0.0))
    return cycles.join(sums, ["box_id", "first_poll"], "left").select(
        "box_id", "first_poll", "last_poll", "emptied_by", "gained",
        F.coalesce("deposits", F.lit(0)).alias("deposits"), deposited.alias("deposited"),
        F.when(F.col("gained") != 0, deposited / F.col("gained")).alias("ratio"),
    )
