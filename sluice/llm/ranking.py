"""List ranking: the place of every item of a linked list whose rows lie anywhere.

Each round takes about a quarter of the items out of the list, never two neighbours: an item
goes if its coin shows heads and that of the item before it tails. What is left of a long list
after some rounds is short enough for one task; the items taken out then find their places
from the ones they stood behind, round by round backwards. All rounds together read a small
multiple of the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from sluice.llm.stored import stored
from sluice.session import ship_by_value

SHORT = 100_000


def rank(links: DataFrame, short: int = SHORT) -> DataFrame:
    """``item`` and ``position`` (from 0) of every item of one list.

    ``links`` has the columns ``item`` and ``next``, structs of the same type; ``next`` is null
    in the last item. An empty list has no positions.
    """
    ship_by_value()
    left = links.select("item", "next", F.lit(1).cast("long").alias("steps"))
    rounds = []
    while left.count() > short:
        spliced = stored(_splice(left, len(rounds)), "spliced-list")
        rounds.append(spliced.where("behind IS NOT NULL").select("item", "behind", "steps"))
        left = spliced.where("behind IS NULL").select("item", "next", "steps")
    placed = _walk(left)
    for gone in reversed(rounds):
        found = gone.join(placed.withColumnRenamed("item", "behind"), "behind")
        placed = stored(placed.unionByName(found.select("item", (F.col("position") + F.col("steps")).alias("position"))), "list-positions")
    return placed


def _splice(left: DataFrame, turn: int) -> DataFrame:
    """The list after one round, and the items taken out of it with the item each stood
    ``behind`` and the ``steps`` between the two."""
    heads = lambda item: F.xxhash64(item, F.lit(turn)).bitwiseAND(F.lit(1)) == 1
    before_heads = ~heads(F.col("item")) & F.col("next").isNotNull() & heads(F.col("next"))
    fronts = left.where(before_heads).select(
        F.col("next").alias("item"), F.col("item").alias("front"), F.col("steps").alias("front_steps")
    )
    row = lambda item, next_, steps, behind: F.struct(
        item.alias("item"), next_.alias("next"), steps.alias("steps"), behind.alias("behind")
    )
    item, next_, steps, front, front_steps = map(F.col, ("item", "next", "steps", "front", "front_steps"))
    nothing: Column = F.when(F.lit(False), item)
    met = left.where(heads(item)).join(fronts, "item", "left").select(
        F.inline(
            F.when(front.isNull(), F.array(row(item, next_, steps, nothing))).otherwise(
                F.array(row(front, next_, steps + front_steps, nothing), row(item, nothing, front_steps, front))
            )
        )
    )
    return met.unionByName(left.where(~heads(item) & ~before_heads).withColumn("behind", nothing))


def _walk(left: DataFrame) -> DataFrame:
    """Positions of a short list, followed from its first item in one task."""
    schema = StructType([left.schema["item"]]).add("position", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, item_type = {}, None
        for batch in batches:
            item_type = batch.schema.field("item").type
            plain = [[v and tuple(v.values()) for v in batch.column(c).to_pylist()] for c in ("item", "next")]
            after.update(zip(plain[0], zip(plain[1], batch.column("steps").to_pylist())))
        if not after:
            return
        at = next(iter(after.keys() - {following for following, _ in after.values()}))
        items, positions, position = [], [], 0
        while at is not None:
            items.append(at)
            positions.append(position)
            at, steps = after[at]
            position += steps
        names = [item_type.field(i).name for i in range(item_type.num_fields)]
        values = pa.array([dict(zip(names, item)) for item in items], item_type)
        yield pa.RecordBatch.from_arrays([values, pa.array(positions, pa.int64())], ["item", "position"])

    return stored(left.repartition(1).mapInArrow(run, schema), "short-list")
