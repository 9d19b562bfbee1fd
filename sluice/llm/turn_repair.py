"""Repair of conversations: faults of their turns, and the cheapest edits to an alternating form.

Turns are numbered and judged as rows. Of each turn only its role's and its fault's first letter
go to the task that aligns the conversation; texts are joined to the edits afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.alignment import align, new_roles
from sluice.llm.scans import joined_sha256, running
from sluice.llm.stored import stored
from sluice.session import ship_by_value

BLANKS = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def judged(turns: DataFrame) -> DataFrame:
    """The turns with their ``position`` in the conversation (from 1) and ``fault``: ``b`` for blank,
    ``d`` for a role and text seen earlier in it, ``t`` for a text that stops without a full stop,
    question mark or exclamation mark, else ``-``. The first that applies counts."""
    plain = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL")
    sliced = plain.withColumn("slice", F.coalesce(F.shiftright("turn", 12), F.lit(-(1 << 62))))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    placed = running(sliced, ["conv_id"], "slice", order, {"position": ("sum", F.lit(1).cast("long"))})
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("position")) > 1
    inner = F.btrim("text", F.lit(BLANKS))
    fault = F.when(inner == "", "b").when(F.col("repeated"), "d").when(~F.right(inner, F.lit(1)).isin(*".!?"), "t").otherwise("-")
    return placed.withColumn("digest", F.md5(F.col("text").cast("binary"))).withColumn("repeated", earlier).withColumn("fault", fault).drop(
        "digest", "repeated"
    )


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order; a turn takes two bytes of memory."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def audited(conv_id: int, roles: bytearray, faults: bytearray, first: int | None, last: int | None, distinct: int) -> tuple:
        roles, faults = roles.decode(), faults.decode()
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        gaps = last - first + 1 - distinct if distinct else 0
        return conv_id, gaps, *map(faults.count, "bdt"), illegal, *align(roles, faults)

    current = None
    for batch in batches:
        done = []
        for conv_id, turn, initial, fault in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")]):
            if current is None or conv_id != current[0]:
                if current:
                    done.append(audited(*current))
                current = [conv_id, bytearray(), bytearray(), None, None, 0]
            current[1] += initial.encode()
            current[2] += fault.encode()
            if turn is not None and turn != current[4]:
                current[3] = turn if current[3] is None else current[3]
                current[4:] = turn, current[5] + 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(audited(*current))], names)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv_id, audit in zip(batch.column("conv_id").to_pylist(), batch.column("audit").to_pylist()):
            turns = list(new_roles(audit))
            if turns:
                positions, roles = zip(*turns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id] * len(turns)), pa.array(range(1, len(turns) + 1), pa.int64()), pa.array(positions, pa.int64()), pa.array(roles, pa.string())],
                    ["conv_id", "turn", "position", "new_role"],
                )


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables: the findings per conversation, and the repaired turns.

    Findings are ``gaps`` (turn numbers missing between the least and the greatest), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles cannot follow
    each other), and the ``cost`` and ``audit`` of the cheapest edits (see ``alignment``). Repaired turns
    are ``conv_id``, ``turn`` (from 1), ``role`` and ``text``; inserted ones have an empty text.

    Null roles and texts are empty, null turns come first, turns with equal numbers are ordered by
    role and text, and rows without a conversation are left out. The time to align a conversation
    grows with its turns times the number of repairs, the memory with the turns.
    """
    ship_by_value()
    rows = stored(judged(turns), "judged-turns")
    initial = F.substring("role", 1, 1)
    letters = rows.select("conv_id", "position", "turn", F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"), "fault")
    in_order = letters.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    audits = stored(in_order.mapInArrow(_audit, AUDIT), "audits")
    edits = audits.select("conv_id", "audit").mapInArrow(_edits, "conv_id long, turn long, position long, new_role string")
    texts = rows.select("conv_id", "position", "role", "text")
    repaired = edits.join(texts, ["conv_id", "position"], "left").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return audits, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each repaired conversation, written as ``role:text`` lines."""
    lines = repaired.select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    return joined_sha256(lines, ["conv_id"], ["turn"], "line", "\n")
