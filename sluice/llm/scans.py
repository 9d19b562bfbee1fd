"""Running totals and digests over the rows of a key, however many rows a key has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluice.session import ship_by_value

COMBINED = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def running(rows: DataFrame, keys: list[str], slice_: str, order: list[str | Column], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running totals, each row's own value included.

    ``totals`` gives each new column's kind (``sum`` or ``bit_xor``) and value, a whole number
    that is never null. Rows are ordered by ``slice_``, then by ``order``; each slice of a key is
    totalled by itself, so that no key needs a task for all its rows. ``slice_`` is dropped.
    """
    values = {f"_{name}": value for name, (_, value) in totals.items()}
    valued = rows.withColumns(values)
    total = {name: lambda c, kind=kind: getattr(F, kind)(c) for name, (kind, _) in totals.items()}
    earlier = Window.partitionBy(*keys).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    slices = valued.groupBy(*keys, slice_).agg(*[total[name](f"_{name}").alias(f"_{name}") for name in totals])
    before = slices.select(*keys, slice_, *[F.coalesce(total[n](f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}_before") for n in totals])
    so_far = Window.partitionBy(*keys, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = valued.withColumns({f"_{name}": total[name](f"_{name}").over(so_far) for name in totals})
    summed = inside.join(before, [*keys, slice_]).withColumns(
        {name: COMBINED[kind](F.col(f"_{name}"), F.col(f"_{name}_before")) for name, (kind, _) in totals.items()}
    )
    return summed.drop(slice_, *values, *[f"{name}_before" for name in values])


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], value: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the digest of each key's values, joined in order.

    A digest has to read its text from front to end, so one task reads a key's values; it
    streams them and holds a batch of them at a time.
    """
    ship_by_value()
    schema = StructType([rows.schema[k] for k in keys]).add("sha256", StringType())
    glue = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*[batch.column(k).to_pylist() for k in (*keys, value)]):
                if key == current:
                    digest.update(glue)
                else:
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                digest.update(text.encode())
            if done:
                yield _batch(done)
        if digest:
            yield _batch([(*current, digest.hexdigest())])

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], [*keys, "sha256"])

    narrow = rows.select(*keys, *order, value) if value not in order else rows.select(*keys, *order)
    return narrow.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
