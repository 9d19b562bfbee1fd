"""How far incremental refreshes let the staged transactions drift from a full rebuild.

Late rows fall outside the lookbacks and reopened transactions are inserted again, so the
maintained table loses, ages and repeats keys until the next full refresh. Replaying every run
would take a chain of jobs as long as the schedule. A transaction's rows in the table depend on
that transaction's own versions alone, though, so each key is carried through all runs at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import instant
from sluice.operators.filters import require_key
from sluice.operators.flatten import flatten_json
from sluice.plans import specs
from sluice.plans.replay import schedule

MEASURES = ("keys", "missing", "stale", "duplicated")
HOUR = 3_600_000_000
NO_UPDATE = -(1 << 63)  # stands for a NULL update time, which counts as the lowest


def carry(events: Sequence[tuple], full_runs: Sequence[int], open_from: Sequence[int]) -> Iterator[tuple[int, tuple[int, ...]]]:
    """One key through all runs: each run at which something may change, with the key's share of
    the measures from that run on.

    ``events`` are (run, newest update first seen by the run, newest update in its delta) in order
    of runs, either update may be None. ``full_runs`` lists the runs that rebuild the table, and
    ``open_from`` the update time from which a run may replace rows.
    """
    newest, held = None, []
    by_run = {run: (seen, delta) for run, seen, delta in events}
    first = events[0][0]
    for run in sorted({*by_run, *full_runs[bisect_left(full_runs, first):]}):
        seen, delta = by_run.get(run, (None, None))
        if seen is not None:
            newest = seen if newest is None else max(newest, seen)
        if run in full_runs:
            held = [newest]
        elif delta is not None:
            is_open = [update >= open_from[run] for update in held]
            held = [delta if o else update for o, update in zip(is_open, held)] if any(is_open) else [*held, delta]
        yield run, (1, int(not held), int(bool(held) and max(held) < newest), int(len(held) > 1))


def transaction_drift(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per refresh run of all tables: how many keys a full rebuild has (``keys``), and how many of
    them the maintained table lacks (``missing``), holds in an older version only (``stale``) or
    holds more than once (``duplicated``).

    Rows are reduced to one per key and run before keys are gathered, so a key's list is no
    longer than the schedule. The schedule is a small control table.
    """
    planned = [run for run in schedule(runs) if run["lane"] == "all"]
    at = [int(run["at"].timestamp()) * 1_000_000 + run["at"].microsecond for run in planned]
    full_runs = [i for i, run in enumerate(planned) if run["full_refresh"] or i == 0]
    open_from = [t - specs.STAGING_MERGE_BOUND_HOURS * HOUR for t in at]

    fields = [f for f in specs.TRANSACTION_FIELDS if f.column in ("ta_id", "updated_at")]
    versions = require_key(flatten_json(raw, fields), "ta_id").select(
        "ta_id", F.coalesce(F.unix_micros("updated_at"), F.lit(NO_UPDATE)).alias("updated"), F.unix_micros("ingested_at").alias("arrived")
    )
    times = F.array(*map(F.lit, at)).cast("array<bigint>")
    first_seen = F.size(F.filter(times, lambda t: t < F.col("arrived")))
    in_delta = F.filter(
        F.transform(times, lambda t, i: F.struct(t.alias("t"), i.alias("run"))),
        lambda r: (r["t"] >= F.col("arrived")) & (r["t"] <= F.col("arrived") + specs.TRANSACTION_ARRIVAL_LOOKBACK_HOURS * HOUR)
        & (F.col("updated") >= r["t"] - specs.UPDATE_LOOKBACK_HOURS * HOUR),
    )
    none = F.lit(None).cast("long")
    event = lambda run, seen, delta: F.struct(run.cast("int").alias("run"), seen.alias("seen"), delta.alias("delta"))
    seen_once = F.when(first_seen < len(at), F.array(event(first_seen, F.col("updated"), none))).otherwise(F.array())
    events = versions.select("ta_id", F.inline(F.concat(seen_once, F.transform(in_delta, lambda r: event(r["run"], none, F.col("updated"))))))
    per_run = events.groupBy("ta_id", "run").agg(F.max("seen").alias("seen"), F.max("delta").alias("delta"))
    per_key = per_run.groupBy("ta_id").agg(F.array_sort(F.collect_list(F.struct("run", "seen", "delta"))).alias("events"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes = np.zeros((len(at) + 1, len(MEASURES)), np.int64)
        for batch in batches:
            for events in batch.column("events").to_pylist():
                before = np.zeros(len(MEASURES), np.int64)
                for run, state in carry([tuple(e.values()) for e in events], full_runs, open_from):
                    changes[run] += np.array(state) - before
                    before = np.array(state)
        columns = [pa.array(range(len(at)), pa.int32()), *[pa.array(changes[:-1, i]) for i in range(len(MEASURES))]]
        yield pa.RecordBatch.from_arrays(columns, ["run", *MEASURES])

    changed = per_key.select("events").mapInArrow(measure, "run int, " + ", ".join(f"{m} long" for m in MEASURES))
    totals = changed.groupBy("run").agg(*[F.sum(m).alias(m) for m in MEASURES])
    table = F.array(*[
        F.struct(F.lit(i).alias("run"), F.lit(run["run_id"]).cast("long").alias("run_id"), instant(run["at"]).alias("started_at"),
                 F.lit(run["full_refresh"]).alias("full_refresh"))
        for i, run in enumerate(planned)
    ]).cast("array<struct<run:int,run_id:bigint,started_at:timestamp,full_refresh:boolean>>")
    listed = raw.sparkSession.range(1).select(F.inline(table))
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)  # as many rows as runs
    return listed.join(totals, "run", "left").select(
        "run_id", "started_at", "full_refresh", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in MEASURES]
    )
