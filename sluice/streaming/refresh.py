"""Streams that fold landed raw rows into the staged tables, the reporting table and the
box status history, micro-batch by micro-batch.

Boxes, partners and the history are small, dimension-sized tables kept as versioned
snapshots. Transactions, users and the reporting table are fact-sized: they are kept as
changelogs, and each batch writes only the changed keys. The reporting rows of every
transaction touched by a change (directly, or through its box or partner) are
re-enriched, and a transaction's rows are those of the newest batch that wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.dedup import latest_by, newest_first
from sluice.operators.history import history_schema
from sluice.operators.merge import upsert
from sluice.plans import specs
from sluice.plans.history import box_status_history
from sluice.plans.reporting import (
    ENRICHED_COLUMNS,
    REPORTED_BOX_COLUMNS,
    REPORTED_PARTNER_COLUMNS,
    enriched_transactions,
)
from sluice.plans.staging import (
    TRANSACTION_COLUMNS,
    parse_boxes,
    parse_partners,
    parse_transactions,
    parse_users,
    stage_boxes,
)
from sluice.sources.tables import RAW_SCHEMA
from sluice.streaming.tables import read_current, read_current_groups, read_version, write_changes, write_version


def _batch_time(batch: DataFrame):
    return batch.agg(F.max("ingested_at").alias("t")).first()["t"]


def status_history_batch(spark: SparkSession, root: str):
    """Fast lane handler: upsert the batch's latest box states into the staged boxes (a
    newer delivery replaces the stored row, as the incremental box refresh does), then
    snapshot the history at the batch's newest arrival time. A change that reverts within
    one batch is not recorded."""
    boxes_path, history_path = f"{root}/stage_boxes", f"{root}/box_status_history"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        as_of = _batch_time(batch)
        if as_of is None:
            return
        delta = stage_boxes(batch)
        prior = read_version(spark, boxes_path, before=batch_id)
        staged = delta if prior is None else upsert(prior, delta, "box_id")
        write_version(staged, batch_id, boxes_path)
        staged = read_version(spark, boxes_path)
        history = box_status_history(staged, as_of, read_version(spark, history_path, before=batch_id))
        write_version(history, batch_id, history_path)

    return on_batch


def read_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The history a fast lane stream has built so far; without rows when no poll has arrived."""
    history = read_version(spark, f"{root}/box_status_history")
    if history is None:
        history = spark.createDataFrame([], history_schema(stage_boxes(spark.createDataFrame([], RAW_SCHEMA))))
    return history


def _latest_rows(prior: DataFrame | None, rows: DataFrame, key: str, order) -> DataFrame:
    both = rows if prior is None else prior.unionByName(rows)
    return latest_by(both, key, order)


def changed_keys(prior: DataFrame | None, current: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``_k``: the keys whose rows differ in ``columns`` between two versions of a small table.

    A key may have several rows; one that is new, gone or repeated differently counts as a change.
    """
    now = current.select(key, *columns)
    before = now.limit(0) if prior is None else prior.select(key, *columns)
    changed = now.exceptAll(before).unionByName(before.exceptAll(now))
    return changed.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def refresh_batch(spark: SparkSession, root: str):
    """Full lane handler for a micro-batch of all three feeds (tagged by ``feed``).

    The staged tables after every batch equal the full builds over all rows seen so far:
    rows are merged with latest-by semantics, so an older delivery processed later never
    replaces a newer row. Staged boxes and partners keep their arrival time internally
    for that choice. Most polls repeat a box's attributes; only boxes and partners that changed
    in a column of the reporting table have their transactions enriched again.
    """
    paths = {n: f"{root}/{n}" for n in ("transactions", "users", "boxes", "partners", "reporting")}
    schemas: dict = {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tx_raw = batch.where(F.col("feed") == "transactions").select("payload", "ingested_at")
        box_raw = batch.where(F.col("feed") == "boxes").select("payload", "ingested_at")
        vp_raw = batch.where(F.col("feed") == "partners").select("payload", "ingested_at")

        t_new = latest_by(
            parse_transactions(tx_raw).where(F.col("ta_id").isNotNull()), "ta_id", newest_first("updated_at", "ingested_at")
        )
        u_rows = parse_users(tx_raw).where(F.col("ta_id").isNotNull())
        u_order = newest_first("updated_at", "ingested_at") + [F.col("user_pos").asc()]
        u_new = latest_by(u_rows, "ta_id", u_order).drop("user_pos")
        schemas.setdefault("transactions", t_new.schema)
        schemas.setdefault("users", u_new.schema)
        t_prior = read_current(spark, paths["transactions"], ["ta_id"], schemas["transactions"], before=batch_id)
        u_prior = read_current(spark, paths["users"], ["ta_id"], schemas["users"], before=batch_id)
        t_changed = _latest_rows(t_prior.join(t_new.select("ta_id"), "ta_id", "left_semi"), t_new, "ta_id", newest_first("updated_at", "ingested_at"))
        u_changed = _latest_rows(u_prior.join(u_new.select("ta_id"), "ta_id", "left_semi"), u_new, "ta_id", newest_first("updated_at", "ingested_at"))
        write_changes(t_changed, batch_id, paths["transactions"])
        write_changes(u_changed, batch_id, paths["users"])

        b_prior = read_version(spark, paths["boxes"], before=batch_id)
        b_next = _latest_rows(b_prior, parse_boxes(box_raw), "box_id", newest_first("updatedat", "ingested_at"))
        write_version(b_next, batch_id, paths["boxes"])
        p_prior = read_version(spark, paths["partners"], before=batch_id)
        p_next = _latest_rows(p_prior, parse_partners(vp_raw), "_id", newest_first("updatedat", "ingested_at"))
        write_version(p_next, batch_id, paths["partners"])

        t_all = read_current(spark, paths["transactions"], ["ta_id"], schemas["transactions"])
        u_all = read_current(spark, paths["users"], ["ta_id"], schemas["users"])
        boxes = (read_version(spark, paths["boxes"]) or b_next).drop("ingested_at")
        partners = (read_version(spark, paths["partners"]) or p_next).drop("ingested_at")
        box_keys = changed_keys(b_prior, boxes, "box_id", REPORTED_BOX_COLUMNS)
        vp_keys = changed_keys(p_prior, partners, "user__id", REPORTED_PARTNER_COLUMNS)
        touched = (
            t_changed.select("ta_id")
            .unionByName(u_changed.select("ta_id"))
            .unionByName(t_all.join(box_keys, F.col("box_id") == F.col("_k"), "left_semi").select("ta_id"))
            .unionByName(t_all.join(vp_keys, F.col("user_id") == F.col("_k"), "left_semi").select("ta_id"))
            .distinct()
        )
        delta = enriched_transactions(t_all.join(touched, "ta_id", "left_semi"), u_all, boxes, partners)
        write_changes(delta, batch_id, paths["reporting"])
        batch.unpersist()

    return on_batch


def read_refreshed(spark: SparkSession, root: str) -> dict:
    """The staged tables and the reporting table a refresh stream has built so far; a feed of
    which nothing has arrived gives a table without rows."""
    nothing = spark.createDataFrame([], RAW_SCHEMA)
    t, u, b, p = (parse(nothing) for parse in (parse_transactions, parse_users, parse_boxes, parse_partners))
    reporting = enriched_transactions(t, u, b, p).schema
    boxes, partners = read_version(spark, f"{root}/boxes"), read_version(spark, f"{root}/partners")
    return {
        "stage_transactions": read_current(spark, f"{root}/transactions", ["ta_id"], t.schema).select(*TRANSACTION_COLUMNS),
        "stage_users": read_current(spark, f"{root}/users", ["ta_id"], u.drop("user_pos").schema).select(*specs.USER_COLUMNS),
        "stage_boxes": (b if boxes is None else boxes).select(*specs.BOX_COLUMNS),
        "stage_partners": (p if partners is None else partners).select(*[f.column for f in specs.PARTNER_FIELDS]),
        "enriched_transactions": read_current_groups(spark, f"{root}/reporting", ["ta_id"], reporting).select(*ENRICHED_COLUMNS),
    }
