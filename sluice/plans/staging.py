"""Staging models: the latest typed version of each transaction, user, box and partner.

Each builder takes a raw envelope table (``payload STRING, ingested_at TIMESTAMP``) and
returns the staged rows. Without ``as_of`` it is a full build over all history; with
``as_of`` it is the delta of an incremental run (arrival lookback first, then for
transactions and users an update lookback), ready to merge into the prior state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.dedup import latest_by, newest_first
from sluice.operators.filters import ingest_lookback, recency_filter, require_key
from sluice.operators.flatten import (
    element_text_columns,
    explode_json_array,
    flatten_json,
    join_array_field,
    materialize,
    parse_documents,
    text_columns,
    typed_columns,
)
from sluice.plans import specs

TRANSACTION_COLUMNS = [f.column for f in specs.TRANSACTION_FIELDS] + ["ingested_at"]


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Every raw transaction row converted to typed columns (no filtering or choice)."""
    return flatten_json(raw, specs.TRANSACTION_FIELDS)


def stage_transactions(raw: DataFrame, as_of=None) -> DataFrame:
    """Latest version per ``ta_id``: greatest ``updated_at`` (NULL last), then latest arrival."""
    if as_of is not None:
        raw = ingest_lookback(raw, as_of, specs.TRANSACTION_ARRIVAL_LOOKBACK_HOURS)
    return choose_transactions(parse_transactions(raw), as_of)


def choose_transactions(rows: DataFrame, as_of=None) -> DataFrame:
    """Staged transactions from already parsed rows (lookbacks applied when ``as_of`` is given)."""
    if as_of is not None:
        rows = ingest_lookback(rows, as_of, specs.TRANSACTION_ARRIVAL_LOOKBACK_HOURS)
        rows = recency_filter(rows, as_of, specs.UPDATE_LOOKBACK_HOURS)
    rows = require_key(rows, "ta_id")
    return latest_by(rows, "ta_id", newest_first("updated_at", "ingested_at"))


def parse_users(raw: DataFrame) -> DataFrame:
    """One row per element of each document's ``user`` array, with its array position."""
    parsed = parse_documents(raw, specs.USER_DOCUMENT_FIELDS, arrays=[specs.USER_ARRAY_PATH])
    exploded = explode_json_array(parsed, specs.USER_ARRAY_PATH, "user_pos", "user_elem")
    texts = exploded.select(
        *text_columns(specs.USER_DOCUMENT_FIELDS),
        *element_text_columns(F.col("user_elem"), specs.USER_ELEMENT_FIELDS),
        "ingested_at",
        "user_pos",
    )
    typed = materialize(
        texts, typed_columns(specs.USER_DOCUMENT_FIELDS + specs.USER_ELEMENT_FIELDS), ["ingested_at", "user_pos"]
    )
    return typed.select(*specs.USER_COLUMNS, "user_pos")


def stage_users(raw: DataFrame, as_of=None) -> DataFrame:
    """The user embedded in each transaction, one row per ``ta_id``.

    Unnesting precedes the choice, so when the newest version has no user an older
    version's user survives. Ties: greatest ``updated_at`` (NULL last), latest arrival,
    earliest array position.
    """
    if as_of is not None:
        raw = ingest_lookback(raw, as_of, specs.TRANSACTION_ARRIVAL_LOOKBACK_HOURS)
    return choose_users(parse_users(raw), as_of)


def choose_users(rows: DataFrame, as_of=None) -> DataFrame:
    """Staged users from already unnested and parsed rows."""
    if as_of is not None:
        rows = ingest_lookback(rows, as_of, specs.TRANSACTION_ARRIVAL_LOOKBACK_HOURS)
        rows = recency_filter(rows, as_of, specs.UPDATE_LOOKBACK_HOURS)
    rows = require_key(rows, "ta_id")
    order = newest_first("updated_at", "ingested_at") + [F.col("user_pos").asc()]
    return latest_by(rows, "ta_id", order).drop("user_pos")


def parse_boxes(raw: DataFrame) -> DataFrame:
    """Every box poll converted to typed columns, with its error codes and messages joined."""
    parsed = parse_documents(raw, specs.BOX_FIELDS, arrays=[specs.BOX_ERROR_ARRAY_PATH])
    texts = parsed.select(
        *text_columns(specs.BOX_FIELDS),
        join_array_field(specs.BOX_ERROR_ARRAY_PATH, "message", specs.BOX_ERROR_SEPARATOR).alias(
            "box_error_messages"
        ),
        join_array_field(specs.BOX_ERROR_ARRAY_PATH, "code", specs.BOX_ERROR_SEPARATOR).alias(
            "box_error_code"
        ),
        "ingested_at",
    )
    typed = materialize(
        texts, [*typed_columns(specs.BOX_FIELDS), F.col("box_error_messages"), F.col("box_error_code")], ["ingested_at"]
    )
    return typed.select(*specs.BOX_COLUMNS, "ingested_at")


def stage_boxes(raw: DataFrame, as_of=None) -> DataFrame:
    """Latest state per ``box_id`` (NULL ids form one group): greatest ``updatedat``, NULL
    last, then latest arrival."""
    if as_of is not None:
        raw = ingest_lookback(raw, as_of, specs.BOX_ARRIVAL_LOOKBACK_HOURS)
    return choose_boxes(parse_boxes(raw), as_of)


def choose_boxes(rows: DataFrame, as_of=None) -> DataFrame:
    """Staged boxes from already parsed polls."""
    if as_of is not None:
        rows = ingest_lookback(rows, as_of, specs.BOX_ARRIVAL_LOOKBACK_HOURS)
    return latest_by(rows, "box_id", newest_first("updatedat", "ingested_at")).drop("ingested_at")


def parse_partners(raw: DataFrame) -> DataFrame:
    """Every partner profile converted strictly: a value that does not convert fails the job."""
    return flatten_json(raw, specs.PARTNER_FIELDS)


def stage_partners(raw: DataFrame, as_of=None) -> DataFrame:
    """Latest profile per ``_id`` (NULL ids form one group): greatest ``updatedat``, NULL last,
    then latest arrival."""
    if as_of is not None:
        raw = ingest_lookback(raw, as_of, specs.PARTNER_ARRIVAL_LOOKBACK_HOURS)
    return choose_partners(parse_partners(raw), as_of)


def choose_partners(rows: DataFrame, as_of=None) -> DataFrame:
    """Staged partners from already parsed (strictly converted) profiles."""
    if as_of is not None:
        rows = ingest_lookback(rows, as_of, specs.PARTNER_ARRIVAL_LOOKBACK_HOURS)
    return latest_by(rows, "_id", newest_first("updatedat", "ingested_at")).drop("ingested_at")


# Parsed inputs of each staged table: which feed, how its rows are parsed, how chosen.
PARSERS = {
    "stage_transactions": ("transactions", parse_transactions, choose_transactions),
    "stage_users": ("transactions", parse_users, choose_users),
    "stage_boxes": ("boxes", parse_boxes, choose_boxes),
    "stage_partners": ("partners", parse_partners, choose_partners),
}
