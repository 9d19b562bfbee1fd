"""Landing saved API responses as raw envelopes.

``api_pages`` keeps one row per HTTP response of past fetch runs: ``fetch_id``, ``feed``,
``skip`` (paged feeds), ``attempt``, ``status_code``, ``body`` and ``fetched_at``. These
functions turn them into the raw envelopes the ingesters land, with the ``fetch_id`` kept
for reporting. Bodies are parsed once with ``from_json``; records stay variants until
they are written back as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.json import drop_object_field, is_json_object

RESULT_SCHEMA = T.StructType([T.StructField("result", T.ArrayType(T.VariantType()))])
ARRAY_SCHEMA = T.ArrayType(T.VariantType())
# The transaction ingester removes this large field before landing.
STRIPPED_PARENT, STRIPPED_FIELD = "extraData", "image"


def _ok(pages: DataFrame, feed: str) -> DataFrame:
    return pages.where((F.col("feed") == feed) & (F.col("status_code") == 200))


def land_transaction_pages(pages: DataFrame) -> DataFrame:
    """Records of saved paged transaction responses, as the transaction ingester lands them.

    A request is ``(fetch_id, skip)``; its response is its status-200 attempt whose body
    is a JSON object. Within a fetch, requests are taken in rising ``skip`` until the
    first one with no such response or with a missing or empty ``result``; nothing after
    it lands. Each record lands with ``extraData.image`` removed.
    """
    tx = pages.where(F.col("feed") == "transactions")
    requests = tx.select("fetch_id", "skip").distinct()
    good = (
        _ok(tx, "transactions")
        .where(is_json_object(F.col("body")))
        .withColumn("_first", F.row_number().over(Window.partitionBy("fetch_id", "skip").orderBy("attempt", "page_id")))
        .where(F.col("_first") == 1)
        .select("fetch_id", "skip", "fetched_at", F.from_json("body", RESULT_SCHEMA)["result"].alias("result"))
    )
    status = requests.join(good, ["fetch_id", "skip"], "left")
    stops = F.col("result").isNull() | (F.size("result") == 0)
    first_stop = status.where(stops).groupBy("fetch_id").agg(F.min("skip").alias("_stop"))
    taken = (
        status.where(~stops)
        .join(first_stop, "fetch_id", "left")
        .where(F.col("_stop").isNull() | (F.col("skip") < F.col("_stop")))
    )
    records = taken.select("fetch_id", "fetched_at", F.explode("result").alias("record"))
    return records.select(
        drop_object_field(F.col("record"), STRIPPED_PARENT, STRIPPED_FIELD).alias("payload"),
        F.col("fetched_at").alias("ingested_at"),
        "fetch_id",
    )


def land_box_pages(pages: DataFrame) -> DataFrame:
    """Records of saved whole-collection box responses: each status-200 attempt whose body
    is a JSON array lands every element; other bodies and failed attempts land nothing."""
    ok = _ok(pages, "boxes").where(F.col("body").rlike(r"^\s*\["))
    records = ok.select("fetch_id", "fetched_at", F.explode(F.from_json("body", ARRAY_SCHEMA)).alias("record"))
    return records.select(
        F.to_json(F.col("record")).alias("payload"), F.col("fetched_at").alias("ingested_at"), "fetch_id"
    )


def land_partner_pages(pages: DataFrame) -> DataFrame:
    """Records of saved partner responses: status-200 JSON objects land each element of
    their ``result`` array; a missing or non-array ``result`` lands nothing."""
    ok = _ok(pages, "partners").where(is_json_object(F.col("body")))
    records = ok.select(
        "fetch_id", "fetched_at", F.explode(F.from_json("body", RESULT_SCHEMA)["result"]).alias("record")
    )
    return records.select(
        F.to_json(F.col("record")).alias("payload"), F.col("fetched_at").alias("ingested_at"), "fetch_id"
    )


def land_pages(pages: DataFrame) -> dict:
    """Landed envelopes of every feed, keyed by feed name."""
    return {
        "transactions": land_transaction_pages(pages),
        "boxes": land_box_pages(pages),
        "partners": land_partner_pages(pages),
    }


def fetch_attempts_report(pages: DataFrame) -> DataFrame:
    """Per fetch run: requests, attempts, failures, landed records, and whether it gave up."""
    per_request = pages.groupBy("fetch_id", "skip").agg(
        F.max((F.col("status_code") == 200).cast("int")).alias("_ok")
    )
    gave_up = per_request.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("requests"), (F.min("_ok") == 0).alias("gave_up")
    )
    landed = None
    for df in land_pages(pages).values():
        part = df.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("records"))
        landed = part if landed is None else landed.unionByName(part)
    landed = landed.groupBy("fetch_id").agg(F.sum("records").alias("records"))
    attempts = pages.groupBy("fetch_id").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status_code") != 200, F.lit(1))).alias("failed_attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        attempts.join(gave_up, "fetch_id")
        .join(landed, "fetch_id", "left")
        .select(
            "fetch_id",
            "feed",
            F.col("requests").cast("bigint"),
            "attempts",
            "failed_attempts",
            "gave_up",
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
            "first_fetched_at",
            "last_fetched_at",
        )
    )
