"""Landing paged transaction responses from a stream, in whatever order they arrive.

Pages of a fetch land in request order: a page waits until every page before it has arrived,
as records after a gap may be missing others. Each micro-batch writes the pages it lands, the
early pages it leaves waiting and how far each fetch has come, each under its own batch, so a
repeated batch replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import drop_object_field, is_json_object
from sluice.sources.pages import RESULT_SCHEMA, STRIPPED_FIELD, STRIPPED_PARENT
from sluice.streaming.tables import read_changes, read_version, write_changes, write_version

PAGES = "page_id bigint, fetch_id bigint, feed string, skip int, status_code int, body string, fetched_at timestamp"
WAITING = "page_id bigint, fetch_id bigint, page bigint, body string, fetched_at timestamp"
LANDED = "page_id bigint, position bigint, payload string, ingested_at timestamp"


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved responses landing as Parquet files under ``path``, a folder or a pattern."""
    reader = spark.readStream.schema(PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def good_pages(responses: DataFrame, page_size: int) -> DataFrame:
    """Transaction responses with records, with the number of their page within the fetch."""
    records = F.from_json("body", RESULT_SCHEMA)["result"]
    return responses.where(
        (F.col("feed") == "transactions") & (F.col("status_code") == 200) & (F.col("skip") >= 0)
        & (F.col("skip") % page_size == 0) & is_json_object(F.col("body")) & (F.size(records) > 0)
    ).select("page_id", "fetch_id", (F.col("skip") / page_size).cast("bigint").alias("page"), "body", "fetched_at")


def next_pages(pages: DataFrame, reached: DataFrame) -> DataFrame:
    """``fetch_id`` and ``next_page``: the first page of each fetch that has not arrived.

    ``reached`` holds the fetches' former next pages. A run of pages ends where the page after it is
    missing; that is a join on fetch and page, so a long fetch is spread over many tasks.
    """
    held = pages.select("fetch_id", "page").unionByName(reached.selectExpr("fetch_id", "next_page - 1 AS page"))
    # Page -1 stands for the start, so that a fetch whose first page is missing has reached page 0.
    held = held.unionByName(pages.selectExpr("fetch_id", "-1L AS page")).distinct()
    known = reached.withColumnRenamed("next_page", "_known")
    held = held.join(known, "fetch_id", "left").where("page >= coalesce(_known, 0) - 1")
    following = held.selectExpr("fetch_id", "page - 1 AS page")
    return held.join(following, ["fetch_id", "page"], "left_anti").groupBy("fetch_id").agg((F.min("page") + 1).alias("next_page"))


def records_of(pages: DataFrame) -> DataFrame:
    """One raw envelope per record of the pages, without its large embedded image."""
    records = pages.select("page_id", "fetched_at", F.posexplode(F.from_json("body", RESULT_SCHEMA)["result"]).alias("position", "record"))
    return records.select(
        "page_id",
        F.col("position").cast("bigint").alias("position"),
        drop_object_field(F.col("record"), STRIPPED_PARENT, STRIPPED_FIELD).alias("payload"),
        F.col("fetched_at").alias("ingested_at"),
    )


def land_in_order(spark: SparkSession, root: str, page_size: int = 50) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler that appends landed records to ``{root}/raw``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = good_pages(batch, page_size).persist()
        reached = read_version(spark, f"{root}/reached", before=batch_id)
        if reached is None:
            reached = spark.createDataFrame([], "fetch_id bigint, next_page bigint")
        early = read_changes(spark, f"{root}/waiting", WAITING, before=batch_id)
        touched = arrived.select("fetch_id").distinct()
        waiting = early.join(touched, "fetch_id", "left_semi")
        moved = next_pages(
            arrived.select("fetch_id", "page").unionByName(waiting.select("fetch_id", "page")), reached.join(touched, "fetch_id", "left_semi")
        )
        write_version(moved.unionByName(reached.join(touched, "fetch_id", "left_anti")), batch_id, f"{root}/reached")

        now = read_version(spark, f"{root}/reached")
        if now is not None:
            then = reached.withColumnRenamed("next_page", "_then")
            ready = waiting.join(now, "fetch_id").join(then, "fetch_id", "left").where("page >= coalesce(_then, 0) AND page < next_page")
            placed = arrived.join(now, "fetch_id")
            landed = placed.where("page < next_page").drop("next_page").unionByName(ready.drop("next_page", "_then"))
            write_changes(placed.where("page >= next_page").drop("next_page"), batch_id, f"{root}/waiting")
            write_changes(records_of(landed), batch_id, f"{root}/raw")
        arrived.unpersist()

    return on_batch


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Everything landed so far: ``page_id``, ``position``, ``payload`` and ``ingested_at``."""
    return read_changes(spark, f"{root}/raw", LANDED)
