"""The operators applied to a folder of tables: each job takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    disclosure,
    language,
    mixing,
    pieces,
    quality,
    repeats,
    secret_scan,
    simhash,
    sketches,
    token_files,
)
from sluice.llm.stored import stored
from sluice.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are prose worth keeping: the measurements, the failed rules as bits,
    and the verdicts of the base policy and of the current one."""
    recorded = quality.ledger(_table(spark, tables_dir, "documents"))
    return recorded.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes("base-1")).alias("base_failed"),
        (quality.passes("base-1") & quality.passes("prose-1")).alias("kept"),
        "failures",
        "n_lines",
        "n_unlettered_words",
        "n_capitals",
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier document holds."""
    cleaned = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids (end id 2) to compressed token files and read them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, with a digest of the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Written first, so that no task encodes and decodes at once.
    encoded = stored(pieces.encode(_table(spark, tables_dir, "documents"), model), "piece-ids")
    decoded = pieces.decode(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("text_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a model that never saw a quarter of the labels."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well fingerprints tell an edited document from an unrelated one."""
    pairs = sketches.edited_pairs(_table(spark, tables_dir, "documents"))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        sketches.as_text("sketch").alias("fingerprint"),
        sketches.as_text("edited_sketch").alias("edited_fingerprint"),
        sketches.containment("sketch", "edited_sketch").alias("near_edited"),
        sketches.containment("sketch", "next_sketch").alias("near_next"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes, mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    taken = mixed.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data, and terms that disclose it."""
    found = disclosure.find(_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in disclosure.PATTERNS],
        F.sha2(joined(F.col("spans")), 256).alias("base_sha256"),
        joined(F.concat("spans", "terms")).alias("spans"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold passwords, access keys and other random strings that should stay secret."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
