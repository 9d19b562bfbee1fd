"""Passages that repeat across documents, removed everywhere but where they stand first.

Every window of ``WINDOW`` words holds an anchor: one of the shorter phrases in it, chosen so that
equal windows have equal anchors. Anchors that recur in several documents are the confirmed
phrases. Documents are streamed together with the phrases that concern them; each batch compiles
its own shard of the phrases into an Aho-Corasick automaton, which finds every place where one
occurs. The windows around these places are then compared across all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.buffers import distinct_words, flat, ragged, slices, word_bounds
from sluice.llm.stored import stored
from sluice.session import ship_by_value

WINDOW = 13
# A phrase is written in one number, its words as symbols of a few bits each.
PHRASE = 5
SYMBOL_BITS = 12
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_OTHER_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a batch, and each text's first word (the total last)."""
    data, offsets = flat(texts)
    starts, ends, first = word_bounds(data, offsets)
    codes, words = distinct_words(data, starts, ends)
    known = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)
    return (known[codes] if len(codes) else np.empty(0, np.uint64)), first


def _window_hashes(words: np.ndarray, factor: np.uint64) -> np.ndarray:
    """For each place, a hash of the window that starts there; none for the last few."""
    n = max(len(words) - WINDOW + 1, 0)
    total = np.zeros(n, np.uint64)
    for j in range(WINDOW):
        total = (total + words[j : j + n]) * factor
        total ^= total >> np.uint64(31)
    return total


def _symbols(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(64 - SYMBOL_BITS)


def _phrases(words: np.ndarray) -> np.ndarray:
    """For each place, the phrase that starts there as one number."""
    n, symbols = max(len(words) - PHRASE + 1, 0), _symbols(words)
    total = np.zeros(n, np.uint64)
    for j in range(PHRASE):
        total |= symbols[j : j + n] << np.uint64(SYMBOL_BITS * j)
    return total


def _text(symbols: np.ndarray) -> str:
    """Symbols as characters, which the automata read."""
    return (symbols.astype("<u4") + 1).tobytes().decode("utf-32-le")


def _spelled(phrases: np.ndarray) -> list[str]:
    shifts = np.arange(PHRASE, dtype=np.uint64) * np.uint64(SYMBOL_BITS)
    text = _text((phrases[:, None] >> shifts & np.uint64((1 << SYMBOL_BITS) - 1)).ravel())
    return [text[i : i + PHRASE] for i in range(0, len(text), PHRASE)]


def _anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and phrase of the anchors of all windows of each text."""
    words, first = _word_hashes(texts)
    phrases = _phrases(words)
    order = phrases * _FACTOR
    order ^= order >> np.uint64(29)
    n = max(len(words) - WINDOW + 1, 0)
    least, at = order[:n].copy(), np.arange(n)
    for j in range(1, WINDOW - PHRASE + 1):
        smaller = order[j : j + n] < least
        least[smaller] = order[j : j + n][smaller]
        at[smaller] = np.flatnonzero(smaller) + j
    lengths = np.maximum(np.diff(first) - WINDOW + 1, 0)
    text, at = np.repeat(np.arange(len(lengths)), lengths), at[ragged(first[:-1], lengths)]
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    return text[new], phrases[at[new]]


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``phrase`` of every anchor."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, phrases = _anchors(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array(phrases.view(np.int64))], ["doc_id", "phrase"])

    return docs.mapInArrow(run, "doc_id long, phrase long")


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window around a confirmed phrase: document, place and two hashes of the window."""
    for batch in slices(batches, "text"):
        shard = ahocorasick.Automaton()
        for phrase in _spelled(np.unique(batch.column("phrases").flatten().to_numpy()).view(np.uint64)):
            shard.add_word(phrase, PHRASE)
        words, first = _word_hashes(batch.column("text"))
        if not len(shard) or len(words) < WINDOW:
            continue
        shard.make_automaton()
        # All texts of the batch are one stream. A phrase found across two of them only adds
        # places to compare, as every window that is compared lies within one text.
        last = np.fromiter((end for end, _ in shard.iter(_text(_symbols(words)))), np.int64)
        around = np.zeros(len(words) + 2, np.int64)
        np.add.at(around, np.maximum(last - WINDOW + 1, 0), 1)
        np.add.at(around, last - PHRASE + 2, -1)
        lengths = np.diff(first)
        text = np.repeat(np.arange(len(lengths)), lengths)
        inside = np.arange(len(words)) + WINDOW <= np.repeat(first[1:], lengths)
        at = np.flatnonzero((np.cumsum(around)[: len(words)] > 0) & inside)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(batch.column("doc_id").to_numpy()[text[at]]),
                pa.array((at - first[text[at]]).astype(np.int32)),
                pa.array(_window_hashes(words, _FACTOR)[at].view(np.int64)),
                pa.array((_window_hashes(words, _OTHER_FACTOR)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            ],
            ["doc_id", "place", "window", "check"],
        )


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, copied, places in zip(*(batch.column(c).to_pylist() for c in ("text", "copied", "places"))):
            words = (text or "").encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            if copied and len(words) >= WINDOW:
                covered[0] = 1
            elif places:
                np.add.at(covered, np.array(places), 1)
                np.add.at(covered, np.array(places) + WINDOW, -1)
            kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
            rows.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()))
        n_words, n_removed, text = map(list, zip(*rows)) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(text, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept_text``, its words joined by single
    spaces without those in a window that also starts in a document with a smaller id.

    A null text has no words. A text equal to that of a document with a smaller id loses all
    its words if it is long enough for a window. Windows are judged on the texts as given.
    """
    ship_by_value()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    digests = docs.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    groups = digests.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1")
    copies = stored(digests.join(groups, ["h1", "h2"]).where("doc_id > first_doc").select("doc_id"), "copies")

    found = stored(anchors(docs).join(copies, "doc_id", "left_anti"), "anchors")
    # What recurs is written before it is joined, so that a phrase or window of very many
    # documents can be split over several tasks.
    several = [F.min("doc_id").alias("a"), F.max("doc_id").alias("b")]
    recurring = stored(found.groupBy("phrase").agg(*several).where("a < b").select("phrase"), "recurring-phrases")
    phrases = found.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    windows = stored(
        docs.join(phrases, "doc_id").mapInArrow(_shared_windows, "doc_id long, place int, window long, check int"), "windows"
    )
    first = stored(windows.groupBy("window", "check").agg(*several).where("a < b").select("window", "check", "a"), "first-windows")
    removed = (
        windows.join(first, ["window", "check"]).where("doc_id > a").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    )
    marks = removed.withColumn("copied", F.lit(False)).unionByName(
        copies.select("doc_id", F.lit(None).cast("array<int>").alias("places"), F.lit(True).alias("copied"))
    )
    return docs.join(marks, "doc_id", "left").mapInArrow(
        _clean, "doc_id long, n_words long, n_removed long, kept_text string"
    )
