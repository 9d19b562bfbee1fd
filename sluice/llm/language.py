"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over all labelled documents, in Spark. The model is a
matrix of log-probabilities, one row per hash bucket, of a size that the number of buckets
and languages bounds; it is broadcast, and whole batches are scored with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.buffers import slices
from sluice.session import ship_by_value

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
UNKNOWN = "und"
_FACTOR = np.uint32(0x9E3779B1)


@dataclass
class LanguageModel:
    languages: list[str]  # in order of name
    log_probability: np.ndarray  # a row per bucket, a column per language
    log_prior: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a batch, one row per size, and each text's first character.

    Letters are lower-cased, and anything but a letter counts as a space. So many spaces stand
    between texts that no n-gram has letters of two of them.
    """
    gap = " " * (max(SIZES) - 1)
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + len(gap)
    joined = gap.join(lowered.to_pylist()) + gap
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.where((code < 65) | ((code > 90) & (code < 97)) | ((code > 122) & (code < 170)), np.uint32(32), code)
    rows, seen = [], np.zeros(len(code), np.uint32)
    for size in SIZES:
        # A gram's last character is at its place in the row; the first ones reach back a text.
        shifted = np.full(len(code), 32, np.uint32)
        shifted[size - 1 :] = code[: len(code) - size + 1]
        seen = (seen ^ (shifted + np.uint32(size))) * _FACTOR
        rows.append((seen ^ (seen >> np.uint32(15))) % np.uint32(BUCKETS))
    return np.array(rows), np.concatenate(([0], np.cumsum(lengths)))


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on all rows of ``labelled`` (``text``, ``lang``); rows without a text or a language
    do not count. Without any row left, the model has no language."""
    ship_by_value()
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in slices(batches, "text"):
            buckets, first = _grams(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), object)
            of_text = np.repeat(np.arange(len(langs)), np.diff(first))
            for lang in set(langs.tolist()):
                found = np.bincount(buckets[:, (langs == lang)[of_text]].ravel(), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
                texts[lang] = texts.get(lang, 0) + int((langs == lang).sum())
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            buckets = np.append(used, -1)  # -1: the number of texts
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(buckets)), pa.array(buckets), pa.array(np.append(total[used], texts[lang]))],
                ["lang", "bucket", "n"],
            )

    counts = (
        rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"])] = counts["n"]
    texts, table = table[-1], table[:-1] + 0.5
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32), np.log(texts / max(texts.sum(), 1)))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the model's belief that the
    predicted language has, for every whole text.

    A null text or one without a letter is ``und`` with the score 0, as is every text for a
    model without languages. Of equally likely languages the first by name is taken.
    """
    ship_by_value()
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability, model.log_prior))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in slices(batches, "text"):
            buckets, first = _grams(batch.column("text"))
            belief = np.zeros((len(batch), len(model.languages)))
            for column, weights in enumerate(model.log_probability.T):
                each = np.ascontiguousarray(weights)[buckets].sum(axis=0, dtype=np.float64)
                belief[:, column] = np.add.reduceat(each, first[:-1]) + model.log_prior[column]
            known = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = known & (len(model.languages) > 0)
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if known.any():
                best = belief.argmax(axis=1)
                share = 1 / np.exp(belief - belief.max(axis=1, keepdims=True)).sum(axis=1)
                names[known] = np.array(model.languages, object)[best[known]]
                scores[known] = share[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
