"""Secrets in texts: known forms by pattern, others by how random their characters look.

Two Markov models give the likelihood of a run of characters: one learned from random strings,
one from ordinary identifiers and words. A run is a secret if the first model explains it much
better than the second.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.buffers import slices
from sluice.llm.stored import stored
from sluice.session import ship_by_value

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_WORDS = ("passw", "secret", "token", "api")
# Keys and ordinary identifiers are runs of these characters; shorter runs hold too little to judge.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_LENGTH = 16
LEAST_RATIO = 12.0  # nats by which the random model must be the likelier one

SPAN = "struct<kind: string, start: long, end: long>"
RUN = "struct<start: long, value: string>"


@dataclass(frozen=True)
class Model:
    """``ratios[a, b]``: how much likelier symbol ``b`` follows ``a`` in a random string, in nats.

    The last row is the start of a run.
    """

    ratios: np.ndarray

    def scores(self, values: list[str]) -> np.ndarray:
        """The log-likelihood ratio of each run: above zero it looks random."""
        codes, owner = _transitions(values)
        return np.bincount(owner, self.ratios.ravel()[codes], len(values)) if len(values) else np.zeros(0)


def _transitions(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every step from one symbol to the next as a cell of the matrix, and the run it belongs to.

    Other characters are left out.
    """
    n = len(SYMBOLS)
    table = np.full(256, n, np.int64)
    table[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(n)
    lengths = np.array([len(v) + 1 for v in values], np.int64)
    symbols = table[np.frombuffer("".join(f"\0{v}" for v in values).encode("latin-1", "replace"), np.uint8)]
    owner = np.repeat(np.arange(len(values)), lengths)
    steps = symbols[1:] < n
    return (symbols[:-1] * n + symbols[1:])[steps], owner[1:][steps]


def _known(text: str, run_at: list[tuple[int, str]]) -> list[tuple[int, int, str]]:
    """Secrets of known forms as start, rank of the kind, and end, in order.

    Access keys and hexadecimal ones are so long that they lie within one of the runs.
    """
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if m.end(2) - m.start(2) >= 8]
    for start, value in run_at:
        found += [(start + m.start(), 1, start + m.end()) for m in re.finditer("AKIA[A-Z0-9]+", value) if m.end() - m.start() >= 16]
        found += [(start + m.start(), 2, start + m.end()) for m in re.finditer("[0-9a-f]+", value) if m.end() - m.start() >= 32]
    return sorted(found)


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``known`` (spans of secrets of known forms), ``values`` (what
    they hold), and ``runs`` (other long runs of key characters, still to be judged).

    Places count code points. Null and empty texts have none. Rows stay as they are given.
    """
    ship_by_value()
    run_pattern = re.compile(f"(?<![{SYMBOLS}])[{SYMBOLS}]{{{LEAST_LENGTH},}}")

    def one(text: str) -> tuple[list[dict], list[str], list[dict]]:
        run_at = [(m.start(), m.group()) for m in run_pattern.finditer(text)]
        known = _known(text, run_at)
        spans = [{"kind": KINDS[rank], "start": start, "end": end} for start, rank, end in known]
        values, runs, i, past = [], [], 0, 0
        for start, value in run_at:
            end = start + len(value)
            while i < len(known) and known[i][0] < end:
                past, i = max(past, known[i][2]), i + 1
            if past > start:
                values.append(value)
            else:
                runs.append({"start": start, "value": value})
        return spans, values, runs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        found = pa.struct([("start", pa.int64()), ("value", pa.string())])
        types = [pa.list_(span), pa.list_(pa.string()), pa.list_(found)]
        for batch in slices(batches, "text"):
            rows = [one(text or "") for text in batch.column("text").to_pylist()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "known", "values", "runs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, known array<{SPAN}>, values array<string>, runs array<{RUN}>"
    )


def samples(scanned: DataFrame) -> DataFrame:
    """Labelled samples from scanned texts: ``value`` and ``random``, each value once.

    Random are the values of known secrets, and digests of them in the base-64 alphabet, in
    which other keys are written. All other long runs count as ordinary: few of them are secrets.
    """
    secret = scanned.select(F.explode("values").alias("value")).distinct()
    spelled = secret.select(F.regexp_replace(F.base64(F.unhex(F.sha2("value", 256))), "=", "").alias("value"))
    plain = scanned.select(F.explode("runs.value").alias("value")).distinct()
    return secret.unionByName(spelled).withColumn("random", F.lit(True)).unionByName(plain.withColumn("random", F.lit(False)))


def train(labelled: DataFrame, smoothing: float = 0.5) -> Model:
    """Both models from labelled samples (``value``, ``random``).

    Tasks count the steps between symbols; only these counts, at most one for each pair of symbols
    and label, reach the driver. Without samples of both labels no run is taken for a secret.
    """
    ship_by_value()
    n = len(SYMBOLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, (n + 1) * n), np.int64)
        for batch in batches:
            codes, owner = _transitions(batch.column("value").to_pylist())
            label = np.array(batch.column("random").to_pylist(), np.int64)[owner]
            np.add.at(total, (label, codes), 1)
        label, code = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(code), pa.array(total[label, code])], ["label", "step", "n"])

    counts = np.zeros((2, n + 1, n))
    known = labelled.select("value", "random").where("value IS NOT NULL AND random IS NOT NULL")
    for row in known.mapInArrow(count, "label long, step long, n long").groupBy("label", "step").agg(F.sum("n").alias("n")).collect():
        counts[row["label"], row["step"] // n, row["step"] % n] = row["n"]
    if not counts.any(axis=(1, 2)).all():
        return Model(np.full((n + 1, n), -1.0))
    # Rare steps lean on how often the second symbol occurs at all.
    overall = counts.sum(axis=1, keepdims=True) + smoothing
    overall /= overall.sum(axis=2, keepdims=True)
    chances = (counts + smoothing * n * overall) / (counts.sum(axis=2, keepdims=True) + smoothing * n)
    return Model(np.log(chances[1]) - np.log(chances[0]))


def judge(scanned: DataFrame, model: Model, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``doc_id`` and ``spans``: the known secrets and the runs that the model takes for random
    strings, by place and then by kind."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, runs = batch.column("known").to_pylist(), batch.column("runs").to_pylist()
            scores = iter(model.scores([r["value"] for row in runs for r in row]))
            for spans, row in zip(known, runs):
                spans += [
                    {"kind": "random", "start": r["start"], "end": r["start"] + len(r["value"])} for r in row if next(scores) >= least_ratio
                ]
                spans.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, batch.schema.field("known").type)], ["doc_id", "spans"])

    return scanned.select("doc_id", "known", "runs").mapInArrow(run, f"doc_id long, spans array<{SPAN}>")


def find_secrets(docs: DataFrame, model: Model | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) of the secrets in every whole text.

    Without a model, one is trained on the secrets and identifiers of ``docs`` themselves.
    """
    scanned = stored(scan(docs), "scanned-for-secrets")
    return judge(scanned, model or train(samples(scanned)), least_ratio)
