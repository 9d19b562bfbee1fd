"""SentencePiece ids by a streaming Viterbi search, and text back from ids.

For a pair-merging model the best path through a text is the one whose neighbouring pieces
would never have merged otherwise; each place in the text has at most one such piece ending
there. The search keeps only a window of these pieces, and commits ids as soon as all paths
that survive lead through one boundary. Characters that stand side by side in no piece always
have a boundary between them, such as a letter and the space after it. Texts are cut there, and
each part is searched once and remembered.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.buffers import flat, per_worker, slices
from sluice.llm.segments import SegmentEncoder
from sluice.session import ship_by_value

SPACE = "▁"
MOST_PAIRS = 300_000  # remembered pairs of neighbouring pieces


class PieceModel:
    """A SentencePiece model of the pair-merging kind with byte fallback and no text changes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("only pair-merging models that keep the text as it is are supported")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.processor = SentencePieceProcessor(model_proto=model)
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == 1]
        self.ids = {p.piece: i for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.halves: dict[str, tuple[str, str] | None] = {}
        # The pieces letter by letter; where merging can make one, it stands under the empty text.
        self.letters: dict = {}
        for piece in self.ids:
            node = self.letters
            for letter in piece:
                node = node.setdefault(letter, {})
            if len(piece) == 1 or self._last_merge(piece) is not None:
                node[""] = piece
        self.stable: dict[str, dict[str, bool]] = {}
        self.n_stable = 0
        # Which bytes follow one another in some piece.
        self.together = np.zeros((256, 256), bool)
        for piece in self.ids:
            spelled = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.together[spelled[:-1], spelled[1:]] = True

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merge last into a piece; None if merging never makes the piece."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                scores = [self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
                best = max(range(len(scores)), key=scores.__getitem__)
                if scores[best] == -inf:
                    break
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self.halves[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces come out of merging as they are: going back merge
        by merge, no pair across their boundary was ever due before the next merge within."""
        a, b, due, also_equal = left, right, -inf, False
        while True:
            across = self.scores.get(a + b)
            if across is not None and (across > due or also_equal and across == due):
                return False
            if len(a) == 1 and len(b) == 1:
                return True
            score_a = self.scores[a] if len(a) > 1 else inf
            score_b = self.scores[b] if len(b) > 1 else inf
            if score_a < score_b:
                a, due, also_equal = self._last_merge(a)[1], score_a, False
            else:
                b, due, also_equal = self._last_merge(b)[0], score_b, True

    def _fits(self, left: str, right: str) -> bool:
        if self.n_stable > MOST_PAIRS:
            self.stable.clear()
            self.n_stable = 0
        self.n_stable += 1
        fits = self.stable.setdefault(left, {})[right] = not left or self._stay_apart(left, right)
        return fits

    def _committed(self, ends: dict[int, str], start: int, end: int) -> list[int]:
        path = []
        while end > start:
            piece = ends[end]
            path.append([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])
            end -= len(piece)
        return [i for ids in reversed(path) for i in ids]

    def search(self, text: str) -> Iterator[list[int]]:
        """Ids of a text (spaces written as U+2581), in the parts in which they are settled."""
        ends, settled, furthest, n = {0: ""}, 0, 0, len(text)
        longest, letters, stable, none = self.longest, self.letters, self.stable, {}
        for at in range(n):
            last = ends.get(at)
            if last is None:
                continue
            if at - settled > 4 * longest:
                meeting = at if at == furthest else self._meeting(ends, at)
                if meeting > settled:
                    yield self._committed(ends, settled, meeting)
                    settled = meeting
                    ends = {end: piece for end, piece in ends.items() if end >= settled}
            fitting, node, end = stable.get(last, none), letters, at
            for letter in text[at : at + longest]:
                node = node.get(letter)
                if node is None:
                    break
                end += 1
                if end not in ends and "" in node:
                    piece = node[""]
                    fits = fitting.get(piece)
                    if fits or fits is None and self._fits(last, piece):
                        ends[end] = piece
                        if end > furthest:
                            furthest = end
            if text[at] not in self.ids:
                ends[at + 1] = text[at]
                furthest = max(furthest, at + 1)
        yield self._committed(ends, settled, len(text))

    @staticmethod
    def _meeting(ends: dict[int, str], at: int) -> int:
        """The last boundary that all paths reaching ``at`` or beyond have in common."""
        heads = {end for end in ends if end >= at}
        while len(heads) > 1:
            head = max(heads)
            heads.remove(head)
            heads.add(head - len(ends[head]))
        return heads.pop()

    def encode_segment(self, segment: bytes) -> list[int]:
        return [i for part in self.search(segment.decode().replace(" ", SPACE)) for i in part]

    def encode_batch(self, encoder: SegmentEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if self.prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, offsets = flat(texts)
        begins = (data[1:] & 0xC0) != 0x80
        return encoder(data, offsets, np.flatnonzero(~self.together[data[:-1], data[1:]] & begins) + 1)


def _worker_encoder(model: bytes, name: str) -> tuple[PieceModel, SegmentEncoder]:
    def make() -> tuple[PieceModel, SegmentEncoder]:
        pieces = PieceModel(model)
        return pieces, SegmentEncoder(lambda segments: [array("I", pieces.encode_segment(s)).tobytes() for s in segments])

    return per_worker(("pieces", name), make)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text; null and empty texts have none.

    Rows stay as they are given: a document that occurs twice is encoded twice.
    """
    ship_by_value()
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, encoder = _worker_encoder(shared.value, model_file)
        for batch in slices(batches, "text"):
            ids, first = pieces.encode_batch(encoder, batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they spell; no ids give an empty text."""
    ship_by_value()
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = per_worker(("piece decoder", model_file), lambda: SentencePieceProcessor(model_proto=shared.value))
        for batch in slices(batches, "ids", 1 << 20):
            texts = processor.decode(pc.fill_null(batch.column("ids"), []).to_pylist(), num_threads=1)
            columns = [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
