"""Tokenizing a batch by its distinct segments: stretches of text that a tokenizer treats on
their own. Words repeat, so most segments of a batch are encoded already."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from sluice.llm.buffers import distinct_pieces, ragged


ENTRY_BYTES = 200  # what remembering a segment takes besides its text and ids
LONGEST_REMEMBERED = 200


class SegmentEncoder:
    """Encodes segments through ``encode``, which takes a list of byte strings and returns each
    one's ids as packed unsigned 32-bit integers, and remembers short ones in ``most_bytes``."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], most_bytes: int = 96 << 20):
        self.encode, self.most_bytes = encode, most_bytes
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _encoded(self, segments: list[bytes]) -> list[bytes]:
        if self.held > self.most_bytes:
            self.known, self.held = {}, 0
        missing = [s for s in segments if s not in self.known]
        new = dict(zip(missing, self.encode(missing)))
        encoded = [self.known.get(s) or new.get(s, b"") for s in segments]
        short = {s: ids for s, ids in new.items() if len(s) <= LONGEST_REMEMBERED}
        self.known.update(short)
        self.held += sum(len(s) + len(ids) + ENTRY_BYTES for s, ids in short.items())
        return encoded

    def __call__(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as unsigned 32-bit integers, and the offset of each text's first id.

        ``offsets`` are the texts' byte offsets, ``cuts`` the places where segments begin.
        """
        begins = np.zeros(len(data) + 1, bool)
        begins[cuts] = begins[offsets] = True
        bounds = np.flatnonzero(begins)
        if len(bounds) < 2:
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        codes, segments = distinct_pieces(data, bounds)
        encoded = self._encoded(segments.to_pylist())
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.cumsum(lengths) - lengths
        taken = lengths[codes]
        ids = np.frombuffer(b"".join(encoded), "<u4")[ragged(starts[codes], taken)]
        before = np.concatenate(([0], np.cumsum(taken)))
        return ids, before[np.searchsorted(bounds, offsets)]
