"""A range asymmetric numeral system over a static frequency table, in interleaved lanes.

A block's ids are dealt to the lanes in turn, and every lane has a state of its own, so that
numpy encodes and decodes a whole row of lanes at once. A state lies in [2**31, 2**63) and
moves 32 bits at a time to and from the block's common stream of words. Checkpoints keep the
lanes' states at regular rows; decoding can start at any of them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE = 20
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)


class Frequencies:
    """Counts of all ids scaled to a sum of 2**SCALE; every id keeps one slot at least."""

    def __init__(self, counts: np.ndarray):
        room = (1 << SCALE) - len(counts)
        if room < 0:
            raise ValueError(f"at most {1 << SCALE} different ids can be coded")
        exact = np.cumsum(np.concatenate(([0], counts.astype(np.float64))))
        edges = np.floor(exact / max(exact[-1], 1.0) * room).astype(np.int64)
        if exact[-1] > 0:
            edges[-1] = room
        self.width = (np.diff(edges) + 1).astype(np.uint64)
        self.width[-1] += np.uint64((1 << SCALE) - int(self.width.sum()))
        self.first = (np.cumsum(self.width) - self.width).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(counts), dtype=np.uint32), self.width.astype(np.int64))


@dataclass
class Block:
    n: int
    lanes: int
    words: bytes  # 32-bit words in the order in which they are read
    rows: list[int]  # rows at which decoding can start, and for each its place in the words
    places: list[int]
    states: bytes  # the lanes' states at these rows
    crc32: int  # of the ids as little-endian unsigned 32-bit integers


def encode(ids: np.ndarray, table: Frequencies, lanes: int = 1024, rows_between: int = 256) -> Block:
    n = len(ids)
    lanes = max(1, min(lanes, n // 16))
    n_rows = -(-n // lanes)
    state = np.full(lanes, LOW, np.uint64)
    width, first = table.width[ids], table.first[ids]
    limit = width << np.uint64(63 - SCALE)
    chunks, sizes, kept = [], np.zeros(n_rows + 1, np.int64), []
    scale = np.uint64(SCALE)
    for row in range(n_rows - 1, -1, -1):
        a, b = row * lanes, min(n, (row + 1) * lanes)
        x, w = state[: b - a], width[a:b]
        full = x >= limit[a:b]
        chunks.append(x[full].astype("<u4"))
        sizes[row] = len(chunks[-1])
        x = np.where(full, x >> HALF, x)
        quotient = x // w
        state[: b - a] = (quotient << scale) + (x - quotient * w) + first[a:b]
        if row % rows_between == 0:
            kept.append((row, state.copy()))
    kept = kept[::-1] or [(0, state)]
    before = np.cumsum(sizes) - sizes
    return Block(
        n,
        lanes,
        np.concatenate(chunks[::-1]).tobytes() if chunks else b"",
        [row for row, _ in kept],
        [int(before[row]) for row, _ in kept],
        np.concatenate([s for _, s in kept]).astype("<u8").tobytes(),
        zlib.crc32(ids.astype("<u4").tobytes()),
    )


def decode(block: Block, table: Frequencies, checkpoint: int = 0) -> np.ndarray:
    """The ids from a checkpoint to the block's end; from the first one, they are verified."""
    words = np.frombuffer(block.words, "<u4").astype(np.uint64)
    states = np.frombuffer(block.states, "<u8").reshape(-1, block.lanes)
    start, place = block.rows[checkpoint], block.places[checkpoint]
    state = states[checkpoint].astype(np.uint64)
    out = np.empty(block.n, np.uint32)
    scale, mask = np.uint64(SCALE), np.uint64((1 << SCALE) - 1)
    for a in range(start * block.lanes, block.n, block.lanes):
        b = min(block.n, a + block.lanes)
        x = state[: b - a]
        slot = x & mask
        ids = table.owner[slot]
        out[a:b] = ids
        x = table.width[ids] * (x >> scale) + slot - table.first[ids]
        short = np.flatnonzero(x < LOW)
        if place + len(short) > len(words):
            raise ValueError("a block's words end too early for its checksum")
        x[short] = (x[short] << HALF) | words[place : place + len(short)]
        place += len(short)
        state[: b - a] = x
    if start == 0 and zlib.crc32(out.astype("<u4").tobytes()) != block.crc32:
        raise ValueError("a block's ids do not match its checksum")
    return out[start * block.lanes :]
