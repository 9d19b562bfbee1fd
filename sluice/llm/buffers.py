"""Arrow string columns as flat byte buffers, for work on whole batches with numpy."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of a text column, or as many elements of a
    list column; a longer value stands alone."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if row > start and held + size > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its texts; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each text's first word (with the total last)."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    before[1:] = np.append(blank, True)[:-1] if len(data) else True
    after[:-1] = np.append(blank[1:], True) if len(data) else True
    before[offsets] = True
    after[np.maximum(offsets - 1, 0)[offsets > 0]] = True
    starts = np.flatnonzero(~blank & before[:-1])
    ends = np.flatnonzero(~blank & after[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def distinct_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Cut the bytes at ``bounds``: each piece's code, and the distinct pieces by code."""
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    )
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each word's code, and the distinct words by code (gaps between words are among them)."""
    if not len(starts):
        return np.empty(0, np.int64), pa.array([], pa.large_binary())
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[::2], bounds[1::2] = starts, ends
    codes, words = distinct_pieces(data, bounds)
    return codes[::2], words


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return shift + np.arange(total)


def per_worker(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once in each Python worker process.

    Functions are shipped to workers by value, so their module's globals start afresh with
    every task; this store lasts as long as the process.
    """
    store = sys.modules.setdefault("sluice_worker_store", types.ModuleType("sluice_worker_store"))
    if key not in store.__dict__:
        store.__dict__[key] = make()
    return store.__dict__[key]
