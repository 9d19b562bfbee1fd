"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared exactly, in tiles. A tile holds distinct fingerprints with the same
population counts (bits set) in each quarter of the word; two fingerprints within the radius
cannot differ more than the radius in these counts, so all other tile pairs are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.stored import stored
from sluice.session import ship_by_value

SEED = 42
TILE = 4096
QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def simhash(text: str | None, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles.

    Letters A-Z are lower-cased; a text with fewer words is one shingle, one without words
    (or a null text) has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its SimHash ``fingerprint`` as a signed long."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints at ``radius`` or fewer
    differing bits into the same components as all such pairs would."""
    ship_by_value()
    counts = F.array(*[F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(q - (1 << 64) if q >> 63 else q))) for q in QUARTERS])
    distinct = prints.select("fingerprint").distinct()
    tiles = (
        distinct.select("fingerprint", counts.alias("cell"))
        # A cell of any size is cut into tiles of a bounded expected size.
        .join(distinct.select(counts.alias("cell")).groupBy("cell").count(), "cell")
        .withColumn("tile", F.expr(f"pmod(xxhash64(fingerprint), ceil(count / {TILE}))").cast("long"))
        .groupBy("cell", "tile")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    tiles = stored(tiles, "tiles")
    # Each pair of cells meets once: the later one visits the earlier one.
    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    shifts = F.array(*[F.array(*map(F.lit, d)) for d in steps])
    visits = tiles.select("tile", "prints", "cell", F.explode(shifts).alias("shift")).select(
        F.zip_with("cell", "shift", lambda x, y: x + y).alias("cell"),
        F.col("tile").alias("other_tile"),
        F.col("prints").alias("others"),
        (F.col("shift") == F.array(*[F.lit(0)] * 4)).alias("own_cell"),
    )
    pairs = tiles.join(visits, "cell").where("NOT own_cell OR tile <= other_tile").select("prints", "others")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("prints"), batch.column("others")):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                for start in range(0, len(a), 512):
                    part = a[start : start + 512]
                    i, j = np.nonzero(np.bitwise_count(part[:, None] ^ b[None, :]) <= radius)
                    if len(i):
                        nodes, edges = np.unique(np.concatenate((part[i], b[j])), return_inverse=True)
                        root = _least_reached(edges[: len(i)], edges[len(i) :], len(nodes))
                        kept = root != np.arange(len(nodes))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(nodes[kept].view(np.int64)), pa.array(nodes[root[kept]].view(np.int64))], ["a", "b"]
                        )

    return pairs.mapInArrow(compare, "a long, b long")


def _least_reached(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Of nodes 0 to n - 1 with the links i-j, the least that each reaches: a group of g
    close fingerprints leaves g - 1 links, not a link for each pair."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id
    reachable over fingerprints at ``radius`` or fewer differing bits, itself included.

    Null and empty texts share the fingerprint zero and are linked like any other; equal
    fingerprints are one node however many documents have them.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    roots = components(close_fingerprints(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller id."""
    groups = near_duplicates(docs, shingle_words, radius)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs.doc_id == kept._kept_id, "left_semi")
