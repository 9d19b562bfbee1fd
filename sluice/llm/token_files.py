"""Token ids of a corpus in compressed files that many tasks can decode at once.

A token folder holds ``frequencies``, the counts of all ids, and ``blocks``, a table with one row
per block. A block has whole documents: their ids, coded by ``rans`` with these frequencies, their
doc_ids and lengths. Blocks lie in folders whose names rise with doc_id, and in order within them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import rans
from sluice.llm.buffers import flat, per_worker, slices
from sluice.llm.segments import SegmentEncoder
from sluice.llm.stored import stored
from sluice.session import ship_by_value

BLOCK_IDS = 1 << 18
BLANK = b" \t\n\x0b\x0c\r"
MAYBE_BLANK = b"\xc2\xe1\xe2\xe3"  # first bytes of white space outside ASCII
ROWS_BETWEEN_CHECKPOINTS = 128
BLOCK_SCHEMA = (
    "slice string, block int, doc_ids array<long>, lengths array<long>, lanes int, words binary, "
    "checkpoint_rows array<int>, checkpoint_places array<long>, states binary, crc32 long"
)


def _segment_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places before the last white space of a run, where byte-level tokenizers always split.

    White space at the end of a text stays with what is before it.

    What may begin a white-space character outside ASCII is left uncut.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    open_end = blank | np.isin(data, list(MAYBE_BLANK))
    open_end[offsets[offsets < len(data)]] = True
    return np.flatnonzero(blank[:-1] & ~open_end[1:])


def begins_at_cut(segment: bytes) -> bool:
    """Whether a segment begins as one does after a cut, not only at the start of a text."""
    return len(segment) > 1 and segment[0] in BLANK and segment[1] not in BLANK and segment[1] not in MAYBE_BLANK


def _encoder(tokenizer_json: str) -> SegmentEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
    # A byte-level vocabulary writes each byte as one character.
    n_bytes = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())], np.int64)

    def encode(segments: list[bytes]) -> list[bytes]:
        """Segments that begin at a cut are split off wherever they stand, so they are encoded
        many to a string; the ids' lengths in bytes tell where each one ends."""
        ordered = sorted(range(len(segments)), key=lambda i: begins_at_cut(segments[i]))
        alone = sum(not begins_at_cut(s) for s in segments)
        texts = [segments[i] for i in ordered[:alone]]
        texts += [b"".join(segments[i] for i in ordered[k : k + 1024]) for k in range(alone, len(ordered), 1024)]
        encoded = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded]) if encoded else np.empty(0, np.uint32)
        ends = np.searchsorted(np.cumsum(n_bytes[ids]), np.cumsum([len(segments[i]) for i in ordered])) + 1
        packed, found, start = ids.tobytes(), [b""] * len(segments), 0
        for i, end in zip(ordered, (4 * ends).tolist()):
            found[i] = packed[start:end]
            start = end
        return found

    return SegmentEncoder(encode, most_bytes=224 << 20)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``part`` (rising with doc_id), ``doc_id`` and ``ids``, little-endian unsigned 32-bit
    integers with ``end_id`` last. A null text has only ``end_id``."""
    ship_by_value()
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(("tokenizer", tokenizer_file), lambda: _encoder(shared.value))
        for batch in slices(batches, "text", 8 << 20):
            data, offsets = flat(batch.column("text"))
            ids, first = encoder(data, offsets, _segment_cuts(data, offsets))
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            bounds = (first + np.arange(len(first))) * 4
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), packed.cast(pa.binary())], ["part", "doc_id", "ids"]
            )

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    numbered = ordered.sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    return numbered.select("part", "doc_id", "text").mapInArrow(run, "part int, doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus; as long as the largest id asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            data, _ = _binary(batch.column("ids"))
            found = np.bincount(data, minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed ids of all rows, and the offset of each row's first."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return np.frombuffer(data.tobytes(), "<u4"), (offsets - offsets[0]) // 4


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a token folder; a document given twice is in it twice."""
    spark = docs.sparkSession
    tokens = stored(token_ids(docs, tokenizer_file, end_id), "token-ids")
    counts = id_counts(tokens)
    ids = np.arange(len(counts), dtype=np.int64)
    spark.createDataFrame(pa.table({"id": ids, "n": counts})).coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(counts)  # one number per id of the vocabulary
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(),
             pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, size, place, n_blocks = rans.Frequencies(shared.value), [], 0, None, 0

        def block() -> pa.RecordBatch:
            coded = rans.encode(np.concatenate([ids for _, ids in held]), table, rows_between=ROWS_BETWEEN_CHECKPOINTS)
            row = (
                place, n_blocks, [d for d, _ in held], [len(ids) for _, ids in held], coded.lanes, coded.words,
                coded.rows, coded.places, coded.states, coded.crc32,
            )
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds)], names)

        for batch in batches:
            ids, first = _binary(batch.column("ids"))
            for slice_, doc_id, a, b in zip(*(batch.column(c).to_pylist() for c in ("slice", "doc_id")), first, first[1:]):
                if held and (size + b - a > BLOCK_IDS or slice_ != place):
                    yield block()
                    held, size, n_blocks = [], 0, n_blocks + 1
                place = slice_
                held.append((doc_id, ids[a:b]))
                size += b - a
        if held:
            yield block()

    # Each stored file is one part in order. A slice is what one task reads of a file: a block
    # never spans two of them, as the task that reads one need not read the next.
    slice_ = F.format_string("%06d-%012d", "part", F.input_file_block_start())
    coded = tokens.select(slice_.alias("slice"), "doc_id", "ids").mapInArrow(run, BLOCK_SCHEMA)
    coded.write.option("compression", "none").partitionBy("slice").parquet(f"{path}/blocks")


def _frequencies(spark: SparkSession, path: str) -> np.ndarray:
    """The counts of all ids, one for each id of the vocabulary."""
    rows = spark.read.schema("id long, n long").parquet(f"{path}/frequencies").orderBy("id").toPandas()
    return rows["n"].to_numpy(np.int64)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids in all blocks before each."""
    # The schema names the columns also where no document, and so no folder, was written.
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sizes = blocks.select("slice", "block", F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("n"))
    slices_ = sizes.groupBy("slice").agg(F.sum("n").alias("n"))  # as many rows as tasks wrote
    before_slice = slices_.select("slice", (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("before_slice"))
    within = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("slice").orderBy("block")) - F.col("n"))
    starts = within.join(before_slice, "slice").select(
        "slice", "block", (F.col("before") + F.col("before_slice")).alias("start"), "n"
    )
    return blocks.join(starts, ["slice", "block"])


def _coded(row: dict) -> rans.Block:
    return rans.Block(
        sum(row["lengths"]), row["lanes"], row["words"], row["checkpoint_rows"], row["checkpoint_places"], row["states"], row["crc32"]
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    ship_by_value()
    shared = spark.sparkContext.broadcast(_frequencies(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Frequencies(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = rans.decode(_coded(row), table).astype("<u4")
                ends = np.cumsum(row["lengths"])
                firsts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(firsts + row["start"]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, ids binary")


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The ids from place ``start`` up to ``end`` of the whole folder, as rows of ``start`` and ``ids``.

    Only blocks that hold some of them are read, each from the last checkpoint before them.
    """
    ship_by_value()
    shared = spark.sparkContext.broadcast(_frequencies(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Frequencies(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                first = max(start - row["start"], 0)
                checkpoint = max(i for i, r in enumerate(row["checkpoint_rows"]) if r * row["lanes"] <= first)
                skipped = row["checkpoint_rows"][checkpoint] * row["lanes"]
                ids = rans.decode(_coded(row), table, checkpoint)[first - skipped : end - row["start"] - skipped]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["start"] + first]), pa.array([ids.astype("<u4").tobytes()], pa.binary())], ["start", "ids"]
                )

    wanted = _blocks(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n") > start))
    return wanted.mapInArrow(run, "start long, ids binary")
