"""Mixing sources to target weights by a low-discrepancy schedule.

The words of each source, its documents shuffled, are cut into blocks of equal length. The
schedule is a sequence of slots: golden-ratio points, mapped through the cumulative weights,
name each slot's source, and the slot's rank within the source is the block it takes. Any
stretch of the mix therefore holds the sources nearly in their target shares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.stored import stored
from sluice.llm.words import word_count

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 256
MOST_REPEATS = 2


@dataclass(frozen=True)
class Target:
    source: str | None
    size: int
    target: float


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> list[Target]:
    """Words to take from each source: ``share`` of all words by weight, at most
    ``MOST_REPEATS`` times a source; what is above is dealt again among the others.

    Weights repeat over the sources by code point, a null source last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    taken, left = {}, share * sum(sizes.values())
    while len(taken) < len(order):
        free = [s for s in order if s not in taken]
        each = left / sum(weight[s] for s in free)
        above = [s for s in free if weight[s] * each > MOST_REPEATS * sizes[s]]
        taken |= {s: float(MOST_REPEATS * sizes[s]) for s in above} if above else {s: weight[s] * each for s in free}
        left -= sum(MOST_REPEATS * sizes[s] for s in above)
    return [Target(s, sizes[s], taken[s]) for s in order]


def _running(rows: DataFrame, key: str, slice_: str, order: list[str], value: Column) -> Column | DataFrame:
    """Add ``before``: the sum of ``value`` over all earlier rows of the key, in the order of
    ``slice_`` and then ``order``. Keys are summed slice by slice, so none needs one task."""
    each = rows.withColumn("_value", value)
    slices = each.groupBy(key, slice_).agg(F.sum("_value").alias("_n"))
    offsets = slices.select(
        key, slice_, (F.sum("_n").over(Window.partitionBy(key).orderBy(slice_)) - F.col("_n")).alias("_offset")
    )
    inside = F.sum("_value").over(Window.partitionBy(key, slice_).orderBy(*order)) - F.col("_value")
    return each.withColumn("_inside", inside).join(offsets, [key, slice_]).withColumn(
        "before", F.col("_inside") + F.col("_offset")
    ).drop("_value", "_inside", "_offset", slice_)


def schedule(plan: DataFrame, goals: list[Target], block_words: int) -> DataFrame:
    """``slot``, ``source_no`` and ``block``: the order in which all sources' blocks are taken."""
    needed = [-(-round(g.target) // block_words) for g in goals]
    n_slots, edge, edges = sum(needed), 0, []
    for n in needed:
        edge += n
        edges.append(edge / max(n_slots, 1))
    spark = plan.sparkSession
    point = F.expr(f"(id * {GOLDEN}D) % 1D")
    named = spark.range(n_slots).select(
        F.col("id").alias("slot"),
        F.least(F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= point)), F.lit(len(goals) - 1)).alias("source_no"),
        F.expr("id div 65536").alias("slice"),
    )
    ranked = _running(named, "source_no", "slice", ["slot"], F.lit(1)).withColumnRenamed("before", "block")
    need = F.element_at(F.array(*map(F.lit, needed)), F.col("source_no") + 1)
    drawn = ranked.where(F.col("block") < need).select("slot", "source_no", "block")
    # The points miss a source's share by a few slots at most; these follow at the end.
    got = {r["source_no"]: r["n"] for r in drawn.groupBy("source_no").agg(F.count("*").alias("n")).collect()}
    rest = [(i, b) for i, n in enumerate(needed) for b in range(got.get(i, 0), n)]
    tail = [(n_slots + k, i, b) for k, (i, b) in enumerate(rest)]
    return drawn.unionByName(spark.createDataFrame(tail, "slot long, source_no int, block long")) if tail else drawn


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``sizes`` (``doc_id``, ``size``, ``source_size``, ``target``) with a row per
    document, and the mix itself: ``slot``, ``doc_id``, ``turn`` (0, and 1 where the source
    is gone through again), ``first_word``, ``n_words`` and ``opens`` (whether the source begins
    with it), to be read by slot.

    A null text has no words and takes no part. No document is taken more than twice; one given
    several times counts once, with its longest text.
    """
    sized = stored(
        docs.select(F.col("doc_id").cast("long"), F.struct(word_count(F.col("text")).alias("size"), F.col("source").cast("string").alias("source")).alias("of"))
        .groupBy("doc_id").agg(F.max("of").alias("of")).select("doc_id", "of.source", "of.size"),
        "sizes",
    )
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}  # a row per source
    goals = targets(totals)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(i, g.source, g.size, g.target) for i, g in enumerate(goals)],
        "source_no int, source string, source_size long, target double",
    )
    sizes = sized.join(F.broadcast(table.withColumnRenamed("source", "_source")), F.expr("source <=> _source")).drop("_source")
    drawn = sizes.where("size > 0").withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    placed = _running(
        drawn.withColumn("slice", F.shiftrightunsigned("key", 52)), "source_no", "slice", ["key", "doc_id"], F.col("size")
    )
    turns = placed.withColumn("turn", F.explode(F.array(*map(F.lit, range(MOST_REPEATS))))).select(
        "doc_id", "source_no", "turn",
        (F.col("before") + F.col("turn") * F.col("source_size")).alias("start"),
        F.least(F.col("before") + F.col("turn") * F.col("source_size") + F.col("size"), F.round("target").cast("long")).alias("end"),
    )
    blocks = turns.where("start < end").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})"))
    )
    cut = blocks.select(
        "source_no", "block", "doc_id", "turn",
        (F.col("start") == 0).alias("opens"), (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)).alias("n_words"),
    )
    mixed = cut.join(schedule(sizes, goals, block_words), ["source_no", "block"])
    return (
        sizes.select("doc_id", "size", "source_size", "target"),
        mixed.select("slot", "doc_id", "turn", "first_word", "n_words", "opens"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, once for each turn that takes them,
    in the order of the slots in which they begin.

    Texts stay whole: the document within which a source's target ends is kept or left out,
    whichever comes nearer to the target, but no source is left without a document. A document
    given several times counts once, and comes as often as it was given for each turn.
    """
    sizes, mixed = mix(docs)
    taken = mixed.groupBy("doc_id", "turn").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("_slot"), F.max("opens").alias("opens"))
    whole = taken.join(sizes.select("doc_id", "size"), "doc_id").where("opens OR 2 * taken >= size").select(
        F.col("doc_id").alias("_taken_id"), "_slot"
    )
    return docs.join(whole, docs.doc_id == whole._taken_id).orderBy("_slot", "_taken_id").drop("_taken_id", "_slot")
