"""Connected components of a graph given by its links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """For every linked node, the least node it reaches: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b`` in any direction; nulls, loops and repeats are
    ignored. Each round links all larger neighbours of a node to its least neighbour, then
    all smaller ones, until every node hangs on its root. The number of rounds grows with
    the logarithm of a component's size, and no task needs a component as a whole.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        edges = stored(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("root"), F.col("node")))
    least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
    larger = both.where("root > node")
    return larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
