"""The trie of what conversations have in common from their start, and what sharing it saves.

A node stands for one sequence of first turns; its members are the conversations that begin
with it. The tree is walked by the Euler tour technique: every node has an arc that enters it
and one that leaves it, each arc names the next one, and list ranking finds each arc's place in
the tour. What lies below a node lies between its two arcs, so running totals over the tour give
the totals of every subtree, however deep or broad the tree is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.ranking import SHORT, rank
from sluice.llm.scans import joined_sha256, running
from sluice.llm.stored import stored
from sluice.llm.words import word_count

NODE = ["depth", "key_a", "key_b"]


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every conversation and depth: ``conv_id``, ``depth``, the prefix's key and that of
    the prefix before it, ``words`` of the last turn, and ``ends`` where no turn follows.

    A key combines two 64-bit hashes of every turn with its place, so that texts need not move.
    """
    hashes = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit("second"), "text", "role").alias("b"),
        word_count(F.col("text")).alias("words"),
    )
    hashes = stored(hashes, "turn-hashes")
    sliced = hashes.withColumn("slice", F.coalesce(F.shiftright("turn", 12), F.lit(-(1 << 62))))
    placed = running(sliced, ["conv_id"], "slice", [F.col("turn").asc_nulls_first(), "a", "b"], {"depth": ("sum", F.lit(1).cast("long"))})
    marks = {c: F.xxhash64("depth", c) for c in "ab"}
    keyed = running(
        placed.withColumns(marks).withColumn("slice", F.shiftright("depth", 12)), ["conv_id"], "slice", ["depth"],
        {f"key_{c}": ("bit_xor", F.col(c)) for c in "ab"},
    )
    lengths = (
        hashes.groupBy("conv_id").agg(F.count("*").alias("length"))
        .join(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct(), "conv_id", "full")
        .select("conv_id", F.coalesce("length", F.lit(0)).alias("length"))
    )
    zero = F.lit(0).cast("long")
    starts = lengths.select(
        "conv_id", "length", *[zero.alias(c) for c in ("depth", "key_a", "key_b", "before_a", "before_b", "words")]
    )
    steps = keyed.join(lengths, "conv_id").select(
        "conv_id", "length", *NODE, *[F.col(f"key_{c}").bitwiseXOR(F.col(c)).alias(f"before_{c}") for c in "ab"], "words"
    )
    return starts.unionByName(steps).withColumn("ends", F.col("depth") == F.col("length")).drop("length")


def _tree(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, ``next_sibling``, ``first_child`` and ``n_children``.

    A node's smallest member and its depth name it. Siblings are in the order of these members;
    they are linked slice by slice, since one node may have most of all nodes as children.
    """
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("before_a"), F.col("key_b").alias("before_b"), F.col("conv_id").alias("parent_conv_id")
    )
    family = stored(nodes.join(parents, ["depth", "before_a", "before_b"], "left").withColumn("slice", F.shiftright("conv_id", 14)), "trie-nodes")
    siblings = ["parent_conv_id", "depth", "slice"]
    slices = family.where("depth > 0").groupBy(*siblings).agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    following = slices.select(*siblings, F.lead("first").over(Window.partitionBy("parent_conv_id", "depth").orderBy("slice")).alias("next_slice"))
    linked = (
        family.where("depth > 0").withColumn("next_inside", F.lead("conv_id").over(Window.partitionBy(*siblings).orderBy("conv_id")))
        .join(following, siblings).withColumn("next_sibling", F.coalesce("next_inside", "next_slice")).drop("next_inside", "next_slice")
    )
    children = slices.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("first").alias("first_child"), F.sum("n").alias("n_children")
    )
    all_linked = linked.unionByName(family.where("depth = 0"), allowMissingColumns=True)
    return all_linked.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).drop("slice")


def _tour(tree: DataFrame) -> DataFrame:
    """``item`` and ``next`` of the Euler tour: an arc is a node's name and whether it leaves it."""
    arc = lambda conv_id, depth, leaves: F.struct(
        conv_id.alias("conv_id"), depth.cast("long").alias("depth"), F.lit(leaves).alias("leaves")
    )
    conv_id, depth = F.col("conv_id"), F.col("depth")
    inside = F.when(F.col("first_child").isNotNull(), arc(F.col("first_child"), depth + 1, False)).otherwise(arc(conv_id, depth, True))
    onward: Column = F.when(F.col("next_sibling").isNotNull(), arc(F.col("next_sibling"), depth, False)).when(
        depth > 0, arc(F.col("parent_conv_id"), depth - 1, True)
    )
    link = lambda item, next_: F.struct(item.alias("item"), next_.alias("next"))
    return tree.select(F.inline(F.array(link(arc(conv_id, depth, False), inside), link(arc(conv_id, depth, True), onward))))


def _ends(members: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: the ids of the conversations that end there, joined by commas.

    Ids are joined in stretches first: many copies of one conversation end in the same node.
    """
    stretches = members.where("ends").groupBy(*NODE, F.shiftright("conv_id", 12).alias("stretch")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    return joined_sha256(stretches, NODE, ["stretch"], "ids", ",").withColumnRenamed("sha256", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short_list: int = SHORT) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` (smallest member) and ``depth`` name the node; ``parent_conv_id`` belongs to the
    node one turn shorter. ``n_convs`` counts members, ``n_children`` nodes one turn longer.
    Over the subtree, ``n_leaves`` counts nodes without children and ``saved_tokens`` the words
    that need not be processed again if every shared turn is processed once. ``ends_sha256`` is a
    digest of the members without a further turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name ids
    without turns. A null turn comes first, null roles and texts are empty, turns with equal
    numbers stand in a fixed order, and rows without a conversation are left out. No
    conversations give no nodes.
    """
    members = stored(prefixes(turns, turns if conversations is None else conversations), "prefixes")
    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("before_a", "before_b", "words")],
    )
    tree = stored(_tree(nodes), "trie")
    places = rank(_tour(tree), short_list).select("item.*", "position")
    entering = ~F.col("leaves")
    value = {
        "n_leaves": (entering & (F.col("n_children") == 0)).cast("long"),
        "saved_tokens": F.when(entering, (F.col("n_convs") - 1) * F.col("words")).otherwise(0),
    }
    arcs = places.join(tree, ["conv_id", "depth"]).select("conv_id", "depth", "leaves", "position", *[v.alias(f"own_{n}") for n, v in value.items()])
    toured = running(
        arcs.withColumn("slice", F.shiftright("position", 16)), [], "slice", ["position"], {n: ("sum", F.col(f"own_{n}")) for n in value}
    )
    # From just before the arc that enters a node to the arc that leaves it.
    below = toured.groupBy("conv_id", "depth").agg(
        *[F.sum(F.when(F.col("leaves"), F.col(n)).otherwise(F.col(f"own_{n}") - F.col(n))).alias(n) for n in value]
    )
    return (
        tree.join(below, ["conv_id", "depth"]).join(_ends(members), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
