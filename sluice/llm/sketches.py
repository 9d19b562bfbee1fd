"""Document fingerprints as threshold-scaled sketches.

A sketch keeps every shingle hash in the lowest fixed fraction of all hash values. A larger
text has a larger sketch, so that sketches merge by union, and a short text's share in a much
longer one can be estimated from the two sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.words import word_array

SHINGLE_WORDS = 5
FRACTION_BITS = 2  # hashes whose first bits are zero are kept: one in four


def sketch(words: str) -> Column:
    """The sketch of a column of word arrays: kept hashes in order, each once.

    A text with fewer words than a shingle is one shingle; one without words has none. Where no
    hash is low enough to be kept, as in most very short texts, the least one is.
    """
    taken = ", ".join(f"{words}[i + {j}]" for j in range(SHINGLE_WORDS))
    hashes = f"""CASE WHEN size({words}) >= {SHINGLE_WORDS}
                   THEN transform(sequence(0, size({words}) - {SHINGLE_WORDS}), i -> xxhash64({taken}))
                   WHEN size({words}) > 0 THEN array(xxhash64(array_join({words}, ' ')))
                   ELSE array() END"""
    kept = f"filter(a, h -> shiftrightunsigned(h, {64 - FRACTION_BITS}) = 0)"
    # An array of one element gives the hashes a name, so that they are computed once.
    chosen = f"transform(array({hashes}), a -> named_struct('kept', {kept}, 'least', array_min(a)))"
    return F.expr(
        f"""transform({chosen}, s -> CASE WHEN size(s.kept) > 0 OR s.least IS NULL
              THEN sort_array(array_distinct(s.kept)) ELSE array(s.least) END)[0]"""
    )


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the smaller document's shingles that the other one has, 0 to 1.

    Two empty sketches are alike, an empty one and another are not.
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def merge(sketches: Column | str) -> Column:
    """Aggregate: the sketch of all documents of a group together."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(sketches))))


def as_text(hashes: Column | str) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next smaller ``doc_id``, and of
    the largest one for the smallest.

    Rows are dealt by ranges of ids, so that no task orders the whole table. Where one range
    ends, the first row of the next is needed too; it joins the range as a guest.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    number = lambda: F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("doc_id"))) if cuts else F.lit(0)
    ranged = rows.withColumn("_range", number())
    tops = sorted(ranged.groupBy("_range").agg(F.max("doc_id").alias("top")).collect())  # a row per range
    hosts = {top["top"]: host["_range"] for top, host in zip(tops, tops[1:] + tops[:1])}
    if not hosts:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    host = F.element_at(
        F.map_from_arrays(F.array(*map(F.lit, hosts)), F.array(*map(F.lit, hosts.values()))), F.col("doc_id")
    )
    guests = rows.where(F.col("doc_id").isin(list(hosts))).withColumn("_range", host)
    dealt = ranged.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("doc_id"))
    following = dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("NOT _guest").drop("_guest", "_range")


def edited_pairs(docs: DataFrame) -> DataFrame:
    """Every document beside an edited version of it and the next document, with sketches.

    The edited text has its last half replaced by as much of the start of the next document.
    A null text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = texts.withColumn("words", word_array(F.col("text"))).select("doc_id", "text", sketch("words").alias("sketch"))
    paired = with_next(sketched, ["text", "sketch"]).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = paired.withColumn(
        "edited_text", F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))")
    )
    return edited.withColumn("words", word_array(F.col("edited_text"))).select(
        "doc_id", "n_chars", "edited_text", "sketch", "next_sketch", sketch("words").alias("edited_sketch")
    )
