"""Quality rules kept as a ledger: every rule is evaluated once per document, its failure
stored as one bit beside the measurements. Policies are sets of rules with a version; they
are applied, compared and ablated from the bits alone, without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import BLANKS, length_without, word_array


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails``, a SQL condition on the measurements, is true."""

    name: str
    fails: str


# A rule's bit is its place in this list: append only, so that stored ledgers stay readable.
RULES = [
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule("words_without_letters", "10 * n_unlettered_words > 3 * n_words"),
    Rule("capitals", "10 * n_capitals > 4 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
]

# Published policies never change; a new choice of rules is a new version.
POLICIES = {
    "base-1": ["too_few_words", "repeated_phrases"],
    "prose-1": [rule.name for rule in RULES[:7]],
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    chosen = set(POLICIES[policy])
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in chosen)


def measure(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: the counts that the rules judge, beside the column ``key``.

    A null text counts as empty: all counts are zero. Repeated documents are measured each
    on their own. Other columns of ``docs`` are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(key, text.alias("text"), word_array(F.col("text")).alias("words"))
    counted = base.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        length_without(F.col("text"), "[^#*$%&|<>]").cast("long").alias("n_symbols"),
        # Words after the first one that hold no letter.
        F.regexp_count("text", F.lit(rf"[{BLANKS}][^{BLANKS}\p{{L}}]++(?![^{BLANKS}])")).cast("long").alias("n_unlettered_words"),
        length_without(F.col("text"), r"\P{Lu}").cast("long").alias("n_capitals"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{BLANKS}]")).alias("lines"),
        # Positions fit in the low bits of a window's key, its hash in the others.
        F.length(F.bin(F.size("words"))).alias("bits"),
        "words",
    )
    windows = counted.select(
        *[c for c in counted.columns if c not in ("words", "lines")],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            """CASE WHEN n_words >= 3 THEN sort_array(transform(sequence(0, size(words) - 3),
                 i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)) END"""
        ).alias("keys"),
    )
    return _repeat_words(windows)


def _repeat_words(windows: DataFrame) -> DataFrame:
    """Words inside a three-word window found twice or more: equal windows are neighbours
    among the sorted keys, and overlapping windows cover a word only once."""
    twins = windows.withColumn(
        "twins",
        F.expr(
            """filter(sequence(0, greatest(size(keys) - 2, 0)),
                 i -> shiftrightunsigned(keys[i] ^ get(keys, i + 1), bits) = 0)"""
        ),
    )
    repeated = twins.withColumn(
        "repeated",
        F.expr(
            """sort_array(transform(concat(twins, transform(twins, i -> i + 1)),
                 i -> keys[i] & (shiftleft(1L, bits) - 1)))"""
        ),
    )
    covered = F.expr(
        """aggregate(repeated, named_struct('past', -3L, 'n', 0L),
             (a, p) -> named_struct('past', p, 'n', a.n + least(3L, p - a.past)), a -> a.n)"""
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "keys", "twins", "repeated", "bits"
    )


def ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The measurements of every document and ``failures``, one bit per failed rule."""
    measured = measure(docs, key)
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    recorded = measured.withColumn("failures", failures.cast("long"))
    # Without the generator, a condition on the ledger would move below its steps and repeat
    # all of them for every column that it looks at.
    return recorded.select(F.inline(F.array(F.struct(*recorded.columns))))


def passes(policy: str, failures: Column | None = None) -> Column:
    """True where no rule of the policy failed."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(policy_mask(policy))) == 0


def passing(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return ledger(whole, "document").where(passes(policy)).select("document.*")


def ablation(recorded: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects
    (those that leaving the rule out would bring back).

    Works on a ledger's bits: equal failure patterns are counted first, and there are at
    most two to the number of rules of them.
    """
    mask = policy_mask(policy)
    patterns = recorded.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("pattern")).count()
    rules = [(rule.name, 1 << bit) for bit, rule in enumerate(RULES) if mask & (1 << bit)]
    entries = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit")) for name, bit in rules])
    each = patterns.select("pattern", "count", F.inline(entries))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).cast("long")
    return each.groupBy("rule").agg(
        total(F.col("pattern").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(F.col("pattern") == F.col("bit")).alias("n_rejected_by_it_alone"),
    )
