"""Personal data, and the terms that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers. The documents of
these entities are searched for terms that disclose them: a term's information about an
entity (how much likelier the entity is where the term stands) is compared with all that is
to know about it. Terms above one threshold are generalised, above another removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.stored import stored

# A match begins where the last one ended or where a run of its characters does; possessive
# quantifiers keep long runs from being searched again from every character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]", "removed": ""}

LEAST_CONTEXTS = 3  # different texts with one entity that must share a term
GENERALISE_AT = 0.9  # shares of an entity's information
REMOVE_AT = 0.98
TERM = r"(?<!\p{L})\p{L}++(?!\p{L})"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
MOST_BROADCAST_TERMS = 100_000
BLOCK = 64


def _scanned(items: str, step: str, emitted: str, emitted_type: str) -> str:
    """SQL: ``emitted`` for each item ``s``, where ``a.at`` is a number that starts at 0 and becomes
    ``step`` after each item.

    Each step copies what it has gathered, so items are taken in blocks, after a first pass that
    finds the number each block starts with; texts with very many items stay quick.
    """
    starts = f"""aggregate(blocks, named_struct('at', 0, 'starts', CAST(array() AS array<int>)),
          (done, block) -> named_struct(
            'at', aggregate(block, named_struct('at', done.at), (a, s) -> named_struct('at', {step}), a -> a.at),
            'starts', concat(done.starts, array(done.at))),
          done -> done.starts)"""
    return f"""transform(array({items}), every -> transform(array({_blocks("every")}), blocks -> transform(array({starts}), starts ->
          flatten(transform(blocks, (block, i) -> aggregate(block,
            named_struct('at', starts[i], 'new', CAST(array() AS array<{emitted_type}>)),
            (a, s) -> named_struct('at', {step}, 'new', concat(a.new, array({emitted}))),
            a -> a.new))))[0])[0])[0]"""


def _blocks(items: str) -> str:
    return f"transform(sequence(0, size({items}) div {BLOCK}), b -> slice({items}, b * {BLOCK} + 1, {BLOCK}))"


def matches(text: str, pattern: str, kind: str) -> Column:
    """All matches of a pattern (a SQL expression) in a column, as spans in code points.

    The text between the matches gives their places.
    """
    # The text after the last match has no match beside it.
    pairs = f"""zip_with(regexp_extract_all({text}, {pattern}, 0), split({text}, {pattern}, -1),
                  (v, gap) -> named_struct('value', v, 'gap', char_length(gap), 'long', char_length(v)))"""
    span = f"named_struct('kind', '{kind}', 'start', a.at + s.gap, 'end', a.at + s.gap + s.long, 'value', s.value)"
    spans = _scanned(f"filter({pairs}, p -> p.value IS NOT NULL)", "a.at + s.gap + s.long", span, SPAN[len("array<"):-1])
    return F.expr(spans)


def _luhn(digits: str) -> str:
    doubled = f"2 * int(substr({digits}, char_length({digits}) - i, 1))"
    plain = f"int(substr({digits}, char_length({digits}) - i, 1))"
    return f"""aggregate(sequence(0, char_length({digits}) - 1), 0, (sum, i) -> sum +
                 CASE WHEN i % 2 = 0 THEN {plain} ELSE {doubled} - IF({doubled} > 9, 9, 0) END) % 10 = 0"""


CHECKS = {
    "email": "true",
    "ip": r"forall(split(s.value, '\\.'), part -> coalesce(try_cast(part AS bigint) <= 255, false))",
    "card": f"""char_length(regexp_replace(s.value, '[ -]', '')) BETWEEN 13 AND 19
                AND {_luhn("regexp_replace(s.value, '[ -]', '')")}""",
    "phone": "char_length(regexp_replace(s.value, '[^0-9]', '')) BETWEEN 9 AND 15",
}
# What a text must hold for a pattern to be worth searching.
HINTS = {"email": "contains(text, '@')", "ip": r"text RLIKE '[0-9]\\.[0-9]'", "card": "text RLIKE '[0-9][ -]?[0-9]'", "phone": "contains(text, '+')"}


def base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``: by kind as listed in ``PATTERNS``, then by place.

    A null text counts as empty and has no spans.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        quoted = "'" + pattern.replace("\\", "\\\\") + "'"
        texts = texts.withColumn(kind, F.when(F.expr(HINTS[kind]), matches("text", quoted, kind)))
    kept = [F.expr(f"coalesce(filter({kind}, s -> {CHECKS[kind]}), CAST(array() AS {SPAN}))") for kind in PATTERNS]
    return texts.select("doc_id", "text", F.concat(*kept).alias("spans"))


def _replaced(spans: str, label: str) -> Column:
    """``text`` with a label (a SQL expression of the span ``s``) in place of each span.

    Where spans overlap, the first one stands.
    """
    ordered = f"array_sort({spans}, (a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start ELSE b.end - a.end END)"
    part = f"named_struct('from', a.at, 'to', s.start, 'end', s.end, 'label', {label})"
    parts = _scanned(ordered, "IF(s.start < a.at, a.at, s.end)", part, "struct<from:int,to:int,end:int,label:string>")
    # A place in a text is found by counting from its front, so each block of parts is cut out first.
    cut = "substring(text, block[0].from + 1, block[size(block) - 1].to - block[0].from)"
    joined = f"""transform(array({cut}), near -> array_join(transform(block, p ->
                   concat(substring(near, p.from - block[0].from + 1, p.to - p.from), p.label)), ''))[0]"""
    return F.expr(
        f"""transform(array(filter({parts}, p -> p.to >= p.from)), standing -> concat(
              array_join(transform(filter({_blocks("standing")}, block -> size(block) > 0), block -> {joined}), ''),
              substring(text, coalesce(array_max(transform(standing, p -> p.end)), 0) + 1)))[0]"""
    )


def disclosing_terms(found: DataFrame) -> DataFrame:
    """``doc_id``, ``term`` and ``disclosure`` for every document with a term that discloses an
    entity: pointwise mutual information over the entity's own information, 1 if the term only
    stands in documents where the entity does.

    ``found`` are the documents with their base spans. Terms are runs of letters outside these
    spans, in lower case. Copies of a text are one piece of evidence that a term and an entity
    belong together.
    """
    n_docs = found.count()
    mentions = stored(
        found.where("size(spans) > 0").select(
            "doc_id", F.xxhash64("text").alias("version"),
            F.explode(F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))).alias("entity"),
        ),
        "mentions",
    )
    recurring = stored(
        mentions.groupBy("entity", "version").agg(F.count("*").alias("n"))
        .groupBy("entity").agg(F.sum("n").alias("n_entity"), F.count("*").alias("n_texts"))
        .where((F.col("n_texts") >= LEAST_CONTEXTS) & (F.col("n_entity") < n_docs)).select("entity", "n_entity"),
        "recurring-entities",
    )
    if recurring.isEmpty():
        return found.limit(0).select("doc_id", F.lit("").alias("term"), F.lit(0.0).alias("disclosure"))
    outside = F.when(F.size("spans") == 0, F.col("text")).otherwise(_replaced("spans", "' '"))
    terms = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(TERM), F.lit(0)))).alias("term")
    # One document stands for all copies of its text. Written first, so that Spark knows the size
    # and moves the texts only where this table is too large to broadcast.
    texts = stored(
        mentions.join(recurring, "entity").groupBy("version", "entity").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .groupBy("doc_id").agg(F.first("copies").alias("copies"), F.collect_list("entity").alias("entities")),
        "entity-texts",
    )
    together = (
        found.join(texts, "doc_id").select("copies", "entities", terms).select("copies", F.explode("entities").alias("entity"), "term")
        .groupBy("entity", "term").agg(F.sum("copies").alias("n_together"), F.count("*").alias("n_texts"))
        .where(f"n_texts >= {LEAST_CONTEXTS}")
    )
    words = found.select("doc_id", terms)
    counts = words.groupBy("term").agg(F.count("*").alias("n_term"))
    share = 1 - F.log2(F.col("n_term") / F.col("n_together")) / F.log2(F.lit(float(n_docs)) / F.col("n_entity"))
    disclosed = stored(
        together.join(recurring, "entity").join(counts, "term").withColumn("disclosure", share).where(f"disclosure >= {GENERALISE_AT}")
        .groupBy("term").agg(F.max("disclosure").alias("disclosure")),
        "disclosing-terms",
    )
    return words.join(F.broadcast(disclosed) if disclosed.count() <= MOST_BROADCAST_TERMS else disclosed, "term").select("doc_id", "term", "disclosure")


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``spans`` of personal data and ``terms``, the spans
    of disclosing terms, for every row."""
    found = stored(base_spans(docs), "entities", "zstd")
    disclosed = disclosing_terms(found)
    choice = lambda kind, condition: F.array_join(F.collect_set(F.when(condition, F.col("term"))), "|").alias(kind)
    by_doc = stored(  # as above: texts stay where they are while few of them have such terms
        disclosed.groupBy("doc_id").agg(
            choice("general", F.col("disclosure") < REMOVE_AT), choice("removed", F.col("disclosure") >= REMOVE_AT)
        ),
        "documents-with-terms",
    )
    places = [
        F.when(F.col(kind) != "", matches("text", rf"concat('(?iu)(?<!\\p{{L}})(?:', {kind}, ')(?!\\p{{L}})')", kind))
        for kind in ("general", "removed")
    ]
    none = F.array().cast(SPAN)
    version = F.xxhash64("text").alias("version")  # tells texts with the same id apart
    # One row for all repeats of a document.
    terms = (
        found.join(by_doc, "doc_id").select("doc_id", version, F.concat(*[F.coalesce(p, none) for p in places]).alias("terms"))
        .dropDuplicates(["doc_id", "version"])
    )
    spans = found.select("doc_id", version, "spans")
    return spans.join(terms, ["doc_id", "version"], "left").withColumn("terms", F.coalesce("terms", none))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing terms replaced by their kind's label.

    Where spans overlap, the first one stands. Other columns stay as they are, and so do repeated rows.
    """
    spans = find(docs).where("size(spans) + size(terms) > 0").dropDuplicates(["doc_id", "version"]).select(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.concat("spans", "terms").alias("_spans")
    )
    label = "element_at(map(" + ", ".join(f"'{k}', '{v}'" for k, v in LABELS.items()) + "), s.kind)"
    rows = docs.join(spans, (docs.doc_id == spans._doc_id) & (F.xxhash64(docs.text) == spans._version), "left")
    rows = rows.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_replaced("_spans", label))).drop("_doc_id", "_version", "_spans")
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rows
