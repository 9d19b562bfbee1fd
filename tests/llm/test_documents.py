"""Operators that judge, compare and clean documents, against brute-force versions."""

import re
from collections import Counter

import pytest
import xxhash
from llm.conftest import texts_by_id
from pyspark.sql import functions as F

from sluice.llm import components, disclosure, quality, repeats, simhash, sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words):
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    return len(covered)


def test_quality_measurements(odd_docs, no_docs):
    found = {r.doc_id: r for r in quality.ledger(odd_docs).collect()}
    for doc_id, text in texts_by_id().items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated_words(words),
        )
        assert bool(row.failures & 1) == (len(words) < 50)
    assert quality.ledger(no_docs).count() == 0


def test_policy_and_ablation_agree(odd_docs):
    recorded = quality.ledger(odd_docs)
    kept = quality.passing(odd_docs, "prose-1")
    assert kept.columns == odd_docs.columns
    assert kept.count() == recorded.where(quality.passes("prose-1")).count()
    mask = quality.policy_mask("prose-1")
    failures = [r.failures & mask for r in recorded.collect()]
    alone = {r.rule: r.n_rejected_by_it_alone for r in quality.ablation(recorded, "prose-1").collect()}
    assert alone == {rule.name: sum(f == 1 << bit for f in failures) for bit, rule in enumerate(quality.RULES)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3), (100, 101)]
    found = {(r.node, r.root) for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_simhash_groups(spark, odd_docs, no_docs):
    prints = {d: simhash.simhash(t, 3) for d, t in texts_by_id().items()}
    shingle = " ".join(WORD.findall(texts_by_id()[9]))
    assert prints[9] == xxhash.xxh64_intdigest(shingle, seed=42)
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert {d: r.fingerprint % 2**64 for d, r in found.items()} == prints
    component = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = min(component[a], component[b])
    assert {d: r.component_id for d, r in found.items()} == component
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_fingerprints_in_crowded_tiles(spark):
    """Links between neighbouring population counts, in a group where all are close."""
    base = 0x0F0F_3C3C_5555_0001
    values = [base] + [base ^ (1 << i) for i in range(64)] + [base ^ 0x7FF]
    prints = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    roots = components.components(simhash.close_fingerprints(prints, 3)).collect()
    assert len(roots) == 64 and len({r.root for r in roots}) == 1


def test_repeats_are_removed_but_for_the_first(odd_docs, no_docs):
    first, expected = {}, {}
    for doc_id, text in sorted(texts_by_id().items()):
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                gone |= set(range(i, i + 13))
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(odd_docs).collect()}
    assert found == expected and sum(n > 0 for _, n, _ in found.values()) == 3
    assert repeats.remove_repeats(no_docs).count() == 0


def test_sketches_and_next_documents(odd_docs, no_docs):
    texts = texts_by_id()
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    for row in sketches.edited_pairs(odd_docs).collect():
        text, half = texts[row.doc_id], len(texts[row.doc_id]) // 2
        assert row.edited_text == text[: len(text) - half] + texts[following[row.doc_id]][:half]
    found = {r.doc_id: r.sketch for r in sketches.edited_pairs(odd_docs).collect()}
    assert found[12] == found[15] and len(found[27]) > 1000
    assert sketches.edited_pairs(no_docs).count() == 0


def test_a_part_is_contained_in_the_whole(spark):
    words = texts_by_id()[27].split()
    docs = spark.createDataFrame([(words, words[:2000])], "a array<string>, b array<string>")
    shares = docs.select(sketches.sketch("a").alias("a"), sketches.sketch("b").alias("b"))
    assert shares.select(sketches.containment("a", "b")).first()[0] == 1.0
    assert shares.agg(F.size(sketches.merge("a"))).first()[0] == shares.select(F.size("a")).first()[0]


# Made-up personal data.
PRIVATE = {
    1: ("mail a.b@x.org, or c@d", [("email", 5, 14)]),
    2: ("é 10.0.0.1 and 10.0.0.256", [("ip", 2, 10)]),
    3: ("pay 4111 1111 1111 1111 or 4111 1111 1111 1112", [("card", 4, 23)]),
    4: ("pay 4111-1111-1111-1111.", [("card", 4, 23)]),
    5: ("call +1 (988) 555-2485 now", [("phone", 5, 22)]),
    6: ("a@b.c_d@e.f", [("email", 0, 5), ("email", 5, 11)]),
    7: (None, []),
}


def test_base_patterns(spark):
    docs = spark.createDataFrame([(k, t) for k, (t, _) in PRIVATE.items()], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in disclosure.base_spans(docs).collect()}
    assert found == {k: spans for k, (_, spans) in PRIVATE.items()}


def test_terms_that_disclose_an_entity_go(spark, no_docs):
    """A rare name always beside one address goes; common words beside it stay."""
    near = [(i, f"{'abcdefgh'[i] * 5} the Zanzibarov clinic mail bob@x.org {'hgfedcba'[i] * 6} end") for i in range(8)]
    far = [(100 + i, f"the clinic mail {'abcdefghij'[i % 10] * 6} end") for i in range(200)]
    docs = spark.createDataFrame(near + far, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert clean[0] == "aaaaa the  clinic mail [EMAIL] hhhhhh end"
    assert all(clean[i] == text for i, text in far)
    assert disclosure.sanitise(no_docs).count() == 0


def test_disclosing_terms_may_stand_far_off_and_be_short(spark):
    """Names, made up as the address is, that stand in all documents of the address and no other."""
    filler = lambda i: " ".join(f"{'abcdefghij'[(i + k) % 10] * 6}" for k in range(40))
    named = [(i, f"Zanzibarov and Xi met. {filler(i)} mail bob@x.org") for i in range(10)]
    copies = [(20 + i, f"Quorumby {filler(0)} mail eve@x.org") for i in range(10)]
    others = [(100 + i, f"and met mail org x {filler(i)}") for i in range(200)]
    docs = spark.createDataFrame(named + copies + others, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert all(clean[i] == f" and  met. {filler(i)} mail [EMAIL]" for i, _ in named)
    assert all(clean[i] == text.replace("eve@x.org", "[EMAIL]") for i, text in copies)
    assert all(clean[i] == text for i, text in others)


def test_repeated_documents_stay_as_often_as_given(spark):
    rows = [(1, "write to a@b.org"), (1, "write to a@b.org"), (1, "other text 10.0.0.1"), (2, "nothing"), (2, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = sorted((r.doc_id, r.text) for r in disclosure.sanitise(docs).collect())
    assert clean == [(1, "other text [IP]"), *[(1, "write to [EMAIL]")] * 2, *[(2, "nothing")] * 2]


def test_short_texts_have_a_fingerprint_of_their_own(spark):
    words = spark.createDataFrame([([f"word{i}"],) for i in range(40)] + [([],)], "w array<string>")
    found = [tuple(r[0]) for r in words.select(sketches.sketch("w")).collect()]
    assert len(set(found)) == 41 and found[-1] == () and all(len(f) == 1 for f in found[:-1])


def test_a_long_run_is_searched_once(spark):
    docs = spark.createDataFrame([(1, "1" * 60_000), (2, "a." * 40_000 + "@b.c")], "doc_id long, text string")
    assert [len(r.spans) for r in disclosure.base_spans(docs).orderBy("doc_id").collect()] == [0, 1]


@pytest.mark.parametrize("operator", [quality.passing, None])
def test_rows_keep_their_columns(odd_docs, operator):
    rows = quality.passing(odd_docs, "base-1") if operator else simhash.keep_first(odd_docs)
    assert rows.columns == odd_docs.columns and rows.count() > 0


def test_text_with_very_many_addresses(spark):
    # Made-up addresses, more than one text could hold if time grew with their square.
    words = [f"é10.0.{i % 256}.{i // 256}" for i in range(30_000)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    spans = disclosure.base_spans(docs).first().spans
    at = 0
    for word, span in zip(words, spans, strict=True):
        assert (span.start, span.end, span.value) == (at + 1, at + len(word), word[1:])
        at += len(word) + 1
    assert disclosure.sanitise(docs).first().text == " ".join(["é[IP]"] * len(words))
