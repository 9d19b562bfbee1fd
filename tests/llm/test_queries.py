"""Jobs over a folder of tables against brute force on small odd documents."""

import hashlib
import re

import pytest
from llm.conftest import texts_by_id

from sluice.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(odd_docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    odd_docs.write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_quality_ledger(spark, folder):
    found = {r.doc_id: r for r in queries.quality_ledger(spark, folder).collect()}
    assert found.keys() == texts_by_id().keys()
    for doc_id, text in texts_by_id().items():
        words, lines = WORD.findall(text), text.split("\n")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {}
        for window in windows:
            counts[window] = counts.get(window, 0) + 1
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        again = sum(bool(WORD.search(line)) and line in set(lines[:i]) for i, line in enumerate(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed
        ), doc_id
        assert not (row.kept and failed)


def test_repeated_passages(spark, folder):
    found = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}
    assert found.keys() == texts_by_id().keys()
    earlier = set()
    for doc_id, text in sorted(texts_by_id().items()):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, window in enumerate(windows) if window in earlier for k in range(13)}
        earlier.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        row = found[doc_id]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()), doc_id


def test_source_mix(spark, folder):
    found = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    sizes = {doc_id: len(WORD.findall(text)) for doc_id, text in texts_by_id().items()}
    assert {doc_id: row["size"] for doc_id, row in found.items()} == sizes
    assert all(0 <= row.taken <= 2 * row["size"] for row in found.values())
    targets = {(row.source_size, row.target) for row in found.values()}
    assert sum(size for size, _ in targets) == sum(sizes.values())
    assert sum(target for _, target in targets) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target <= 2 * size + 1e-6 for size, target in targets)


def test_document_fingerprints(spark, folder):
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    ids = sorted(texts_by_id(), reverse=True)
    prints = {}
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        text, other, row = texts_by_id()[doc_id], texts_by_id()[following], found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest()), doc_id
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert prints.setdefault(edited, row.edited_fingerprint) == row.edited_fingerprint
        if text == other and text.strip():
            assert row.near_next == 1
