"""Tokens, languages, mixes and archive records: round trips and comparisons with the libraries."""

import gzip
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from llm.conftest import texts_by_id
from pyspark.sql import functions as F

from sluice.llm import language, mixing, pieces, rans, token_files, warc
from sluice.llm.segments import SegmentEncoder
from sluice.session import work_dir


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("n", [0, 1, 17, 5_000, 300_001])
def test_rans_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_999).astype(np.uint32)
    table = rans.Frequencies(np.bincount(ids, minlength=50_000))
    block = rans.encode(ids, table, lanes=64, rows_between=100)
    assert (rans.decode(block, table) == ids).all()
    last = len(block.rows) - 1
    assert (rans.decode(block, table, last) == ids[block.rows[last] * block.lanes :]).all()


def test_rans_detects_damage():
    ids = np.arange(10_000, dtype=np.uint32) % 100
    table = rans.Frequencies(np.bincount(ids))
    block = rans.encode(ids, table)
    block.words = block.words[:40] + bytes([block.words[40] ^ 1]) + block.words[41:]
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(block, table)


def test_token_files(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    name = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    tokenizer.encode_special_tokens = True
    path = work_dir(spark, "token-test")
    # Every document is given twice, also the long ones.
    token_files.write_token_files(odd_docs.union(odd_docs), path, name, end_id=2)
    found = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, path).collect()}
    stream = []
    for doc_id, text in sorted(texts_by_id().items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for _ in range(2):
            assert found.pop((doc_id, len(stream))) == ids
            stream += ids
    assert not found
    files = sorted(r.file for r in spark.read.parquet(f"{path}/blocks").select(F.input_file_name().alias("file")).distinct().collect())
    firsts = [spark.read.parquet(f).select(F.min(F.array_min("doc_ids"))).first()[0] for f in files]
    assert firsts == sorted(firsts)
    for start, end in ((0, 1), (5, 40), (len(stream) - 9_000, len(stream) - 8_000), (3, len(stream) + 10)):
        rows = sorted(token_files.read_token_range(spark, path, start, end).collect())
        assert [i for r in rows for i in np.frombuffer(r.ids, "<u4").tolist()] == stream[start:end]
    path = work_dir(spark, "token-test")
    token_files.write_token_files(no_docs, path, name, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_pieces_equal_the_library(spark, odd_docs, no_docs):
    name = tokenizer_file("piece_bpe_32k.model")
    with open(name, "rb") as f:
        model = pieces.PieceModel(f.read())
    encoder = SegmentEncoder(lambda segments: [np.array(model.encode_segment(s), np.uint32).tobytes() for s in segments])
    rng = random.Random(1)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 90))) for letters in ("ab ", "aA1 .\n", "the ing", "é𝔘  ") for _ in range(100)]
    ids, first = model.encode_batch(encoder, pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == model.processor.encode(texts)
    decoded = pieces.decode(pieces.encode(odd_docs, name), name)
    assert {r.doc_id: r.text for r in decoded.collect()} == texts_by_id()
    assert pieces.encode(no_docs, name).count() == 0


def test_the_search_settles_as_it_goes():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = pieces.PieceModel(f.read())
    text = "ab" * 5_000
    parts = list(model.search("▁" + text))
    assert max(map(len, parts)) < 8 * model.longest
    assert [i for part in parts for i in part] == model.processor.encode(text)


def test_language_accuracy_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(2)
    words = {"xx": ["oba", "lumi", "kato", "reno"], "yy": ["strz", "grmbl", "kvik", "pflo"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60"))
    assert all(r.lang_pred == ("xx", "yy")[r.doc_id % 2] for r in language.predict(docs.where("doc_id >= 60"), model).collect())
    odd = {r.doc_id: r for r in language.predict(odd_docs, model).collect()}
    assert [odd[i].lang_pred for i in (0, 3, 6)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in language.predict(odd_docs, language.train(no_docs)).collect()} == {"und"}


def test_a_text_is_judged_alike_alone_and_beside_others():
    texts = pa.array(["abc def", "xyz", "", "é b"])
    together, first = language._grams(texts)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        alone, _ = language._grams(texts[i : i + 1])
        assert (together[:, a:b] == alone).all()


def test_no_source_vanishes_and_repeats_stay(spark):
    # Made-up sources: one has a single document, much longer than its share.
    rows = [(1, "w " * 3_000, "b")] + [(i, "v " * 50, "a") for i in range(10, 20)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = defaultdict(int)
    for row in mixing.mixed_documents(docs).collect():
        taken[row.doc_id] += 1
    assert taken[1] >= 1 and all(taken[i] % 2 == 0 and taken[i] <= 4 for i in range(10, 20))


def test_targets_stop_at_twice_a_source():
    goals = {t.source: t.target for t in mixing.targets({"b": 1000, "a": 100, None: 400})}
    assert goals == {"a": 200.0, "b": pytest.approx(2050 * 2 / 3), None: pytest.approx(2050 / 3)}


def test_mix_takes_what_the_targets_ask(odd_docs, no_docs):
    sizes, mixed = mixing.mix(odd_docs, block_words=64)
    sources = {r.doc_id: r.source for r in odd_docs.collect()}
    taken, turns, by_source, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    opening = set()
    for row in mixed.collect():
        taken[row.doc_id] += row.n_words
        turns[row.doc_id, row.turn] += row.n_words
        opening |= {(row.doc_id, row.turn)} if row.opens else set()
        by_source[sources[row.doc_id]] += row.n_words
    for row in sizes.collect():
        assert taken[row.doc_id] <= 2 * row.size
        target[sources[row.doc_id]] = row.target
    assert all(abs(by_source[s] - t) <= 1 for s, t in target.items())
    assert sorted(mixed.collect()) == sorted(mixing.mix(odd_docs, block_words=64)[1].collect())
    texts = mixing.mixed_documents(odd_docs)
    assert texts.columns == odd_docs.columns
    size = {r.doc_id: r.size for r in sizes.collect()}
    assert any(n < size[d] for (d, _), n in turns.items())  # a target ends within a document
    whole = {r.doc_id: r for r in odd_docs.collect()}
    assert sorted(texts.collect(), key=lambda r: r.doc_id) == [whole[d] for (d, t), n in sorted(turns.items()) if 2 * n >= size[d] or (d, t) in opening]
    assert [t.count() for t in mixing.mix(no_docs)] == [0, 0]


def test_every_stretch_of_the_mix_holds_the_target_shares(spark):
    rows = [(i, " ".join([f"w{i}"] * mixing.BLOCK_WORDS), "abc"[i // 100]) for i in range(300)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    order = [r.source for r in mixed.collect()]
    assert len(order) == pytest.approx(450, abs=2)
    for start in range(0, 450 - 45, 45):
        stretch = order[start : start + 45]
        assert [stretch.count(s) for s in "abc"] == [pytest.approx(n, abs=3) for n in (20, 50 / 3, 25 / 3)]


def test_warc_derivatives(spark):
    # A made-up response.
    page = "<html><head><title>A &amp; B</title><script>x='</p>'</script></head><body><p>One<b> two</b><p a='>'>é</body>"
    message = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n{page}".encode()
    rows = [("<urn:uuid:1>", "http://x.org/", "2026-01-01T00:00:00Z", message), ("<urn:uuid:2>", None, None, None), (None, "u", "d", message)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http binary")
    found = {(r.source_id, r.record_type): r for r in warc.derive(responses).collect()}
    assert len(found) == 4
    head, _, block = found["<urn:uuid:1>", "conversion"].record.partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and block.decode() == "A & B\nOne two\né\r\n\r\n"
    about = found["<urn:uuid:1>", "metadata"].record.decode()
    assert "title: A & B" in about and f"source-payload-digest: {warc.digest(page.encode())}" in about
    assert warc.derive(responses.limit(0)).count() == 0


def test_warc_bodies_that_are_chunked_or_compressed(spark):
    # Made-up responses.
    page = ("<html><body><p>é " + "many words " * 20_000 + "</p></body></html>").encode()
    packed, bare = gzip.compress(page), zlib.compressobj(wbits=-15)
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(packed[i : i + 100]), packed[i : i + 100]) for i in range(0, len(packed), 100))
    gzipped, in_chunks = "Content-Encoding: gzip\r\n", "Transfer-Encoding: chunked\r\n"
    bodies = {
        "both": (gzipped + in_chunks, chunked + b"0\r\n\r\n"),
        "two members": (gzipped, gzip.compress(page[:50]) + gzip.compress(page[50:])),
        "zlib": ("Content-Encoding: deflate\r\n", zlib.compress(page)),
        "bare deflate": ("Content-Encoding: deflate\r\n", bare.compress(page) + bare.flush()),
        "decoded before": (gzipped + in_chunks, page),
        "cut off": (gzipped + in_chunks, chunked[: len(chunked) // 2]),
        "empty": (gzipped + in_chunks, b""),
        "empty chunk": (gzipped + in_chunks, b"0\r\n\r\n"),
        "one letter": (gzipped, b"x"),
    }
    rows = [(k, "u", "d", f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{head}\r\n".encode() + body) for k, (head, body) in bodies.items()]
    records = warc.derive(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http binary")).collect()
    texts = {r.source_id: r.record.partition(b"\r\n\r\n")[2][:-4].decode() for r in records if r.record_type == "conversion"}
    whole = warc.page_text(page.decode())
    for name in ("both", "two members", "zlib", "bare deflate", "decoded before"):
        assert texts[name] == whole, name
    assert whole.startswith(texts["cut off"].rstrip()) and len(texts["cut off"]) > 1000
    assert (texts["empty"], texts["empty chunk"], texts["one letter"]) == ("", "", "x")
    about = next(r.record.decode() for r in records if r.source_id == "both" and r.record_type == "metadata")
    assert f"source-payload-digest: {warc.digest(packed)}" in about


def test_new_words_encoded_together_equal_each_text_alone():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from sluice.llm.buffers import flat

    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    # Made-up texts: white space of all kinds at the ends and in runs, contractions, a special token's name.
    texts = ["a\n\n", "b  ", " ", "  c 's  it's", "", "　x 　y", "d\t\n e", "<|endoftext|> f\r\n", "é \x85g", "\n", "h"]
    data, offsets = flat(pa.array(texts))
    ids, first = token_files._encoder(vocabulary)(data, offsets, token_files._segment_cuts(data, offsets))
    found = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
