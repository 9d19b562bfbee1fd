import random
import re
import string

from sluice.llm import secret_scan

# Keys and passwords made up for the tests.
MADE_UP_KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", f"é {MADE_UP_KEY} AKIA12 x", 'API_KEY: "abcd-1234" token=short password = "longer.than_8"', "d" * 40 + " token:" + "0f" * 20,
    "x" * 40_000, "token" * 500, "an_ordinary_identifier_of_words anotherOrdinaryIdentifier",
]


def brute(text):
    found = []
    patterns = [secret_scan.ASSIGN, "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    enough = [lambda m: len(m[2]) >= 8, lambda m: len(m[0]) >= 16, lambda m: len(m[0]) >= 32]
    for kind, pattern, passes in zip(("assign", "access", "hex"), patterns, enough):
        for match in re.finditer(pattern, text or "", re.A | (re.I if kind == "assign" else 0)):
            if passes(match):
                found.append((match.start(), ("assign", "access", "hex").index(kind), kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_secrets_equal_plain_search(spark):
    rows = [(i // 2, t, "clash") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = secret_scan.find_secrets(docs).collect()
    spans = lambda r: [tuple(s) for s in r["spans"] if s["kind"] != "random"]
    assert sorted((r["doc_id"], spans(r)) for r in found) == sorted((i, brute(t)) for i, t, _ in rows)


def test_no_documents_have_no_secrets(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(2)
    random_one = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40)))
    words = ["user", "Account", "index", "_count", "Factory", "read", "-table", "Service", "/path", "Value", "2026"]
    ordinary = lambda: "".join(rng.choices(words, k=5))
    known = [(random_one(), True) for _ in range(300)] + [(ordinary(), False) for _ in range(300)]
    model = secret_scan.train(spark.createDataFrame(known + [(None, True), ("x", None)], "value string, random boolean"))
    held_out = [random_one() for _ in range(200)], [ordinary() for _ in range(200)]
    rates = [(model.scores(values) >= secret_scan.LEAST_RATIO).mean() for values in held_out]
    assert rates[0] > 0.99 and rates[1] < 0.01
    docs = spark.createDataFrame([(1, f"The key é is {held_out[0][0]}, see userAccountFactoryService.")], "doc_id long, text string")
    (row,) = secret_scan.find_secrets(docs, model).collect()
    assert [tuple(s) for s in row["spans"]] == [("random", 13, 13 + len(held_out[0][0]))]
