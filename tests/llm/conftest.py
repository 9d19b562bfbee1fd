import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, fingerprint int, text_ string"


def prose(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))


# Made up for the tests: null, empty and blank texts, copies, a long text, one long word, and
# passages that several documents share.
SHARED = prose(99, 20)
TEXTS = [
    None, "", " \t\n", "word", prose(1, 60), prose(1, 60), prose(2, 300) + "\n" + SHARED, SHARED + " " + prose(3, 80),
    "x" * 50_000, prose(4, 9_000), "ça va bien 　 naïve 日本 𝔘 <|endoftext|> </s>", "same line\n" * 40, prose(5, 13), prose(5, 13) + " end",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small odd documents, with columns whose names the operators use themselves."""
    rows = [(i * 3, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "a", i, "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_by_id():
    return {i * 3: t or "" for i, t in enumerate(TEXTS)}
