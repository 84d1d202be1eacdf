"""Small tables with odd rows, and plain versions of the word rules, for the operator tests."""

import hashlib
import re

import pytest

# Made up for the tests: copies, near copies, forged control strings, odd white space.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "The The the", "The\tquick  brown\x0bfox \n jumps", "Ünï çödé 中文 🙂   x",
    "it's 12 o'clock<|endoftext|> isn't it", "x" * 3000, "ab" * 2000 + " " + "ab" * 2000, "\x1c \x85  a",
    "the quick brown fox jumps over the lazy dog and then it runs far away from here today",
    "THE quick brown fox jumps over the lazy dog and then it runs far away from here today",
    "so the quick brown fox jumps over the lazy dog and then it runs far away from here",
]


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, each twice under other ids, with a null id, a repeated row and a column named like an output."""
    rows = [(i, t, "old") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    rows += [(None, ODD_TEXTS[12], None), (5, ODD_TEXTS[5], "old"), (3, "another text under a used id", "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)
