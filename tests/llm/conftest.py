"""Small corpora that the tests build."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, repeated rows, a repeated id, non-ASCII and a very long text."""
    texts = [None, "", " \n\t ", "one", prose(1), prose(1), prose(1) + " tail", "ünï " * 50, "a" * 100_000, prose(2, 30_000)]
    rows = [(k, text, "en", "s", len(text or "")) for k, text in enumerate(texts)]
    rows += [rows[4], (4, prose(3), None, None, None), (None, prose(4), "en", "s", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
