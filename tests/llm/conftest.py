"""Small made-up documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, anchor string, ids string, part string"


def made_up_text(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdegiklmnoprstu", k=pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, ties, a repeated row, and columns named like the operators' own."""
    long = made_up_text(1, 30_000)
    texts = [made_up_text(2), made_up_text(2), None, "", long, long[:900], "one", "one", " \n\t ", made_up_text(3) + "\n" + made_up_text(2)]
    rows = [(k, t, None, "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
