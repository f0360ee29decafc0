"""Small tables for the training-data operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(("ka", "to", "mi", "re", "son", "é"), k=rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, shared passages, odd rows and a clashing extra column."""
    base, passage = words(1, 150), words(2, 40)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (10, 60, 110)]
    texts = [" ".join(base), " ".join(base).upper(), *map(" ".join, near), " ".join(words(3, 90) + passage),
             " ".join(words(4, 30) + passage + words(5, 60)), None, "", "   ", "...", "one", "two words", "ab" * 400,
             "é😀 " * 60, " ".join(words(6, 20000))]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    rows += [(3, rows[3][1], "x"), (None, "no id " * 30, None), (None, None, None), (900, " ".join(near[1]), None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, score string")
