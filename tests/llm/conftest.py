"""Small tables built by the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names clash with those the operators use."""

    def make(rows):
        docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], SCHEMA)
        return docs.selectExpr("*", "'kept' AS label", "1 AS score", "2 AS component_id", "'x' AS length")

    return make


@pytest.fixture(scope="session")
def prose():
    """A function that writes ``n`` words of a made-up language, chosen by ``seed``."""

    def write(seed: int, n: int, syllables: str = "ka lo mi ren tu sa vor el dan pi") -> str:
        r = random.Random(seed)
        parts = syllables.split()
        return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(n))

    return write


# Rows that every operator must take: null and empty texts, a null id, a row twice, an id with two texts.
ODD = [(None, "no id here"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "same row"), (5, "same row"), (6, "an id"), (6, "with two texts"), (-7, "İß ǅ \u0000 é")]
