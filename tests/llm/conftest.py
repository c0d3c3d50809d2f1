"""Small made-up corpora for the operators, odd rows included."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def invented(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Text of made-up words, a line break now and then."""
    picked = [f"w{rng.randrange(vocabulary)}" for _ in range(words)]
    return "".join(w + ("\n" if i % 17 == 16 else " ") for i, w in enumerate(picked)).strip()


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows with copies, near copies, nulls, blanks, a very long text and a column that clashes with results."""
    rng = random.Random(5)
    texts = [invented(rng, rng.randrange(1, 120)) for _ in range(60)]
    base = invented(rng, 300)
    texts += [base] * 30 + [base.replace("w7 ", "w8 ", 1), base + " end", "Größe ß É " + base]
    texts += [None, "", "  \t\n ", "x", "a b", "a b", invented(rng, 30_000), "tab\tvt\x0bff\x0cnbsp x"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 11 else None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
