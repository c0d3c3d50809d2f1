"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from salvo.llm import token_counts

ODD = [
    "<|endoftext|>a  <|endoftext|> b",
    "don't  you\n\n  x  ",
    "日本語 テスト 🎉🎉 ١٢٣ ½²",
    "   a\t\tb \t  c\x1c\x85 d　 e",
    "a" * 3000,
    "The quick brown fox's internationalization 12345 $$$!!! http://www.example.com/a_b-c",
    " ",
    "\n",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_counts_equal_the_library(spark, corpus, no_documents, path):
    rng = random.Random(8)
    ranges = [(32, 127), (160, 0x3000), (0x1F300, 0x1F700), (97, 123), (97, 123), (32, 33)]
    texts = ODD + ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(300)) for _ in range(100)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    library = Tokenizer.from_file(path)
    for docs in (made, corpus.withColumnRenamed("shard", "N_TOKENS")):
        rows = token_counts.with_token_counts(docs, path).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids), r["text"]
    assert token_counts.with_token_counts(no_documents, path).count() == 0


def test_full_tables_start_afresh(path, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 40)
    monkeypatch.setattr(token_counts, "MOST_CHUNKS", 3)
    counter = token_counts._transducer.__wrapped__
    monkeypatch.setattr(token_counts.SparkFiles, "get", lambda name: path)
    small, library = counter("any"), Tokenizer.from_file(path)
    for text in ODD * 2:
        assert small.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_long_texts_in_parts_equal_the_library(spark, path):
    rng = random.Random(9)
    long = ["".join(rng.choices(ODD, k=60)) for _ in range(5)]
    texts = [*ODD, None, "", *long, long[0], "z" * 700, "  " * 400, "<|endoftext|>" * 90]
    docs = spark.createDataFrame([(i % 9, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    library = Tokenizer.from_file(path)
    rows = token_counts.with_token_counts(docs, path, part_chars=7).collect()
    assert sorted((r["doc_id"], r["text"] or "", r["key"]) for r in rows) == sorted((i % 9, t or "", "clash") for i, t in enumerate(texts))
    for r in rows:
        assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids), r["text"]


def test_state_maps_compose_in_any_order(path, monkeypatch):
    monkeypatch.setattr(token_counts.SparkFiles, "get", lambda name: path)
    counter, library = token_counts._transducer.__wrapped__("any"), Tokenizer.from_file(path)
    rng = random.Random(10)
    for _ in range(60):
        text = "".join(rng.choices(ODD[:4] + ODD[5:], k=6))
        cuts = sorted({0, len(text), *rng.choices(range(len(text)), k=8)})
        maps = [counter.state_map(text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        while len(maps) > 1:
            at = rng.randrange(len(maps) - 1)
            maps[at : at + 2] = [counter.compose(*maps[at : at + 2])]
        assert counter.tokens_from_start(maps[0]) == len(library.encode(text, add_special_tokens=False).ids)
