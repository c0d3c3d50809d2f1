"""Benchmark hits against a plain scan of every window."""

from __future__ import annotations

import random
import re

import pytest

from salvo.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_scan(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        passage = words(item_text)
        for s in range(max(1, len(passage) - 9)) if passage else ():
            window = passage[s : s + 10]
            for i in range(len(doc) - len(window) + 1):
                if doc[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def leaky(spark, corpus):
    """Made-up benchmark items, some copied from the corpus in other case and punctuation, and short and empty ones."""
    texts = [r["text"] for r in corpus.orderBy("doc_id").collect() if r["text"]]
    rng = random.Random(4)
    items = [(i, " - ".join(texts[j].upper().split()[:14])) for i, j in enumerate(rng.sample(range(60), 9))]
    items += [(100, "A, b!"), (101, None), (102, "..."), (103, "größe ß"), (11, "never seen in any document"), (11, "W1 w2 w3")]
    return items, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 200])
def test_hits_match_plain_scan(corpus, leaky, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items, benchmark = leaky
    rows = decontaminate.scan_documents(corpus, benchmark).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        if len(r["row"]["text"] or "") < 5000:
            n_hit = sum(b - a + 1 for a, b in r["spans"])
            assert (r["n_words"], n_hit, r["items"]) == plain_scan(r["row"]["text"], items), r["row"]["doc_id"]


def test_documents_or_spans_are_removed(corpus, leaky, no_documents):
    items, benchmark = leaky
    clean = decontaminate.decontaminated(corpus, benchmark)
    cut = decontaminate.decontaminated(corpus, benchmark, remove="spans")
    assert clean.columns == cut.columns == corpus.columns
    assert 0 < clean.count() < cut.count() == corpus.count()
    assert {r["doc_id"]: r["text"] for r in clean.collect()}.items() <= {r["doc_id"]: r["text"] for r in cut.collect()}.items()
    assert decontaminate.without_spans("One, two; THREE. four", [(1, 2)]) == "One, . four"
    assert decontaminate.decontaminated(no_documents, benchmark).count() == 0
    assert decontaminate.decontaminated(corpus, benchmark.limit(0)).count() == corpus.count()


def test_items_without_id_and_clashing_columns(spark):
    """Made-up items and documents."""
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(None, passage), ("b", passage), (None, "other words")], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"start {passage} end", "kept"), (2, "clean", "kept")], "doc_id long, text string, _cut string")
    found = {r["row"]["doc_id"]: r["items"] for r in decontaminate.scan_documents(docs, items).collect()}
    assert found == {1: ["b", None], 2: []}
    cut = decontaminate.decontaminated(docs, items, remove="spans").collect()
    assert [(r["text"].split(), r["_cut"]) for r in cut] == [(["start", "end"], "kept"), (["clean"], "kept")]
