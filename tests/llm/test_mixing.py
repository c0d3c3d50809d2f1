"""Source mixture: targets, exact quotas and agreement of reruns."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from salvo.llm import mixing


def test_targets_share_the_excess_by_weight():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 450) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.targets([1, 1000, 0], [5, 2, 1], 900) == [2.0, 898.0, 0.0]
    assert mixing.targets([], [], 0) == []


def test_quotas_are_met_exactly_and_shards_are_even():
    quotas = np.array([1000, 37, 0, 411])
    parts = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert (sum(parts) == quotas).all()
    assert max(p.sum() for p in parts) - min(p.sum() for p in parts) <= 3


def test_mix_is_near_its_targets(spark, corpus):
    sized = mixing.sized_documents(corpus)
    taken = mixing.planned(sized, mixing.mix_plan(sized)).selectExpr(
        "row.doc_id", "row.source", "row.size", "source_size", "target", "row.size * size(shards) as taken"
    )
    rows = taken.collect()
    assert len(rows) == corpus.count()
    assert {r["doc_id"]: r["size"] for r in rows} == {r["doc_id"]: len((r["text"] or "").encode().split()) for r in corpus.collect()}
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    for of in by_source.values():
        assert sum(r["size"] for r in of) == of[0]["source_size"]
        left = min((r["size"] for r in of if r["size"] and r["taken"] < 2 * r["size"]), default=0)
        assert 0 <= of[0]["target"] - sum(r["taken"] for r in of) <= max(left, 1) * 2 + 0.02 * of[0]["target"]
        assert all(r["taken"] <= 2 * r["size"] for r in of)
    assert sum(of[0]["target"] for of in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = Counter(r["doc_id"] for r in mixing.mix_documents(corpus, shards=5).collect())
    assert again == Counter(r["doc_id"] for r in mixing.mix_documents(corpus.repartition(3), shards=5).collect())


def test_mixed_documents_keep_their_columns(corpus, no_documents):
    assert mixing.mix_documents(corpus).columns == corpus.columns
    assert mixing.mix_documents(no_documents).count() == 0
