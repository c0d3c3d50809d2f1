"""Periodic runs against a search over every start and period."""

from __future__ import annotations

import random

from salvo.llm.repetition import periodic_runs, with_periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch with words a period apart equal, kept if the period is its smallest."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    """Made-up texts of repeated and broken units, over few words so that runs meet and nest."""
    rng = random.Random(11)
    runs = 0
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(1, 5)):
            unit = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 45))]
            words += [rng.choice("abcd") for _ in range(rng.randrange(12))] + (unit * 7)[: rng.randrange(7 * len(unit))]
        n, found, _, collapsed = periodic_runs(" ".join(words))
        expected = brute_force(words)
        inside = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (n, found) == (len(words), expected)
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in inside)
        runs += len(found)
    assert runs > 2000


def test_strongest_run():
    text = "x " + "a b " * 4 + "y " + "c d e " * 5 + "z " + "f g " * 5
    assert periodic_runs(text)[2] == (10, 15, 3)
    assert periodic_runs("a b c")[1:3] == ([], None)


def test_odd_rows(corpus, no_documents):
    rows = {r["doc_id"]: r for r in with_periodic_runs(corpus.unionByName(corpus.limit(3))).collect()}
    assert len(rows) == corpus.count()
    empty = rows[93]
    assert (empty["n_words"], empty["runs"], empty["strongest"], empty["collapsed"]) == (0, [], None, "")
    assert with_periodic_runs(no_documents).count() == 0
