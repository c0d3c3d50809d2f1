"""Hard negatives against plain inner products over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salvo.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, every, positives=5, negatives=3):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    found = []
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:positives]:
            hard = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [(ids[i], ids[p], k + 1, j, scores[p], s) for k, (j, s) in enumerate((ids[j], scores[j]) for j in hard[:negatives])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("spread", [0.3, 40.0])
def test_matches_brute_force(spark, monkeypatch, spread):
    """Made-up vectors with many copies and a label that half of the rows have, over several small blocks."""
    monkeypatch.setattr(mining, "CANDIDATE_ROWS", 100)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, spread, (5, 11))
    rows = [(i, (centres[i % 5] + rng.normal(0, spread / 2, 11)).tolist(), int(rng.integers(4)) if i % 2 else 9) for i in range(600)]
    rows += [(1000 + i, rows[3][1], 9 if i % 3 else 1) for i in range(80)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_odd_rows(spark):
    good = [(i, [1.0, 0.1 * i], i % 2, "") for i in range(6)]
    odd = [(10, None, 1, ""), (20, [1.0, None], 1, ""), (30, [float("nan"), 1.0], 1, ""), (40, [float("inf"), 1.0], 0, "")]
    odd += [(50, [1.0, 1.0], None, ""), (None, [1.0, 1.0], 1, ""), (60, [], 1, ""), good[2], good[3]]
    table, usual = (spark.createDataFrame(r, SCHEMA) for r in (good + odd, [*good, (60, [0.0, 0.0], 1, "")]))
    anchor = F.col("vec_id") % 2 == 0
    found, expected = (sorted(map(tuple, mining.hard_negatives(t, anchor).collect())) for t in (table, usual))
    assert found == expected and found
    assert mining.hard_negatives(table.limit(0), anchor).count() == 0
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    with pytest.raises(ValueError, match="within"):
        mining.hard_negatives(spark.createDataFrame([(1, [1e9], 1, "")], SCHEMA), anchor)
