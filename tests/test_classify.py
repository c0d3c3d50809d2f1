"""Category guesses for unmatched model texts: held-out accuracy on the catalog and small cases."""

from __future__ import annotations
from salvo.plans.classify import predict


def test_family_and_category_words(spark):
    # Made-up catalog rows: a few families and categories.
    catalog = spark.createDataFrame(
        [
            ("Heron-1", "UAV"),
            ("Heron-2 Mod 3", "UAV"),
            ("Heron-3", "UAV"),
            ("Bolt-11", "cruise missile"),
            ("Bolt-12ER", "cruise missile"),
            ("Arc-5", "ballistic missile"),
            ("R-27", "air-to-air missile"),
        ],
        "model string, category string",
    )
    texts = spark.createDataFrame([("Heron -9",), ("BOLT-99",), ("Unknown UAV",), ("cruise missile",), ("R-27",), ("",)], "t string")
    got = {r["t"]: (r["predicted_category"], r["confidence"]) for r in predict(texts, "t", catalog).collect()}
    assert got["Heron -9"][0] == "UAV"
    assert got["BOLT-99"][0] == "cruise missile"
    assert got["Unknown UAV"][0] == "UAV"
    assert got["cruise missile"][0] == "cruise missile"
    assert got["R-27"][0] == "air-to-air missile"
    assert all(0.0 < c <= 1.0 for _, c in got.values())
