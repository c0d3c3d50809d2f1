"""The additive model on made-up tables, and held-out accuracy on the corpus."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from salvo.llm import additive_model
from salvo.llm.additive_model import AdditiveModel


def test_learns_single_effects_and_an_interaction():
    rng = np.random.default_rng(3)
    rows = rng.random((6000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = AdditiveModel().fit(rows[:4000], labels[:4000])
    assert (0, 1) in model.pairs
    assert ((model.scores(rows[4000:]) > 0.5) == labels[4000:]).mean() > 0.95


def test_odd_rows(spark, corpus, no_documents):
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(60)], "doc_id long, quality int")
    model = additive_model.learn_quality(corpus, labels)
    rows = additive_model.with_quality(corpus, model).collect()
    assert len(rows) == corpus.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert additive_model.with_quality(no_documents, model).count() == 0
    unlearned = additive_model.learn_quality(corpus, labels.limit(0))
    assert {r["score"] for r in additive_model.with_quality(corpus, unlearned).collect()} == {0.5}


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = additive_model.document_quality(spark, folder).where("held_out")
    right = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null")
    by_label = right.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right"))
    found = {r["quality"]: r["right"] for r in by_label.collect()}
    print(found)
    assert found[1] > 0.97 and found[0] > 0.8
