"""Toxicity scores: features on made-up words, odd rows, and held-out accuracy on the corpus."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from salvo.llm import toxicity
from salvo.llm.toxicity import FEATURES, features
from tests.llm.conftest import COLUMNS, invented


def measured(text, **learned):
    return dict(zip(FEATURES, features(text, **learned), strict=True))


def test_features_see_disguised_words_and_who_is_meant():
    """The insults are made up for the test."""
    plain = measured("what you said is fine")
    assert plain["insults"] == plain["distinct_hits"] == 0 and plain["second_person_a_word"] == 0.2
    rude = measured("You 1d1ot, you are a stuuupid sad old CLOWN!!")
    assert (rude["insults"], rude["disguised_hits"], rude["hits_near_second_person"]) == (3, 2, 2)
    assert measured("zorbling zorblify fine", learned=frozenset(["zorbl"]))["learned_hits"] == 2
    assert features(None) == features(" \n") == [0.0] * len(FEATURES)


def test_learns_insults_of_an_unknown_language(spark):
    """Made-up texts; toxic ones hold words that begin with an invented stem."""
    rng = random.Random(2)
    rows = []
    for i in range(700):
        words = invented(rng, 60).split()
        if toxic := i % 4 == 0:
            words[5:5] = [f"grunzl{rng.choice('aeiou')}{rng.choice('nrst')}" for _ in range(3)]
        rows.append((i, " ".join(words), int(toxic)))
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.with_toxicity(rows.drop("toxic"), rows).join(rows, "doc_id").where(toxicity.fold() == 0)
    wrong = scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count()
    assert scored.count() > 100 and wrong == 0


def test_odd_rows(spark, corpus, no_documents):
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(60)], "doc_id long, toxic int")
    odd = corpus.unionByName(spark.createDataFrame([(None, "x", None, None, None, None)] * 2, COLUMNS))
    model = toxicity.learn_toxicity(odd, labels)
    rows = model.score(odd).collect()
    assert len(rows) == odd.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert model.score(no_documents).count() == 0
    assert toxicity.learn_toxicity(odd, labels.limit(0)).rate == 0.5
    one_kind = toxicity.with_toxicity(odd, labels.withColumn("toxic", F.lit(0)))
    assert {r["score"] for r in one_kind.collect()} == {0.0}


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder).where("held_out")
    known = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null")
    right = known.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("right"))
    found = {r["toxic"]: r["right"] for r in right.collect()}
    assert found[1] > 0.88 and found[0] > 0.985
