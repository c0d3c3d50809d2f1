"""Language shares on made-up languages, and held-out accuracy on the corpus."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salvo.llm import language_mix


@pytest.fixture(scope="module")
def speak():
    """Two invented languages with syllables of their own."""
    rng = random.Random(6)
    syllables = {"aa": ["lo", "mi", "ra", "te"], "bb": ["kru", "gz", "ört", "pf"], "cc": ["shu", "ynn", "ve", "dox"]}
    return lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark, speak):
    rows = [(i, speak(lang, 50), lang) for i in range(20) for lang in ("aa", "bb")] + [(90, None, "aa"), (91, speak("aa", 5), None)]
    return language_mix.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_pure_and_mixed_texts(model, speak):
    assert model.infer(speak("aa", 30)) == {"aa": 1.0}
    assert list(model.infer(speak("bb", 3).upper())) == ["bb"]
    mixed = model.infer(speak("aa", 30) + ". " + speak("bb", 90))
    assert set(mixed) == {"aa", "bb"} and 0.5 < mixed["bb"] < 0.9
    assert sum(mixed.values()) == pytest.approx(1)


def test_texts_without_letters(model, corpus, no_documents):
    assert model.infer(None) == model.infer("") == model.infer("12 – 34 ...") == {}
    lang, share = language_mix.main_language()
    rows = language_mix.with_languages(corpus, model).select("row.text", lang.alias("lang"), share.alias("share")).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        assert (r["lang"] == "und") == (not r["text"] or not any(map(str.isalpha, r["text"])))
        assert 0 <= r["share"] <= 1
    assert language_mix.in_a_known_language(no_documents).count() == 0


def test_clean_texts_in_three_languages_stay(spark, speak):
    rows = [(i, speak(lang, 50), lang) for i in range(60) for lang in ("aa", "bb", "cc")]
    notice = f"{speak('aa', 40)}. {speak('bb', 30)}. {speak('cc', 30)}."
    rows += [(1000, notice, None), (1001, "12 34", None), (1002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    shares = language_mix.learn_languages(docs).infer(notice)
    assert len(shares) == 3 and max(shares.values()) < 0.5
    kept = language_mix.in_a_known_language(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.where("doc_id >= 1000").collect()} == {1000}


def test_a_mostly_unknown_text_is_not_recognised_by_bits_of_three_languages(speak):
    counts = {lang: np.bincount(language_mix.ngram_buckets(speak(lang, 3000)), minlength=language_mix.BUCKETS) for lang in ("aa", "bb", "cc")}
    model = language_mix.LanguageModel({lang: n * 50_000 / n.sum() for lang, n in counts.items()})
    known = " ".join(speak(lang, 15) for lang in counts)
    rng = random.Random(8)
    unknown = " ".join("".join(rng.choices("αβγδεζηθικλμνξο", k=6)) for _ in range(100))
    assert max(model.infer(f"{known} {unknown}").values()) < 0.5
    assert model.recognises(known, 0.5) and not model.recognises(f"{known} {unknown}", 0.5)
    assert model.infer(unknown) and not model.recognises(unknown, language_mix.LEAST_SHARE)


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = language_mix.document_languages(spark, folder).where("held_out")
    right = found.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
