"""Quality measures against plain counting, and verdicts on made-up texts."""

from __future__ import annotations

import os
import random
import re
import string

from pyspark.sql import functions as F

from salvo.llm import compression_rules
from salvo.llm.compression_rules import measure

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    repeats = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w), repeats, len(inside)


def test_measures_match_plain_counts(corpus, no_documents):
    rows = compression_rules.with_quality_rules(corpus).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        if len(r["row"]["text"] or "") < 5000:
            assert tuple(r[1:6]) == plain_measures(r["row"]["text"])
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    assert compression_rules.with_quality_rules(no_documents).count() == 0
    assert measure("a b a b a # |x|\n\n\x0b\n|x|\n|x|")[:5] == plain_measures("a b a b a # |x|\n\n\x0b\n|x|\n|x|")


def test_random_and_repetitive_stretches_fail():
    rng = random.Random(9)
    syllables = [a + b for a in "bdklmnrst" for b in "aeiou"]
    prose = " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(3000))
    noise = "".join(rng.choices(string.printable[:94], k=6000))
    assert measure(prose)[-1] and measure(prose[:400])[-1] and measure(prose[:5000])[-1]
    assert not measure(prose + " again and again" * 400)[-1]
    assert not measure(prose + " " + noise)[-1]
    assert not measure(noise)[-1]


def test_limits_tell_bad_texts_from_good_ones(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    ruled = compression_rules.document_quality_rules(spark, folder).where("not base_failed")
    known = ruled.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null")
    rejected = {r["quality"]: r["share"] for r in known.groupBy("quality").agg(F.avg((~F.col("kept")).cast("int")).alias("share")).collect()}
    assert rejected[1] < 0.005 and rejected[0] > 0.4
