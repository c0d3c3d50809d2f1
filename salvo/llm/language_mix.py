"""Languages of a document as a mixture, inferred by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents, text_udf

BUCKETS = 1 << 14
SMOOTHING = 0.5
STEPS = 12
PENALTY = 4.0
UNKNOWN = "und"
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all byte trigrams of the lower-cased words, spaces at word ends included."""
    squeezed = b" ".join([b"", *text.lower().encode().translate(LETTERS).split(), b""])
    codes = np.frombuffer(squeezed, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    return ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> np.uint32(18)

# Least part of a text whose trigrams must be usual in its languages. Unknown languages reach a fifth,
# very short texts in known ones a half.
LEAST_SHARE = 0.4


class LanguageModel:
    """Trigram distributions of the known languages."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        smooth = np.array([counts[k] + SMOOTHING for k in self.languages]).reshape(len(counts), BUCKETS)
        self.chances = smooth / smooth.sum(axis=1, keepdims=True)

    def infer(self, text: str | None) -> dict[str, float]:
        """Share of each language in the text; empty if it has no letters or no language is known.

        Expectation-maximisation over all languages ranks them. Then the best one,
        the best two and so on are fitted by themselves; a further language stays
        only if it lifts the log-likelihood by more than ``PENALTY`` times the
        logarithm of the number of trigrams.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return {}
        grams = np.bincount(ngram_buckets(text), minlength=BUCKETS)
        seen = np.flatnonzero(grams)
        counts, chances = grams[seen].astype(float), self.chances[:, seen]
        shares, _ = _expectation_maximisation(chances, counts)
        order = np.argsort(-shares, kind="stable")
        best = {self.languages[order[0]]: 1.0}
        likelihood = counts @ np.log(chances[order[0]])
        for n in range(2, len(order) + 1):
            shares, more = _expectation_maximisation(chances[order[:n]], counts)
            if more - likelihood <= PENALTY * np.log(counts.sum() + 1):
                break
            best = {self.languages[k]: float(s) for k, s in zip(order[:n], shares, strict=True)}
            likelihood = more
        return best

    def recognises(self, text: str | None, least_share: float) -> bool:
        """Whether the known languages make up at least ``least_share`` of the text.

        Inferred shares always add up to one, also where a text is in no known language.
        So the text counts by its trigrams: those that are more frequent in one of the
        inferred languages than in random text.
        """
        shares = self.infer(text)
        if not shares:
            return False
        found = self.chances[[self.languages.index(k) for k in shares]]
        return bool((found.max(axis=0)[ngram_buckets(text)] > 1 / BUCKETS).mean() >= least_share)


def _expectation_maximisation(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the distributions, and the log-likelihood they reach."""
    shares = np.full(len(chances), 1 / len(chances))
    for _ in range(STEPS):
        shares = shares * (chances @ (counts / (shares @ chances))) / counts.sum()
    return shares, float(counts @ np.log(shares @ chances))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every row of ``text, lang`` by language; rows with a null in either are skipped."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                grams = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                totals[lang] = totals[lang] + grams if lang in totals else grams
        for lang, grams in totals.items():
            seen = np.flatnonzero(grams)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": grams[seen]})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for lang, bucket, n in counted.collect():
        counts.setdefault(lang, np.zeros(BUCKETS))[bucket] = n
    return LanguageModel(counts)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, that languages are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row as struct ``row`` with ``shares``, a map from language to its share of the text.

    Null texts, and texts without letters, have an empty map.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    infer = text_udf(lambda text: shared.value.infer(text), "map<string,double>")
    return docs.select(F.struct("*").alias("row")).withColumn("shares", infer("row.text"))


def main_language() -> tuple[Column, Column]:
    """The language with the largest share (ties: first by name) and that share."""
    ranked = F.array_sort(F.transform(F.map_entries("shares"), lambda e: F.struct((-e["value"]).alias("share"), e["key"].alias("lang"))))
    first = F.get(ranked, F.lit(0))
    return F.coalesce(first["lang"], F.lit(UNKNOWN)), F.least(F.coalesce(-first["share"], F.lit(0.0)), F.lit(1.0))


def in_a_known_language(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents of which known languages, one or several, make up at least ``least_share``; the others have no usable language."""
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(~held_out())))
    recognised = text_udf(lambda text: model.value.recognises(text, least_share), "boolean")
    return docs.where(recognised("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document with its share, and all languages found in it."""
    docs = documents(spark, folder)
    lang, share = main_language()
    return with_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out()))).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), lang.alias("lang_pred"), share.alias("score"), "shares"
    )
