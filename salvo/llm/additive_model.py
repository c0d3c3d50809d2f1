"""Text quality by an additive model of lookup tables with pairwise interactions."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents, text_udf
from salvo.sources.tables import read_table

FEATURES = (
    "words", "characters_a_word", "upper", "digits", "symbols", "marks", "bars", "distinct_words",
    "top_word", "same_as_before", "repeated_lines", "words_a_line", "stops", "long_words", "outside_ascii",
)
UPPER, DIGIT, SYMBOL = re.compile(r"[A-Z]"), re.compile(r"[0-9]"), re.compile(r"[#$%&*<>@\\^_`{}~=+]")
MARK, STOP, OTHER = re.compile(r"[!?;:\"'()\[\]-]"), re.compile(r"[.,]"), re.compile(r"[^\x00-\x7f]")
BINS = 24
PAIR_BINS = 6
PAIRS = 6
ROUNDS = 60
LEAVES = 4
RATE = 0.2
SHRINK = 5.0
MOST_TRAINING_ROWS = 50_000
THRESHOLD = 0.3


def features(text: str | None) -> list[float]:
    """Measures of a whole text, in the order of ``FEATURES``; all zero if it has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars, times = len(words), len(text), Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]

    def share(pattern: re.Pattern) -> float:
        return len(pattern.findall(text)) / chars

    return [
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        share(UPPER),
        share(DIGIT),
        share(SYMBOL),
        share(MARK),
        text.count("|") / n,
        len(times) / n,
        max(times.values()) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        float(np.log1p(n / max(1, len(lines)))),
        len(STOP.findall(text)) / n,
        sum(len(w) > 12 for w in words) / n,
        share(OTHER),
    ]


def shallow_tree(gradients: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Step values along ordered bins: the bins are split at the best place until there are ``LEAVES`` runs."""

    def gain(a: int, b: int) -> float:
        return gradients[a:b].sum() ** 2 / (weights[a:b].sum() + SHRINK)

    runs = [(0, len(gradients))]
    while len(runs) < LEAVES:
        options = [(gain(a, m) + gain(m, b) - gain(a, b), a, m, b) for a, b in runs for m in range(a + 1, b)]
        if not options or (best := max(options))[0] <= 1e-9:
            break
        _, a, middle, b = best
        runs.remove((a, b))
        runs += [(a, middle), (middle, b)]
    step = np.zeros(len(gradients))
    for a, b in runs:
        step[a:b] = gradients[a:b].sum() / (weights[a:b].sum() + SHRINK)
    return step


@dataclass
class AdditiveModel:
    """Log-odds as a sum of one table value per feature and one per chosen pair of features."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features, by adding up table values."""
        odds = np.full(len(rows), self.base)
        if self.edges:
            bins = self.bins(rows)
            for k, table in enumerate(self.tables):
                odds += table[bins[:, k]]
            for (a, b), table in self.pairs.items():
                odds += table[coarse(bins[:, a]), coarse(bins[:, b])]
        return 1 / (1 + np.exp(-odds))

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Boost one shallow tree per feature in turn, round after round, then the same for the most telling pairs.

        With no rows the model knows nothing and scores 0.5 everywhere.
        """
        if not len(rows):
            return self
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        self.edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(rows.shape[1])]
        self.tables = [np.zeros(BINS) for _ in self.edges]
        bins, odds = self.bins(rows), np.full(len(rows), self.base)
        for _ in range(ROUNDS):
            for k, table in enumerate(self.tables):
                step = RATE * shallow_tree(*_sums(bins[:, k], BINS, odds, labels))
                table += step
                odds += step[bins[:, k]]
        grids = {pair: coarse(bins[:, pair[0]]) * PAIR_BINS + coarse(bins[:, pair[1]]) for pair in combinations(range(len(self.edges)), 2)}
        gains = {}
        for pair, cells in grids.items():
            gradients, weights = _sums(cells, PAIR_BINS**2, odds, labels)
            gains[pair] = (gradients**2 / (weights + SHRINK)).sum()
        chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
        self.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
        for _ in range(ROUNDS):
            for pair, table in self.pairs.items():
                step = RATE * _pair_tree(*(s.reshape(PAIR_BINS, PAIR_BINS) for s in _sums(grids[pair], PAIR_BINS**2, odds, labels)))
                table += step
                odds += step.ravel()[grids[pair]]
        return self


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _sums(bins: np.ndarray, n: int, odds: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log-likelihood, added up by bin."""
    chance = 1 / (1 + np.exp(-odds))
    return np.bincount(bins, labels - chance, n), np.bincount(bins, chance * (1 - chance), n)


def _pair_tree(gradients: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Split the first feature once where it helps most, then let each side split the second."""

    def sides(middle: int) -> tuple[np.ndarray, float]:
        step, gain = np.zeros_like(gradients), 0.0
        for part in (slice(0, middle), slice(middle, None)):
            g, w = gradients[part].sum(axis=0), weights[part].sum(axis=0)
            step[part] = shallow_tree(g, w)
            gain += float((g * step[part][0]).sum())
        return step, gain

    return max(map(sides, range(1, len(gradients))), key=lambda found: found[1])[0]


def measured(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_udf(features, "array<double>")("text").alias("features"))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to labelled documents that aren't held out.

    Of more than ``most_rows`` labels, those with the smallest hash of the id are
    used: a fixed random sample, which bounds what the driver fits on. Null labels
    are skipped.
    """
    known = labels.where("quality is not null and doc_id is not null").where(~held_out()).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(most_rows)
    rows = measured(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).join(F.broadcast(chosen), "doc_id")
    found = rows.orderBy("doc_id", "quality").collect()
    table = np.array([r["features"] for r in found], float).reshape(-1, len(FEATURES))
    return AdditiveModel().fit(table, np.array([r["quality"] for r in found], float))


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of every row: the chance that its text is of good quality; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.array(rows.tolist(), float).reshape(-1, len(FEATURES))))

    return measured(docs).select("doc_id", score("features").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = documents(spark, folder)
    scored = with_quality(docs, learn_quality(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
