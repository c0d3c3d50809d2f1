"""Toxicity of texts by gradient-boosted trees over dense features, with calibrated scores."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents, text_udf
from salvo.session import stored
from salvo.sources.tables import read_table

# Words that insult, belittle or threaten a person, in the languages of the corpus.
INSULTS = frozenset(
    """
    airhead bastard bastards bitch bitches brainless clown clowns coward cowards creep cretin crybaby degenerate
    dickhead dimwit dipshit douchebag dumb dumbass dummy dunce fool fools freak freaks idiot idiotic idiots imbecile
    imbeciles jackass jerk jerks liar liars loser losers lowlife lunatic maggot moron moronic morons nitwit parasite
    parasites psycho retard retarded scum scumbag simpleton slut stupid sucker twat twit vermin wanker weirdo whore
    arschloch depp dummkopf hurensohn idioten missgeburt schlampe trottel vollidiot wichser
    abruti connard connasse crétin débile enculé imbécile ordure salaud salope
    cabrón capullo estúpido estúpida gilipollas idiota imbécil maricón pendejo subnormal
    """.split()
)
CONTEMPT = frozenset(
    """
    asshole crap damn despicable disgrace disgusting filth filthy fuck fucked fucker fucking garbage gross hate
    hideous horrible kill laughable pathetic repulsive revolting shit shitty shut sickening trash trashy ugly useless
    vile worthless ekelhaft erbärmlich scheiße wertlos dégueulasse merde minable pathétique asqueroso basura mierda patético
    """.split()
)
SECOND_PERSON = frozenset(
    """
    you your yours yourself youre you're you'll u ur du dich dir dein deine ihr euch
    tu te toi ton ta vous votre ti tú usted ustedes vosotros
    """.split()
)
LOOKALIKES = str.maketrans("013457@$!|+", "oieastasiit")
EDGES = "\"'`.,;:!?()[]{}<>*#_~-…«»“”‘’¡¿"
REPEATED = re.compile(r"(.)\1{2,}")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
NEAR = 4

FEATURES = (
    "words", "insults", "contempt", "learned_hits", "distinct_hits", "hits_a_word", "hits_near_second_person",
    "second_person_a_word", "capitals", "shouted_words", "exclamations", "questions", "marks_in_a_row", "disguised_hits",
)
ROUNDS, DEPTH, STEP = 20, 3, 0.2
THRESHOLD = 0.5
MOST_TRAINING_ROWS = 20_000
LEARNING_TASKS = 4
SHORTEST_BEGINNING, LONGEST_BEGINNING = 3, 10
LEAST_TEXTS, LEAST_SHARE, LEAST_ODDS = 5, 0.005, 3.0


def beginnings(word: str) -> list[str]:
    """The first three to ten letters of a word; a shorter length stands for the whole word and is marked by its end."""
    return [word[:k] for k in range(SHORTEST_BEGINNING, min(len(word), LONGEST_BEGINNING) + 1)] + [word + "$"]


def text_beginnings(text: str | None) -> list[str]:
    words = {token.strip(EDGES) for token in (text or "").lower().split()}
    return list({b for word in words if word for b in beginnings(word)})


def lexicon_word(token: str) -> tuple[str, bool]:
    """The word a token stands for, and whether it was disguised: ``1d1ot!`` and ``stuuupid`` are read as words."""
    plain = token.strip(EDGES)
    if plain in INSULTS or plain in CONTEMPT or plain.isalpha() and not REPEATED.search(plain):
        return plain, False
    letters = REPEATED.sub(r"\1", re.sub(r"[^\w]|_", "", token.strip(EDGES).translate(LOOKALIKES)))
    return (letters, True) if letters in INSULTS or letters in CONTEMPT else (plain, False)


def features(text: str | None, learned: frozenset[str] = frozenset()) -> list[float]:
    """Measures of a whole text in the order of ``FEATURES``; all zero if it has no words.

    Hits are words of the lexicons, disguised ones included, and words with a ``learned`` beginning.
    """
    tokens = (text or "").split()
    if not tokens:
        return [0.0] * len(FEATURES)
    lowered = text.lower().split()
    n, chars = len(tokens), len(text)
    kinds, disguised = {}, set()
    distinct = set(lowered)
    for token in distinct:
        word, hidden = lexicon_word(token)
        if word in INSULTS or word in CONTEMPT:
            kinds[token] = "insult" if word in INSULTS else "contempt"
            if hidden:
                disguised.add(token)
        elif not learned.isdisjoint(beginnings(word)):
            kinds[token] = "learned"
    at = [i for i, token in enumerate(lowered) if token in kinds] if kinds else []
    found = [kinds[lowered[i]] for i in at]
    second = {t for t in distinct if t.strip(EDGES) in SECOND_PERSON}
    near = sum(not second.isdisjoint(lowered[max(0, i - NEAR) : i + NEAR + 1]) for i in at) if second else 0
    return [
        math.log1p(n),
        float(found.count("insult")),
        float(found.count("contempt")),
        float(found.count("learned")),
        float(len(kinds)),
        len(at) / n,
        float(near),
        sum(t in second for t in lowered) / n if second else 0.0,
        len(CAPITAL.findall(text)) / chars,
        sum(t.isupper() and len(t) > 1 for t in tokens) / n,
        text.count("!") / n,
        text.count("?") / n,
        (text.count("!!") + text.count("??") + text.count("?!")) / n,
        float(sum(lowered[i] in disguised for i in at)) if disguised else 0.0,
    ]


def fold() -> Column:
    """One of five folds by a checksum of the id: 0 is never learned from, 1 calibrates, the rest trains."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(1))


@dataclass
class ToxicityModel:
    """Learned word beginnings, boosted trees over the features, and the isotonic curve that turns their scores into chances.

    Without trees every text scores ``rate``.
    """

    rate: float
    learned: frozenset[str] = frozenset()
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None

    def measured(self, docs: DataFrame) -> DataFrame:
        measure = text_udf(partial(features, learned=self.learned), "array<double>")
        return docs.withColumn("features", array_to_vector(measure("text"))).drop("text")

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` of every row."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.rate).alias("score"))
        raw = self.trees.transform(self.measured(docs.select("doc_id", "text")))
        if self.curve is None:
            return raw.select("doc_id", F.element_at(vector_to_array("probability"), 2).alias("score"))
        return self.curve.transform(raw.drop("prediction")).select("doc_id", F.col("prediction").alias("score"))


def toxic_beginnings(examples: DataFrame) -> frozenset[str]:
    """Word beginnings that toxic texts have far more often than others; exact copies of a text count once.

    They extend the lexicons to words of any language that the labelled texts show to be insults.
    """
    texts = examples.dropDuplicates(["text", "toxic"])
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    words = texts.select("toxic", F.explode(text_udf(text_beginnings, "array<string>")("text")).alias("beginning"))
    counts = words.groupBy("beginning").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    telling = counts.where((F.col("t") >= max(LEAST_TEXTS, LEAST_SHARE * toxic)) & (odds >= LEAST_ODDS))
    return frozenset(r["beginning"] for r in telling.select("beginning").collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> ToxicityModel:
    """Fit beginnings and trees to the labelled texts of the training folds, and the curve to those of the calibration fold.

    Of more than ``most_rows`` labels, those with the smallest hash of the id are
    used: a fixed random sample, which bounds the work of learning. Null labels and
    labels of unknown documents are skipped. With no labels of both kinds to learn from
    there are no trees, and the score is the share of toxic labels (0.5 if there are none).
    """
    known = labels.where("toxic is not null and doc_id is not null").where(fold() != 0)
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(most_rows)
    chosen = F.broadcast(chosen.select("doc_id", F.col("toxic").cast("double").alias("toxic"), fold().alias("fold")))
    examples = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-examples")
    parts = F.when(F.col("fold") == 1, "curve").otherwise("trees").alias("part")
    counts = {(r["part"], r["toxic"]): r["count"] for r in examples.groupBy(parts, "toxic").count().collect()}
    total = sum(counts.values())
    rate = sum(n for (_, toxic), n in counts.items() if toxic) / total if total else 0.5
    model = ToxicityModel(rate)
    if not (counts.get(("trees", 0.0)) and counts.get(("trees", 1.0))):
        return model
    model.learned = toxic_beginnings(examples.where("fold > 1"))
    rows = stored(model.measured(examples), "toxicity-features").coalesce(LEARNING_TASKS)
    boosting = GBTClassifier(labelCol="toxic", maxIter=ROUNDS, maxDepth=DEPTH, stepSize=STEP, minInstancesPerNode=5, seed=7)
    model.trees = boosting.fit(rows.where("fold > 1"))
    if counts.get(("curve", 0.0)) and counts.get(("curve", 1.0)):
        curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="toxic")
        model.curve = curve.fit(model.trees.transform(rows.where("fold = 1")).drop("prediction"))
    return model


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of every row: the chance that its text is toxic, learned from ``labels``.

    Null and blank texts score as a text without words; repeated rows stay, each
    with its score; null ids are scored and never learned from. An empty table
    gives an empty result.
    """
    return learn_toxicity(docs, labels).score(docs)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    scored = with_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))
    return scored.select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
