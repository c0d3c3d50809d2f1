"""Guess the weapon category of report model texts that match no catalog entry.

A multinomial naive Bayes model over word tokens, trained with Spark
aggregates on the catalog: each catalog row is a document (its model
name's words, labelled with its category), and each category name is a
document of its own words (so "Unknown UAV" or "Cruise missile" lean to
the category they name). Scoring joins a text's tokens with the token
counts (an equi-join on the token, no pairing of texts with classes) and
folds the per-class base terms in with an array expression over the
class list, which is as long as the number of categories.

For class c with N_c training tokens, vocabulary size V and smoothing a,
log P(c | doc) = log prior(c) + |doc| * (log a - log(N_c + a V))
                 + sum over doc tokens t seen with c of (log(n(t, c) + a) - log a).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.lookups import bounded_broadcast
from salvo.functions.text import clean

SMOOTHING = 0.1


def tokens(text: Column) -> Column:
    """Distinct lower-case runs of letters and runs of digits; no part of a text is left out."""
    return F.array_distinct(F.regexp_extract_all(F.lower(clean(text)), F.lit(r"(\p{L}+|\p{N}+)")))


def training_documents(catalog: DataFrame) -> DataFrame:
    """(category, tokens) documents from catalog model names and from the category names."""
    rows = catalog.select(clean("category").alias("category"), tokens(F.col("model")).alias("tokens")).where(
        F.col("category") != ""
    )
    names = rows.select("category").distinct().select("category", tokens(F.col("category")).alias("tokens"))
    return rows.unionByName(names)


def train(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Token counts per (token, category) and per-class base terms (category, log_prior, per_token)."""
    docs = training_documents(catalog)
    counts = (
        docs.select("category", F.explode("tokens").alias("token"))
        .groupBy("token", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    vocab = counts.select("token").distinct().agg(F.count(F.lit(1)).alias("v"))
    per_class = counts.groupBy("category").agg(F.sum("n").alias("n_tokens"))
    priors = docs.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
    total_docs = F.sum("docs").over(Window.partitionBy())
    base = (
        priors.join(per_class, "category", "left")
        .crossJoin(vocab)
        .select(
            "category",
            (F.log(F.col("docs")) - F.log(total_docs)).alias("log_prior"),
            (F.log(F.lit(SMOOTHING)) - F.log(F.coalesce("n_tokens", F.lit(0)) + F.lit(SMOOTHING) * F.col("v"))).alias(
                "per_token"
            ),
        )
    )
    weights = counts.select("token", "category", (F.log(F.col("n") + SMOOTHING) - F.log(F.lit(SMOOTHING))).alias("w"))
    return weights, base


def predict(texts: DataFrame, text_col: str, catalog: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` (posterior of the chosen class) to each text row."""
    weights, base = train(catalog)
    classes = base.agg(F.collect_list(F.struct(F.col("category").alias("c"), F.col("log_prior").alias("p"), F.col("per_token").alias("t"))).alias("_classes"))
    docs = texts.select(F.col(text_col).alias("_text"), tokens(F.col(text_col)).alias("_tokens")).distinct()
    matched = (
        docs.select("_text", F.explode("_tokens").alias("token"))
        .join(bounded_broadcast(weights), on="token")
        .groupBy("_text", "category")
        .agg(F.sum("w").alias("w"))
        .groupBy("_text")
        .agg(F.map_from_entries(F.collect_list(F.struct("category", "w"))).alias("_w"))
    )
    scored = docs.join(matched, on="_text", how="left").crossJoin(F.broadcast(classes)).select(
        "_text",
        F.transform(
            "_classes",
            lambda k: F.struct(
                (
                    k["p"]
                    + F.size("_tokens") * k["t"]
                    + F.coalesce(F.try_element_at(F.coalesce("_w", F.create_map().cast("map<string,double>")), k["c"]), F.lit(0.0))
                ).alias("score"),
                k["c"].alias("category"),
            ),
        ).alias("_scores"),
    )
    best = F.array_max("_scores")
    top = best["score"]
    evidence = F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s["score"] - top))
    result = scored.select(
        "_text",
        best["category"].alias("predicted_category"),
        (F.lit(1.0) / evidence).alias("confidence"),
    )
    return texts.join(result, texts[text_col] == result["_text"], "left").drop("_text")


def unmatched_model_category(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per unmatched model text: volume and the guessed category with its confidence."""
    unmatched = (
        silver.where(~F.col("weapon_reference_match") & (F.col("weapon_model") != ""))
        .groupBy("weapon_model")
        .agg(F.count(F.lit(1)).alias("attack_rows"), F.coalesce(F.sum("launched"), F.lit(0)).alias("launched_total"))
    )
    return predict(unmatched, "weapon_model", catalog).select(
        "weapon_model", "attack_rows", "launched_total", "predicted_category", "confidence"
    )
