"""All stages of the corpus pipeline on the given documents and a few rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    passage = max((r["text"] or "" for r in benchmark.collect()), key=len)
    text = docs.where("lang = 'en' and length(text) between 300 and 900").agg(F.min_by("text", "doc_id")).first()[0]
    greek = "Η γρήγορη αλεπού πηδάει πάνω από τον τεμπέλη σκύλο κάθε πρωί στο χωριό. " * 5
    made = [(10**9, greek), (10**9 + 1, text), (10**9 + 1, text), (10**9 + 2, f"{text} {passage}"), (10**9 + 3, None), (10**9 + 4, "")]
    rows = spark.createDataFrame(made, "doc_id long, text string").withColumn("source", F.lit("made up"))
    docs.unionByName(rows, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in kept.select("doc_id").distinct().collect()}
    assert len(ids) > 50 and not ids & {10**9, 10**9 + 1, 10**9 + 2}


def test_empty_table(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
