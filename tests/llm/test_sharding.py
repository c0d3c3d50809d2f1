"""Shards: smallest capacity by exhaustive search, whole groups, gapless slots."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from salvo.llm import sharding


def runs(sizes, cuts):
    return [sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True)]


def test_cuts_reach_the_smallest_largest_shard():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 10))]
        shards = rng.randrange(1, 5)
        got = runs(sizes, sharding.minimax_cuts(sizes, shards))
        best = min(max(runs(sizes, cuts)) for cuts in combinations(sorted([*range(len(sizes) + 1)] * shards), shards - 1))
        assert len(got) == shards and max(got) == best


def placed(docs, shards=5):
    return sharding.shard_documents(docs, sharding.text_size(), F.col("text"), shards).collect()


def test_slots_are_gapless_and_small_groups_stay_whole(corpus):
    rows = placed(corpus)
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in corpus.collect())
    slots, shards_of = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        shards_of[r["text"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(5))
    assert max(map(len, shards_of.values())) == 1


def test_a_text_that_makes_up_most_rows_is_spread(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).otherwise("copy").alias("text"))
    sizes = Counter()
    for r in placed(docs, 10):
        sizes[r["shard"]] += len(r["text"]) + 16
    assert len(sizes) == 10 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_many_small_rows_of_one_text_are_numbered_in_several_tasks(spark):
    text = F.when(F.col("id") % 3 > 0, F.rpad(F.col("id").cast("string"), 2000, "x"))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        rows = sharding.shard_documents(docs, sharding.text_size(), F.col("text"), 10).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce)
    assert max(Counter(r["task"] for r in rows).values()) < len(rows) / 4
    assert len({r["shard"] for r in rows if r["text"] is None}) == 1
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(no_documents):
    assert placed(no_documents) == []
