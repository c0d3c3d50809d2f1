"""Mix sources to target weights by dealing exact block quotas to output shards."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents, text_udf, words_of
from salvo.session import stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 40
BLOCKS_PER_SHARD = 256
LEAST_BLOCKS = 64
SEED = 7


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share ``total`` by weight; no source gets more than ``max_repeats`` times its size.

    What a source can't take is shared among the others by weight, until none is above its limit.
    """
    out = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        scale = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * scale > max_repeats * sizes[i]}
        for i in full or open_:
            out[i] = float(max_repeats * sizes[i]) if full else weights[i] * scale
        total -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def drawn_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator) -> list[int]:
    """Blocks to draw, in order: the source in full as often as it fits the target, then some blocks of another pass.

    Each pass permutes the blocks anew. The last pass takes every block that still
    fits, so what is missing at the end is less than any block that was left.
    """
    whole = int(sizes.sum())
    passes = int(target // whole) if whole else 0
    drawn = [int(b) for _ in range(passes) for b in rng.permutation(len(sizes))]
    room = target - passes * whole
    for block in rng.permutation(len(sizes)):
        if 0 < sizes[block] <= room:
            drawn.append(int(block))
            room -= sizes[block]
    return drawn


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal each source's number of blocks to the shards, every shard getting equally many blocks.

    The shards are halved again and again; each half draws its blocks without
    replacement, so its counts by source are multivariate hypergeometric and
    all quotas are met exactly.
    """
    if shards == 1:
        return [quotas]
    left = shards // 2
    some = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(some, left, rng) + split_quotas(quotas - some, shards - left, rng)


def mix_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Which output shards receive each block of each source.

    ``sized`` has ``source, doc_id, size``. Returns ``source, source_size, target,
    blocks, block, shards``, one row per block, so at most
    ``shards * 256 + 64`` rows and 64 more for each source: the driver plans over
    blocks, not documents. The same rows and seed give the same plan.
    """
    spark = sized.sparkSession
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    goal = TOTAL_SHARE * sum(totals.values())
    wanted = dict(zip(names, targets([totals[n] for n in names], [weights[i % len(weights)] for i in range(len(names))], goal), strict=True))
    per_block = max(1, sum(totals.values()) // (shards * BLOCKS_PER_SHARD))
    blocks = {n: max(LEAST_BLOCKS, -(-totals[n] // per_block)) for n in names}
    rows = [(n, totals[n], wanted[n], blocks[n]) for n in names]
    sources = spark.createDataFrame(rows, "source string, source_size long, target double, blocks int")

    of_block = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select(
        sources["source"], block_of(F.col("blocks")).alias("block"), "size"
    )
    sizes = {n: np.zeros(blocks[n], np.int64) for n in names}
    for r in of_block.groupBy("source", "block").agg(F.sum("size").alias("size")).collect():
        sizes[r["source"]][r["block"]] = r["size"]

    rng = np.random.default_rng(seed)
    drawn = {n: drawn_blocks(sizes[n], wanted[n], rng) for n in names}
    dealt = split_quotas(np.array([len(drawn[n]) for n in names], np.int64), shards, rng) if names else []
    given = defaultdict(list)
    taken = dict.fromkeys(names, 0)
    for shard, quotas in enumerate(dealt):
        for n, quota in zip(names, quotas, strict=True):
            for block in drawn[n][taken[n] : taken[n] + int(quota)]:
                given[n, block].append(shard)
            taken[n] += int(quota)
    plan = [(*row, b, given[row[0], b]) for row in rows for b in range(row[3])]
    return spark.createDataFrame(plan, "source string, source_size long, target double, blocks int, block int, shards array<int>")


def block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with the plan of its block."""
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.col("source").cast("string").alias("from"))
    sources = plan.select("source", "blocks").distinct().withColumnRenamed("source", "of")
    keyed = keyed.join(F.broadcast(sources), keyed["from"].eqNullSafe(sources["of"])).withColumn("at", block_of(F.col("blocks")))
    here = keyed["of"].eqNullSafe(plan["source"]) & (keyed["at"] == plan["block"])
    return keyed.join(F.broadcast(plan.drop("blocks")), here).select("row", "source_size", "target", "shards")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document, its size being its number of words."""
    words = text_udf(lambda text: len(words_of(text)), "long")
    return stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), words("text").alias("size")), "sized")


def mix_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mixed corpus: documents of over-weighted sources up to twice, of others in part, all columns kept.

    Rows come shuffled: sorted by output shard and, within it, by a hash. Spark cuts the
    sorted rows into ranges of equal size, so large shards are written by many tasks. Sources weigh 5, 2, 1, repeating in name order with null last. A null
    or empty text has size 0 and follows its block. Repeated rows share a block.
    An empty table stays empty.
    """
    dealt = planned(docs, mix_plan(sized_documents(docs), shards=shards)).select("row", F.explode("shards").alias("to"))
    return dealt.orderBy("to", F.xxhash64("row.doc_id", "to")).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sized = sized_documents(documents(spark, folder))
    return planned(sized, mix_plan(sized)).select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.size("shards")).alias("taken")
    )
