"""Shards of nearly equal size, cut between ordered groups of equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salvo.llm.common import documents
from salvo.session import stored

SHARDS = 40
ROW_OVERHEAD = 16
BUCKETS = 1 << 16
PARTS = 1 << 10


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Smallest shard capacity that holds the ordered sizes in ``shards`` contiguous runs.

    ``ends`` has 0 and the running sums of the sizes. Filling each shard as far
    as it goes tells whether a capacity is enough; bisection finds the smallest.
    """

    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(ends) - 1

    largest = max((b - a for a, b in zip(ends, ends[1:], strict=False)), default=0)
    low, high = max(largest, -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... start among the ordered sizes, so that the largest shard is as small as can be.

    Many cuts reach the smallest capacity; of those, each shard takes the one
    nearest to an even share of what is left, so that no last shard starves.
    """
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(ends, shards)
    earliest = [len(sizes)]
    while len(earliest) < shards:
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts = [0]
    for left, least in zip(range(shards, 1, -1), earliest[:0:-1], strict=True):
        start = ends[cuts[-1]]
        even = start + (ends[-1] - start) / left
        nearest = bisect_left(ends, even)
        nearest -= nearest > cuts[-1] and even - ends[nearest - 1] < ends[nearest] - even
        most = bisect_right(ends, start + capacity) - 1
        cuts.append(min(max(nearest, least, cuts[-1]), most))
    return cuts[1:]


def shard_documents(docs: DataFrame, size: Column, group: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows are ordered by the hash of their group in 65,536 buckets, and cut
    between buckets into ``shards`` runs whose largest is as small as possible.
    Rows of one group stay together, unless the group alone outweighs an average
    shard: such a group is dealt into 1,023 parts by doc_id, so a text that makes
    up a third of the corpus is spread evenly. A group of many small rows stays in
    its shard, but its slots are counted in pieces by doc_id, so no task has to
    sort them all. The driver sees only the bucket
    sizes, whose number does not depend on the corpus.

    Null texts form a group of their own, repeated rows get a slot each, and columns named ``shard`` or ``slot`` are replaced. With fewer
    groups than shards some shards stay empty.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), size.cast("long").alias("size"), F.xxhash64(group).alias("group")
    ).withColumn("bucket", F.pmod("group", F.lit(BUCKETS)))
    sizes = keyed.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    average = sum(r["size"] for r in sizes) / shards
    heavy = [r["bucket"] for r in sizes if r["size"] > average]
    split = []
    if heavy:
        groups = keyed.where(F.col("bucket").isin(heavy)).groupBy("group").agg(F.sum("size").alias("size"))
        split = [r["group"] for r in groups.where(F.col("size") > average).collect()]
    part = F.when(F.col("group").isin(split), 1 + F.pmod(F.xxhash64("row.doc_id"), F.lit(PARTS - 1))).otherwise(F.lit(0))
    average_rows = sum(r["rows"] for r in sizes) / shards
    crowded = [r["bucket"] for r in sizes if r["rows"] > average_rows]
    piece = F.when(F.col("bucket").isin(crowded) & (part == 0), F.pmod(F.xxhash64("row.doc_id"), F.lit(PARTS))).otherwise(F.lit(0))
    keyed = keyed.withColumn("unit", F.col("bucket") * PARTS + part).withColumn("piece", piece)

    pieces = stored(keyed.groupBy("unit", "piece").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "shard-pieces")
    ordered = sorted(pieces.groupBy("unit").agg(F.sum("size").alias("size")).collect())
    starts = [ordered[i]["unit"] if i < len(ordered) else BUCKETS * PARTS for i in minimax_cuts([r["size"] for r in ordered], shards)]
    started = F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda start: start <= F.col("unit"))
    earlier = Window.partitionBy("shard").orderBy("unit", "piece").rowsBetween(Window.unboundedPreceding, -1)
    places = pieces.withColumn("shard", F.size(started)).select(
        "unit", "piece", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_slot")
    )
    within = Window.partitionBy("unit", "piece").orderBy("row.doc_id", "group")
    return (
        keyed.join(F.broadcast(places), ["unit", "piece"])
        .withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
        .select("row.*", "shard", "slot")
    )


def text_size() -> Column:
    """Bytes a document takes in a shard: its UTF-8 text and a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shards of nearly equal bytes, with size and checksum of its text."""
    sized = documents(spark, folder).select(
        "doc_id",
        text_size().cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = shard_documents(stored(sized, "sized"), F.col("size"), F.col("text_hash"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
