"""Hard negatives for contrastive training, from exact inner products of whole-number vectors."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.llm.common import text_udf
from salvo.session import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOW_PERCENT, HIGH_PERCENT = 50, 95
GROUP = 8
CANDIDATE_ROWS, ANCHOR_ROWS, TILE_ROWS = 2048, 512, 256
LARGEST = 1 << 23
BLOCK = "number long, ids binary, labels binary, data binary"
PARTNER = "array<struct<anchor_id:long,positive_id:long,positive_score:long>>"
TRIPLE = "array<struct<anchor_id:long,positive_id:long,positive_score:long,negative_id:long,negative_score:long>>"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the usable rows, each component ``floor(256 * x)``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. Of rows repeated under one id the smallest counts.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & usable)
    one = kept.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return one.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Two's-complement bits of each component, one byte for each plane and eight dimensions: rows x planes x groups."""
    planes = (vectors[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def packed(table: pa.Table, dimensions: int, bits: int | None) -> pa.Table:
    """Rows of one block in order of id: bit planes, or plain numbers if ``bits`` is None. Short vectors end in zeros."""
    table = table.sort_by("vec_id")
    lists = table["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(lists), dimensions), np.int32)
    vectors[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    data = vectors if bits is None else bit_planes(vectors, bits)
    columns = {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(), "data": data}
    return pa.table({"number": table["number"][:1]} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()})


def blocks(whole: DataFrame, count: int, dimensions: int, bits: int | None = None) -> DataFrame:
    """Deal rows by a hash of their id into ``count`` blocks of nearly equal size: ``number, ids, labels, data``."""

    def pack(table: pa.Table) -> pa.Table:
        return packed(table, dimensions, bits)

    return whole.withColumn("number", block_number("vec_id", count)).groupBy("number").applyInArrow(pack, BLOCK)


def block_number(row_id: str, count: int) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(count))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sum of every subset of an anchor's components: groups x 256 x anchors."""
    groups = anchors.shape[1] // GROUP
    sums = np.zeros((groups, 1 << GROUP, len(anchors)), anchors.dtype)
    for bit in range(GROUP):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + anchors.T[bit::GROUP][:, None, :]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products, candidates x anchors, by table lookups, shifts and additions only.

    A plane's byte picks the sum of the anchor's components whose bit is set; the planes
    are added from the highest down, doubling in between. The highest has negative weight.
    """
    bits, groups = planes.shape[1:]
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0))
    narrow = next(t for t in (np.int16, np.int32, np.int64) if largest <= np.iinfo(t).max)
    wide = np.int32 if largest << bits <= np.iinfo(np.int32).max else np.int64
    tables = subset_sums(anchors.astype(narrow))
    result = np.zeros((len(planes), len(anchors)), wide)
    for start in range(0, len(planes), TILE_ROWS):
        tile, total = planes[start : start + TILE_ROWS], result[start : start + TILE_ROWS]
        for bit in reversed(range(bits)):
            plane = tables[0][tile[:, bit, 0]]
            for group in range(1, groups):
                plane += tables[group][tile[:, bit, group]]
            total += total
            if bit == bits - 1:
                total -= plane
            else:
                total += plane
    return result


def unpacked(block, dimensions: int, bits: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
    if bits is None:
        return ids, labels, np.frombuffer(block["data"], np.int32).reshape(-1, dimensions)
    return ids, labels, np.frombuffer(block["data"], np.uint8).reshape(-1, bits, dimensions // GROUP)


def nearest_of_label(anchors, candidates, dimensions: int, bits: int, count: int) -> list[tuple]:
    """Each anchor's best ``count`` candidates of its own label in one block, itself left out."""
    ids, labels, vectors = unpacked(anchors, dimensions, None)
    others, other_labels, planes = unpacked(candidates, dimensions, bits)
    found = []
    for label in np.intersect1d(labels, other_labels):
        own, theirs = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
        score = scores(vectors[own], planes[theirs])
        for k, i in enumerate(own):
            column = score[:, k]
            least = np.partition(column, -count - 1)[-count - 1] if len(column) > count + 1 else column.min()
            high = np.flatnonzero(column >= least)
            best = [j for j in high[np.argsort(-column[high].astype(np.int64), kind="stable")] if others[theirs[j]] != ids[i]]
            found += [(int(ids[i]), int(others[theirs[j]]), int(column[j])) for j in best[:count]]
    return found


def negatives_in_band(anchors, positives, candidates, dimensions: int, bits: int, count: int, band: tuple[int, int]) -> list[tuple]:
    """For each anchor and positive, the best ``count`` candidates of other labels in one block whose score is in the band."""
    ids, labels, vectors = unpacked(anchors, dimensions, None)
    others, other_labels, planes = unpacked(candidates, dimensions, bits)
    place = {int(v): i for i, v in enumerate(ids)}
    score = scores(vectors, planes)
    pairs = [(place[p["anchor_id"]], p["positive_id"], p["positive_score"]) for p in positives]
    bounds = {k: (-(-band[0] * s // 100), band[1] * s // 100) for k, (_, _, s) in enumerate(pairs)}
    found, by_anchor = [], {}
    for k, (i, _, _) in enumerate(pairs):
        by_anchor.setdefault(i, []).append(k)
    for i, wanted in by_anchor.items():
        column = score[:, i]
        low, high = min(bounds[k][0] for k in wanted), max(bounds[k][1] for k in wanted)
        inside = np.flatnonzero((column >= low) & (column <= high) & (other_labels != labels[i]))
        falling = -column[inside].astype(np.int64)
        order = np.argsort(falling, kind="stable")
        inside, falling = inside[order], falling[order]
        for k in wanted:
            first, last = np.searchsorted(falling, -bounds[k][1]), np.searchsorted(falling, -bounds[k][0], side="right")
            _, positive, positive_score = pairs[k]
            best = inside[first : min(last, first + count)]
            found += [(int(ids[i]), positive, positive_score, int(others[j]), int(column[j])) for j in best]
    return found


def first_rows(found: DataFrame, count: int, keys: list[str], score: str, row_id: str) -> DataFrame:
    """The best rows of each key over all blocks, ranked from 1; ties by the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of rows ``vec_id, embedding, label``.

    Anchors are the rows for which ``is_anchor``, an expression over ``vec_id`` and
    ``label``, holds. An anchor's positives are its nearest rows of the same label.
    Each anchor and positive gets the nearest rows of other labels that score between
    the two percentages of the positive's score: hard, but unlikely to be positives
    that were labelled wrongly. Ties go to the smaller id.

    Anchors and rows are packed into blocks of bounded size, and each pair of blocks
    is one unit of work, so no label, however common, is gathered in one task. See
    ``whole_vectors`` for nulls and repeated rows. Shorter vectors count as ending in
    zeros. An empty table, or one without anchors, gives an empty result; a pair without
    rows in its band gives none. Components beyond 32,768 raise an error, since scores
    could then outgrow a long.
    """
    whole = stored(whole_vectors(rows), "whole-vectors")
    extent = whole.agg(
        F.max(F.size("vector")).alias("size"),
        F.max(F.array_max("vector")).alias("high"),
        F.min(F.array_min("vector")).alias("low"),
        F.count("*").alias("rows"),
        F.count(F.when(is_anchor, 1)).alias("anchors"),
    ).first()
    dimensions = max(1, -(-(extent["size"] or 0) // GROUP)) * GROUP
    high, low = extent["high"] or 0, extent["low"] or 0
    if max(high, -low) > LARGEST:
        raise ValueError(f"vector components must stay within {LARGEST // SCALE}; found {max(high, -low) / SCALE}")
    bits = max(int(high).bit_length(), int(-low - 1).bit_length() if low < 0 else 0) + 1

    anchor_blocks = -(-extent["anchors"] // ANCHOR_ROWS) or 1
    candidate_blocks = -(-extent["rows"] // CANDIDATE_ROWS) or 1
    anchors = stored(blocks(whole.where(is_anchor), anchor_blocks, dimensions), "anchor-blocks")
    anchors = anchors.select("number", F.struct("ids", "labels", "data").alias("anchors"))
    candidates = stored(blocks(whole, candidate_blocks, dimensions, bits), "candidate-blocks")
    every_anchor_block = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)).cast("array<long>"))
    cells = candidates.select(F.struct("ids", "labels", "data").alias("candidates"), every_anchor_block.alias("number"))

    best = text_udf(partial(nearest_of_label, dimensions=dimensions, bits=bits, count=positives), PARTNER)
    partners = cells.join(anchors, "number").select(F.explode(best("anchors", "candidates")).alias("found")).select("found.*")
    chosen = first_rows(partners, positives, ["anchor_id"], "positive_score", "positive_id")
    by_block = chosen.groupBy(block_number("anchor_id", anchor_blocks).alias("number")).agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives")
    )
    band = (low_percent, high_percent)
    hard = text_udf(partial(negatives_in_band, dimensions=dimensions, bits=bits, count=negatives, band=band), TRIPLE)
    asked = cells.join(anchors.join(stored(by_block, "positives"), "number"), "number")
    found = asked.select(F.explode(hard("anchors", "positives", "candidates")).alias("found")).select("found.*")
    ranked = first_rows(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
