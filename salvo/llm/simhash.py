"""Near-duplicate documents by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents, text_udf, words_of
from salvo.operators.components import component_labels
from salvo.session import stored

FINGERPRINT_BYTES = 8
SHINGLE_WORDS = 3
MAX_BITS = 2
HASHES_PER_STEP = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed long.

    A-Z is lower-cased. A text of fewer words than a shingle is one shingle; a
    text without words (or null) has fingerprint zero. A bit is set when more
    than half of all shingles, repeats included, have it set in their hash.
    """
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        some = hashes[start : start + HASHES_PER_STEP].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def differing_bytes(a: Column, b: Column) -> Column:
    """Number of byte positions at which two fingerprints differ."""
    xor = a.bitwiseXOR(b)
    one = [(F.shiftrightunsigned(xor, 8 * i).bitwiseAND(F.lit(255)) != 0).cast("int") for i in range(FINGERPRINT_BYTES)]
    return reduce(Column.__add__, one)


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in column ``fp`` that differ in at most ``max_bits`` bits.

    So few differing bits touch as many bytes at most, so a pair shares at least
    ``8 - max_bits`` of its positional bytes. The inverted index therefore posts
    each fingerprint under every combination of that many positional bytes: a
    posting list holds exactly the fingerprints whose tally of shared bytes
    reaches the minimum, and at most ``256 ** max_bits`` of them however large the
    corpus is. Pairs met in a list are verified by their bit distance. Pairs that
    share more bytes meet in several lists and are reported once.

    The lists meet in a sort-merge join. Spark judges their size by the stored
    fingerprints, of which each has 28 postings, and would else broadcast them.
    """
    keep = FINGERPRINT_BYTES - max_bits
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(FINGERPRINT_BYTES), keep)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select(
        "fp",
        F.explode(
            F.array(*(F.struct(F.lit(i).alias("at"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)))
        ).alias("list"),
    ).select("fp", "list.at", "list.bytes")
    a = postings.select("at", "bytes", F.col("fp").alias("a"))
    b = postings.select("at", "bytes", F.col("fp").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    pairs = a.join(b.hint("merge"), (a["at"] == b["at"]) & (a["bytes"] == b["bytes"]) & near).select("a", "b")
    return pairs.where(differing_bytes(F.col("a"), F.col("b")) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Equal
    fingerprints are one node of the graph, so thousands of copies cost one
    row. Texts without words share fingerprint zero and link like any others.
    Repeated rows stay, each with its result; null ids count as no id when the
    smallest is taken. An empty table gives an empty result.
    """
    measure = text_udf(lambda text: fingerprint(text, shingle_words), "long")
    prints = stored(docs.select("doc_id", measure("text").alias("fp")), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    labels = component_labels(similar_fingerprints(nodes.select("fp"), max_bits))
    placed = nodes.join(labels, nodes["fp"] == labels["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = placed.join(smallest, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(
        "doc_id", hex_digits(F.col("fp")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """The documents that are the smallest doc_id of their near-duplicate component, all columns kept.

    Rows repeated under one id stay once for each fingerprint, so two different texts
    under one id are both kept. Rows with a null id stay. Which rows go is decided on ids and
    fingerprints alone; only texts under a repeated id are looked at again.
    """
    found = near_duplicates(docs)
    first = F.col("doc_id") == F.col("component_id")
    ids = found.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("times"), F.bool_or(first).alias("first"))
    ids = stored(ids.where("times > 1 or not first"), "near-duplicate-ids")
    single = docs.join(ids, "doc_id", "left_anti").select(docs.columns)

    measure = text_udf(fingerprint, "long")
    repeated = docs.join(ids.where("first"), "doc_id", "left_semi").select(
        F.struct(*docs.columns).alias("row"), "doc_id", hex_digits(measure("text")).alias("fingerprint")
    )
    kept = repeated.join(found.where(first).select("doc_id", "fingerprint"), ["doc_id", "fingerprint"], "left_semi")
    return single.unionByName(kept.dropDuplicates(["doc_id", "fingerprint"]).select("row.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the corpus: 3-word shingles, fingerprints within two bits."""
    return near_duplicates(documents(spark, folder))
