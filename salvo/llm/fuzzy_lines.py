"""Fuzzy duplicates among the lines of all documents by MinHash."""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salvo.llm.common import documents, text_udf
from salvo.operators.components import component_labels
from salvo.session import stored

SHINGLE = 8
SIMILARITY = 0.8
BANDS = 12
ROWS = 4
BAND_COLUMNS = [f"band_{k}" for k in range(BANDS)]
PARITY_WORDS = 16
PARITY_COLUMNS = [f"parity_{k}" for k in range(PARITY_WORDS)]
# Lines of a band with which those outside its leading component are compared before the exact search for links.
REPRESENTATIVES = 4
# So near the threshold, similarities are counted from the shingles themselves.
CLOSE = 0.002
BLOCK = 1 << 16
BLANKS = " \t\r\x0b\x0c"
_RNG = np.random.default_rng(11)
FACTORS = _RNG.integers(0, 1 << 32, SHINGLE + BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
WIDE_FACTORS = _RNG.integers(0, 1 << 64, 3, dtype=np.uint64) | np.uint64(1)


def shingles(line: str) -> set[str]:
    """All runs of eight characters; a shorter line is one shingle."""
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def jaccard(a: str, b: str) -> float:
    one, other = shingles(a), shingles(b)
    shared = len(one & other)
    return shared / (len(one) + len(other) - shared)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def wide_hashes(line: str) -> np.ndarray:
    """The different 64-bit hashes of a line's shingles, in order."""
    hashes = code_points(line.ljust(SHINGLE, "\0")).astype(np.uint64)
    for factor, width in zip(WIDE_FACTORS, (1, 2, 4), strict=True):
        hashes = hashes[:-width] * factor + hashes[width:]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


# Pairs come in the order of their first line, which many share.
last_hashes = lru_cache(maxsize=1)(wide_hashes)


def similar(a: str, b: str) -> bool:
    """Whether the Jaccard similarity reaches the threshold; hashes settle all but close cases."""
    one, other = last_hashes(a), wide_hashes(b)
    both = np.concatenate([one, other])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    about = shared / (len(both) - shared)
    return bool(about > SIMILARITY) if abs(about - SIMILARITY) > CLOSE else jaccard(a, b) >= SIMILARITY


def alike(a: str, b: str) -> Column:
    """Whether the texts in two columns are similar."""
    return text_udf(similar, "boolean")(a, b)


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of eight code points."""
    hashes = sum(codes[k : len(codes) - SHINGLE + 1 + k] * FACTORS[k] for k in range(SHINGLE))
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashes = (hashes ^ hashes >> np.uint32(shift)) * np.uint32(factor)
    return hashes


def profile(line: str) -> tuple[int, ...]:
    """The number of different shingles, then 1024 parity bits of their hashes as sixteen longs.

    A shingle turns one bit over, so two lines differ in at most as many bits as
    there are shingles that only one of them has.
    """
    bits = 64 * PARITY_WORDS
    turned = np.bincount(np.unique(shingle_hashes(code_points(line.ljust(SHINGLE, "\0")))) % bits, minlength=bits) % 2
    return len(wide_hashes(line)), *np.packbits(turned.astype(bool)).view(np.int64).tolist()


def band_keys(lines: list[str]) -> np.ndarray:
    """One 64-bit key per line and band, made of the least hashes of the line's shingles."""
    padded = [line.ljust(SHINGLE, "\0") for line in lines]
    ends = np.cumsum([len(line) for line in padded])
    hashes = shingle_hashes(code_points("".join(padded)))
    inside = np.ones(ends[-1], bool)
    for k in range(1, SHINGLE):
        inside[ends - k] = False
    hashes = hashes[inside[: len(hashes)]]
    starts = np.concatenate([[0], (ends - np.arange(1, len(ends) + 1) * (SHINGLE - 1))[:-1]])
    least = np.stack([np.minimum.reduceat(hashes * f, starts) for f in FACTORS[SHINGLE:]], axis=1).astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for row in range(ROWS):
        keys = (keys ^ least[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in BAND_COLUMNS]))
def line_bands(lines: pd.Series) -> pd.DataFrame:
    out, some, size = [np.zeros((0, BANDS), np.int64)], [], 0
    for line in lines:
        some.append(line)
        size += len(line)
        if size >= BLOCK:
            out.append(band_keys(some))
            some, size = [], 0
    if some:
        out.append(band_keys(some))
    return pd.DataFrame(np.concatenate(out), columns=BAND_COLUMNS)


def lines_of(docs: DataFrame) -> DataFrame:
    """Non-blank lines without the white space around them: ``doc_id, line_no`` (from 0), ``line, line_id``."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    begun = split.withColumn("line", F.ltrim("line", F.lit(BLANKS))).where("line <> ''")
    # Trimming at the end walks through the whole line, and few lines need it.
    blank_end = reduce(or_, (F.col("line").endswith(blank) for blank in BLANKS))
    trimmed = begun.withColumn("line", F.when(blank_end, F.rtrim("line", F.lit(BLANKS))).otherwise(F.col("line")))
    return trimmed.withColumn("line_id", F.xxhash64("line"))


def similar_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Links ``a, b`` between different lines that connect exactly those that similar lines connect.

    ``lines`` has one row per different line: its ``line_id`` and band keys. Lines
    that share a band are candidates. Near copies come by the thousand, so comparing
    all of them with each other is left until few can still tell anything new. Every line is
    first compared with one leader. If that doesn't connect all lines of a band, those outside its
    leading component are compared with a few representatives of the band, and only those that
    still stand apart with all its lines in other components. Shingle counts and parity bits rule out pairs
    that differ in too many shingles; all others are compared by the exact Jaccard
    similarity of their shingles.
    """
    banded = lines.select("line_id", F.explode(F.array(*BAND_COLUMNS)).alias("band")).repartition("band")
    shared = banded.groupBy("band").agg(F.min("line_id").alias("leader"), F.max("line_id").alias("last")).where("leader <> last")
    members = stored(banded.join(shared.drop("last").hint("shuffle_hash"), "band"), "line-bands")
    wanted = members.select("line_id").distinct()
    distinct = lines_of(docs).join(wanted.hint("shuffle_hash"), "line_id", "left_semi").groupBy("line_id").agg(F.first("line").alias("line"))
    texts = stored(distinct, "line-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("line_id").alias(c), F.col("line").alias(f"text_{c}")) for c in "ab")
        both = pairs.join(b, "b").join(a, "a")
        return stored(both.select("a", "b", alike("text_a", "text_b").alias("alike")), "line-links")

    led = members.where("line_id <> leader").groupBy("line_id").agg(F.min("leader").alias("a")).select("a", F.col("line_id").alias("b"))
    labels = component_labels(compared(led).where("alike").select("a", "b"))
    placed = apart(members.select("band", "line_id"), labels)
    kept = StructType([StructField(name, LongType()) for name in ["n", *PARITY_COLUMNS]])
    open_texts = texts.join(placed.select("line_id").distinct(), "line_id", "left_semi")
    profiles = stored(open_texts.select("line_id", text_udf(profile, kept)("line").alias("profile")), "line-profiles")

    part = F.pmod("line_id", F.lit(REPRESENTATIVES))
    chosen = placed.groupBy("band", part).agg(F.min(F.struct("line_id", "component", "leading")).alias("one")).select("band", "one.*")
    tried = compared(comparable(chosen, placed.where("component <> leading"), profiles).distinct())
    labels = component_labels(linked(labels, tried))
    rest = apart(placed.select("band", "line_id"), labels)
    strays = rest.where("component <> leading")
    missed = comparable(strays, rest, profiles).distinct().join(tried, ["a", "b"], "left_anti")
    return linked(labels, compared(missed))


def linked(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links within the components of ``labels`` and between the ``pairs`` found alike."""
    return labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(pairs.where("alike").select("a", "b"))


def apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``band, line_id, component, leading`` of the bands whose lines are in several components; ``leading`` is the smallest."""
    found = members.join(labels.withColumnRenamed("node", "line_id"), "line_id", "left")
    placed = stored(found.select("band", "line_id", F.coalesce("component", "line_id").alias("component")), "line-places")
    ends = placed.groupBy("band").agg(F.min("component").alias("leading"), F.max("component").alias("last"))
    return stored(placed.join(ends.where("leading <> last").drop("last"), "band"), "line-places")


def comparable(some: DataFrame, others: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of lines in one band, but in two components, that their profiles allow to be similar.

    Near copies share many bands; a pair is made only in the least band in which
    both stand, once for each way round in which the tables hold it.
    """

    def standing(lines: DataFrame) -> DataFrame:
        placed = lines.groupBy("line_id", "component").agg(F.collect_set("band").alias("bands"))
        return placed.join(profiles, "line_id").withColumn("band", F.explode("bands"))

    one, other = standing(some).alias("one"), standing(others).alias("other")
    n_one, n_other = F.col("one.profile.n"), F.col("other.profile.n")
    turned = sum((F.bit_count(F.col(f"one.profile.{c}").bitwiseXOR(F.col(f"other.profile.{c}"))) for c in PARITY_COLUMNS), F.lit(0))
    # A similarity of s leaves (1 - s) / (1 + s) of both counts together unshared.
    near = (F.least(n_one, n_other) >= SIMILARITY * F.greatest(n_one, n_other)) & (
        turned * (1 + SIMILARITY) <= (n_one + n_other) * (1 - SIMILARITY) + 1e-6
    )
    first = F.array_min(F.array_intersect("one.bands", "other.bands")) == F.col("one.band")
    met = one.join(other, (F.col("one.band") == F.col("other.band")) & F.expr("one.component <> other.component") & near & first)
    return met.select(F.least("one.line_id", "other.line_id").alias("a"), F.greatest("one.line_id", "other.line_id").alias("b"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_lines`` and ``repeated``, the numbers of lines that repeat an earlier one.

    Non-blank lines whose eight-character shingles have a Jaccard similarity of
    0.8 or more are linked, and of all lines that links connect, only the first by
    doc_id and line number is not a repeat. Twelve bands of four hashes find a
    pair at just that similarity with probability 0.998, closer ones nearly
    always. Null and blank texts have no lines. Rows repeated under one doc_id
    are treated as one.
    """
    places = stored(
        lines_of(docs).select("doc_id", "line_no", "line_id", line_bands("line").alias("b")).select("doc_id", "line_no", "line_id", "b.*"),
        "lines",
    )
    lines = places.groupBy("line_id").agg(*(F.min(c).alias(c) for c in BAND_COLUMNS))
    labels = component_labels(similar_lines(docs, lines))
    found = places.join(labels.withColumnRenamed("node", "line_id"), "line_id", "left")
    rooted = found.select("doc_id", "line_no", F.coalesce("component", "line_id").alias("root"))
    several = rooted.groupBy("root").count().where("count > 1")
    copies = stored(rooted.join(several, "root", "left_semi"), "line-copies")
    place = F.struct("doc_id", "line_no")
    repeats = copies.join(copies.groupBy("root").agg(F.min(place).alias("kept")), "root").where(place != F.col("kept"))
    per_document = repeats.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("repeated"))
    totals = docs.select("doc_id").distinct().join(places.groupBy("doc_id").agg(F.count_distinct("line_no").alias("n_lines")), "doc_id", "left")
    return totals.join(per_document, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line taken out of its text that repeats another line of the corpus."""
    found = repeated_lines(docs).where(F.size("repeated") > 0).select(F.col("doc_id").alias("_id"), "repeated")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("repeated", i))
    joined = docs.join(found, docs["doc_id"] == found["_id"], "left")
    return joined.withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(docs.columns)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy repeats of lines across the corpus: per document its lines, those that stay and the numbers of those that go."""
    return repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size("repeated")).alias("n_kept"), F.col("repeated").alias("dropped_lines")
    )
