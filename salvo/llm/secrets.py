"""Secrets in documents, and which of them are credentials of their owner rather than widely copied examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents
from salvo.session import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the secret value, least length of that value.
KINDS = (("assign", ASSIGNED, 2, 8), ("access", "AKIA[A-Z0-9]{12,}", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))
MATCHES = "array<struct<start:bigint,order:int,end:bigint,kind:string,value:string>>"
LIVE = "live"
STEP = 1000
WIDELY_COPIED_OWNERS = 3
WIDELY_COPIED_REPOSITORIES = 10
LEAST_DISTINCT_CHARACTERS = 6
PLACEHOLDER = "(?i)example|sample|dummy|placeholder|changeme|change_me|your|test|xxxx|1234567|abcdef|fake"


def running_starts(lengths: Column) -> Column:
    """Sum of the elements before each element of a non-empty array.

    Sums are built in blocks, so that a text with very many matches takes time
    nearly in proportion to their number.
    """
    zero = F.array(F.lit(0).cast("long"))

    def sums(array: Column, value) -> Column:
        return F.aggregate(array, zero, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + value(x))))

    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(STEP)), lambda i: F.slice(lengths, i, STEP))
    within = F.transform(blocks, lambda block: sums(block, lambda x: x))
    before = sums(within, lambda block: F.element_at(block, -1))
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(within) - 1),
            lambda i: F.transform(F.slice(within[i], 1, F.size(within[i]) - 1), lambda x: x + before[i]),
        )
    )


def matches(text: Column, order: int) -> Column:
    """Matches of one kind, leftmost and not overlapping, with positions in code points and the hash of the value."""
    kind, pattern, group, least = KINDS[order]
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(gaps, whole, lambda gap, hit: (F.char_length(gap) + F.coalesce(F.char_length(hit), F.lit(0))).cast("long"))
    found = F.transform(
        F.arrays_zip(running_starts(steps).alias("at"), gaps.alias("gap"), whole.alias("hit"), value.alias("value")),
        lambda m: F.struct(
            (m["at"] + F.char_length(m["gap"])).alias("start"),
            F.lit(order).alias("order"),
            (m["at"] + F.char_length(m["gap"]) + F.char_length(m["hit"])).alias("end"),
            F.lit(kind).alias("kind"),
            m["value"].alias("value"),
        ),
    )
    long_enough = F.filter(found, lambda m: F.char_length(m["value"]) >= least)
    return F.when(text.rlike(pattern), long_enough).otherwise(F.array().cast(MATCHES))


def live_looking(value: Column) -> Column:
    """Whether a value has the variety of a real credential and none of the usual placeholder words."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= LEAST_DISTINCT_CHARACTERS
    return varied & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(PLACEHOLDER)


def value_ownership(found: DataFrame) -> DataFrame:
    """Per value hash: the number of distinct owners and repositories that hold it.

    Takes ``value_hash, owner, repository``; a repository belongs to one owner.
    Counts combine before each shuffle, so a value copied all over the corpus
    costs one row per task.
    """
    by_owner = found.distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def widely_copied() -> Column:
    """Whether a value is common property, such as an example from a manual.

    Three owners do not share a credential. One owner, or two of which one copied
    the other's files, may keep it in a few repositories, but not in ten.
    """
    return (F.col("owners") >= WIDELY_COPIED_OWNERS) | (F.col("repositories") >= WIDELY_COPIED_REPOSITORIES)


def scan_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Secrets of every document, with a corpus-wide verdict on each.

    Returns ``doc_id``, ``found`` (all matches in order of position), ``live``
    (spans of values that look real and are not widely copied) and ``n_copied``
    (matches whose value is widely copied: at least three owners or ten
    repositories have it). A null text has no matches, a null owner is one more
    owner, and repeated rows each get the same result. Values are kept only as
    hashes.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.array_sort(F.concat(*(matches(text, k) for k in range(len(KINDS)))))
    hashed = F.transform(
        spans,
        lambda m: F.struct(
            m["start"].alias("start"),
            m["order"].alias("order"),
            m["end"].alias("end"),
            m["kind"].alias("kind"),
            (m["end"] - F.char_length(m["value"])).alias("value_start"),
            F.sha2(m["value"], 256).alias("value_hash"),
            live_looking(m["value"]).alias("looks_live"),
        ),
    )
    scanned = stored(
        docs.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row_key"),
            owner.cast("string").alias("owner"),
            repository.cast("string").alias("repository"),
            hashed.alias("found"),
        ),
        "secrets",
    )
    one_each = scanned.select("row_key", "owner", "repository", F.explode("found").alias("m")).select(
        "row_key", "owner", "repository", "m.*"
    )
    owners = value_ownership(one_each.select("value_hash", "owner", "repository"))
    judged = one_each.join(owners.select("value_hash", widely_copied().alias("copied")), "value_hash").where("looks_live or copied")
    live = F.when(~F.col("copied"), F.struct("value_start", "end"))
    per_row = judged.groupBy("row_key").agg(
        F.array_sort(F.collect_set(live)).alias("live"),
        F.size(F.collect_set(F.when(F.col("copied"), F.struct("start", "order")))).alias("n_copied"),
    )
    nothing = F.array().cast("array<struct<value_start:bigint,end:bigint>>")
    return scanned.join(per_row, "row_key", "left").select(
        "doc_id", "found", F.coalesce("live", nothing).alias("live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")
    )


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; each source counts as an owner and each document as a repository of it.

    ``spans`` lists the matches and, as kind ``live``, the values that look real
    and are not widely copied.
    """
    found = scan_secrets(documents(spark, folder), F.col("source"), F.col("doc_id"))

    def count(order: int) -> Column:
        return F.size(F.filter("found", lambda m: m["order"] == order)).cast("long")

    def plain(m: Column, order: Column, kind: Column, start: Column) -> Column:
        return F.struct(start.alias("start"), order.alias("order"), m["end"].alias("end"), kind.alias("kind"))

    base = F.transform("found", lambda m: plain(m, m["order"], m["kind"], m["start"]))
    live = F.transform("live", lambda m: plain(m, F.lit(len(KINDS)), F.lit(LIVE), m["value_start"]))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind[0]}") for k, kind in enumerate(KINDS)),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat(base, live))).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
        F.col("n_copied").cast("long"),
    )
