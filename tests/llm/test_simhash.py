"""Near-duplicate components against all-pairs brute force."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from salvo.llm import simhash
from salvo.operators.components import component_labels


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_match_brute_force(corpus):
    texts = {r["doc_id"]: r["text"] for r in corpus.collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    links = [(a, b) for a, b in combinations(sorted(prints), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = plain_components(sorted(prints), links)
    got = simhash.near_duplicates(corpus).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        d: (f"{prints[d]:016x}", want[d]) for d in prints
    }
    assert len(got) == len(prints)


def test_similar_fingerprints_finds_every_close_pair(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(50)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints) for _ in range(8)} | {0, (1 << 64) - 1}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    got = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_postings_are_not_broadcast(spark, capsys):
    simhash.similar_fingerprints(spark.range(1000).select(F.xxhash64("id").alias("fp"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_component_labels_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (9, 5), (5, 9)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    nodes = {n for link in links for n in link}
    want = {n: c for n, c in plain_components(nodes, links).items() if n != c}
    got = component_labels(spark.createDataFrame(links, "a long, b long").select("b", "a"))
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_one_document_of_each_component_stays(corpus):
    rows = corpus.unionByName(corpus.where("doc_id < 3"))
    kept = simhash.keep_one_per_component(rows)
    components = simhash.near_duplicates(corpus).select("component_id").distinct()
    assert kept.columns == corpus.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in components.collect())


def test_null_ids_and_empty_tables(corpus, no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0
    assert simhash.keep_one_per_component(no_documents).count() == 0
    anonymous = corpus.limit(4).withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.keep_one_per_component(anonymous).count() == 4


def test_different_texts_under_one_id_both_stay(spark):
    rows = [(1, "one two three four"), (1, "quite another text here"), (1, "one two three four"), (2, "one two three four"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in simhash.keep_one_per_component(docs).collect()}
    assert kept == {rows[0], rows[1], rows[4]}
