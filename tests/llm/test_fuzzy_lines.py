"""Repeated lines against all-pairs brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from salvo.llm import fuzzy_lines


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)

    def line(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))

    lines = [line(rng.randrange(1, 40)) for _ in range(60)] + ["short", "a", "é"]
    near = [x[: i % 90] + "Z" + x[i % 90 + 1 :] for i, x in enumerate(lines[:30])] + [lines[0][:-k] for k in range(1, 30)]
    rows = [(i, "\n".join(rng.choices(lines + near, k=rng.randrange(1, 9)))) for i in range(60)]
    return [*rows, (100, None), (101, " \n\t\n"), (102, "  short \n\nshort\n" + line(4000)), (103, "")]


def plain_repeats(texts):
    places = [(d, i, line.strip()) for d, text in texts for i, line in enumerate((text or "").split("\n")) if line.strip()]
    distinct = sorted({line for *_, line in places})
    root = {line: line for line in distinct}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(distinct, 2):
        if min(len(a), len(b)) > 0.5 * max(len(a), len(b)) and fuzzy_lines.jaccard(a, b) >= 0.8:
            root[find(a)] = find(b)
    seen, out = set(), {d: [] for d, _ in texts}
    for d, i, line in sorted(places):
        if find(line) in seen:
            out[d].append(i)
        seen.add(find(line))
    return out


def test_repeats_match_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    want = plain_repeats(texts)
    got = {r["doc_id"]: r for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert {d: r["repeated"] for d, r in got.items()} == want
    assert got[102]["n_lines"] == 3 and got[100]["n_lines"] == 0
    cleaned = {r["doc_id"]: r["text"] for r in fuzzy_lines.without_repeated_lines(docs).collect()}
    assert cleaned.keys() == got.keys() and cleaned[100] is None
    for d, text in texts:
        assert (text is None) or cleaned[d] == "\n".join(x for i, x in enumerate(text.split("\n")) if i not in want[d])


def test_bands_find_pairs_at_the_threshold():
    rng = random.Random(12)
    met = 0
    for _ in range(300):
        line = "".join(rng.choices("abcdefghijklmnop ", k=400))
        other = line
        while fuzzy_lines.jaccard(line, other) > 0.83:
            at = rng.randrange(400)
            other = other[:at] + "Z" + other[at + 1 :]
        one, two = fuzzy_lines.band_keys([line, other])
        met += bool((one == two).any())
    assert met >= 293


def test_corpus_and_empty_table(corpus, no_documents):
    assert fuzzy_lines.repeated_lines(corpus).count() == corpus.count()
    assert fuzzy_lines.repeated_lines(no_documents).count() == 0


def test_parity_bits_never_rule_out_a_similar_pair():
    rng = random.Random(13)
    for size in [1, 7, 8, 20, 300, 3000]:
        line = "".join(rng.choices("abcdefgh é", k=size))
        for other in [line, line[: size // 2] + "Z" + line[size // 2 :], line + line, "x", line[::-1]]:
            (n, *bits), (m, *turned) = fuzzy_lines.profile(line), fuzzy_lines.profile(other)
            one, two = fuzzy_lines.shingles(line), fuzzy_lines.shingles(other)
            assert (n, m) == (len(one), len(two))
            assert sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(bits, turned, strict=True)) <= len(one ^ two)


def test_parity_bits_rule_out_pairs_below_the_threshold():
    rng = random.Random(15)
    for _ in range(50):
        line = "".join(rng.choices("abcdefghijklmnop ", k=600))
        other = "".join("Z" if i % 57 == 20 else c for i, c in enumerate(line))
        assert 0.72 < fuzzy_lines.jaccard(line, other) < 0.76
        (n, *bits), (m, *turned) = fuzzy_lines.profile(line), fuzzy_lines.profile(other)
        differ = sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(bits, turned, strict=True))
        assert differ * 1.8 > (n + m) * 0.2


def test_a_pair_is_made_once_however_many_bands_it_shares(spark):
    texts = {1: "some words that two lines have in common", 2: "some words that two lines have in common."}
    words = ", ".join(f"{name}: long" for name in ["n", *fuzzy_lines.PARITY_COLUMNS])
    profiles = spark.createDataFrame([(k, fuzzy_lines.profile(x)) for k, x in texts.items()], f"line_id long, profile struct<{words}>")
    places = spark.createDataFrame([(band, k, k, 1) for band in range(5) for k in texts], "band long, line_id long, component long, leading long")
    assert [tuple(r) for r in fuzzy_lines.comparable(places.where("line_id = 2"), places, profiles).collect()] == [(1, 2)]


def test_hashes_settle_similarity_like_the_shingles():
    rng = random.Random(16)
    for size in [1, 8, 40, 400]:
        line = other = "".join(rng.choices("abcdefgh é語", k=size))
        for _ in range(12):
            at = rng.randrange(size)
            other = other[:at] + "Z" + other[at + 1 :]
            assert fuzzy_lines.similar(line, other) == (fuzzy_lines.jaccard(line, other) >= 0.8)
