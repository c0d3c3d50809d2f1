"""Secret spans against a plain scan, and ownership of made-up credentials."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from salvo.llm import secrets

# All credentials below are made up for these tests.
OWN = "q8Zr4kPw2sLm"
COPIED = "b7Yt5nVx9cKd"
TEXTS = [
    (1, f'cfg ü🎉 PassWord = "{OWN}" end', "a"),
    (2, f"token:{COPIED}", "a"),
    (3, f"token:{COPIED} secret: short token: abc secret: token: abcdefgh1", "b"),
    (4, f"x {COPIED} api_key='{COPIED}' apikey={COPIED}", "c"),
    (5, "AKIA AKIAABCDEFGHIJKL zAKIA0123456789AB AKIASHORT", None),
    (6, "0123456789abcdef" * 2 + " " + "0" * 31 + " " + "f" * 40 + "AKIA" + "Z" * 20, "a"),
    (7, None, "a"),
    (8, "", None),
    (9, "password=" + "token=" * 3 + OWN[::-1] + " secret==x", "a"),
    (10, f"token:{OWN[1:]}Q " * 2500, "b"),
    (11, "password: changeme123", "a"),
]
PLAIN = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)


def plain_spans(text):
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern, group, least) in enumerate(PLAIN)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(TEXTS, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return {r["doc_id"]: r for r in secrets.document_secrets(spark, folder).collect()}


def test_base_spans_match_plain_scan(found):
    assert len(found) == len(TEXTS)
    for doc_id, text, _ in TEXTS:
        want = plain_spans(text)
        row = found[doc_id]
        assert [s for s in row["spans"].split(",") if s and not s.startswith("live")] == want
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]


def test_only_values_of_one_owner_are_live(found):
    start = TEXTS[0][1].index(OWN)
    assert f"live:{start}:{start + len(OWN)}" in found[1]["spans"]
    assert [found[i]["n_copied"] for i in (1, 2, 3, 4)] == [0, 1, 1, 2]
    assert [found[i]["n_live"] for i in (2, 4, 7, 11)] == [0, 0, 0, 0]
    assert found[10]["n_live"] == 2500


def test_every_value_is_judged_by_owners_and_repositories(spark):
    shared, example, few = OWN, COPIED, "h3Jm6qRt8vWz"
    rows = [(1, f"token:{shared}", "a"), (2, f"token:{shared}", "b")]
    rows += [(10 + i, f"token:{example}", "a") for i in range(10)] + [(30 + i, f"token:{few}", "a") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: (len(r["live"]), r["n_copied"]) for r in secrets.scan_secrets(docs, F.col("source"), F.col("doc_id")).collect()}
    assert got == {i: (0, 1) if 10 <= i < 20 else (1, 0) for i, _, _ in rows}


def test_empty_table_and_repeated_rows(corpus, no_documents):
    assert secrets.scan_secrets(no_documents, F.col("source"), F.col("doc_id")).count() == 0
    assert secrets.scan_secrets(corpus.unionByName(corpus), F.col("source"), F.col("doc_id")).count() == 2 * corpus.count()
