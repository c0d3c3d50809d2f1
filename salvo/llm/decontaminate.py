"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents, text_udf
from salvo.session import stored
from salvo.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 4 << 20
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
NORMALISED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)
SCAN_TYPE = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def normalised_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return text.encode().translate(NORMALISED).split() if text else []


class Windows:
    """The word windows of benchmark items, to be looked up in documents.

    An item of fewer than ``WINDOW`` words is one window; one without words has none.
    """

    def __init__(self, items: list[tuple[str, str | None]]):
        self.ids: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in normalised_words(text)]
            for start in range(max(1, len(words) - WINDOW + 1)) if words else ():
                self.items[tuple(words[start : start + WINDOW])].add(item)
        by_width = defaultdict(list)
        for window in self.items:
            by_width[len(window)].append(window)
        self.hashes = {width: np.unique(_mixed(np.array(windows, np.uint64), width)) for width, windows in by_width.items()}

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, runs of hit words (first, last), and the items whose windows occur."""
        words = normalised_words(text)
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        hit = np.zeros(len(words), bool)
        found: set[str] = set()
        for width, hashes in self.hashes.items():
            starts = np.flatnonzero(unknown[width:] == unknown[:-width]) if len(words) >= width else ()
            if len(starts):
                windows = ids[starts[:, None] + np.arange(width)]
                likely = np.isin(_mixed(windows, width), hashes)
                for start, window in zip(starts[likely].tolist(), windows[likely].tolist(), strict=True):
                    if items := self.items.get(tuple(window)):
                        hit[start : start + width] = True
                        found |= items
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
        return len(words), [(a, b - 1) for a, b in edges.reshape(-1, 2).tolist()], sorted(found, key=lambda item: (item is None, item))


def _mixed(windows: np.ndarray, width: int) -> np.ndarray:
    return (windows * FACTORS[:width]).sum(axis=1, dtype=np.uint64)


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from the first to the last word of each span."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : words[first][0]])
        at = words[last][1]
    return "".join(kept) + text[at:]


def scan_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``n_words``, ``spans`` of hit words and ``items`` found.

    The windows are broadcast. A benchmark of more than 4 MB of text is looked
    up in blocks of about that size, one after the other over all documents, so
    that the windows take some 250 MB of a worker at a time and no item is left out.
    Null texts have no words; items with a null text have no windows; items without an
    id count as one, listed last; repeated items and overlapping hits count once.
    """
    sc = docs.sparkSession.sparkContext
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    out = docs.select(F.struct("*").alias("row"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = Windows([tuple(r) for r in part.toLocalIterator()])
        found = out.withColumn("scan", _scanner(sc.broadcast(windows))("row.text"))
        if block:
            found = found.select("row", F.struct("scan.n_words", *(F.concat(c, f"scan.{c}").alias(c) for c in ("spans", "items"))).alias("scan"))
        out = found.select("row", "scan.*")
        out = stored(out, "scanned") if blocks > 1 else out
    if blocks > 1:
        merged = text_udf(_merged, "array<struct<first:int,last:int>>")
        out = out.withColumn("spans", merged("spans")).withColumn("items", F.array_sort(F.array_distinct("items")))
    return out


def _scanner(windows: Broadcast) -> Callable[..., Column]:
    return text_udf(lambda text: windows.value.scan(text), SCAN_TYPE)


def _merged(spans: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(map(tuple, spans)):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def decontaminated(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, or with only those passages cut out (``remove="spans"``)."""
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    scanned = scan_documents(docs, benchmark)
    if remove == "documents":
        return scanned.where(F.size("spans") == 0).select("row.*")
    cut = text_udf(lambda text, spans: without_spans(text, spans) if spans else text, "string")
    texts = scanned.select("row", cut("row.text", "spans").alias("text"))
    return texts.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows of ten words, and the benchmark items found."""
    scanned = scan_documents(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return scanned.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
