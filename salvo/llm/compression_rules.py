"""Quality rules on repetition and on how well a text compresses."""

from __future__ import annotations

from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import WORD_SPACE, documents, text_udf, words_of

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
CHUNK_BYTES = 4096
LEVEL = 3
#: Up to so many bytes, compressed size over size must lie between these limits.
#: Short texts give the compressor little to refer back to, so both limits fall with length.
#: The lower ones lie just below what texts labelled good reach; boilerplate and filler compress better.
BANDS = (
    (512, 0.48, 0.95),
    (1024, 0.48, 0.85),
    (2048, 0.45, 0.85),
    (4095, 0.435, 0.75),
    (8192, 0.415, 0.75),
    (16384, 0.40, 0.70),
    (float("inf"), 0.38, 0.70),
)
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, least_chunk_ratio double, most_chunk_ratio double, in_bands boolean"
)


def in_band(size: int, ratio: float) -> bool:
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= ratio <= high


def compression(text: bytes) -> tuple[float, float, float, bool]:
    """Compressed size over size of the whole text, the least and most of its chunks, and whether all are within limits.

    The chunks are of 4 KB; a shorter rest is joined to the chunk before it. They
    show a repetitive or random stretch that a long text would hide.
    """
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    ratio = len(compressor.compress(text)) / len(text)
    starts = range(0, max(1, len(text) - CHUNK_BYTES + 1), CHUNK_BYTES)
    chunks = [text[s : s + CHUNK_BYTES] for s in starts[:-1]] + [text[starts[-1] :]]
    ratios = [len(compressor.compress(c)) / len(c) for c in chunks] if len(chunks) > 1 else [ratio]
    fits = in_band(len(text), ratio) and all(in_band(len(c), r) for c, r in zip(chunks, ratios, strict=True))
    return ratio, min(ratios), max(ratios), fits


def measure(text: str | None) -> tuple:
    """All measures of one text, in the order of ``MEASURES``; a text without words compresses to nothing and fits no band."""
    words = words_of(text)
    if not words:
        return 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, False
    lines = [line for line in text.split("\n") if line.strip(WORD_SPACE.decode())]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = np.zeros(len(words), bool)
    if len(times) < len(windows):
        starts = np.flatnonzero([times[w] > 1 for w in windows])
        for k in range(3):
            repeated[starts + k] = True
    return (
        len(words),
        len(text) - sum(map(text.count, WORD_SPACE.decode())),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
        *compression(text.encode()),
    )


def with_quality_rules(docs: DataFrame) -> DataFrame:
    """Every row as struct ``row`` with its measures, ``base_failed`` and the verdict ``kept``.

    A text fails with fewer than 50 words or when more than half its words lie in
    repeated three-word windows. Others are kept if they compress neither too
    well nor too badly for their length, as a whole and in every chunk. Null and
    empty texts have no words and fail.
    """
    measured = docs.select(F.struct("*").alias("row")).withColumn("m", text_udf(measure, MEASURES)("row.text")).select("row", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("in_bands"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, repetition and compression measures of every document, and whether it is kept."""
    return with_quality_rules(documents(spark, folder).select("doc_id", "text")).select("row.doc_id", "*").drop("row", "in_bands")
