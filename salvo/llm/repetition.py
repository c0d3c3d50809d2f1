"""Periodic runs of words, found with string synchronising sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from salvo.llm.common import text_udf, words_of

REPEATS = 4
SHORTEST = 6
SMALL_PERIODS = 3
RUN = "struct<start:long,length:long,period:long>"
RESULT = f"struct<n_words:long,runs:array<{RUN}>,strongest:{RUN},collapsed:string>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def neighbour_runs(ids: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """Runs of one small period as ``(start, end, period)``, by comparing words that are a period apart."""
    same = np.concatenate(([False], ids[period:] == ids[:-period], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    long_enough = ends - starts >= REPEATS * period
    return [(int(a), int(b), period) for a, b in zip(starts[long_enough], ends[long_enough], strict=True)]


def stretch(ids: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words a period apart are equal, as start and end."""
    a, step = at, 64
    while a < len(ids) - period:
        equal = ids[a : min(a + step, len(ids) - period)] == ids[a + period : a + period + step]
        if not equal.all():
            a += int(equal.argmin())
            break
        a, step = a + len(equal), 2 * step
    end, b, step = a + period, at, 64
    while b > 0:
        low = max(0, b - step)
        equal = (ids[low:b] == ids[low + period : b + period])[::-1]
        if not equal.all():
            b -= int(equal.argmin())
            break
        b, step = low, 2 * step
    return b, end


def synchronising(prints: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose fragment has the least hash of its window, at either end of the window.

    Whether a position is chosen depends only on the ``2 * scale`` words from it on.
    Fragments of highly periodic regions are passed over, so such regions don't
    fill the set, while every other stretch of ``3 * scale - 1`` words has a position.
    """
    ranked = np.where(periodic, np.uint64(2**64 - 1), prints)
    least, width = ranked, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    n = len(least)
    chosen = ((ranked[:n] == least) & ~periodic[:n]) | ((ranked[scale : scale + n] == least) & ~periodic[scale : scale + n])
    return np.flatnonzero(chosen)


def repeated_stretches(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal stretches of at least four periods, as ``(start, end, smallest period)``.

    Periods up to three are found by comparing neighbours. For each power of two
    from four on, ``scale``, the periods from ``scale`` to ``2 * scale - 1`` are those
    between neighbouring synchronising positions with equal context: a stretch of
    four such periods always has two of them one period apart. Regions of a
    period up to a quarter of the scale are known from smaller scales and are left out.
    The search ends at the first scale at which no fragment repeats.
    """
    n = len(ids)
    found = [run for period in range(1, SMALL_PERIODS + 1) if n >= REPEATS * period for run in neighbour_runs(ids, period)]
    found = [run for run in found if not (run[2] > 1 and (ids[run[0] : run[0] + run[2]] == ids[run[0]]).all())]
    prints, scale = mixed(ids.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1
    while REPEATS * scale <= n:
        if scale > SMALL_PERIODS:
            if len(np.unique(prints)) == len(prints):
                break
            edges = np.zeros(len(prints) + 1, np.int64)
            for start, end, period in found:
                if REPEATS * period <= scale <= end - start:
                    edges[start] += 1
                    edges[end - scale + 1] -= 1
            at = synchronising(prints, scale, np.cumsum(edges[:-1]) > 0)
            context = doubled(prints, scale)[at]
            order = np.argsort(context, kind="stable")
            at, context = at[order], context[order]
            apart = np.diff(at)
            near = (context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale)
            last = {}
            for start, period in sorted(zip(at[:-1][near].tolist(), apart[near].tolist(), strict=True)):
                if start + period < last.get(period, 0):
                    continue
                a, b = stretch(ids, start, period)
                last[period] = b
                if b - a >= REPEATS * period:
                    found.append((a, b, period))
        prints, scale = doubled(prints, scale), 2 * scale
    return sorted(found, key=lambda run: (run[0], run[2]))


def doubled(prints: np.ndarray, scale: int) -> np.ndarray:
    """Hashes of fragments twice as long."""
    return mixed(prints[:-scale] * np.uint64(0x9E3779B97F4A7C15) + (prints[scale:] ^ np.uint64(0xD1B54A32D192ED03)))


def periodic_runs(text: str | None) -> tuple:
    """Runs of a whole text, its strongest run, and the text with each run cut to its first period.

    A run is a stretch of words that repeats with its smallest period at least four
    times, is at least six words long and can't be extended. The strongest has the most
    repeats; the first and then the shorter period wins ties.
    """
    words = words_of(text)
    n = len(words)
    ids = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = repeated_stretches(np.fromiter((ids[w] for w in words), np.int64, n))
    runs = [(a, b - a, period) for a, b, period in runs if b - a >= SHORTEST]
    strongest = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    if runs:
        edges = np.zeros(n + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return n, runs, strongest, b" ".join(words).decode()


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, strongest, collapsed`` of every row.

    ``runs`` holds start, length and period in words, ordered by start and period.
    ``collapsed`` is the text with each run cut to its first period, words joined by
    one space. A null or blank text has no words, no runs, a null strongest run and
    an empty collapsed text. Repeated rows and null ids stay, each with its result;
    an empty table gives an empty result.
    """
    found = docs.select("doc_id", text_udf(periodic_runs, RESULT)("text").alias("found"))
    return found.select("doc_id", "found.*")
