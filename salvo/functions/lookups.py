"""Joins with curated dimensions: place aliases, region roll-up, direction centroids, weapon catalog.

They are broadcast only after their row count is checked. Beyond the bound the
same join runs as a shuffle join, with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


# Results about dimensions, keyed by the plan and the identity
# (path, size, modification time) of every file it reads; a changed file is a new key.
_SMALL_RESULTS: dict = {}


def _file_identity(df: DataFrame) -> tuple | None:
    """(application, plan hash, files with size and modification time), or None when not file-backed."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((f, int(status.getLen()), int(status.getModificationTime())))
    return (spark.sparkContext.applicationId, df.semanticHash(), tuple(stamps))


def remembered(kind: str, df: DataFrame, compute: Callable):
    """``compute()``, run once per application for unchanged files of a dimension."""
    key = _file_identity(df)
    if key is None:
        return compute()
    key = (kind, *key)
    if key not in _SMALL_RESULTS:
        _SMALL_RESULTS[key] = compute()
    return _SMALL_RESULTS[key]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, source: DataFrame | None = None) -> DataFrame:
    """Broadcast hint only when the dimension is proven to have at most ``max_rows`` rows.

    The count runs on the dimension alone. A larger dimension is returned
    unhinted, so Spark plans a shuffle join (and adaptive execution may still
    pick a broadcast from runtime sizes). ``source`` is counted in its place if
    it is known to have at least as many rows.
    """
    return F.broadcast(df) if is_bounded(df if source is None else source, max_rows) else df


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1 rows)."""
    return remembered(f"bounded:{max_rows}", df, lambda: df.limit(max_rows + 1).count() <= max_rows)
