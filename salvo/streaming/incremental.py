"""Incremental loading of landed report files into silver and the daily marts.

Each run picks the landed files that no committed batch holds yet, oldest
first, and applies them in batches. A batch writes all its tables under a new
attempt and becomes visible only when its commit record is written afterwards,
so an interrupted run leaves nothing half-applied: the restart ignores the
uncommitted attempt and applies the same files again under a fresh one.

Tables are stored as versions: rows carry the attempt that wrote them and the
month of their event date (the storage partitions). Of a report line readers
take the version of the latest committed batch, so a line landed again later
replaces the earlier one, and identical re-reads change nothing. The daily
marts are versioned by date in the same way: a batch rebuilds the dates that
it touched, and all other dates stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.operators.reference import build_weapon_reference
from salvo.operators.silver import REGION_COLUMNS, SILVER_COLUMNS, build_silver_attack_regions, build_silver_attacks
from salvo.plans import daily as daily_marts
from salvo.plans.pipeline import MONTH_PARTITION
from salvo.session import checkpoint_root
from salvo.sources.bronze import LINEAGE_KEY, land_reports
from salvo.streaming.reports import LANDED_SCHEMA

ATTEMPT = "attempt"

# A compaction holds the whole state, so earlier batches are no longer read.
COMMIT_SCHEMA = "batch_id long, attempt string, files array<string>, compaction boolean"

SILVER, REGIONS, TOUCHED_DATES = "silver_attacks", "silver_attack_regions", "touched_dates"

# Daily marts kept current by the loader: name -> builder(silver, lookup, centroids).
DAILY_MART_BUILDERS: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "weapon_model_daily": lambda s, lookup, centroids: daily_marts.weapon_model_daily(s),
    "weapon_type_daily": lambda s, lookup, centroids: daily_marts.weapon_type_daily(s),
    "area_macro_daily": lambda s, lookup, centroids: daily_marts.area_macro_daily(s),
    "directional_daily": lambda s, lookup, centroids: daily_marts.directional_daily(s, centroids),
    "region_daily": lambda s, lookup, centroids: daily_marts.region_daily(s, lookup),
}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class IncrementalLoader:
    """Applies landed report files to a silver table (and daily marts) kept below ``table_root``."""

    spark: SparkSession
    landing_dir: str
    table_root: str
    catalog: DataFrame
    aliases: DataFrame
    lookup: DataFrame | None = None
    centroids: DataFrame | None = None

    @property
    def commits_path(self) -> str:
        return f"{self.table_root}/_commits"

    def path(self, name: str) -> str:
        return f"{self.table_root}/{name}"

    # --- commit log -----------------------------------------------------------------------

    def commits(self) -> DataFrame:
        """One record per committed batch: ``batch_id, attempt, files, compaction``."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def visible_attempts(self) -> DataFrame:
        """The attempts that hold the current state: those committed since the last compaction."""
        since = self.commits().where("compaction").agg(F.coalesce(F.max("batch_id"), F.lit(0)).alias("since"))
        return self.commits().join(F.broadcast(since), F.col("batch_id") >= F.col("since")).select(ATTEMPT)

    def pending(self, most: int | None = None) -> list[str]:
        """The landed files that no committed batch holds, oldest first. Reads no file's content."""
        landed = self.spark.read.format("binaryFile").load(self.landing_dir).select("path", "modificationTime")
        done = self.commits().select(F.explode("files").alias("path"))
        left = landed.join(done, "path", "left_anti").orderBy("modificationTime", "path")
        return [r["path"] for r in (left if most is None else left.limit(most)).collect()]

    def _new_attempt(self) -> tuple[int, str]:
        last = self.commits().agg(F.max("batch_id")).first()[0]
        batch_id = 0 if last is None else last + 1
        return batch_id, f"{batch_id:09d}-{uuid.uuid4().hex[:12]}"

    def _commit(self, batch_id: int, attempt: str, files: list[str], compaction: bool = False) -> None:
        record = self.spark.createDataFrame([(batch_id, attempt, files, compaction)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.commits_path}/batch={batch_id:09d}")

    # --- stored versions --------------------------------------------------------------------

    def _write(self, name: str, rows: DataFrame, attempt: str) -> None:
        day = F.to_date(F.nullif(F.col("event_date").cast("string"), F.lit("")))
        tagged = rows.withColumn(MONTH_PARTITION, F.trunc(day, "month")).withColumn(ATTEMPT, F.lit(attempt))
        # Rows of a month come together first, or else every task would write a file for each month.
        tagged.hint("rebalance", MONTH_PARTITION).write.mode("append").partitionBy(MONTH_PARTITION, ATTEMPT).parquet(self.path(name))

    def _versions(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name)).join(self.visible_attempts(), ATTEMPT, "left_semi")

    # --- reading the current state ----------------------------------------------------------

    def silver(self) -> DataFrame:
        """Current silver fact: each report line as the latest committed batch has it."""
        if not path_exists(self.spark, self.commits_path):
            empty = land_reports(self.spark.createDataFrame([], LANDED_SCHEMA))
            return build_silver_attacks(empty, None, self.aliases).select(*SILVER_COLUMNS)
        versions = self._versions(SILVER)
        return newest(versions, versions).select(*SILVER_COLUMNS)

    def silver_regions(self) -> DataFrame:
        """Current exploded fact: the areas of each report line as the latest committed batch has them."""
        if not path_exists(self.spark, self.commits_path):
            return build_silver_attack_regions(self.silver())
        return newest(self._versions(REGIONS), self._versions(SILVER)).select(*REGION_COLUMNS)

    def daily_mart(self, name: str) -> DataFrame:
        """A maintained daily mart: each date as the latest committed batch that touched it left it."""
        latest = self._versions(TOUCHED_DATES).groupBy("event_date").agg(F.max(ATTEMPT).alias(ATTEMPT))
        return self._versions(f"daily/{name}").join(latest, ["event_date", ATTEMPT], "left_semi").drop(MONTH_PARTITION, ATTEMPT)

    # --- applying batches -------------------------------------------------------------------

    def apply(self, files: list[str], commit: bool = True) -> str:
        """Write one batch as a new attempt; ``commit`` makes all its tables visible at once."""
        batch_id, attempt = self._new_attempt()
        bronze = land_reports(self.spark.read.parquet(*files))
        self._write(SILVER, build_silver_attacks(bronze, build_weapon_reference(self.catalog), self.aliases), attempt)
        landed = self.spark.read.parquet(self.path(SILVER)).where(F.col(ATTEMPT) == attempt)
        self._write(REGIONS, build_silver_attack_regions(landed.select(*SILVER_COLUMNS)), attempt)
        if self._keeps_marts:
            self._write_daily_marts(landed, attempt)
        if commit:
            self._commit(batch_id, attempt, files)
        return attempt

    @property
    def _keeps_marts(self) -> bool:
        return self.lookup is not None and self.centroids is not None

    def _write_daily_marts(self, landed: DataFrame, attempt: str) -> None:
        """Rebuild the daily marts for the dates that a batch touches.

        These are the dates of its own rows and of the earlier versions that they
        replace, so a line that lands again under another date leaves its old one.
        Which version of a line is current is decided on keys alone; the current
        rows of the touched dates are then written once for all marts.
        """
        checkpoint_root(self.spark)
        versions = self._versions(SILVER).unionByName(landed)
        again = versions.join(landed.select(*LINEAGE_KEY), list(LINEAGE_KEY), "left_semi")
        dates = again.where("event_date <> ''").select("event_date", MONTH_PARTITION).distinct().checkpoint()
        touched = versions.join(dates, ["event_date", MONTH_PARTITION], "left_semi")
        current = newest(touched, versions).select(*SILVER_COLUMNS).checkpoint()
        self._write(TOUCHED_DATES, dates.select(F.to_date("event_date").alias("event_date")), attempt)

        def write(name: str) -> None:
            self._write(f"daily/{name}", DAILY_MART_BUILDERS[name](current, self.lookup, self.centroids), attempt)

        # The marts are small jobs over the same rows; together they keep the cluster busy.
        with ThreadPoolExecutor(max_workers=len(DAILY_MART_BUILDERS)) as pool:
            list(pool.map(write, DAILY_MART_BUILDERS))

    def compact(self) -> None:
        """Rewrite the current state as one new attempt, so that readers need not choose between versions.

        Older attempts stay on storage but are no longer read.
        """
        if not path_exists(self.spark, self.commits_path):
            return
        batch_id, attempt = self._new_attempt()
        self._write(SILVER, self.silver(), attempt)
        self._write(REGIONS, self.silver_regions(), attempt)
        if self._keeps_marts:
            self._write(TOUCHED_DATES, self._versions(TOUCHED_DATES).select("event_date").distinct(), attempt)
            for name in DAILY_MART_BUILDERS:
                self._write(f"daily/{name}", self.daily_mart(name), attempt)
        self._commit(batch_id, attempt, [], compaction=True)

    def run(self, files_per_batch: int = 4, stop_after: int | None = None) -> int:
        """Apply all pending files in batches, oldest first; returns the number of batches applied."""
        applied = 0
        while applied != stop_after and (files := self.pending(files_per_batch)):
            self.apply(files)
            applied += 1
        return applied


def newest(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Of ``rows``, those that belong to the latest of all ``versions`` of their report line.

    Attempts sort by batch. Only the keys of the versions are gathered.
    """
    renamed = [F.col(k).alias(f"latest_{k}") for k in LINEAGE_KEY]
    latest = versions.groupBy(*renamed).agg(F.max(ATTEMPT).alias("latest_attempt"))
    same_line = [F.col(k).eqNullSafe(F.col(f"latest_{k}")) for k in LINEAGE_KEY]
    return rows.join(latest, [*same_line, F.col(ATTEMPT) == F.col("latest_attempt")], "left_semi")
