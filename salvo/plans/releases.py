"""Releases: the stored silver and gold tables of one finished refresh, open to any later application.

A release is one small record that names its tables. It is written last, so a
reader sees all tables of one refresh or of the one before, never a mixture, and
files of earlier releases are never changed. Facts and daily marts are stored by
month; a release that changes a few months names the new files of these months
and the old files of all others. One application at a time may add releases.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salvo.functions.lookups import bounded_broadcast
from salvo.operators.reference import build_weapon_reference, reference_winners
from salvo.operators.silver import (
    REGION_COLUMNS,
    SILVER_COLUMNS,
    build_silver_attack_regions,
    clean_reports,
    enrich,
    stored_targets,
)
from salvo.plans.analysis import DailyMarts
from salvo.plans.conformed import (
    FACT_CUBE_DIMENSIONS,
    FACT_MEASURES,
    REGION_CUBE_DIMENSIONS,
    REGION_MEASURES,
    fact_cube,
    region_cube,
)
from salvo.plans.pipeline import DAILY_NAMESPACE, STORED_CENTROIDS, STORED_LOOKUP, VIEWS, gold_builders
from salvo.plans.ranges import DateLike, in_range
from salvo.plans.stored import range_report
from salvo.sources.bronze import land_reports
from salvo.sources.tables import Inputs

REFERENCE, FACTS, REGIONS = "silver_weapon_reference", "silver_attacks", "silver_attack_regions"
FACT_HISTORY, REGION_HISTORY = "history_facts", "history_regions"
LANDED = "loaded_at"
MONTH = "month"
UNDATED = "undated"

CATALOG_COLUMNS = ("weapon_category", "weapon_type", "weapon_national_origin", "weapon_reference_match")
# The marts that show something of the weapon catalog; the others stay when it changes.
CATALOG_MARTS = (
    "mart_overview_summary",
    "mart_weapon_model_summary",
    "mart_weapon_type_summary",
    "daily.mart_weapon_model_daily",
    "daily.mart_weapon_type_daily",
)
RECORD = "number long, tables map<string, struct<schema:string, paths:array<string>>>"


def month_of(date: str) -> Column:
    """Month of a date or date text as ``yyyy-MM``."""
    text = F.substring(F.col(date).cast("string"), 1, 7)
    return F.when(text != "", text).otherwise(F.lit(UNDATED))


def month_in_path(path: str) -> str:
    return path.rstrip("/").rpartition(f"{MONTH}=")[2]


@dataclass
class StoredTable:
    """Files of one table: a folder, or a folder for each month."""

    schema: str
    paths: list[str]

    def months(self, months: Iterable[str]) -> StoredTable:
        return StoredTable(self.schema, [p for p in self.paths if month_in_path(p) in set(months)])

    def with_months(self, other: StoredTable) -> StoredTable:
        """This table with the months of ``other`` in place of its own."""
        replaced = set(map(month_in_path, other.paths))
        return StoredTable(self.schema, [p for p in self.paths if month_in_path(p) not in replaced] + other.paths)


@dataclass
class Release:
    """The tables of one finished refresh."""

    spark: SparkSession
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)

    def read(self, stored: StoredTable) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(stored.schema))
        return self.spark.read.schema(schema).parquet(*stored.paths) if stored.paths else self.spark.createDataFrame([], schema)

    def table(self, name: str) -> DataFrame:
        return self.read(self.tables[name])

    def daily_marts(self) -> DailyMarts:
        """What every range and comparison question reads."""
        return DailyMarts(
            daily_activity=self.table("mart_daily_activity"),
            weapon_model_daily=self.table("daily.mart_weapon_model_daily"),
            weapon_type_daily=self.table("daily.mart_weapon_type_daily"),
            area_macro_daily=self.table("daily.mart_area_macro_daily"),
            directional_daily=self.table("daily.mart_directional_macro_daily"),
            region_daily=self.table("daily.mart_region_daily"),
            lookup=self.table(STORED_LOOKUP),
            centroids=self.table(STORED_CENTROIDS),
        )

    def open_views(self) -> None:
        """Give the session the twelve read names over this release, each in its documented order."""
        for view, table, order in VIEWS:
            rows = self.table(table)
            (rows.orderBy(*map(_ordering, order)) if order else rows).createOrReplaceTempView(view)

    def known_at(self, moment: dt.datetime, start: DateLike | None = None, end: DateLike | None = None) -> Callable[[str], DataFrame]:
        """The marts as they would be with only the reports landed until ``moment``, of a date range if given."""
        facts = _landed(in_range(self.table(FACT_HISTORY), start, end, "day"), moment, FACT_CUBE_DIMENSIONS, FACT_MEASURES)
        regions = _landed(in_range(self.table(REGION_HISTORY), start, end, "day"), moment, REGION_CUBE_DIMENSIONS, REGION_MEASURES)
        marts = gold_builders(facts, regions, self.table(STORED_LOOKUP), self.table(STORED_CENTROIDS))
        return lambda name: marts[name]() if name in marts else self.table(name)


def _ordering(order: str) -> Column:
    column, _, direction = order.partition(" ")
    return F.desc(column) if direction == "DESC" else F.asc(column)


def _landed(history: DataFrame, moment: dt.datetime | None, dimensions: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """A cube summed over its landings, up to ``moment`` if given."""
    known = history if moment is None else history.where(F.col(LANDED) <= F.lit(moment))
    return known.groupBy(*dimensions).agg(*[F.sum(m).alias(m) for m in measures])


@dataclass
class Releases:
    """All releases below one shared folder."""

    spark: SparkSession
    root: str

    @property
    def records(self) -> str:
        return f"{self.root.rstrip('/')}/releases"

    def _folder(self, path: str):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def latest(self) -> Release | None:
        """The release finished last, or None if there is none yet."""
        files, folder = self._folder(self.records)
        if not files.exists(folder):
            return None
        last = self.spark.read.schema(RECORD).json(self.records).orderBy(F.desc("number")).first()
        return last and Release(self.spark, last["number"], {n: StoredTable(t["schema"], list(t["paths"])) for n, t in last["tables"].items()})

    def publish(self, tables: dict[str, StoredTable]) -> Release:
        """Add the record of a release, after all its tables are written."""
        before = self.latest()
        release = Release(self.spark, before.number + 1 if before else 1, tables)
        named = {name: (t.schema, t.paths) for name, t in tables.items()}
        self.spark.createDataFrame([(release.number, named)], RECORD).coalesce(1).write.mode("append").json(self.records)
        return release

    def write(self, df: DataFrame, name: str, date: str | None = None, by_month: bool = False) -> StoredTable:
        """Write a table to a new folder, by month of the column ``date`` if given.

        Months are dealt to tasks by size, so that one with most of the rows is written by many.
        Rows made one by one from a table stored ``by_month`` are dealt out already: each task
        writes the months that it read, and no row moves.
        """
        path = f"{self.root.rstrip('/')}/tables/{name.replace('.', '/')}/{uuid.uuid4().hex[:12]}"
        schema = df.schema.json()
        if date is None:
            df.write.parquet(path)
            return StoredTable(schema, [path])
        rows = df.withColumn(MONTH, month_of(date))
        (rows if by_month else rows.hint("rebalance", MONTH)).write.partitionBy(MONTH).parquet(path)
        files, folder = self._folder(path)
        found = [status.getPath().toString() for status in files.listStatus(folder)]
        return StoredTable(schema, sorted(p for p in found if month_in_path(p)))

    def write_marts(self, marts: dict[str, Callable[[], DataFrame]]) -> dict[str, StoredTable]:
        """Write independent marts side by side."""

        def write(name: str) -> StoredTable:
            return self.write(marts[name](), name, "event_date" if name.startswith(f"{DAILY_NAMESPACE}.") else None)

        with ThreadPoolExecutor(max_workers=4) as pool:
            return dict(zip(marts, pool.map(write, marts), strict=True))


def build_release(store: Releases, inputs: Inputs) -> Release:
    """Full refresh into a new release: silver tables, cubes by landing time, the twelve marts and the place dictionaries."""
    reference = build_weapon_reference(inputs.catalog)
    cleaned = clean_reports(land_reports(inputs.reports), stored_targets(inputs.reports, inputs.aliases), keep=(LANDED,))
    tables = {
        REFERENCE: store.write(reference, REFERENCE),
        FACTS: store.write(enrich(cleaned, reference).select(*SILVER_COLUMNS, LANDED), FACTS, "event_date"),
        STORED_LOOKUP: store.write(inputs.lookup, STORED_LOOKUP),
        STORED_CENTROIDS: store.write(inputs.centroids, STORED_CENTROIDS),
    }
    written = Release(store.spark, tables=tables)
    facts = written.table(FACTS)
    tables[REGIONS] = store.write(build_silver_attack_regions(facts).select(*REGION_COLUMNS), REGIONS, "event_date", by_month=True)
    tables[FACT_HISTORY] = store.write(fact_cube(facts, LANDED), FACT_HISTORY, "day")
    tables[REGION_HISTORY] = store.write(region_cube(facts, inputs.lookup, LANDED), REGION_HISTORY, "day")
    tables |= store.write_marts(marts_of(written))
    return store.publish(tables)


def marts_of(release: Release) -> dict[str, Callable[[], DataFrame]]:
    """The twelve marts, summed from the stored cubes of a release."""
    facts = _landed(release.table(FACT_HISTORY), None, FACT_CUBE_DIMENSIONS, FACT_MEASURES)
    regions = _landed(release.table(REGION_HISTORY), None, REGION_CUBE_DIMENSIONS, REGION_MEASURES)
    return gold_builders(facts, regions, release.table(STORED_LOOKUP), release.table(STORED_CENTROIDS))


def changed_models(before: DataFrame, after: DataFrame) -> DataFrame:
    """Model keys whose catalog entry came, went or differs, with the values that now hold ('' if it went)."""
    values = CATALOG_COLUMNS[:3]
    old, new = (
        reference_winners(r).select("weapon_model_key", F.struct(*[F.coalesce(v, F.lit("")).alias(v) for v in values]).alias(name))
        for r, name in ((before, "old"), (after, "new"))
    )
    both = old.join(new, "weapon_model_key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("weapon_model_key", *[F.coalesce(f"new.{v}", F.lit("")).alias(v) for v in values])


def backfill_catalog(store: Releases, catalog: DataFrame) -> DataFrame:
    """Bring the latest release up to date with a weapon catalog that arrived or changed after the reports.

    Only months with reports of changed models are written anew, and of the marts only
    those that show the catalog. Returns one row per changed model with reports: its new
    category and type, and the rows, launches and dates that it changed. The same catalog
    again returns no rows and adds no release.
    """
    release = store.latest()
    if release is None:
        raise ValueError(f"no release below {store.root} to bring up to date")
    reference = build_weapon_reference(catalog)
    changed = release.read(store.write(changed_models(release.table(REFERENCE), reference), "changed_models"))
    date = F.when(F.col("event_date") != "", F.col("event_date").cast("date"))
    touched = release.table(FACTS).join(bounded_broadcast(changed.select("weapon_model_key")), "weapon_model_key")
    counted = touched.groupBy("weapon_model_key").agg(
        F.count("*").alias("changed_rows"),
        F.coalesce(F.sum("launched"), F.lit(0)).alias("changed_launched"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.collect_set(month_of("event_date")).alias("months"),
    )
    changes = release.read(store.write(counted.join(changed, "weapon_model_key"), "catalog_changes"))
    months = [r[0] for r in changes.select(F.explode("months")).distinct().collect()]
    if not changed.isEmpty():
        tables = dict(release.tables) | {REFERENCE: store.write(reference, REFERENCE)}
        if months:
            tables |= _with_catalog(store, release, reference, months)
        store.publish(tables)
    return changes.select(
        "weapon_model_key", "weapon_category", "weapon_type", "changed_rows", "changed_launched", "first_date", "last_date"
    )


def _with_catalog(store: Releases, release: Release, reference: DataFrame, months: list[str]) -> dict[str, StoredTable]:
    """Tables that show the catalog, with the given months written anew."""
    before = release.read(release.tables[FACTS].months(months))
    enriched = enrich(before.drop(*CATALOG_COLUMNS), reference).select(*before.columns)
    facts = store.write(enriched, FACTS, "event_date", by_month=True)
    rows = release.read(facts)
    parts = {
        FACTS: facts,
        REGIONS: store.write(build_silver_attack_regions(rows).select(*REGION_COLUMNS), REGIONS, "event_date", by_month=True),
        FACT_HISTORY: store.write(fact_cube(rows, LANDED), FACT_HISTORY, "day"),
    }
    tables = {name: release.tables[name].with_months(part) for name, part in parts.items()}
    current = Release(store.spark, tables=release.tables | tables)
    recent = Release(store.spark, tables=release.tables | {FACT_HISTORY: parts[FACT_HISTORY]})
    whole, partial = marts_of(current), marts_of(recent)
    daily = {name: partial[name] for name in CATALOG_MARTS if name.startswith(f"{DAILY_NAMESPACE}.")}
    written = store.write_marts({name: whole[name] for name in CATALOG_MARTS if name not in daily} | daily)
    return tables | {name: release.tables[name].with_months(t) if name in daily else t for name, t in written.items()}


def report_as_of(release: Release, start: DateLike, end: DateLike, moment: dt.datetime) -> DataFrame:
    """A range report as it stood at a past moment next to today's: rows and launches known then and now."""
    key, totals = ["section", "name", "detail"], ("attack_rows", "launched_total")
    known = range_report(release.known_at(moment, start, end), start, end)
    sides = [
        report.select(*key, *[F.col(t).alias(f"{side}_{t}") for t in totals])
        for side, report in (("known", known), ("current", range_report(release.table, start, end)))
    ]
    return sides[0].join(sides[1], key, "full").na.fill(0).select(*key, *[f"{s}_{t}" for s in ("known", "current") for t in totals])
