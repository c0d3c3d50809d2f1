"""Runnable jobs: each takes a Spark session and the folder of raw tables.

A job reads the raw tables of one landing folder (``strike_reports``,
``weapon_catalog``, ``area_aliases``, ``area_lookup``,
``direction_centroids``), builds what it needs lazily and returns the
result as a DataFrame. Jobs whose purpose includes writing tables write
them below ``spark.checkpoint.dir``. Range and comparison jobs use the
report period below unless other dates are passed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.operators import quality
from salvo.operators.silver import REGION_COLUMNS, SILVER_COLUMNS
from salvo.plans import (
    analysis,
    approx,
    classify,
    costs,
    deliveries,
    daily,
    events,
    explore,
    marts,
    phases,
    pipeline,
    pivots,
    places,
    profiles,
    ranges,
    releases,
    repairs,
    stored,
)
from salvo.plans.analysis import DailyMarts, periods
from salvo.plans.layers import Silver, folder_identity, silver_from_folder
from salvo.session import run_folder
from salvo.session import stored as stored_copy
from salvo.sources.bronze import land_reports
from salvo.sources.tables import Inputs

# Default report period of range and comparison jobs (one quarter); the comparison
# period defaults to the equal-length period just before it.
REPORT_START = dt.date(2025, 7, 1)
REPORT_END = dt.date(2025, 9, 30)

# Default range and past moment of the report that shows what was known then.
HISTORY_START, HISTORY_END = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
PHASES_END = dt.date(2025, 12, 31)
KNOWN_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Columns shown first when a job returns a wide table: the exploded fact's key facts,
# and what a map needs of a region row.
REGION_SUMMARY_COLUMNS = (
    "source_file",
    "source_row_number",
    "event_date",
    "weapon_model",
    "weapon_model_key",
    "weapon_category",
    "weapon_type",
    "weapon_reference_match",
    "target",
    "area_macro",
    "area_count",
    "area_regions",
    "launched",
    "destroyed",
    "area_region",
    "has_specific_area_region",
)
MAP_COLUMNS = (
    "reporting_region",
    "area_macro",
    "lat",
    "lon",
    "area_kind",
    "attack_rows",
    "launched_total_allocated",
    "launched_share_pct",
)


def leading(df: DataFrame, first: tuple[str, ...]) -> DataFrame:
    """All columns of ``df``, with ``first`` in front in that order."""
    return df.select(*first, *[c for c in df.columns if c not in first])


# Default category selection of the weapons view.
DEFAULT_CATEGORIES = ("UAV", "cruise missile", "ballistic missile", "aeroballistic missile")


class StoredMarts:
    """The daily marts of one state of the raw tables, each written when first asked for and read from then on.

    Range and comparison questions read only the months they need from the
    stored marts. Offers the attributes of :class:`salvo.plans.analysis.DailyMarts`.
    """

    def __init__(self, s: Silver):
        self.silver = s
        self.lookup = s.lookup
        self.centroids = s.centroids
        self.warehouse = pipeline.Warehouse(s.inputs.spark, run_folder(s.inputs.spark, "daily-marts"))

    def _stored(self, name: str, mart: DataFrame) -> DataFrame:
        pipeline.write_counted(pipeline.monthly_layout(mart), self.warehouse.path(name), (pipeline.MONTH_PARTITION,))
        return self.warehouse.read(name).select(*mart.columns, pipeline.MONTH_PARTITION)

    @cached_property
    def daily_activity(self) -> DataFrame:
        return self._stored("daily_activity", marts.daily_activity(self.silver.attacks))

    @cached_property
    def weapon_model_daily(self) -> DataFrame:
        return self._stored("weapon_model_daily", daily.weapon_model_daily(self.silver.attacks))

    @cached_property
    def weapon_type_daily(self) -> DataFrame:
        return self._stored("weapon_type_daily", daily.weapon_type_daily(self.silver.attacks))

    @cached_property
    def area_macro_daily(self) -> DataFrame:
        return self._stored("area_macro_daily", daily.area_macro_daily(self.silver.attacks))

    @cached_property
    def directional_daily(self) -> DataFrame:
        return self._stored("directional_daily", daily.directional_daily(self.silver.attacks, self.centroids))

    @cached_property
    def region_daily(self) -> DataFrame:
        return self._stored("region_daily", daily.region_daily(self.silver.attacks, self.lookup))


# Stored marts per application, session, folder and state of its raw tables.
_STORED: dict[tuple, StoredMarts] = {}


def _marts(spark: SparkSession, data_dir: str) -> DailyMarts:
    """Daily marts of a folder: those of its latest release if it has any, else built from its raw tables."""
    if release := releases.Releases(spark, data_dir).latest():
        return release.daily_marts()
    key = (spark.sparkContext.applicationId, id(spark), data_dir, folder_identity(spark, data_dir))
    if key not in _STORED:
        _STORED[key] = StoredMarts(silver_from_folder(spark, data_dir))
    return _STORED[key]


# --- Bronze and silver -----------------------------------------------------------------------


def ingest_bronze_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the report rows as the bronze table (one row per lineage pair, text verbatim)."""
    bronze = land_reports(Inputs(spark, data_dir).reports)
    path = run_folder(spark, "bronze_reports")
    bronze.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_weapon_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver weapon reference, written with a CSV copy."""
    s = silver_from_folder(spark, data_dir)
    wh = pipeline.Warehouse(spark, run_folder(spark, "silver"))
    pipeline.write_counted(s.reference, wh.path("silver_weapon_reference"))
    out = wh.read("silver_weapon_reference")
    pipeline.write_csv(out, wh.path("csv/silver_weapon_reference"))
    return out


def build_silver_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver fact (33 columns), written with a CSV copy."""
    s = silver_from_folder(spark, data_dir)
    wh = pipeline.Warehouse(spark, run_folder(spark, "silver"))
    pipeline.write_counted(s.attacks.select(*SILVER_COLUMNS), wh.path("silver_attacks"))
    out = wh.read("silver_attacks")
    pipeline.write_csv(out, wh.path("csv/silver_attacks"))
    return out


def build_silver_attack_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded silver fact, written with a CSV copy."""
    s = silver_from_folder(spark, data_dir)
    wh = pipeline.Warehouse(spark, run_folder(spark, "silver"))
    pipeline.write_counted(s.regions.select(*REGION_COLUMNS), wh.path("silver_attack_regions"))
    out = wh.read("silver_attack_regions")
    pipeline.write_csv(out, wh.path("csv/silver_attack_regions"))
    return leading(out, REGION_SUMMARY_COLUMNS)


# --- Pipeline ----------------------------------------------------------------------------------


def _refresh(spark: SparkSession, data_dir: str) -> pipeline.RefreshResult:
    wh = pipeline.Warehouse(spark, run_folder(spark, "warehouse"))
    return pipeline.refresh(spark, Inputs(spark, data_dir), wh)


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end refresh; returns the run report counts."""
    return _refresh(spark, data_dir).report


def build_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full gold rebuild; one row count per written mart."""
    return _refresh(spark, data_dir).gold.counts


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve read names; returns the view listing with row counts."""
    return _refresh(spark, data_dir).views


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of every silver and gold table after a full refresh."""
    r = _refresh(spark, data_dir)
    return pipeline.table_profile(r.silver, r.gold)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three silver tables."""
    s = silver_from_folder(spark, data_dir)
    return explore.table_counts(s.reference, s.attacks, s.regions)


# --- Summary and daily marts -------------------------------------------------------------------


def written_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Write one mart below the checkpoint root, daily marts by month, and return it as read back."""
    wh = pipeline.Warehouse(spark, run_folder(spark, "gold"))
    if name.startswith(f"{pipeline.DAILY_NAMESPACE}."):
        pipeline.write_counted(pipeline.monthly_layout(mart), wh.path(name), (pipeline.MONTH_PARTITION,))
    else:
        pipeline.write_counted(mart.coalesce(1), wh.path(name))
    return wh.read(name).select(mart.columns)


def overview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "mart_overview_summary", marts.overview_summary(silver_from_folder(spark, data_dir).attacks))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "mart_daily_activity", marts.daily_activity(silver_from_folder(spark, data_dir).attacks))


def weapon_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "mart_weapon_model_summary", marts.weapon_model_summary(silver_from_folder(spark, data_dir).attacks))


def weapon_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "mart_weapon_type_summary", marts.weapon_type_summary(silver_from_folder(spark, data_dir).attacks))


def area_macro_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "mart_area_macro_summary", marts.area_macro_summary(silver_from_folder(spark, data_dir).attacks))


def directional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return written_mart(spark, "mart_directional_macro_summary", marts.directional_summary(s.attacks, s.centroids))


def region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return written_mart(spark, "mart_region_activity", marts.region_activity(s.attacks, s.lookup))


def weapon_model_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "daily.mart_weapon_model_daily", daily.weapon_model_daily(silver_from_folder(spark, data_dir).attacks))


def weapon_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "daily.mart_weapon_type_daily", daily.weapon_type_daily(silver_from_folder(spark, data_dir).attacks))


def area_macro_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_mart(spark, "daily.mart_area_macro_daily", daily.area_macro_daily(silver_from_folder(spark, data_dir).attacks))


def directional_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return written_mart(spark, "daily.mart_directional_macro_daily", daily.directional_daily(s.attacks, s.centroids))


def region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return written_mart(spark, "daily.mart_region_daily", daily.region_daily(s.attacks, s.lookup))


# --- Date-range queries ------------------------------------------------------------------------


def range_overview(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    m = _marts(spark, data_dir)
    return ranges.range_overview(m.daily_activity, m.weapon_model_daily, start, end)


def range_daily_activity(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return ranges.range_daily_activity(_marts(spark, data_dir).daily_activity, start, end)


def range_weapon_models(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return ranges.range_weapon_models(_marts(spark, data_dir).weapon_model_daily, start, end)


def range_weapon_types(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return ranges.range_weapon_types(_marts(spark, data_dir).weapon_type_daily, start, end)


def category_over_time(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ranges.category_over_time(_marts(spark, data_dir).weapon_type_daily, start, end)


def type_over_time(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ranges.type_over_time(_marts(spark, data_dir).weapon_type_daily, start, end)


def model_over_time(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return ranges.model_over_time(_marts(spark, data_dir).weapon_model_daily, start, end)


def range_area_macros(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return ranges.range_area_macros(_marts(spark, data_dir).area_macro_daily, start, end)


def range_directional(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    m = _marts(spark, data_dir)
    return ranges.range_directional(m.region_daily, m.lookup, m.centroids, start, end)


def range_region_map(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    m = _marts(spark, data_dir)
    return ranges.range_region_map(m.region_daily, m.lookup, start, end)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.date_bounds(_marts(spark, data_dir).daily_activity)


# --- Period analysis ---------------------------------------------------------------------------


def period_over_period(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, cstart=None, cend=None):
    return analysis.period_over_period(_marts(spark, data_dir), periods(start, end, cstart, cend))


def macro_rollup(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return analysis.macro_rollup(_marts(spark, data_dir), start, end)


def region_focus(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    first = ("reporting_region", "area_macro", "attack_rows", "launched_total_allocated", "destroyed_total_allocated", "allocated_share_pct")
    return leading(analysis.region_focus(_marts(spark, data_dir), start, end), first)


def model_change(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, cstart=None, cend=None):
    return analysis.model_change(_marts(spark, data_dir), periods(start, end, cstart, cend))


def change_drivers(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, cstart=None, cend=None):
    return analysis.change_drivers(_marts(spark, data_dir), periods(start, end, cstart, cend))


def top_drivers(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, cstart=None, cend=None):
    return analysis.top_drivers(_marts(spark, data_dir), periods(start, end, cstart, cend))


def gainers_decliners(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, cstart=None, cend=None):
    return analysis.gainers_decliners(_marts(spark, data_dir), periods(start, end, cstart, cend))


def monthly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.monthly_category_share(_marts(spark, data_dir))


def rolling_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.rolling_share(_marts(spark, data_dir))


def first_threshold_month(spark: SparkSession, data_dir: str, questions=None) -> DataFrame:
    return analysis.first_threshold_month(_marts(spark, data_dir), questions)


def period_tempo(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return analysis.period_tempo(_marts(spark, data_dir), start, end)


def aligned_periods(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, cstart=None, cend=None):
    return analysis.aligned_periods(_marts(spark, data_dir), periods(start, end, cstart, cend))


def surge_days(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return analysis.surge_days(_marts(spark, data_dir), start, end)


def category_mix(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return analysis.category_mix(_marts(spark, data_dir), start, end)


def concentration(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return analysis.concentration(_marts(spark, data_dir), start, end)


def watchlist(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return analysis.watchlist(_marts(spark, data_dir), start, end)


def bucket_series(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, group="category"):
    return analysis.bucket_series(_marts(spark, data_dir), start, end, group)


def bucket_share(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, categories=DEFAULT_CATEGORIES):
    return analysis.bucket_share(_marts(spark, data_dir), start, end, categories)


def filtered_top_models(
    spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, categories=DEFAULT_CATEGORIES, n=15
):
    return analysis.filtered_top_models(_marts(spark, data_dir), start, end, categories, n)


def type_guide(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, descriptions=None):
    return analysis.type_guide(_marts(spark, data_dir), start, end, descriptions)


def map_ready_regions(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, include_foreign=False):
    rows = analysis.map_ready_regions(_marts(spark, data_dir), start, end, include_foreign)
    return leading(rows, MAP_COLUMNS)


def context_shares(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, names=("nationwide", "unknown")):
    return analysis.context_shares(_marts(spark, data_dir), start, end, names)


def daily_long(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return analysis.daily_long(_marts(spark, data_dir), start, end)


def comparison_analysis(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, cstart=None, cend=None):
    """The whole period comparison in one long frame: the section name and each row as JSON text."""
    m = _marts(spark, data_dir)
    p = periods(start, end, cstart, cend)
    sections = {
        "kpis": analysis.period_over_period(m, p),
        "model_changes": analysis.model_change(m, p),
        "drivers": analysis.change_drivers(m, p),
        "top_drivers": analysis.top_drivers(m, p),
        "gainers_decliners": analysis.gainers_decliners(m, p),
        "tempo": analysis.aligned_periods(m, p),
        "surge_days": analysis.surge_days(m, p.start, p.end),
        "watchlist": analysis.watchlist(m, p.start, p.end),
    }
    return _sections(sections)


def weapons_page(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, categories=DEFAULT_CATEGORIES):
    """The weapons view of a range in one long frame: series, shares, top models and type guide."""
    m = _marts(spark, data_dir)
    sections = {
        "bucket_series": analysis.bucket_series(m, start, end, "category"),
        "bucket_share": analysis.bucket_share(m, start, end, categories),
        "filtered_top_models": analysis.filtered_top_models(m, start, end, categories),
        "categories_on_offer": analysis.categories_on_offer(m, start, end),
        "type_guide": analysis.type_guide(m, start, end),
    }
    return _sections(sections)


def _sections(sections: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        for name, df in sections.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Exploration and quality -------------------------------------------------------------------


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.quality_summary(silver_from_folder(spark, data_dir).attacks)


def macro_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.macro_distribution(silver_from_folder(spark, data_dir).attacks)


def top_plus_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_plus_unknown(silver_from_folder(spark, data_dir).attacks)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.coverage(silver_from_folder(spark, data_dir).attacks)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_trend(silver_from_folder(spark, data_dir).attacks)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return explore.top_regions(s.attacks, s.lookup)


def unmatched_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.unmatched_models(silver_from_folder(spark, data_dir).attacks)


def quarterly_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.quarterly_top(silver_from_folder(spark, data_dir).attacks, 5)


def monthly_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_top_models(silver_from_folder(spark, data_dir).attacks)


def scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.scope_summary(silver_from_folder(spark, data_dir).attacks)


def reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.reference_coverage(silver_from_folder(spark, data_dir).attacks)


def region_exploded_top(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return explore.region_exploded_top(s.attacks, s.lookup)


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return explore.lookup_gaps(s.attacks, s.lookup)


def quantile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return explore.quantile_labels(s.attacks, s.lookup)


def numeric_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined count cells, written as a table."""
    rows = quality.numeric_quarantine(land_reports(Inputs(spark, data_dir).reports))
    path = run_folder(spark, "quarantine")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_parse_failures(land_reports(Inputs(spark, data_dir).reports))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_reports(Inputs(spark, data_dir).reports)


def impossible_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.impossible_counts(silver_from_folder(spark, data_dir).attacks)


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_conflicts(Inputs(spark, data_dir).catalog)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(land_reports(Inputs(spark, data_dir).reports))


def approx_distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_from_folder(spark, data_dir)
    return approx.approx_distinct_daily(s.attacks, s.lookup)


def approx_launch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_launch_quantiles(silver_from_folder(spark, data_dir).attacks)


def unmatched_model_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guessed category of each unmatched model text, learned from catalog names and categories."""
    s = silver_from_folder(spark, data_dir)
    return classify.unmatched_model_category(s.attacks, s.inputs.catalog)


def model_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched model texts that are a catalog key apart from spacing and punctuation."""
    s = silver_from_folder(spark, data_dir)
    return quality.model_alias_candidates(s.attacks, s.reference)


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, volume and quality-rule failures per publishing source."""
    return quality.source_quality(silver_from_folder(spark, data_dir).attacks)


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: how late reports changed its launches and when the total settled."""
    return quality.restated_days(land_reports(Inputs(spark, data_dir).reports))


def launch_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and air-defence success from each launch place to each destination."""
    s = silver_from_folder(spark, data_dir)
    return places.launch_corridors(s.attacks, s.lookup)


def strike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strikes with all their reports merged, so that none is counted once per report."""
    return events.strike_events(silver_from_folder(spark, data_dir).attacks)


def region_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contradictions and gaps of the place dictionaries with the reports they affect."""
    s = silver_from_folder(spark, data_dir)
    return places.region_mapping_check(s.regions, s.inputs.aliases, s.lookup, s.centroids)


def publish_release(spark: SparkSession, data_dir: str, warehouse: str) -> releases.Release:
    """Refresh everything from the raw tables into a new release below ``warehouse``.

    Range and comparison jobs take that folder in place of the raw tables, in any later application.
    """
    return releases.build_release(releases.Releases(spark, warehouse), Inputs(spark, data_dir))


def stored_range_report(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """A date range answered in a new session, from what a refresh stored."""
    warehouse = run_folder(spark, "warehouse")
    publish_release(spark, data_dir, warehouse)
    release = releases.Releases(spark.newSession(), warehouse).latest()
    release.open_views()
    return stored.range_report(release.table, start, end)


def report_as_of(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END, moment=KNOWN_AT) -> DataFrame:
    """A date range as it was reported at a past moment, next to today's figures."""
    release = publish_release(spark, data_dir, run_folder(spark, "warehouse"))
    return releases.report_as_of(release, start, end, moment)


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed report files that pass the quality gate; per file its check and what was stored after it."""
    return deliveries.publish_deliveries(releases.Releases(spark, run_folder(spark, "warehouse")), Inputs(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every mart that a refresh stored adds up to the stored silver rows."""
    silver = _refresh(spark, data_dir).silver
    return stored.warehouse_audit(spark, silver.attacks, silver.regions)


def place_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places that unresolved target texts may mean, with the reports affected."""
    s = silver_from_folder(spark, data_dir)
    return repairs.place_repairs(s.regions, s.inputs.aliases, s.lookup)


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subtotal of strike activity by period, macro area and weapon category."""
    return pivots.activity_cube(silver_from_folder(spark, data_dir).attacks)


def region_phases(spark: SparkSession, data_dir: str, start=HISTORY_START, end=PHASES_END) -> DataFrame:
    """When attacks on each region surged, eased or stopped."""
    return phases.region_phases(_marts(spark, data_dir).region_daily, start, end)


def range_size_profile(spark: SparkSession, data_dir: str, asked=None) -> DataFrame:
    """Typical strike size and variety of models of each range: by default all runs of quarters from 2023 to 2025."""
    summaries = stored_copy(profiles.size_summaries(silver_from_folder(spark, data_dir).attacks), "size-summaries")
    return profiles.range_size_profile(summaries, asked or profiles.quarter_runs(2023, 2025))


def recent_days_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final launches of the latest four weeks."""
    return quality.recent_days_estimate(land_reports(Inputs(spark, data_dir).reports))


def launch_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of launched and destroyed weapons per month and category."""
    s = silver_from_folder(spark, data_dir)
    return costs.launch_cost(s.attacks, s.reference)
