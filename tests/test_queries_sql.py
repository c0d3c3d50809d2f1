"""Range, analysis, exploration and quality jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from salvo import jobs
from salvo.operators import quality_sql
from salvo.plans import analysis_sql, explore_sql, ranges_sql

CASES = {
    "range_overview": (jobs.range_overview, ranges_sql.RANGE_OVERVIEW_SQL),
    "range_daily_activity": (jobs.range_daily_activity, ranges_sql.RANGE_DAILY_ACTIVITY_SQL),
    "range_weapon_models": (jobs.range_weapon_models, ranges_sql.RANGE_WEAPON_MODELS_SQL),
    "range_weapon_types": (jobs.range_weapon_types, ranges_sql.RANGE_WEAPON_TYPES_SQL),
    "category_over_time": (jobs.category_over_time, ranges_sql.CATEGORY_OVER_TIME_SQL),
    "type_over_time": (jobs.type_over_time, ranges_sql.TYPE_OVER_TIME_SQL),
    "model_over_time": (jobs.model_over_time, ranges_sql.MODEL_OVER_TIME_SQL),
    "range_area_macros": (jobs.range_area_macros, ranges_sql.RANGE_AREA_MACROS_SQL),
    "range_directional": (jobs.range_directional, ranges_sql.RANGE_DIRECTIONAL_SQL),
    "range_region_map": (jobs.range_region_map, ranges_sql.RANGE_REGION_MAP_SQL),
    "date_bounds": (jobs.date_bounds, ranges_sql.DATE_BOUNDS_SQL),
    "macro_rollup": (jobs.macro_rollup, ranges_sql.MACRO_ROLLUP_SQL),
    "region_focus": (jobs.region_focus, ranges_sql.REGION_FOCUS_SQL),
    "category_mix": (jobs.category_mix, ranges_sql.CATEGORY_MIX_SQL),
    "monthly_category_share": (jobs.monthly_category_share, ranges_sql.MONTHLY_CATEGORY_SHARE_SQL),
    "period_tempo": (jobs.period_tempo, ranges_sql.PERIOD_TEMPO_SQL),
    "surge_days": (jobs.surge_days, ranges_sql.SURGE_DAYS_SQL),
    "daily_long": (jobs.daily_long, ranges_sql.DAILY_LONG_SQL),
    "quality_summary": (jobs.quality_summary, explore_sql.QUALITY_SUMMARY_SQL),
    "macro_distribution": (jobs.macro_distribution, explore_sql.MACRO_DISTRIBUTION_SQL),
    "top_plus_unknown": (jobs.top_plus_unknown, explore_sql.TOP_PLUS_UNKNOWN_SQL),
    "coverage": (jobs.coverage, explore_sql.COVERAGE_SQL),
    "monthly_trend": (jobs.monthly_trend, explore_sql.MONTHLY_TREND_SQL),
    "unmatched_models": (jobs.unmatched_models, explore_sql.UNMATCHED_MODELS_SQL),
    "quarterly_top5": (jobs.quarterly_top5, explore_sql.QUARTERLY_TOP5_SQL),
    "monthly_top_models": (jobs.monthly_top_models, explore_sql.MONTHLY_TOP_MODELS_SQL),
    "scope_summary": (jobs.scope_summary, explore_sql.SCOPE_SUMMARY_SQL),
    "reference_coverage": (jobs.reference_coverage, explore_sql.REFERENCE_COVERAGE_SQL),
    "region_exploded_top": (jobs.region_exploded_top, explore_sql.REGION_EXPLODED_TOP_SQL),
    "lookup_gaps": (jobs.lookup_gaps, explore_sql.LOOKUP_GAPS_SQL),
    "quantile_labels": (jobs.quantile_labels, explore_sql.QUANTILE_LABELS_SQL),
    "top_regions": (jobs.top_regions, explore_sql.TOP_REGIONS_SQL),
    "table_counts": (jobs.table_counts, explore_sql.TABLE_COUNTS_SQL),
    "numeric_quarantine": (jobs.numeric_quarantine, quality_sql.NUMERIC_QUARANTINE_SQL),
    "date_parse_failures": (jobs.date_parse_failures, quality_sql.DATE_PARSE_FAILURES_SQL),
    "duplicate_reports": (jobs.duplicate_reports, quality_sql.DUPLICATE_REPORTS_SQL),
    "impossible_counts": (jobs.impossible_counts, quality_sql.IMPOSSIBLE_COUNTS_SQL),
    "catalog_conflicts": (jobs.catalog_conflicts, quality_sql.CATALOG_CONFLICTS_SQL),
    "late_arrivals": (jobs.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
    "model_alias_candidates": (jobs.model_alias_candidates, quality_sql.MODEL_ALIAS_CANDIDATES_SQL),
    "source_quality": (jobs.source_quality, quality_sql.SOURCE_QUALITY_SQL),
    "period_over_period": (jobs.period_over_period, analysis_sql.PERIOD_OVER_PERIOD_SQL),
    "rolling_share": (jobs.rolling_share, analysis_sql.ROLLING_SHARE_SQL),
    "first_threshold_month": (jobs.first_threshold_month, analysis_sql.FIRST_THRESHOLD_MONTH_SQL),
    "aligned_periods": (jobs.aligned_periods, analysis_sql.ALIGNED_PERIODS_SQL),
    "concentration": (jobs.concentration, analysis_sql.CONCENTRATION_SQL),
    "bucket_series": (jobs.bucket_series, analysis_sql.BUCKET_SERIES_SQL),
    "bucket_share": (jobs.bucket_share, analysis_sql.BUCKET_SHARE_SQL),
    "filtered_top_models": (jobs.filtered_top_models, analysis_sql.FILTERED_TOP_MODELS_SQL),
    "map_ready_regions": (jobs.map_ready_regions, analysis_sql.MAP_READY_REGIONS_SQL),
    "context_shares": (jobs.context_shares, analysis_sql.CONTEXT_SHARES_SQL),
    "top_drivers": (jobs.top_drivers, analysis_sql.TOP_DRIVERS_SQL),
    "gainers_decliners": (jobs.gainers_decliners, analysis_sql.GAINERS_DECLINERS_SQL),
    "watchlist": (jobs.watchlist, analysis_sql.WATCHLIST_SQL),
    "model_change": (jobs.model_change, analysis_sql.MODEL_CHANGE_SQL),
    "change_drivers": (jobs.change_drivers, analysis_sql.CHANGE_DRIVERS_SQL),
    "type_guide": (jobs.type_guide, analysis_sql.TYPE_GUIDE_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(name, spark, sf001, con):
    job, sql = CASES[name]
    assert assert_same(job(spark, sf001), con, sql) > 0
