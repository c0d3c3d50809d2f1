"""The odd folder (nulls, repeated rows and repeated keys) through the jobs most exposed to them."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from salvo import jobs
from salvo.operators import quality_sql
from salvo.operators.silver_sql import SILVER_ATTACK_REGIONS_SQL, SILVER_ATTACKS_SQL
from salvo.plans import explore_sql, marts_sql, ranges_sql

CASES = {
    "build_silver_attacks": (jobs.build_silver_attacks, SILVER_ATTACKS_SQL),
    "build_silver_attack_regions": (jobs.build_silver_attack_regions, SILVER_ATTACK_REGIONS_SQL),
    "overview_summary": (jobs.overview_summary, marts_sql.OVERVIEW_SUMMARY_SQL),
    "region_activity": (jobs.region_activity, marts_sql.REGION_ACTIVITY_SQL),
    "weapon_model_daily": (jobs.weapon_model_daily, marts_sql.WEAPON_MODEL_DAILY_SQL),
    "range_overview": (jobs.range_overview, ranges_sql.RANGE_OVERVIEW_SQL),
    "quality_summary": (jobs.quality_summary, explore_sql.QUALITY_SUMMARY_SQL),
    "duplicate_reports": (jobs.duplicate_reports, quality_sql.DUPLICATE_REPORTS_SQL),
    "numeric_quarantine": (jobs.numeric_quarantine, quality_sql.NUMERIC_QUARANTINE_SQL),
    "catalog_conflicts": (jobs.catalog_conflicts, quality_sql.CATALOG_CONFLICTS_SQL),
    "late_arrivals": (jobs.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
}


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(name, spark, odd_dir, con):
    job, sql = CASES[name]
    assert assert_same(job(spark, odd_dir), con, sql) > 0
