"""Gold summary and daily marts against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from salvo.plans import daily, marts, marts_sql
from salvo.plans.layers import silver_from_folder


@pytest.fixture(scope="module")
def silver(spark, sf001):
    s = silver_from_folder(spark, sf001)
    s.attacks.cache()
    return s


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


CASES = {
    "overview_summary": (lambda s: marts.overview_summary(s.attacks), marts_sql.OVERVIEW_SUMMARY_SQL),
    "daily_activity": (lambda s: marts.daily_activity(s.attacks), marts_sql.DAILY_ACTIVITY_SQL),
    "weapon_model_summary": (lambda s: marts.weapon_model_summary(s.attacks), marts_sql.WEAPON_MODEL_SUMMARY_SQL),
    "weapon_type_summary": (lambda s: marts.weapon_type_summary(s.attacks), marts_sql.WEAPON_TYPE_SUMMARY_SQL),
    "area_macro_summary": (lambda s: marts.area_macro_summary(s.attacks), marts_sql.AREA_MACRO_SUMMARY_SQL),
    "directional_summary": (
        lambda s: marts.directional_summary(s.attacks, s.centroids),
        marts_sql.DIRECTIONAL_SUMMARY_SQL,
    ),
    "region_activity": (lambda s: marts.region_activity(s.attacks, s.lookup), marts_sql.REGION_ACTIVITY_SQL),
    "weapon_model_daily": (lambda s: daily.weapon_model_daily(s.attacks), marts_sql.WEAPON_MODEL_DAILY_SQL),
    "weapon_type_daily": (lambda s: daily.weapon_type_daily(s.attacks), marts_sql.WEAPON_TYPE_DAILY_SQL),
    "area_macro_daily": (lambda s: daily.area_macro_daily(s.attacks), marts_sql.AREA_MACRO_DAILY_SQL),
    "directional_daily": (
        lambda s: daily.directional_daily(s.attacks, s.centroids),
        marts_sql.DIRECTIONAL_DAILY_SQL,
    ),
    "region_daily": (lambda s: daily.region_daily(s.attacks, s.lookup), marts_sql.REGION_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_mart_matches_sql(name, silver, con):
    build, sql = CASES[name]
    assert assert_same(build(silver), con, sql) > 0
