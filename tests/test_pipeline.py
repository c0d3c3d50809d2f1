"""Full refresh: written marts equal the marts built straight from silver; counts and views."""

from __future__ import annotations

import pytest

from salvo import jobs
from salvo.plans import pipeline
from salvo.session import run_folder
from salvo.sources.tables import Inputs


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    wh = pipeline.Warehouse(spark, run_folder(spark, "test-warehouse"))
    return pipeline.refresh(spark, Inputs(spark, sf001), wh, csv_copies=False)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


JOB_OF_MART = {
    "mart_overview_summary": jobs.overview_summary,
    "mart_daily_activity": jobs.daily_activity,
    "mart_weapon_model_summary": jobs.weapon_model_summary,
    "mart_weapon_type_summary": jobs.weapon_type_summary,
    "mart_area_macro_summary": jobs.area_macro_summary,
    "mart_directional_macro_summary": jobs.directional_summary,
    "mart_region_activity": jobs.region_activity,
    "daily.mart_weapon_model_daily": jobs.weapon_model_daily,
    "daily.mart_weapon_type_daily": jobs.weapon_type_daily,
    "daily.mart_area_macro_daily": jobs.area_macro_daily,
    "daily.mart_directional_macro_daily": jobs.directional_daily,
    "daily.mart_region_daily": jobs.region_daily,
}


@pytest.mark.parametrize("name", sorted(JOB_OF_MART))
def test_written_mart_equals_direct_build(refreshed, spark, sf001, name):
    written = refreshed.gold.tables[name]
    direct = JOB_OF_MART[name](spark, sf001)
    assert written.columns == direct.columns
    assert same_rows(written, direct)


def test_report_counts(refreshed):
    r = refreshed.report.first()
    assert r["clean_attack_rows"] == refreshed.silver.attacks.count()
    assert r["exploded_area_rows"] == refreshed.silver.regions.count()
    assert 0 < r["matched_rows"] <= r["clean_attack_rows"]


def test_gold_counts_and_views(refreshed, spark):
    counts = {r["mart_name"]: r["row_count"] for r in refreshed.gold.counts.collect()}
    assert len(counts) == 12 and counts["overview_summary"] == 1
    assert spark.table("vw_dashboard_region_map").count() == counts["region_activity"]
    assert refreshed.views.count() == 12


def test_query_and_introspection(refreshed, spark):
    from salvo.sources.catalog import list_relations, query, relation_has_column

    first = query(spark, "SELECT min(event_date) AS d FROM daily.mart_weapon_type_daily").first()["d"]
    rows = query(
        spark,
        "SELECT count(*) AS n FROM vw_dashboard_daily_activity WHERE event_date BETWEEN :start AND :end",
        {"start": first, "end": first},
    ).first()["n"]
    assert rows == 1
    assert relation_has_column(spark, "mart_weapon_model_daily", "launched_total", "daily")
    assert not relation_has_column(spark, "mart_weapon_model_daily", "no_such_column", "daily")
    assert not relation_has_column(spark, "no_such_table", "x")
    names = {r["name"] for r in list_relations(spark, "daily").collect()}
    assert "mart_region_daily" in names


def test_refresh_counts_match_sql(refreshed, sf001):
    from compare import duck

    from salvo.plans.pipeline_sql import BUILD_GOLD_MARTS_SQL, REFRESH_REPORT_SQL

    con = duck(sf001)
    want = con.execute(REFRESH_REPORT_SQL).fetchone()
    got = refreshed.report.first()
    assert tuple(got) == tuple(want)
    counts = dict(con.execute(BUILD_GOLD_MARTS_SQL).fetchall())
    assert {r["mart_name"]: r["row_count"] for r in refreshed.gold.counts.collect()} == counts


def test_table_profile_matches_sql(refreshed, sf001):
    from compare import assert_same, duck

    from salvo.plans.pipeline import table_profile
    from salvo.plans.pipeline_sql import TABLE_PROFILE_SQL

    assert assert_same(table_profile(refreshed.silver, refreshed.gold), duck(sf001), TABLE_PROFILE_SQL) == 15


def test_other_sessions_answer_ranges_from_stored_tables(spark, refreshed, sf001):
    from salvo import jobs
    from salvo.plans.stored import range_report

    other = spark.newSession()
    assert other.table("vw_dashboard_overview").count() == 1
    rows = {s: [r for r in range_report(other.table, "2025-07-01", "2025-09-30").collect() if r["section"] == s] for s in ("overview", "direction", "region")}
    overview = jobs.range_overview(spark, sf001).first()
    assert [(r["attack_rows"], r["launched_total"]) for r in rows["overview"]] == [(overview["total_attack_rows"], overview["total_launched"])]
    regions = {r["reporting_region"]: r["launched_total_allocated"] for r in jobs.range_region_map(spark, sf001).collect()}
    assert {r["name"]: r["launched_total"] for r in rows["region"]} == regions
    assert {r["name"] for r in rows["direction"]} == {r["area_macro"] for r in jobs.range_directional(spark, sf001).collect()}
    empty = range_report(other.table, "1990-01-01", "1990-01-02").collect()
    assert [tuple(r) for r in empty] == [("overview", "all", "", 0, 0.0, 0.0, None)]


def test_audit_finds_outdated_and_missing_marts(spark, refreshed, monkeypatch):
    from salvo.plans.stored import warehouse_audit

    silver = refreshed.silver
    complete = warehouse_audit(spark, silver.attacks, silver.regions).collect()
    assert len(complete) == 36 and [r for r in complete if not r["matches"]] == []
    doubled = warehouse_audit(spark, silver.attacks.union(silver.attacks), silver.regions).collect()
    assert {r["mart_name"] for r in doubled if r["matches"]} == {"region_activity", "daily.region_daily"}
    monkeypatch.setitem(pipeline.MART_NAMES, "mart_never_written", "never_written")
    missing = warehouse_audit(spark, silver.attacks, silver.regions).where("mart_name = 'never_written'").collect()
    assert [(r["mart_value"], r["matches"]) for r in missing] == [(None, False)] * 3
