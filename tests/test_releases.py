"""Stored releases: catalog changes, past reports, readers in other processes and during a refresh."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salvo import jobs
from salvo.operators.silver import SILVER_COLUMNS
from salvo.plans import releases
from salvo.plans.pipeline import MART_NAMES
from salvo.plans.stored import range_report
from salvo.session import run_folder
from salvo.sources.tables import Inputs

SILVER = ("silver_attacks", "silver_attack_regions")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def full(spark, sf0001):
    """A release of all raw tables."""
    return releases.build_release(releases.Releases(spark, run_folder(spark, "full")), Inputs(spark, sf0001))


@pytest.fixture(scope="module")
def late_catalog(spark, sf0001):
    """A release built without a catalog, and what the arriving catalog changed."""
    inputs = Inputs(spark, sf0001)
    catalog, inputs.catalog = inputs.catalog, inputs.catalog.limit(0)
    store = releases.Releases(spark, run_folder(spark, "late"))
    first = releases.build_release(store, inputs)
    return store, first, catalog, releases.backfill_catalog(store, catalog)


def test_backfilled_tables_equal_a_full_refresh(late_catalog, full):
    latest = late_catalog[0].latest()
    different = [name for name in (*SILVER, *MART_NAMES) if not same_rows(latest.table(name), full.table(name))]
    assert different == []


def test_exploded_facts_stay_in_the_tasks_that_read_them(spark, sf0001, monkeypatch):
    moved, kind = [], type(spark.range(0))
    hint = kind.hint
    monkeypatch.setattr(kind, "hint", lambda df, name, *more: moved.append((name, df.columns)) or hint(df, name, *more))
    release = releases.build_release(releases.Releases(spark, run_folder(spark, "still")), Inputs(spark, sf0001))
    assert release.table("silver_attack_regions").count() > 0
    rebalanced = [columns for name, columns in moved if name == "rebalance"]
    assert rebalanced and not any("area_region" in columns and "source_file" in columns for columns in rebalanced)


def test_changes_are_reported_once(late_catalog, full):
    store, first, catalog, changes = late_catalog
    matched = full.table("silver_attacks").where("weapon_reference_match")
    total = changes.agg(F.sum("changed_rows"), F.sum("changed_launched"), F.count("*")).first()
    expected = matched.agg(F.count("*"), F.sum("launched"), F.countDistinct("weapon_model_key")).first()
    assert tuple(total) == tuple(expected)
    number = store.latest().number
    assert releases.backfill_catalog(store, catalog).isEmpty() and store.latest().number == number == first.number + 1


def test_a_small_change_rewrites_only_what_it_affects(spark, late_catalog, sf0001):
    store, _, catalog, _ = late_catalog
    before = store.latest()
    facts = before.table("silver_attacks").where("weapon_reference_match and event_date <> ''")
    rare = facts.groupBy("weapon_model_key").agg(F.count("*").alias("n"), F.min("event_date").alias("d")).orderBy("n", "weapon_model_key").first()
    is_rare = F.lower(F.trim(F.regexp_replace("model", r"\s+", " "))) == rare["weapon_model_key"]
    renamed = catalog.withColumn("category", F.when(is_rare, "balloon").otherwise(F.col("category")))
    changes = releases.backfill_catalog(store, renamed).collect()
    assert [(r["weapon_model_key"], r["weapon_category"]) for r in changes] == [(rare["weapon_model_key"], "balloon")]
    after = store.latest()
    kept = set(before.tables["silver_attacks"].paths) & set(after.tables["silver_attacks"].paths)
    assert len(kept) >= len(before.tables["silver_attacks"].paths) - rare["n"]
    assert after.tables["daily.mart_region_daily"] == before.tables["daily.mart_region_daily"]
    inputs = Inputs(spark, sf0001)
    inputs.catalog = renamed
    rebuilt = releases.build_release(releases.Releases(spark, run_folder(spark, "rebuilt")), inputs)
    assert [n for n in (*SILVER, *MART_NAMES) if not same_rows(after.table(n), rebuilt.table(n))] == []
    assert same_rows(before.table("silver_attacks").select("source_file"), after.table("silver_attacks").select("source_file"))


def test_past_reports_equal_a_rebuild(spark, full, sf0001):
    start, end, moment = "2023-01-01", "2024-12-31", dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    inputs = Inputs(spark, sf0001)
    inputs.reports = inputs.reports.where(F.col("loaded_at") <= F.lit(moment))
    then = releases.build_release(releases.Releases(spark, run_folder(spark, "then")), inputs)
    assert same_rows(range_report(full.known_at(moment, start, end), start, end), range_report(then.table, start, end))
    report = releases.report_as_of(full, start, end, moment)
    assert not report.where("known_attack_rows < current_attack_rows").isEmpty()
    later = releases.report_as_of(full, start, end, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert later.where("known_attack_rows <> current_attack_rows or abs(known_launched_total - current_launched_total) > 1e-6").isEmpty()


def test_readers_see_whole_releases(spark, full, sf0001):
    store = releases.Releases(spark, run_folder(spark, "readers"))
    assert store.latest() is None
    store.write(full.table("mart_daily_activity"), "mart_daily_activity")
    assert store.latest() is None
    store.publish(full.tables)
    assert store.latest().tables == full.tables
    other = spark.newSession()
    releases.Releases(other, store.root).latest().open_views()
    assert other.table("vw_dashboard_overview").count() == 1
    assert same_rows(jobs.range_area_macros(spark, store.root), jobs.range_area_macros(spark, sf0001))


def test_another_process_answers_without_raw_tables(spark, full):
    store = releases.Releases(spark, run_folder(spark, "process"))
    store.publish(full.tables)
    code = """
import sys
from pyspark.sql import SparkSession
from salvo import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("launched", jobs.range_overview(spark, sys.argv[1]).first()["total_launched"])
"""
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    done = subprocess.run([sys.executable, "-c", code, store.root], env=env, capture_output=True, text=True, timeout=300)
    expected = jobs.range_overview(spark, store.root).first()["total_launched"]
    assert f"launched {expected}" in done.stdout, done.stderr[-2000:]


def test_silver_of_a_release_has_the_documented_columns(full):
    assert full.table("silver_attacks").columns == [*SILVER_COLUMNS, "loaded_at"]
