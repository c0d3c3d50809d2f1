"""Launch corridors, dictionary faults and restated days on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from salvo import jobs
from salvo.operators import quality
from salvo.plans import places

LOOKUP = "area_region string, reporting_region string, lat double, lon double, area_kind string, reporting_lat double, reporting_lon double, reporting_area_kind string, reporting_area_macro string"


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [
        ("A", "A", 10.0, 10.0, "oblast", 10.0, 10.0, "oblast", "north"),
        ("A city", "A", 11.0, 10.0, "city", 10.0, 10.0, "oblast", "north"),
        ("B", "B", 0.0, 10.0, "oblast", 1.0, 10.0, "oblast", "north"),
        ("C city", "C", 10.0, 10.0, "city", 10.0, 10.0, "oblast", "west"),
    ]
    return spark.createDataFrame(rows, LOOKUP)


def test_corridors_split_counts_and_count_reports_once(spark, lookup):
    rows = [
        ("Base", '["A", "A city", "X"]', "multi", 6, 3),
        ("Base", "[]", "south", 2, None),
        ("", '["X"]', "unknown", None, None),
    ]
    silver = spark.createDataFrame(rows, "launch_place string, area_regions string, area_macro string, launched long, destroyed long")
    got = {tuple(r[:3]): tuple(r[3:]) for r in places.launch_corridors(silver, lookup).collect()}
    assert got == {
        ("Base", "region", "A"): (1, pytest.approx(4), pytest.approx(2), pytest.approx(50), pytest.approx(50)),
        ("Base", "region", "X"): (1, pytest.approx(2), pytest.approx(1), pytest.approx(50), pytest.approx(25)),
        ("Base", "macro", "south"): (1, 2, 0, 0, pytest.approx(25)),
        ("Unknown", "region", "X"): (1, 0, 0, None, None),
    }


def test_every_kind_of_dictionary_fault_is_found(spark, lookup):
    aliases = spark.createDataFrame(
        [("a", "A", "north"), ("a2", "A", "south"), ("b", "B", None), ("d", "D", "north"), ("all", " ", "nationwide")],
        "alias string, area_region string, area_macro string",
    )
    centroids = spark.createDataFrame([("north", 10.0, 10.0), ("south", 0.0, 10.0)], "area_macro string, lat double, lon double")
    regions = spark.createDataFrame([("a", True, 5), ("A", True, None), ("", False, 9)], "area_region string, has_specific_area_region boolean, launched long")
    got = {tuple(r) for r in places.region_mapping_check(regions, aliases, lookup, centroids).collect()}
    assert got == {
        ("no_point", "D", "D", 0, 0),
        ("no_alias", "A city", "A city", 0, 0),
        ("no_alias", "C city", "C city", 0, 0),
        ("macro_conflict", "a2", "A", 2, 5),
        ("broken_rollup", "B", "B", 0, 0),
        ("broken_rollup", "C city", "C city", 0, 0),
        ("nearer_macro", "B", "B", 0, 0),
    }


def test_restated_days(spark):
    def at(day):
        return dt.datetime(2025, 1, day, 12)

    rows = [
        ("2025-01-01 10:00", at(2), "10"),
        ("2025-01-01", at(3), "10"),
        ("2025-01-01", at(5), "1"),
        ("2025-01-03", at(2), ""),
        ("soon", at(2), "5"),
    ]
    landed = spark.createDataFrame(rows, "time_start string, loaded_at timestamp, launched string")
    got = {r["event_date"].day: r for r in quality.restated_days(landed).collect()}
    assert got.keys() == {1, 3}
    assert tuple(got[1])[1:] == (3, at(2), at(5), 10, 21, pytest.approx(110), at(3), 2)
    assert tuple(got[3])[1:] == (1, at(2), at(2), 0, 0, None, at(2), -1)


def test_laws_on_whole_tables(spark, odd_dir):
    launched = jobs.build_silver_attacks(spark, odd_dir).selectExpr("sum(launched)").first()[0]
    assert jobs.launch_corridors(spark, odd_dir).selectExpr("sum(launched_total)").first()[0] == pytest.approx(launched)
    checked = jobs.region_mapping_check(spark, odd_dir)
    assert checked.count() == checked.select("finding", "subject").distinct().count()
    assert jobs.restated_days(spark, odd_dir).where("settled_at is null or settled_at < first_known_at").isEmpty()


def test_records_count_once_for_each_reporting_region(spark, lookup):
    """Made-up area lists: cities and their oblast, a region without a row of its own ("C"), and unknown areas."""
    from salvo.operators.silver import REGIONS_ARRAY
    from salvo.plans.conformed import listed_areas

    lists = [["A city", "A", "B"], ["C", "C city"], ["C city", "X", "C"], ["X", "Y"], []]
    rows = spark.createDataFrame([(i, areas) for i, areas in enumerate(lists)], f"id int, {REGIONS_ARRAY} array<string>")
    found = sorted((r["id"], r["area_region"], r["reporting_region"], r["first_v"], r["area_kind"]) for r in listed_areas(rows, lookup).collect())
    assert found == [
        (0, "A", "A", 0, "oblast"), (0, "A city", "A", 1, "oblast"), (0, "B", "B", 1, "oblast"),
        (1, "C", "C", 1, "unmapped"), (1, "C city", "C", 0, "oblast"),
        (2, "C", "C", 0, "unmapped"), (2, "C city", "C", 1, "oblast"), (2, "X", "X", 1, "unmapped"),
        (3, "X", "X", 1, "unmapped"), (3, "Y", "Y", 1, "unmapped"),
    ]
