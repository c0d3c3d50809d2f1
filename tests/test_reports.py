"""Place repairs, subtotals, phases, size profiles, reporting delays and costs against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salvo import jobs
from salvo.operators import quality
from salvo.plans import costs, phases, profiles, repairs
from salvo.plans.layers import silver_from_folder


def edits(a: str, b: str) -> int:
    """Fewest inserted, deleted or replaced characters."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return silver_from_folder(spark, sf001)


def test_place_index_finds_what_brute_force_finds(spark):
    """Made-up names and misspellings, with ties, short names and letters outside ASCII."""
    names = ["Ostrava", "Ostrova", "Žilina", "Be", "Kalm", "Kalmar", "Nova Ves", "a"]
    texts = ["ostrva", "OSTROVA", "Zilina", "žilinna", "B", "", "Kalma", "Kolmer", "nova-ves", "xyz", "Novaves", "Kalmarrrr", "x" * 5000]
    known = spark.createDataFrame([(n.lower(), n) for n in names], "known string, place string")
    found = repairs.nearest_places(spark.createDataFrame([(t,) for t in texts], "piece string"), known)
    expected = set()
    for text in texts[:-1]:
        distance = {n: edits(text.lower(), n.lower()) for n in names}
        expected |= {(text, n, d) for n, d in distance.items() if d == min(distance.values()) <= 2}
    assert {tuple(r) for r in found.collect()} == expected


def test_place_repairs_cut_lists_and_count_reports(spark):
    aliases = spark.createDataFrame([("kalmar", "Kalmar"), ("the north", None)], "alias string, area_region string")
    lookup = spark.createDataFrame([("Ostrava",)], "area_region string")
    rows = [("Kalmr, ostrava", 3), ("Kalmr, ostrava", None), ("Kalmar", 5), ("Nowhere", 1), ("", 9)]
    regions = spark.createDataFrame([(a, bool(a), n) for a, n in rows], "area_region string, has_specific_area_region boolean, launched long")
    found = sorted(map(tuple, repairs.place_repairs(regions, aliases, lookup).collect()))
    assert found == [("Kalmr, ostrava", "Kalmar", 1, 2, 3), ("Kalmr, ostrava", "Ostrava", 0, 2, 3)]


def test_activity_cube_levels_match_separate_groupings(spark, sf001, silver):
    cube = jobs.activity_cube(spark, sf001).toPandas()
    assert not cube.duplicated(["period", "all_macros", "area_macro", "all_categories", "weapon_category"]).any()
    facts = silver.attacks.where("event_date <> ''").select("event_date", "area_macro", "weapon_category", "weapon_model", "launched", "destroyed").toPandas()
    facts["weapon_category"] = facts["weapon_category"].replace("", "Unknown category")
    month = facts["event_date"].str[:7]
    quarter = facts["event_date"].str[:4] + "-Q" + ((facts["event_date"].str[5:7].astype(int) + 2) // 3).astype(str)
    for period in ("all", facts["event_date"].str[:4], quarter, month):
        facts["period"] = period
        for macros, categories in ((True, True), (True, False), (False, True), (False, False)):
            rows = facts.assign(**({"area_macro": ""} if macros else {}), **({"weapon_category": ""} if categories else {}))
            grouped = rows.groupby(["period", "area_macro", "weapon_category"])
            expected = grouped.agg(n=("period", "size"), days=("event_date", "nunique"), launched=("launched", "sum"))
            level = cube[(cube["all_macros"] == macros) & (cube["all_categories"] == categories) & cube["period"].isin(set(facts["period"]))]
            level = level.set_index(["period", "area_macro", "weapon_category"]).sort_index()
            assert level[["attack_rows", "active_days", "launched_total"]].values.tolist() == expected.astype(int).values.tolist()


def test_phases_match_exhaustive_search():
    """Made-up series with steps, ties and constants."""
    rng = np.random.default_rng(6)

    def cost(values, cuts):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)), strict=True)]
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * values.var() * math.log(len(values)) * len(parts)

    for _ in range(40):
        n = int(rng.integers(1, 12))
        values = np.repeat(rng.integers(0, 9, 4), 3)[:n] + rng.integers(0, 2, n).astype(float)
        options = [cuts for k in range(n) for cuts in combinations(range(1, n), k)]
        least = min(cost(values, cuts) for cuts in options)
        fewest = min(len(cuts) for cuts in options if cost(values, cuts) <= least + 1e-9)
        found = phases.steady_phases(values)
        assert cost(values, [a for a, _ in found[1:]]) == pytest.approx(least) and len(found) == fewest + 1
        assert found[0][0] == 0 and found[-1][1] == n and all(a[1] == b[0] for a, b in zip(found, found[1:], strict=False))
    assert phases.steady_phases(np.full(50, 3.3)) == [(0, 50)]


def test_region_phases_cover_the_range(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(60)]
    rows = [("A", d, 50.0 if 20 <= i < 30 else 1.0) for i, d in enumerate(days)] + [("B", days[3], 2.0)]
    marts = spark.createDataFrame(rows, "reporting_region string, event_date date, launched_total_allocated double")
    found = phases.region_phases(marts, "2025-01-01", "2025-03-01").where("reporting_region = 'A'").orderBy("phase_start").collect()
    assert [(r["phase_start"].isoformat(), r["days"], r["mean_daily_launched"]) for r in found] == [
        ("2025-01-01", 20, 1.0), ("2025-01-21", 10, 50.0), ("2025-01-31", 30, 1.0)
    ]


def test_size_profiles_are_close_for_any_range(spark, sf001, silver):
    facts = silver.attacks.where("event_date <> '' and launched is not null").select("event_date", "weapon_category", "weapon_model_key", "launched").toPandas()
    found = jobs.range_size_profile(spark, sf001).collect()
    asked = profiles.quarter_runs(2023, 2025)
    assert len(asked) == 78
    assert {(r["range_start"], r["range_end"]) for r in found} == {r for r in asked if facts["event_date"].between(*map(str, r)).any()}
    for r in found:
        category = "" if r["weapon_category"] == "Unknown category" else r["weapon_category"]
        inside = facts["event_date"].between(str(r["range_start"]), str(r["range_end"])) & (facts["weapon_category"] == category)
        launched = np.sort(facts["launched"][inside].to_numpy(int))
        assert r["report_rows"] == len(launched)
        for name, q in profiles.QUANTILES.items():
            first, last = np.searchsorted(launched, r[name]) + 1, np.searchsorted(launched, r[name], side="right")
            exact = math.ceil(q * len(launched))
            assert first <= last and first - 0.01 * len(launched) <= exact <= last + 0.01 * len(launched)
        models = facts["weapon_model_key"][inside].nunique()
        assert abs(r["approx_models"] - models) <= 0.05 * models


def test_recent_days_are_scaled_by_past_delays(spark):
    """Made-up reports: of a settled day's ten launches, four were known on the day itself and the rest a week later."""
    utc = dt.timezone.utc
    rows = [("2025-01-05", dt.datetime(2025, 1, 5, 9, tzinfo=utc), "4"), ("2025-01-05", dt.datetime(2025, 1, 12, 9, tzinfo=utc), "6")]
    rows += [("2025-03-10 08:00", dt.datetime(2025, 3, 10, 23, tzinfo=utc), "2"), ("n/a", dt.datetime(2025, 3, 1, tzinfo=utc), "7")]
    rows += [("2025-03-01", dt.datetime(2025, 3, 2, tzinfo=utc), None)]
    found = {r["age_days"]: r for r in quality.recent_days_estimate(spark.createDataFrame(rows, "time_start string, loaded_at timestamp, launched string")).collect()}
    assert sorted(found) == list(range(28))
    assert tuple(found[0]) == (dt.date(2025, 3, 10), 0, 2, 0.4, 5.0)
    assert tuple(found[9]) == (dt.date(2025, 3, 1), 9, 0, 1.0, 0.0)


def test_costs_follow_price_texts(spark):
    texts = {"35,000": 35_000, "approx. 6 million": 6e6, "1.2e6": 1.2e6, "$2.5MILLION each": 2.5e6, "3 millions": 3, "unknown": None, "": None, None: None}
    prices = spark.createDataFrame([(t,) for t in texts], "t string").select("t", costs.price("t").alias("p"))
    assert {r["t"]: r["p"] for r in prices.collect()} == texts
    reference = [("a", "10", 2, "f"), ("a", "99", 5, "f"), ("b", "?", 3, "f")]
    reference = spark.createDataFrame(reference, "weapon_model_key string, unit_cost string, source_row_number long, source_file string")
    rows = [("2025-02-03", "UAV", "a", 4, 1), ("2025-02-09", "UAV", "b", 7, 7), ("2025-02-01", "", "c", None, 2), ("", "UAV", "a", 9, 9)]
    silver = spark.createDataFrame(rows, "event_date string, weapon_category string, weapon_model_key string, launched long, destroyed long")
    found = sorted(map(tuple, costs.launch_cost(silver, reference).select(F.col("weapon_category"), "launched_total", "priced_launched_total", "launched_cost", "destroyed_cost").collect()))
    assert found == [("UAV", 11, 4, 40.0, 10.0), ("Unknown category", 0, 0, None, None)]
