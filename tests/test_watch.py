"""Stream summaries against plain Python over the same made-up reports."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salvo.session import run_folder
from salvo.streaming import watch
from tests.test_streaming import land, line

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
ALIASES = [("velmar oblast", "Velmar oblast", "north"), ("sevran", "Sevran", "south"), ("valmora", None, "nationwide")]
LOOKUP = [("Velmar oblast", "Velmar oblast"), ("Sevran", "Velmar oblast"), ("Ostrel", "Ostrel")]


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, area_region string, area_macro string")


@pytest.fixture(scope="module")
def lookup(spark):
    more = "lat double, lon double, area_kind string, reporting_lat double, reporting_lon double, reporting_area_kind string, reporting_area_macro string"
    rows = [(*row, 1.0, 2.0, "oblast", 1.0, 2.0, "oblast", "north") for row in LOOKUP]
    return spark.createDataFrame(rows, f"area_region string, reporting_region string, {more}")


@pytest.fixture(scope="module")
def catalog(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/weapon_catalog.parquet")


def folders(spark, name):
    return run_folder(spark, name), run_folder(spark, f"{name}-checkpoint")


def test_counts_stay_within_their_bound_in_any_parts(spark):
    rng = random.Random(3)
    names = [f"n{int(rng.paretovariate(0.7))}" for _ in range(6000)]
    true, counters = Counter(names), 50
    summary = spark.createDataFrame([], watch.NAME_COUNTS)
    for start in range(0, 6000, 1500):
        part = Counter(names[start : start + 1500])
        rows = [("model", n, k) for n, k in part.items()] + [("model", None, 1500)]
        summary = watch.merged_counts(summary, spark.createDataFrame(rows, watch.NAME_COUNTS), counters)
    found = {r["name"]: r["occurrences"] for r in summary.collect()}
    assert found.pop(None) == 6000 and len(found) <= counters < len(true)
    assert all(0 <= k - found.get(n, 0) <= 6000 / (counters + 1) for n, k in true.items())
    reported = {r["name"] for r in watch.frequent_names(summary, 0.05, counters).collect()}
    assert {n for n, k in true.items() if k >= 300} <= reported
    assert all(true[n] >= 300 - 2 * 6000 / (counters + 1) for n in reported)


@pytest.mark.parametrize("files", [1, 3])
def test_unknown_names_of_the_stream(spark, catalog, aliases, lookup, files):
    reports = [
        [line("a", 1, T0, "2025-02-01", " Odd  Bird", "Sevran and Nowhere", "1", "")] * 2 + [line("a", 2, T0, "", "", "Valmora", "", "")],
        [line("b", 1, T0, "2025-02-01", "odd bird", "nowhere and Ostrel", "1", ""), line("b", 2, T0, "", "Kestrel-7", "", "", "")],
        [line("c", 1, T0, "", "Other Bird", "Elsewhere oblast, Some raion", "", "")],
    ]
    got = watch.stream_unknown_names(spark, land(reports), catalog, aliases, lookup, *folders(spark, "names"), files_per_trigger=files)
    assert {tuple(r) for r in got.collect()} == {
        ("model", "odd bird", 3),
        ("model", "other bird", 1),
        ("place", "Nowhere", 3),
        ("place", "Elsewhere Oblast", 1),
    }


def plain_alerts(landings):
    """``landings`` has (loaded_at, rows of (date, region, launched)) in order."""
    totals, alerts = Counter(), {}
    for at, rows in landings:
        for day, region, launched in rows:
            totals[day, region] += launched
        for day, region in sorted({r[:2] for r in rows}):
            usual = sum(totals[day - dt.timedelta(days=k), region] for k in range(1, 29)) / 28
            if usual > 0 and totals[day, region] >= 3 * usual:
                alerts.setdefault((day, region), (at, totals[day, region], usual))
    return alerts


@pytest.mark.parametrize("files", [1, 4])
def test_surges_are_alerted_once(spark, aliases, lookup, files):
    rng = random.Random(8)
    region_of = dict(LOOKUP) | {"Mill Town": "Mill Town"}
    landings, reports = [], []
    for k in range(8):
        at, lines, rows = T0 + dt.timedelta(days=7 * k), [], []
        for i in range(40):
            day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(60))
            areas, launched = rng.sample(sorted(region_of), rng.randrange(1, 3)), rng.choice([None, 0, 1, 2, 3, 40])
            lines.append(line(f"f{k}", i, at, str(day), "x", " and ".join(areas), "" if launched is None else str(launched), ""))
            rows += [(day, region_of[a], launched or 0) for a in areas]
        landings.append((at, rows))
        reports.append([*lines, lines[0], line(f"f{k}", 99, at, "n/a", "x", "Ostrel", "900", "")])
    got = watch.stream_surge_alerts(spark, land(reports), aliases, lookup, *folders(spark, "surges"), files_per_trigger=files)
    rows = got.withColumn("alerted_at", F.unix_timestamp("alerted_at")).collect()
    found = {(r["event_date"], r["reporting_region"]): (r["alerted_at"], r["day_total"], pytest.approx(r["usual_daily"])) for r in rows}
    assert len(found) == len(rows) > 5
    assert {key: (int(at.timestamp()), *more) for key, (at, *more) in plain_alerts(landings).items()} == found
