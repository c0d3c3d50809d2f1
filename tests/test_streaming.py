"""Streaming and incremental loading on a small landing folder built here.

The landed rows are made up for the test: three files, one line read twice
inside a file, one file landed again later under another name, reports for
old dates and an undated line.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salvo.operators.silver import SILVER_COLUMNS, build_silver_attack_regions, build_silver_attacks
from salvo.plans import marts
from salvo.sources.bronze import REPORT_COLUMNS, land_reports
from salvo.streaming import daily as stream_daily
from salvo.streaming import reports as stream_reports
from salvo.streaming.incremental import IncrementalLoader

ALIASES = [("velmar oblast", "Velmar oblast", "north"), ("sevran", "Sevran", "south"), ("valmora", None, "nationwide")]
CATALOG = [("c.csv", 1, "Lark-20K", "UAV", "Recon"), ("c.csv", 2, "Bolt-3", "cruise missile", "Land")]


def line(file, row, loaded, start, model, target, launched, destroyed):
    cells = dict.fromkeys(REPORT_COLUMNS, "")
    cells.update(time_start=start, model=model, target=target, launched=launched, destroyed=destroyed)
    return {"source_file": file, "source_row_number": row, "loaded_at": loaded, **cells}


def landed_files():
    t0 = dt.datetime(2025, 1, 10, 8, 0, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(days=20)
    t2 = t0 + dt.timedelta(days=45)
    a = [
        line("a.csv", 1, t0, "2025-01-09 10:00", "Lark-20K", "Velmar oblast and Sevran", "4", "3"),
        line("a.csv", 2, t0, "2025-01-09", "bolt-3", "Valmora", "2", "2"),
        line("a.csv", 2, t0, "2025-01-09", "bolt-3", "Valmora", "2", "2"),  # the same line read twice
        line("a.csv", 3, t0, "n/a", "", "", "x", ""),
    ]
    b = [
        line("b.csv", 1, t1, "2024-11-02 05:00", "Lark-20K", "Sevran", " 7 ", "7"),  # late report
        line("b.csv", 2, t1, "2025-01-29", "Mystery", "velmar oblast, Some raion", "1e1", "12"),
    ]
    c = [line("c.csv", 1, t2, "2025-01-09 23:00", "Bolt-3", "Sevran and Sevran", "5", "1")]
    return [a, b, c, a]  # file a lands again later under another name


def land(files):
    folder = tempfile.mkdtemp(prefix="salvo-landing-")
    schema = pa.schema(
        [("source_file", pa.string()), ("source_row_number", pa.int64()), ("loaded_at", pa.timestamp("us", tz="UTC"))]
        + [(c, pa.string()) for c in REPORT_COLUMNS]
    )
    for i, rows in enumerate(files):
        path = f"{folder}/{i:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def landing():
    return land(landed_files())


@pytest.fixture(scope="module")
def dims(spark):
    aliases = spark.createDataFrame(ALIASES, "alias string, area_region string, area_macro string")
    catalog = spark.createDataFrame(
        CATALOG, "source_file string, source_row_number bigint, model string, category string, type string"
    )
    for c in ("national_origin", "launch_platform", "name", "name_nato", "in_sevice", "designer", "manufacturer",
              "guidance_system", "unit_cost"):
        catalog = catalog.withColumn(c, F.lit(""))
    return aliases, catalog


@pytest.fixture(scope="module")
def batch_silver(spark, landing, dims):
    aliases, catalog = dims
    from salvo.operators.reference import build_weapon_reference

    bronze = land_reports(spark.read.parquet(landing))
    return build_silver_attacks(bronze, build_weapon_reference(catalog), aliases).select(*SILVER_COLUMNS)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def folder(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"salvo-{name}-"), name)


def test_batch_silver_has_one_row_per_line(batch_silver):
    assert batch_silver.count() == 6


def test_stream_silver_equals_batch(spark, landing, dims, batch_silver):
    aliases, catalog = dims
    out = stream_reports.stream_silver_attacks(spark, landing, catalog, aliases, folder("out"), folder("ckpt"), 1)
    assert same_rows(out.select(*SILVER_COLUMNS), batch_silver)


def test_stream_takes_a_large_alias_dictionary(spark, landing, dims, batch_silver):
    aliases, catalog = dims
    many = aliases.unionByName(spark.range(50_000).selectExpr("concat('place ', id) alias", "'Area' area_region", "'north' area_macro"))
    out = stream_reports.stream_silver_attacks(spark, landing, catalog, many, folder("out"), folder("ckpt"), 1)
    assert same_rows(out.select(*SILVER_COLUMNS), batch_silver)


def test_stream_restart_adds_nothing(spark, landing, dims):
    aliases, catalog = dims
    out, ckpt = folder("out"), folder("ckpt")
    first = stream_reports.stream_silver_attacks(spark, landing, catalog, aliases, out, ckpt, 1).count()
    again = stream_reports.stream_silver_attacks(spark, landing, catalog, aliases, out, ckpt, 1).count()
    assert first == again == 6


def test_stream_daily_activity_keeps_late_reports(spark, landing, dims, batch_silver):
    aliases, catalog = dims
    got = stream_daily.stream_daily_activity(spark, landing, catalog, aliases, folder("daily"), folder("ckpt"), 1)
    want = marts.daily_activity(batch_silver).select(*got.columns)
    assert same_rows(got, want)
    assert got.where(F.col("event_date") == dt.date(2024, 11, 2)).count() == 1


def test_incremental_upsert_and_resume(spark, landing, dims, batch_silver):
    aliases, catalog = dims
    loader = IncrementalLoader(spark, landing, folder("inc"), catalog, aliases)
    assert loader.run(files_per_batch=1, stop_after=1) == 1
    loader.apply(loader.pending()[:1], commit=False)  # stopped mid-batch: written, not committed
    assert loader.silver().count() == 3
    assert loader.run(files_per_batch=1) == 3
    assert loader.pending() == []
    regions = build_silver_attack_regions(batch_silver)
    assert same_rows(loader.silver(), batch_silver) and same_rows(loader.silver_regions(), regions)
    loader.compact()
    assert loader.visible_attempts().count() == 1
    assert same_rows(loader.silver(), batch_silver) and same_rows(loader.silver_regions(), regions)


def test_a_file_with_an_old_landing_time_still_counts(spark, dims):
    aliases, catalog = dims
    now, long_ago = (dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc) for year in (2025, 2023))
    files = [[line(f"{i}.csv", 1, at, "2025-01-09", "Bolt-3", "Sevran", "1", "0")] for i, at in enumerate((now, now, long_ago))]
    out = stream_reports.stream_silver_attacks(spark, land(files), catalog, aliases, folder("out"), folder("ckpt"), 1)
    assert out.count() == 3


def test_a_batch_replaces_only_the_dates_it_touches(spark, dims):
    aliases, catalog = dims
    lookup = spark.createDataFrame(
        [("Sevran", "Sevran", "south", 1.0, 2.0, 1.0, 2.0, "city", "city")],
        "area_region string, reporting_region string, reporting_area_macro string, lat double, lon double, "
        "reporting_lat double, reporting_lon double, area_kind string, reporting_area_kind string",
    )
    centroids = spark.createDataFrame([("south", 1.0, 2.0)], "area_macro string, lat double, lon double")
    at = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    days = ("2025-01-09", "2025-01-20", "2025-03-02")
    files = [[line("a.csv", 1, at, day, "Bolt-3", "Sevran", "1", "0")] for day in days]
    files[0].append(line("a.csv", 2, at, "2025-01-05", "Bolt-3", "Sevran", "1", "0"))
    loader = IncrementalLoader(spark, land(files), folder("inc"), catalog, aliases, lookup, centroids)

    def dates(name):
        return sorted(str(r["event_date"]) for r in loader.daily_mart(name).collect())

    for step, day in enumerate(days):
        if step == 1:
            loader.apply(loader.pending(1), commit=False)  # stopped before its commit: nothing of it shows
            assert dates("region_daily") == ["2025-01-05", days[0]]
        assert loader.run(files_per_batch=1, stop_after=1) == 1
        # The line leaves its old date; the other line's date stays.
        assert dates("weapon_model_daily") == dates("region_daily") == ["2025-01-05", day]
    rebuilt = spark.read.parquet(loader.path("touched_dates")).where("event_date = '2025-01-05'")
    assert rebuilt.count() == 1
    loader.compact()
    assert dates("region_daily") == ["2025-01-05", days[-1]]


def test_small_files_share_a_batch(spark, landing, dims):
    aliases, catalog = dims
    out = folder("out")
    assert stream_reports.stream_silver_attacks(spark, landing, catalog, aliases, out, folder("ckpt")).count() == 6
    assert [name for name in os.listdir(out) if name.startswith("batch=")] == ["batch=0"]


def test_a_batch_stores_the_days_it_changed_in_few_files(spark, dims):
    aliases, catalog = dims
    at = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    days = [str(dt.date(2025, 1, 1) + dt.timedelta(days=k)) for k in range(60)]
    files = [[line(f"{i}.csv", k, at, day, "Bolt-3", "Sevran", "1", "0") for k, day in enumerate(days)] for i in range(2)]
    out = folder("daily")
    got = stream_daily.stream_daily_activity(spark, land(files), catalog, aliases, out, folder("ckpt"))
    assert {str(r["event_date"]): r["launched_total"] for r in got.collect()} == dict.fromkeys(days, 2)
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(out) for name in names) < 60


def test_state_of_a_small_stream_has_few_partitions(spark, landing, dims):
    aliases, catalog = dims
    usual, ckpt = spark.conf.get(stream_reports.SHUFFLE_PARTITIONS), folder("ckpt")
    spark.conf.set(stream_reports.SHUFFLE_PARTITIONS, 40)
    try:
        out = stream_reports.stream_silver_attacks(spark, landing, catalog, aliases, folder("out"), ckpt)
        assert spark.conf.get(stream_reports.SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(stream_reports.SHUFFLE_PARTITIONS, usual)
    assert out.count() == 6
    assert len([name for name in os.listdir(f"{ckpt}/state/0") if name.isdigit()]) == stream_reports.LEAST_STATE_PARTITIONS


def test_a_load_writes_the_rows_of_a_month_together(spark, dims):
    aliases, catalog = dims
    loader = IncrementalLoader(spark, folder("landing"), folder("inc"), catalog, aliases)
    rows = spark.range(0, 400, 1, 8).select("id", F.expr("if(id % 2 = 0, '2025-01-09', '2025-02-10')").alias("event_date"))
    loader._write("rows", rows, "0")
    written = [name for _, _, names in os.walk(loader.path("rows")) for name in names if name.endswith(".parquet")]
    assert spark.read.parquet(loader.path("rows")).count() == 400
    assert len(written) == 2
