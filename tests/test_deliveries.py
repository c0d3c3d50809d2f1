"""Report files that pass or fail the quality gate before they reach a release."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salvo.plans import deliveries, releases
from salvo.plans.pipeline import MART_NAMES
from salvo.session import run_folder
from salvo.sources.tables import Inputs
from tests.test_releases import SILVER, same_rows


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    """The reports as six files, every row of one of them without a launch count (made up for the test)."""
    inputs = Inputs(spark, sf0001)
    file = F.concat(F.lit("f"), (F.col("source_row_number") % 6).cast("string"))
    usable = inputs.reports.withColumns({"source_file": F.concat("source_file", file), "time_start": F.lit("2025-02-03"), "launched": F.lit("2")})
    last = usable.agg(F.max("source_file")).first()[0]
    inputs.reports = usable.withColumn("launched", F.when(F.col("source_file") == last, "n/a").otherwise(F.col("launched")))
    inputs.bad_file = last
    return inputs


def test_held_files_leave_the_marts_as_they_were(spark, inputs, sf0001):
    def part(where):
        some = Inputs(spark, sf0001)
        some.reports = inputs.reports.where(where)
        return some

    good = F.col("source_file") != inputs.bad_file
    early = F.col("source_file").endswith("f0") | F.col("source_file").endswith("f1")
    store = releases.Releases(spark, run_folder(spark, "gated"))
    deliveries.publish_deliveries(store, part(good & early))
    deliveries.publish_deliveries(store, part(good))
    before = store.latest()
    log = deliveries.publish_deliveries(store, inputs).collect()
    after = store.latest()
    assert after.number == before.number + 1 == 3

    full = releases.build_release(releases.Releases(spark, run_folder(spark, "good-only")), part(good))
    assert [n for n in (*SILVER, *MART_NAMES) if not same_rows(after.table(n), full.table(n))] == []
    held = [r for r in log if not r["published"]]
    assert [r["source_file"] for r in held] == [inputs.bad_file] and held[0]["unusable_rows"] == held[0]["report_rows"]
    assert after.table(deliveries.HELD).count() == held[0]["report_rows"]
    assert log[-1]["stored_rows"] == after.table("silver_attacks").count() == log[-1]["stored_launched_total"] / 2

    again = deliveries.publish_deliveries(store, inputs).collect()
    assert again == log and store.latest().number == after.number


def test_the_share_of_unusable_rows_decides(spark):
    rows = [(f"f{bad}", "2025-01-01", None if i < bad else 1, None) for bad in (0, 1, 2) for i in range(20)]
    files = deliveries.checked_files(spark.createDataFrame(rows, "source_file string, event_date string, launched long, loaded_at timestamp"))
    assert {r["source_file"]: (r["unusable_rows"], r["published"]) for r in files.collect()} == {"f0": (0, True), "f1": (1, True), "f2": (2, False)}


def test_nothing_published_yet(spark, inputs, sf0001):
    only = Inputs(spark, sf0001)
    only.reports = inputs.reports.where(F.col("source_file") == inputs.bad_file)
    store = releases.Releases(spark, run_folder(spark, "all-held"))
    assert [r["stored_rows"] for r in deliveries.publish_deliveries(store, only).collect()] == [0]
    assert store.latest().table("silver_attacks").isEmpty()
