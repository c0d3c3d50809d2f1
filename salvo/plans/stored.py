"""Questions to the tables that a refresh stored: range reports and an audit of the marts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.functions.conform import DIRECTION_MACROS
from salvo.plans import ranges
from salvo.plans.pipeline import MART_NAMES, STORED_CENTROIDS, STORED_LOOKUP

MEASURES = ("rows", "launched", "destroyed")
MART_TOTALS = ("attack_rows", "launched_total", "destroyed_total")
OVERVIEW_TOTALS = ("total_attack_rows", "total_launched", "total_destroyed")
REGION_TOTALS = ("exploded_region_rows", "launched_total_exploded", "destroyed_total_exploded")


def range_report(table: Callable[[str], DataFrame], start: ranges.DateLike, end: ranges.DateLike) -> DataFrame:
    """Headline, models, types, areas, directions and regions of a date range in one listing.

    ``table`` gives a stored mart by name: ``spark.table`` for those in the catalog of a
    session, or the tables of a release. Regions have their allocated totals.
    """
    days, models = table("mart_daily_activity"), table("daily.mart_weapon_model_daily")
    regions, lookup = table("daily.mart_region_daily"), table(STORED_LOOKUP)
    macros, types = table("daily.mart_area_macro_daily"), table("daily.mart_weapon_type_daily")
    directions = ranges.range_directional(regions, lookup, table(STORED_CENTROIDS), start, end)

    def section(name: str, rows: DataFrame, label: Column, detail: Column, totals: tuple = MART_TOTALS, share: str = "launched_share_pct"):
        return rows.select(
            F.lit(name).alias("section"),
            label.alias("name"),
            detail.alias("detail"),
            F.col(totals[0]).cast("bigint").alias("attack_rows"),
            F.col(totals[1]).cast("double").alias("launched_total"),
            F.col(totals[2]).cast("double").alias("destroyed_total"),
            F.expr(share).cast("double").alias("launched_share_pct"),
        )

    none = F.lit("")
    allocated = ("attack_rows", "launched_total_allocated", "destroyed_total_allocated")
    report = section("overview", ranges.range_overview(days, models, start, end), F.lit("all"), none, OVERVIEW_TOTALS, "null")
    for part in (
        section("model", ranges.range_weapon_models(models, start, end), F.col("weapon_model_key"), F.col("weapon_model")),
        section("type", ranges.range_weapon_types(types, start, end), F.col("weapon_category"), F.col("weapon_type")),
        section("area", ranges.range_area_macros(macros, start, end), F.col("area_macro"), F.col("target_scope")),
        section("direction", directions, F.col("area_macro"), none),
        section("region", ranges.range_region_map(regions, lookup, start, end), F.col("reporting_region"), none, allocated),
    ):
        report = report.unionByName(part)
    return report


def _totals(rows: DataFrame, scopes: dict[str, Column], columns: tuple[Column, ...], name: str, value: str) -> DataFrame:
    """Sums of three columns over each named subset of ``rows``, in one pass and one row per sum."""
    cells = [
        F.struct(
            F.lit(scope).alias(name),
            F.lit(measure).alias("measure"),
            F.coalesce(F.sum(F.when(taken, column)), F.lit(0)).cast("bigint").alias(value),
        )
        for scope, taken in scopes.items()
        for measure, column in zip(MEASURES, columns, strict=True)
    ]
    return rows.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def warehouse_audit(spark: SparkSession, attacks: DataFrame, regions: DataFrame) -> DataFrame:
    """Compare the totals of every stored mart with the stored silver rows that it covers.

    One row per mart and measure. A mart missing from the catalog has a null
    value and does not match.
    """
    dated, directed = F.col("event_date") != "", F.col("area_macro").isin(*DIRECTION_MACROS)
    specific, counts = F.col("has_specific_area_region"), (F.lit(1), F.col("launched"), F.col("destroyed"))
    facts = {"all": F.lit(True), "dated": dated, "directed": directed, "dated directed": dated & directed}
    silver = _totals(attacks, facts, counts, "scope", "silver_value").unionByName(
        _totals(regions, {"regions": specific, "dated regions": specific & dated}, counts, "scope", "silver_value")
    )
    covered, stored = [], None
    for table, mart in MART_NAMES.items():
        region = "region" in mart
        part = "regions" if region else "directed" if "directional" in mart else ""
        by_day = "dated" if "daily" in mart else ""
        covered.append((mart, f"{by_day} {part}".strip() or "all"))
        if spark.catalog.tableExists(table):
            columns = OVERVIEW_TOTALS if mart == "overview_summary" else REGION_TOTALS if region else MART_TOTALS
            sums = _totals(spark.table(table), {mart: F.lit(True)}, tuple(map(F.col, columns)), "mart_name", "mart_value")
            stored = sums if stored is None else stored.unionByName(sums)
    if stored is None:
        stored = spark.createDataFrame([], "mart_name string, measure string, mart_value bigint")
    expected = silver.join(spark.createDataFrame(covered, "mart_name string, scope string"), "scope")
    return expected.join(stored, ["mart_name", "measure"], "left").select(
        "mart_name",
        "measure",
        "mart_value",
        "silver_value",
        F.coalesce(F.col("mart_value") == F.col("silver_value"), F.lit(False)).alias("matches"),
    )
