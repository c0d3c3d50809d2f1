"""Silver rows with the conformed gold vocabulary attached.

Every mart starts from :func:`conformed`, so labels, defaults, scopes and
null-as-zero measures are defined once. Unused columns are pruned by
Catalyst before the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.conform import (
    category_label,
    macro_label,
    model_key_label,
    model_label,
    target_scope,
    type_label,
    zero_if_null,
)
from salvo.functions.dates import to_event_date
from salvo.functions.lookups import bounded_broadcast, remembered
from salvo.operators.silver import REGIONS_ARRAY, with_regions_array
from salvo.session import stored

UNMAPPED_KIND = "unmapped"


def conformed(silver: DataFrame) -> DataFrame:
    """Silver rows plus: day (DATE, null when undated), label, key, category, type, macro,
    scope, has_areas, the four measures with null as 0 (launched_v, destroyed_v,
    not_reach_goal_v, still_attacking_v) and ``rows_v`` = 1, the row weight that marts sum
    (a pre-aggregated cube carries its row counts there instead)."""
    return silver.withColumns(
        {
            "day": to_event_date("event_date"),
            "label": model_label("weapon_model"),
            "key": model_key_label("weapon_model_key"),
            "category": category_label("weapon_category"),
            "type": type_label("weapon_type"),
            "macro": macro_label("area_macro"),
            "scope": target_scope("area_macro", "area_count"),
            "launched_v": zero_if_null("launched"),
            "destroyed_v": zero_if_null("destroyed"),
            "not_reach_goal_v": zero_if_null("not_reach_goal"),
            "still_attacking_v": zero_if_null("still_attacking"),
            "has_areas": F.coalesce(F.col("area_count"), F.lit(0)) > 0,
            "rows_v": F.lit(1).cast("bigint"),
        }
    )


def dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("day").isNotNull())


def count_rows(condition: Column) -> Column:
    """Aggregate: number of fact rows for which ``condition`` holds (0 when none)."""
    return F.coalesce(F.sum(F.when(condition, F.col("rows_v")).otherwise(0)), F.lit(0)).cast("bigint")


def region_places(lookup: DataFrame) -> DataFrame:
    """Reporting region, map point and kind of each listed area, and all areas of its region (``same_region``).

    A reporting region without a row of its own gets one, so that it counts among its areas.
    """
    places = lookup.where("area_region is not null").select(
        "area_region",
        F.coalesce("reporting_region", "area_region").alias("reporting_region"),
        F.col("reporting_area_macro").alias("reporting_macro"),
        F.coalesce("reporting_lat", "lat").alias("lat"),
        F.coalesce("reporting_lon", "lon").alias("lon"),
        F.coalesce("reporting_area_kind", "area_kind").alias("area_kind"),
    )
    unlisted = places.select("reporting_region").subtract(places.select("area_region"))
    every = places.unionByName(unlisted.select("reporting_region", F.col("reporting_region").alias("area_region")), allowMissingColumns=True)
    region = Window.partitionBy("reporting_region")
    return every.withColumn("same_region", F.collect_set("area_region").over(region))


def listed_areas(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per area that a record lists, with its reporting region, map point and kind.

    Areas are looked up with an ordinary join, also in streams. ``first_v`` is 1 on the
    first listed area of a record that rolls up to its reporting region, else 0:
    summing it counts distinct records per reporting region without a distinct aggregate.
    An area that ``lookup`` misses stands for itself.
    """
    places = remembered("region-places", lookup, lambda: stored(region_places(lookup), "region-places"))
    exploded = rows.select("*", F.posexplode(REGIONS_ARRAY).alias("_pos", "area_region"))
    before = F.slice(REGIONS_ARRAY, F.lit(1), F.col("_pos"))
    seen = F.arrays_overlap(before, F.coalesce("same_region", F.array("area_region")))
    placed = exploded.join(bounded_broadcast(places, source=lookup), "area_region", "left").withColumns(
        {
            "reporting_region": F.coalesce("reporting_region", "area_region"),
            "reporting_macro": F.coalesce("reporting_macro", F.lit("unknown")),
            "area_kind": F.coalesce("area_kind", F.lit(UNMAPPED_KIND)),
            "first_v": (~seen).cast("bigint"),
        }
    )
    return placed.drop("_pos", "same_region")


def region_rows(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Conformed rows of each listed area rolled up to reporting regions (see :func:`listed_areas`), with the record's
    launches and losses shared equally among its areas in ``launched_alloc`` and ``destroyed_alloc``."""
    n = F.col("area_count").cast("double")
    return listed_areas(conformed(with_regions_array(silver)), lookup).select(
        "*",
        (F.col("launched_v").cast("double") / n).alias("launched_alloc"),
        (F.col("destroyed_v").cast("double") / n).alias("destroyed_alloc"),
    )


# Dimensions of the fact cube: everything a fact mart groups, filters or counts distinct on.
FACT_CUBE_DIMENSIONS = (
    "day",
    "event_date",
    "key",
    "label",
    "category",
    "type",
    "area_macro",
    "macro",
    "scope",
    "has_areas",
    "weapon_reference_match",
)
FACT_MEASURES = ("rows_v", "launched_v", "destroyed_v", "not_reach_goal_v", "still_attacking_v")

REGION_CUBE_DIMENSIONS = ("day", "reporting_region", "area_region", "reporting_macro", "lat", "lon", "area_kind")
REGION_MEASURES = ("rows_v", "first_v", "launched_v", "destroyed_v", "launched_alloc", "destroyed_alloc")


def fact_rows(df: DataFrame) -> DataFrame:
    """Input of the fact marts: a fact cube as it is, silver rows pre-aggregated into one.

    Pre-aggregating first keeps the pass over silver a hash aggregate of
    sums; the marts' own aggregates (distinct dates, single-or-mixed labels
    via string min/max) then run on the much smaller cube.
    """
    return df if "rows_v" in df.columns else fact_cube(df)


def area_rows(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Input of the region marts: a region cube as it is, silver rows exploded and pre-aggregated."""
    return df if "first_v" in df.columns else region_cube(df, lookup)


def fact_cube(silver: DataFrame, *more: str) -> DataFrame:
    """Silver pre-aggregated to the grain every fact mart needs (sums per dimension combination).

    One pass over silver with map-side combine; the cube is bounded by the
    product of the dimension cardinalities (dates x models x macros), not by
    the number of reports, and every fact mart is an aggregate of it. ``more`` names
    further columns to keep apart.
    """
    return (
        conformed(silver)
        .groupBy(*FACT_CUBE_DIMENSIONS, *more)
        .agg(*[F.sum(m).alias(m) for m in FACT_MEASURES])
    )


def region_cube(silver: DataFrame, lookup: DataFrame, *more: str) -> DataFrame:
    """Exploded region rows pre-aggregated per (date, reporting region, listed area) and the columns in ``more``."""
    return (
        region_rows(silver, lookup)
        .groupBy(*REGION_CUBE_DIMENSIONS, *more)
        .agg(*[F.sum(m).alias(m) for m in REGION_MEASURES])
    )
