"""Daily gold marts: additive per-date rollups that date-range queries re-aggregate.

Only dated silver rows enter. Every mart carries ``active_days = 1`` so
that summing it over a range counts distinct dates at the mart's grain.
Stored daily marts are partitioned by month, which lets a refresh replace
only the months it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.functions.conform import DIRECTION_MACROS, MIXED_CATEGORY, MIXED_MACRO, MIXED_TYPE, round_half_up, single_or_value
from salvo.functions.lookups import bounded_broadcast
from salvo.plans.conformed import area_rows, count_rows, dated, fact_rows


def _one_day():
    return F.lit(1).cast("bigint").alias("active_days")


def _match_counts():
    return [
        count_rows(F.col("weapon_reference_match")).alias("matched_rows"),
        count_rows(~F.col("weapon_reference_match")).alias("unmatched_rows"),
    ]


def _totals():
    return [
        F.sum("rows_v").alias("attack_rows"),
        F.sum("launched_v").alias("launched_total"),
        F.sum("destroyed_v").alias("destroyed_total"),
    ]


def weapon_model_daily(silver: DataFrame) -> DataFrame:
    """Per date, model key and label: rows, volume and reference match counts."""
    g = (
        dated(fact_rows(silver))
        .groupBy(F.col("day").alias("event_date"), F.col("key").alias("weapon_model_key"), F.col("label").alias("weapon_model"))
        .agg(
            F.min("category").alias("_cat_lo"),
            F.max("category").alias("_cat_hi"),
            F.min("type").alias("_type_lo"),
            F.max("type").alias("_type_hi"),
            *_totals(),
            *_match_counts(),
        )
    )
    return g.select(
        "event_date",
        "weapon_model_key",
        "weapon_model",
        single_or_value(F.col("_cat_lo"), F.col("_cat_hi"), MIXED_CATEGORY).alias("weapon_category"),
        single_or_value(F.col("_type_lo"), F.col("_type_hi"), MIXED_TYPE).alias("weapon_type"),
        _one_day(),
        "attack_rows",
        "launched_total",
        "destroyed_total",
        "matched_rows",
        "unmatched_rows",
    )


def weapon_type_daily(silver: DataFrame) -> DataFrame:
    """Per date, weapon category and type: rows, volume and reference match counts."""
    g = (
        dated(fact_rows(silver))
        .groupBy(F.col("day").alias("event_date"), F.col("category").alias("weapon_category"), F.col("type").alias("weapon_type"))
        .agg(*_totals(), *_match_counts())
    )
    return g.select(
        "event_date",
        "weapon_category",
        "weapon_type",
        _one_day(),
        "attack_rows",
        "launched_total",
        "destroyed_total",
        "matched_rows",
        "unmatched_rows",
    )


def area_macro_daily(silver: DataFrame) -> DataFrame:
    """Per date, macro area and target scope: rows and totals."""
    g = (
        dated(fact_rows(silver))
        .groupBy(F.col("day").alias("event_date"), F.col("macro").alias("area_macro"), F.col("scope").alias("target_scope"))
        .agg(*_totals())
    )
    return g.select("event_date", "area_macro", "target_scope", _one_day(), "attack_rows", "launched_total", "destroyed_total")


def directional_daily(silver: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per date and direction macro area: rows, totals and the direction centroid."""
    g = (
        dated(fact_rows(silver))
        .where(F.col("area_macro").isin(*DIRECTION_MACROS))
        .groupBy(F.col("day").alias("event_date"), "area_macro")
        .agg(*_totals())
    )
    points = bounded_broadcast(centroids.select("area_macro", "lat", "lon"))
    return g.join(points, on="area_macro", how="left").select(
        "event_date", "area_macro", _one_day(), "attack_rows", "launched_total", "destroyed_total", "lat", "lon"
    )


def region_daily(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per date and reporting region: distinct records, exploded and allocated totals, point."""
    g = (
        dated(area_rows(silver, lookup))
        .groupBy(F.col("day").alias("event_date"), "reporting_region")
        .agg(
            F.min("reporting_macro").alias("_macro_lo"),
            F.max("reporting_macro").alias("_macro_hi"),
            F.max("lat").alias("lat"),
            F.max("lon").alias("lon"),
            F.max("area_kind").alias("area_kind"),
            F.sum("first_v").alias("attack_rows"),
            F.sum("rows_v").alias("exploded_region_rows"),
            F.sum("launched_v").alias("launched_total_exploded"),
            F.sum("destroyed_v").alias("destroyed_total_exploded"),
            F.sum("launched_alloc").alias("_launched_alloc"),
            F.sum("destroyed_alloc").alias("_destroyed_alloc"),
        )
    )
    return g.select(
        "event_date",
        F.col("reporting_region").alias("area_region"),
        "reporting_region",
        single_or_value(F.col("_macro_lo"), F.col("_macro_hi"), MIXED_MACRO).alias("area_macro"),
        "lat",
        "lon",
        "area_kind",
        _one_day(),
        "attack_rows",
        "exploded_region_rows",
        "launched_total_exploded",
        "destroyed_total_exploded",
        round_half_up(F.col("_launched_alloc")).alias("launched_total_allocated"),
        round_half_up(F.col("_destroyed_alloc")).alias("destroyed_total_allocated"),
    )
