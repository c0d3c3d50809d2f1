"""Gold summary marts built from the silver fact.

Each builder takes silver rows (and small dimensions where needed) and
returns a lazy DataFrame with an explicit column order. Aggregates are
algebraic (partial aggregation before the shuffle); "single value or
Mixed" uses min/max instead of distinct counts; shares of the whole use a
window over already-aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.conform import (
    DIRECTION_MACROS,
    MIXED_CATEGORY,
    MIXED_MACRO,
    MIXED_TYPE,
    pct,
    round_half_up,
    single_or_value,
)
from salvo.functions.lookups import bounded_broadcast
from salvo.plans.conformed import area_rows, count_rows, dated, fact_rows

# Weapon families of the headline cards: (column prefix, predicate on lower-case category).
FAMILIES = (
    ("top_uav", lambda c: c == "uav"),
    ("top_cruise_missile", lambda c: c == "cruise missile"),
    ("top_ballistic_missile", lambda c: c.contains("ballistic")),
)


def total_over_rows(col: str) -> Column:
    """Sum of a column over all rows of an aggregated result (a small, bounded frame)."""
    return F.sum(col).over(Window.partitionBy())


def _sum(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def overview_summary(silver: DataFrame) -> DataFrame:
    """One row of headline totals plus the top model key of three weapon families."""
    s = fact_rows(silver)
    totals = s.agg(
        F.min("day").alias("first_event_date"),
        F.max("day").alias("last_event_date"),
        _sum("rows_v").alias("total_attack_rows"),
        F.count_distinct("day").alias("distinct_event_dates"),
        F.count_distinct("key").alias("distinct_weapon_models"),
        F.count_distinct("category").alias("distinct_weapon_categories"),
        _sum("launched_v").alias("total_launched"),
        _sum("destroyed_v").alias("total_destroyed"),
        _sum("not_reach_goal_v").alias("total_not_reach_goal"),
        _sum("still_attacking_v").alias("total_still_attacking"),
        _sum(F.when(F.col("area_macro") == "nationwide", F.col("launched_v")).otherwise(0)).alias(
            "nationwide_launched_total"
        ),
        _sum(F.when(F.col("has_areas"), F.col("launched_v")).otherwise(0)).alias("specific_area_launched_total"),
        count_rows(F.col("macro") == "unknown").alias("unknown_target_rows"),
        count_rows(~F.col("weapon_reference_match")).alias("unmatched_weapon_reference_rows"),
    )
    return totals.crossJoin(family_tops(s, "key", "category", "launched_v"))


def family_tops(rows: DataFrame, key: str, category: str, launched: str, empty_key=None, empty_value=None):
    """One row: for each family, the key with the largest launched sum (ties to the smaller key).

    ``rows`` may be fact rows or pre-grouped rows; sums are taken per key
    within the family. A family without rows gives ``empty_key`` /
    ``empty_value``.
    """
    lower_cat = F.lower(F.col(category))
    family = F.lit(None).cast("string")
    for name, pred in reversed(FAMILIES):
        family = F.when(pred(lower_cat), F.lit(name)).otherwise(family)
    per_key = (
        rows.select(family.alias("family"), F.col(key).alias("k"), F.col(launched).alias("v"))
        .where(F.col("family").isNotNull())
        .groupBy("family", "k")
        .agg(F.sum("v").alias("v"))
    )
    best = per_key.groupBy("family").agg(F.min(F.struct((-F.col("v")).alias("neg"), F.col("k"))).alias("b"))
    cols = []
    for name, _ in FAMILIES:
        pick = F.first(F.when(F.col("family") == name, F.col("b")), ignorenulls=True)
        cols.append(F.coalesce(pick["k"], F.lit(empty_key).cast("string")).alias(f"{name}_weapon_model_key"))
        cols.append(
            F.coalesce((-pick["neg"]).cast("bigint"), F.lit(empty_value).cast("bigint")).alias(f"{name}_launched")
        )
    return best.agg(*cols)


def daily_activity(silver: DataFrame) -> DataFrame:
    """Per event date: totals and trailing seven-row averages (dates with reports only)."""
    per_day = (
        dated(fact_rows(silver))
        .groupBy(F.col("day").alias("event_date"))
        .agg(
            F.sum("rows_v").alias("attack_rows"),
            F.count_distinct("label").alias("distinct_weapon_models"),
            F.sum("launched_v").alias("launched_total"),
            F.sum("destroyed_v").alias("destroyed_total"),
            F.sum("not_reach_goal_v").alias("not_reach_goal_total"),
            F.sum("still_attacking_v").alias("still_attacking_total"),
        )
    )
    return with_trailing_means(per_day, "event_date")


def with_trailing_means(per_day: DataFrame, order_col: str) -> DataFrame:
    """Seven-row trailing means of launched/destroyed totals over one row per date.

    The frame holds one row per date, so the single ordered window is over
    a few thousand rows at most.
    """
    w = Window.orderBy(order_col).rowsBetween(-6, 0)
    return per_day.select(
        "*",
        F.avg("launched_total").over(w).alias("launched_7d_avg"),
        F.avg("destroyed_total").over(w).alias("destroyed_7d_avg"),
    )


def _volume_aggs() -> list[Column]:
    return [
        F.sum("rows_v").alias("attack_rows"),
        F.count_distinct("day").alias("active_days"),
        F.sum("launched_v").alias("launched_total"),
        F.sum("destroyed_v").alias("destroyed_total"),
    ]


def weapon_model_summary(silver: DataFrame) -> DataFrame:
    """Per weapon label: volume, activity span, reference coverage and launch share."""
    g = (
        fact_rows(silver)
        .groupBy(F.col("label").alias("weapon_model"))
        .agg(
            F.min("category").alias("_cat_lo"),
            F.max("category").alias("_cat_hi"),
            F.min("type").alias("_type_lo"),
            F.max("type").alias("_type_hi"),
            *_volume_aggs(),
            count_rows(F.col("weapon_reference_match")).alias("matched_rows"),
            count_rows(~F.col("weapon_reference_match")).alias("unmatched_rows"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    return g.select(
        "weapon_model",
        single_or_value(F.col("_cat_lo"), F.col("_cat_hi"), MIXED_CATEGORY).alias("weapon_category"),
        single_or_value(F.col("_type_lo"), F.col("_type_hi"), MIXED_TYPE).alias("weapon_type"),
        "attack_rows",
        "active_days",
        "launched_total",
        "destroyed_total",
        "matched_rows",
        "unmatched_rows",
        pct(F.col("matched_rows"), F.col("attack_rows")).alias("reference_coverage_pct"),
        pct(F.col("launched_total"), total_over_rows("launched_total")).alias("launched_share_pct"),
        pct(F.col("destroyed_total"), F.col("launched_total")).alias("destroyed_to_launched_pct"),
        "first_seen",
        "last_seen",
    )


def weapon_type_summary(silver: DataFrame) -> DataFrame:
    """Per weapon category and type: volume, active days, match counts and launch share."""
    g = (
        fact_rows(silver)
        .groupBy(F.col("category").alias("weapon_category"), F.col("type").alias("weapon_type"))
        .agg(
            *_volume_aggs(),
            count_rows(F.col("weapon_reference_match")).alias("matched_rows"),
            count_rows(~F.col("weapon_reference_match")).alias("unmatched_rows"),
        )
    )
    return g.select(
        "weapon_category",
        "weapon_type",
        "attack_rows",
        "active_days",
        "launched_total",
        "destroyed_total",
        "matched_rows",
        "unmatched_rows",
        pct(F.col("launched_total"), total_over_rows("launched_total")).alias("launched_share_pct"),
    )


def area_macro_summary(silver: DataFrame) -> DataFrame:
    """Per macro area and target scope: rows, days, totals, success and launch share."""
    g = (
        fact_rows(silver)
        .groupBy(F.col("macro").alias("area_macro"), F.col("scope").alias("target_scope"))
        .agg(*_volume_aggs())
    )
    return g.select(
        "area_macro",
        "target_scope",
        "attack_rows",
        "active_days",
        "launched_total",
        "destroyed_total",
        pct(F.col("destroyed_total"), F.col("launched_total")).alias("air_defense_success_pct"),
        pct(F.col("launched_total"), total_over_rows("launched_total")).alias("launched_share_pct"),
    )


def directional_summary(silver: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per direction macro area: totals, success, share and the direction's centroid."""
    g = (
        fact_rows(silver)
        .where(F.col("area_macro").isin(*DIRECTION_MACROS))
        .groupBy("area_macro")
        .agg(*_volume_aggs())
    )
    points = bounded_broadcast(centroids.select("area_macro", "lat", "lon"))
    return g.join(points, on="area_macro", how="left").select(
        "area_macro",
        "attack_rows",
        "active_days",
        "launched_total",
        "destroyed_total",
        "lat",
        "lon",
        pct(F.col("destroyed_total"), F.col("launched_total")).alias("air_defense_success_pct"),
        pct(F.col("launched_total"), total_over_rows("launched_total")).alias("launched_share_pct"),
    )


def region_activity(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per reporting region: distinct records, exploded and allocated totals, success and share."""
    g = (
        area_rows(silver, lookup)
        .groupBy("reporting_region")
        .agg(
            F.min("reporting_macro").alias("_macro_lo"),
            F.max("reporting_macro").alias("_macro_hi"),
            F.sum("first_v").alias("attack_rows"),
            F.sum("rows_v").alias("exploded_region_rows"),
            F.count_distinct("area_region").alias("source_region_count"),
            F.count_distinct("day").alias("active_days"),
            F.sum("launched_v").alias("launched_total_exploded"),
            F.sum("destroyed_v").alias("destroyed_total_exploded"),
            F.sum("launched_alloc").alias("_launched_alloc"),
            F.sum("destroyed_alloc").alias("_destroyed_alloc"),
            F.max("lat").alias("lat"),
            F.max("lon").alias("lon"),
            F.max("area_kind").alias("area_kind"),
        )
    )
    return g.select(
        F.col("reporting_region").alias("area_region"),
        "reporting_region",
        single_or_value(F.col("_macro_lo"), F.col("_macro_hi"), MIXED_MACRO).alias("area_macro"),
        "attack_rows",
        "exploded_region_rows",
        "source_region_count",
        "active_days",
        "launched_total_exploded",
        "destroyed_total_exploded",
        round_half_up(F.col("_launched_alloc")).alias("launched_total_allocated"),
        round_half_up(F.col("_destroyed_alloc")).alias("destroyed_total_allocated"),
        "lat",
        "lon",
        "area_kind",
        pct(F.col("_destroyed_alloc"), F.col("_launched_alloc")).alias("air_defense_success_pct"),
        pct(F.col("_launched_alloc"), total_over_rows("_launched_alloc")).alias("launched_share_pct"),
    )
