"""Date-range questions answered from the daily marts.

The daily marts are additive by date, so a range query filters them by
``event_date`` (pushed down to the Parquet scan; partition pruning when the
marts are stored partitioned by month) and re-aggregates a few thousand rows
instead of rescanning the fact. Range bounds are inclusive dates given as
``date`` objects or ``'yyyy-MM-dd'`` text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.conform import MIXED_CATEGORY, MIXED_TYPE, UNKNOWN_MACRO, pct, round_half_up, single_or_value
from salvo.functions.lookups import bounded_broadcast
from salvo.plans.marts import FAMILIES, total_over_rows

DateLike = dt.date | str

# Storage partition of the daily marts: first day of the month of event_date.
MONTH_PARTITION = "event_month"


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def in_range(df: DataFrame, start: DateLike | None, end: DateLike | None, col: str = "event_date") -> DataFrame:
    """Rows with ``col`` between start and end (inclusive); all rows unless both bounds are given.

    A mart stored by month is also filtered by month, so that other months aren't read.
    """
    bounded = start is not None and end is not None
    if bounded:
        df = df.where(F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end))))
    if MONTH_PARTITION in df.columns:
        if bounded:
            df = df.where(F.col(MONTH_PARTITION).between(F.lit(as_date(start).replace(day=1)), F.lit(as_date(end).replace(day=1))))
        df = df.drop(MONTH_PARTITION)
    return df


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def regrouped_models(weapon_model_daily: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Model rows of a range regrouped by (key, label) with their single category or 'Mixed'."""
    g = (
        in_range(weapon_model_daily, start, end)
        .groupBy("weapon_model_key", "weapon_model")
        .agg(
            F.min("weapon_category").alias("_cat_lo"),
            F.max("weapon_category").alias("_cat_hi"),
            F.min("weapon_type").alias("_type_lo"),
            F.max("weapon_type").alias("_type_hi"),
            F.sum("active_days").alias("active_days"),
            F.sum("attack_rows").alias("attack_rows"),
            F.sum("launched_total").alias("launched_total"),
            F.sum("destroyed_total").alias("destroyed_total"),
            F.sum("matched_rows").alias("matched_rows"),
            F.sum("unmatched_rows").alias("unmatched_rows"),
            F.min("event_date").alias("first_seen"),
            F.max("event_date").alias("last_seen"),
        )
    )
    return g.withColumn("weapon_category", single_or_value(F.col("_cat_lo"), F.col("_cat_hi"), MIXED_CATEGORY)).withColumn(
        "weapon_type", single_or_value(F.col("_type_lo"), F.col("_type_hi"), MIXED_TYPE)
    )


def range_overview(daily_activity: DataFrame, weapon_model_daily: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Headline totals of a range plus the top model of each weapon family ('-' and 0 when none)."""
    days = in_range(daily_activity, start, end).agg(
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        _sum0("attack_rows").alias("total_attack_rows"),
        F.count_distinct("event_date").alias("distinct_event_dates"),
        _sum0("launched_total").alias("total_launched"),
        _sum0("destroyed_total").alias("total_destroyed"),
        _sum0("not_reach_goal_total").alias("total_not_reach_goal"),
        _sum0("still_attacking_total").alias("total_still_attacking"),
    )
    models = regrouped_models(weapon_model_daily, start, end)
    lower_cat = F.lower(F.col("weapon_category"))
    model_aggs = [
        F.count_distinct("weapon_model_key").alias("distinct_weapon_models"),
        F.count_distinct("weapon_category").alias("distinct_weapon_categories"),
    ]
    for name, pred in FAMILIES:
        # Largest launched, ties to the smaller key (then label, for a stable pick).
        best = F.min(
            F.when(
                pred(lower_cat),
                F.struct((-F.col("launched_total")).alias("neg"), F.col("weapon_model_key").alias("k"), F.col("weapon_model")),
            )
        )
        model_aggs.append(F.coalesce(best["k"], F.lit("-")).alias(f"{name}_weapon_model_key"))
        model_aggs.append(F.coalesce(-best["neg"], F.lit(0)).cast("bigint").alias(f"{name}_launched"))
    model_row = models.agg(*model_aggs)
    joined = days.crossJoin(model_row)
    return joined.select(
        "first_event_date",
        "last_event_date",
        "total_attack_rows",
        "distinct_event_dates",
        "distinct_weapon_models",
        "distinct_weapon_categories",
        "total_launched",
        "total_destroyed",
        "total_not_reach_goal",
        "total_still_attacking",
        *[c for name, _ in FAMILIES for c in (f"{name}_weapon_model_key", f"{name}_launched")],
    )


def range_daily_activity(daily_activity: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Daily activity rows of a range; the seven-row means keep their full-history values."""
    return in_range(daily_activity, start, end)


def range_weapon_models(weapon_model_daily: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per model key and label within a range: volume, coverage and shares."""
    g = regrouped_models(weapon_model_daily, start, end)
    return g.select(
        "weapon_model_key",
        "weapon_model",
        "weapon_category",
        "weapon_type",
        "active_days",
        "attack_rows",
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


def range_weapon_types(weapon_type_daily: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per weapon category and type within a range: volume, coverage, destruction and share."""
    g = (
        in_range(weapon_type_daily, start, end)
        .groupBy("weapon_category", "weapon_type")
        .agg(
            *[
                F.sum(c).alias(c)
                for c in ("active_days", "attack_rows", "launched_total", "destroyed_total", "matched_rows", "unmatched_rows")
            ]
        )
    )
    return g.select(
        "weapon_category",
        "weapon_type",
        "active_days",
        "attack_rows",
        "launched_total",
        "destroyed_total",
        "matched_rows",
        "unmatched_rows",
        pct(F.col("matched_rows"), F.col("attack_rows")).alias("reference_coverage_pct"),
        pct(F.col("destroyed_total"), F.col("launched_total")).alias("destroyed_to_launched_pct"),
        pct(F.col("launched_total"), total_over_rows("launched_total")).alias("launched_share_pct"),
    )


def category_over_time(weapon_type_daily: DataFrame, start: DateLike | None = None, end: DateLike | None = None):
    """Per date and weapon category: volume and share of that date's launches."""

    g = (
        in_range(weapon_type_daily, start, end)
        .groupBy("event_date", "weapon_category")
        .agg(
            F.sum("attack_rows").alias("attack_rows"),
            F.sum("launched_total").alias("launched_total"),
            F.sum("destroyed_total").alias("destroyed_total"),
        )
    )
    day_total = F.sum("launched_total").over(Window.partitionBy("event_date"))
    return g.select("*", pct(F.col("launched_total"), day_total).alias("launched_share_pct"))


def type_over_time(weapon_type_daily: DataFrame, start: DateLike | None = None, end: DateLike | None = None):
    """Per date, category and type: volume, share of the date and share within the date's category."""

    rows = in_range(weapon_type_daily, start, end).select(
        "event_date", "weapon_category", "weapon_type", "attack_rows", "launched_total", "destroyed_total"
    )
    day_total = F.sum("launched_total").over(Window.partitionBy("event_date"))
    cat_total = F.sum("launched_total").over(Window.partitionBy("event_date", "weapon_category"))
    return rows.select(
        "*",
        pct(F.col("launched_total"), day_total).alias("launched_share_pct"),
        pct(F.col("launched_total"), cat_total).alias("category_launched_share_pct"),
    )


def model_over_time(weapon_model_daily: DataFrame, start: DateLike | None = None, end: DateLike | None = None):
    """Per date and model: volume, for trend charts."""
    return (
        in_range(weapon_model_daily, start, end)
        .groupBy("event_date", "weapon_model_key", "weapon_model", "weapon_category", "weapon_type")
        .agg(
            F.sum("attack_rows").alias("attack_rows"),
            F.sum("launched_total").alias("launched_total"),
            F.sum("destroyed_total").alias("destroyed_total"),
        )
    )


def range_area_macros(area_macro_daily: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per macro area and scope within a range: totals, success and share."""
    g = (
        in_range(area_macro_daily, start, end)
        .groupBy("area_macro", "target_scope")
        .agg(*[F.sum(c).alias(c) for c in ("active_days", "attack_rows", "launched_total", "destroyed_total")])
    )
    return g.select(
        "area_macro",
        "target_scope",
        "active_days",
        "attack_rows",
        "launched_total",
        "destroyed_total",
        pct(F.col("destroyed_total"), F.col("launched_total")).alias("air_defense_success_pct"),
        pct(F.col("launched_total"), total_over_rows("launched_total")).alias("launched_share_pct"),
    )


def reporting_macros(lookup: DataFrame) -> DataFrame:
    """Distinct (reporting_region, macro) pairs of the region lookup (a small, bounded dimension)."""
    return bounded_broadcast(
        lookup.select("reporting_region", F.col("reporting_area_macro").alias("_rmacro")).distinct()
    )


def _with_reporting_macro(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return df.join(reporting_macros(lookup), on="reporting_region", how="left").withColumn(
        "_rmacro", F.coalesce(F.col("_rmacro"), F.lit(UNKNOWN_MACRO))
    )


def range_directional(
    region_daily: DataFrame, lookup: DataFrame, centroids: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Direction totals of a range from allocated region volumes; macros without a centroid drop out."""
    per_day = (
        in_range(region_daily, start, end)
        .groupBy("event_date", "reporting_region")
        .agg(
            F.sum("attack_rows").alias("attack_rows"),
            F.sum("launched_total_allocated").alias("la"),
            F.sum("destroyed_total_allocated").alias("da"),
        )
    )
    g = (
        _with_reporting_macro(per_day, lookup)
        .groupBy(F.col("_rmacro").alias("area_macro"))
        .agg(
            F.count_distinct("event_date").alias("active_days"),
            F.sum("attack_rows").alias("attack_rows"),
            F.sum("la").alias("la"),
            F.sum("da").alias("da"),
        )
    )
    points = bounded_broadcast(centroids.select("area_macro", "lat", "lon"))
    return g.join(points, on="area_macro", how="inner").select(
        "area_macro",
        "active_days",
        "attack_rows",
        round_half_up(F.col("la")).alias("launched_total"),
        round_half_up(F.col("da")).alias("destroyed_total"),
        "lat",
        "lon",
        pct(F.col("da"), F.col("la")).alias("air_defense_success_pct"),
        pct(F.col("la"), total_over_rows("la")).alias("launched_share_pct"),
    )


def range_region_map(region_daily: DataFrame, lookup: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per reporting region of a range: records, exploded and allocated totals, macro and share."""
    g = (
        in_range(region_daily, start, end)
        .groupBy("reporting_region")
        .agg(
            F.max("lat").alias("lat"),
            F.max("lon").alias("lon"),
            F.max("area_kind").alias("area_kind"),
            *[
                F.sum(c).alias(c)
                for c in (
                    "active_days",
                    "attack_rows",
                    "exploded_region_rows",
                    "launched_total_exploded",
                    "destroyed_total_exploded",
                )
            ],
            F.sum("launched_total_allocated").alias("la"),
            F.sum("destroyed_total_allocated").alias("da"),
        )
    )
    return _with_reporting_macro(g, lookup).select(
        F.col("reporting_region").alias("area_region"),
        "reporting_region",
        F.col("_rmacro").alias("area_macro"),
        "lat",
        "lon",
        "area_kind",
        "active_days",
        "attack_rows",
        "exploded_region_rows",
        "launched_total_exploded",
        "destroyed_total_exploded",
        round_half_up(F.col("la")).alias("launched_total_allocated"),
        round_half_up(F.col("da")).alias("destroyed_total_allocated"),
        pct(F.col("da"), F.col("la")).alias("air_defense_success_pct"),
        pct(F.col("la"), total_over_rows("la")).alias("launched_share_pct"),
    )


def date_bounds(daily_activity: DataFrame) -> DataFrame:
    """Earliest and latest report date; both are today's date when there is no dated row."""
    return daily_activity.agg(
        F.coalesce(F.min("event_date"), F.current_date()).alias("min_date"),
        F.coalesce(F.max("event_date"), F.current_date()).alias("max_date"),
    )
