"""Exploration queries over the silver fact and the region marts.

One-pass conditional aggregates for the quality and coverage rows; ranked
lists use a window only after aggregation (a few hundred rows), and
per-group top-k uses a partitioned ``row_number`` that Spark turns into a
window group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.conform import UNKNOWN_MODEL_LABEL, pct
from salvo.functions.lookups import bounded_broadcast
from salvo.plans.conformed import conformed, dated, region_rows
from salvo.plans.marts import region_activity

SILVER_TABLES = ("silver_weapon_reference", "silver_attacks", "silver_attack_regions")


def table_counts(reference: DataFrame, attacks: DataFrame, regions: DataFrame) -> DataFrame:
    """Row counts of the three silver tables side by side."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in zip(SILVER_TABLES, (reference, attacks, regions))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(silver: DataFrame) -> DataFrame:
    """One-row data quality summary of the silver fact."""
    s = conformed(silver)
    return s.agg(
        F.count(F.lit(1)).alias("total_attack_rows"),
        F.min("day").alias("min_event_date"),
        F.max("day").alias("max_event_date"),
        F.count_distinct("weapon_model").alias("distinct_weapon_models"),
        F.count_if(F.col("target") == "").alias("empty_target_rows"),
        F.count_if(F.col("macro") == "unknown").alias("unknown_area_macro_rows"),
        F.count_if(~F.col("weapon_reference_match")).alias("unmatched_weapon_reference_rows"),
    )


def macro_distribution(silver: DataFrame) -> DataFrame:
    """Rows and totals per macro area, flagging macros that carry launches."""
    g = (
        conformed(silver)
        .groupBy(F.col("macro").alias("area_macro"))
        .agg(
            F.count(F.lit(1)).alias("attack_rows"),
            F.sum("launched_v").alias("launched_total"),
            F.sum("destroyed_v").alias("destroyed_total"),
        )
    )
    return g.withColumn("has_launches", F.col("launched_total") > 0)


def top_plus_unknown(silver: DataFrame, n: int = 19) -> DataFrame:
    """The n largest known (label, category) groups plus every Unknown group, by launches."""
    g = (
        conformed(silver)
        .groupBy(F.col("label").alias("weapon_model_group"), F.col("category").alias("weapon_category"))
        .agg(F.sum("launched_v").alias("launched_total"), F.count(F.lit(1)).alias("attack_rows"))
    )
    w = Window.orderBy(F.desc("launched_total"), F.desc("attack_rows"), "weapon_model_group", "weapon_category")
    known = (
        g.where(F.col("weapon_model_group") != UNKNOWN_MODEL_LABEL)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )
    return known.unionByName(g.where(F.col("weapon_model_group") == UNKNOWN_MODEL_LABEL))


def coverage(silver: DataFrame) -> DataFrame:
    """One-row coverage: date bounds, distinct dates (blank counts once), models and macros."""
    s = conformed(silver)
    return s.agg(
        F.min("day").alias("min_event_date"),
        F.max("day").alias("max_event_date"),
        F.count(F.lit(1)).alias("total_attack_rows"),
        F.count_distinct("event_date").alias("distinct_event_dates"),
        F.count_distinct("weapon_model").alias("distinct_weapon_models"),
        F.count_distinct("area_macro").alias("distinct_area_macros"),
    )


def monthly_trend(silver: DataFrame, last: int = 12) -> DataFrame:
    """Monthly totals of dated reports, flagging the ``last`` latest months."""
    g = (
        dated(conformed(silver))
        .groupBy(F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("attack_rows"),
            F.sum("launched_v").alias("launched_total"),
            F.sum("destroyed_v").alias("destroyed_total"),
        )
    )
    return g.withColumn("is_last_12", F.row_number().over(Window.orderBy(F.desc("month_start"))) <= last)


def top_regions(silver: DataFrame, lookup: DataFrame, n: int = 20) -> DataFrame:
    """The n reporting regions with the most distinct records."""
    ra = region_activity(silver, lookup)
    w = Window.orderBy(F.desc("attack_rows"), F.desc("launched_total_allocated"), F.asc("reporting_region"))
    return (
        ra.select(
            F.row_number().over(w).alias("rank"),
            "reporting_region",
            "area_macro",
            "attack_rows",
            "launched_total_exploded",
            "launched_total_allocated",
        )
        .where(F.col("rank") <= n)
    )


def unmatched_models(silver: DataFrame) -> DataFrame:
    """Model texts without a catalog entry, by volume, with first and last seen dates."""
    s = conformed(silver).where(~F.col("weapon_reference_match"))
    return s.groupBy(
        F.when(F.col("weapon_model") == "", F.lit("Unknown model")).otherwise(F.col("weapon_model")).alias("weapon_model")
    ).agg(
        F.count(F.lit(1)).alias("attack_rows"),
        F.sum("launched_v").alias("launched_total"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
    )


def quarterly_top(silver: DataFrame, n: int = 5) -> DataFrame:
    """The n leading model labels of every calendar quarter by launches."""
    g = (
        dated(conformed(silver))
        .groupBy(F.trunc("day", "quarter").alias("quarter_start"), F.col("label").alias("weapon_model"))
        .agg(F.sum("launched_v").alias("launched_total"), F.count(F.lit(1)).alias("attack_rows"))
    )
    w = Window.partitionBy("quarter_start").orderBy(F.desc("launched_total"), F.desc("attack_rows"), "weapon_model")
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("quarter_start", "rank", "weapon_model", "launched_total", "attack_rows")
    )


def monthly_top_models(silver: DataFrame, n: int = 12) -> DataFrame:
    """Monthly launches of the n labels with the most launches overall (for a heat map)."""
    s = conformed(silver)
    totals = s.groupBy("label").agg(F.sum("launched_v").alias("v"), F.count(F.lit(1)).alias("r"))
    top = (
        totals.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("v"), F.desc("r"), "label")))
        .where(F.col("_rank") <= n)
        .select("label")
    )
    return (
        dated(s)
        .join(F.broadcast(top), on="label", how="left_semi")
        .groupBy(F.trunc("day", "month").alias("month_start"), F.col("label").alias("weapon_model"))
        .agg(F.sum("launched_v").alias("launched_total"))
    )


def scope_summary(silver: DataFrame) -> DataFrame:
    """Rows and launches per target scope with share of all launches."""
    g = (
        conformed(silver)
        .groupBy(F.col("scope").alias("target_scope"))
        .agg(
            F.count(F.lit(1)).alias("attack_rows"),
            F.sum("launched_v").alias("launched_total"),
            F.sum("destroyed_v").alias("destroyed_total"),
        )
    )
    return g.withColumn("launched_share_pct", pct(F.col("launched_total"), F.sum("launched_total").over(Window.partitionBy())))


def reference_coverage(silver: DataFrame) -> DataFrame:
    """How much of the fact matched the weapon catalog, by rows and by launches."""
    s = conformed(silver)
    m = F.col("weapon_reference_match")
    return s.agg(
        F.count(F.lit(1)).alias("total_attack_rows"),
        F.count_if(m).alias("matched_rows"),
        F.count_if(~m).alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(m, F.col("launched_v"))), F.lit(0).cast("bigint")).alias("matched_launched_total"),
        F.coalesce(F.sum(F.when(~m, F.col("launched_v"))), F.lit(0).cast("bigint")).alias("unmatched_launched_total"),
    )


def region_exploded_top(silver: DataFrame, lookup: DataFrame, n: int = 15) -> DataFrame:
    """Per listed area (before roll-up): records, exploded totals and top-n ranks by records and volume."""
    g = (
        region_rows(silver, lookup)
        .groupBy("area_region")
        .agg(
            F.count(F.lit(1)).alias("attack_rows"),
            F.sum("launched_v").alias("launched_total_exploded"),
            F.sum("destroyed_v").alias("destroyed_total_exploded"),
        )
    )
    by_rows = F.row_number().over(Window.orderBy(F.desc("attack_rows"), F.desc("launched_total_exploded"), "area_region"))
    by_volume = F.row_number().over(Window.orderBy(F.desc("launched_total_exploded"), F.desc("attack_rows"), "area_region"))
    ranked = g.withColumn("_r", by_rows).withColumn("_v", by_volume)
    return ranked.select(
        "area_region",
        "attack_rows",
        "launched_total_exploded",
        "destroyed_total_exploded",
        F.when(F.col("_r") <= n, F.col("_r")).alias("rank_by_rows"),
        F.when(F.col("_v") <= n, F.col("_v")).alias("rank_by_volume"),
    )


def lookup_gaps(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Listed areas split into those the region lookup places on the map and those it misses.

    One row per listed area joins the lookup on the exact area text (the
    lookup has one row per area), broadcast when its size is proven small.
    """
    points = bounded_broadcast(
        lookup.select("area_region", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.lit(True).alias("_hit"))
    )
    return (
        region_exploded_top(silver, lookup)
        .join(points, on="area_region", how="left")
        .select(
            "area_region",
            F.coalesce(F.col("_hit"), F.lit(False)).alias("mapped"),
            F.col("_lat").alias("lat"),
            F.col("_lon").alias("lon"),
            "attack_rows",
            "launched_total_exploded",
        )
    )


def quantile_labels(silver: DataFrame, lookup: DataFrame, q: float = 0.85) -> DataFrame:
    """Mapped areas with a label when their record count is at or above the q-quantile."""
    mapped = lookup_gaps(silver, lookup).where(F.col("mapped"))
    threshold = mapped.agg(F.percentile(F.col("attack_rows").cast("double"), q).alias("threshold"))
    return mapped.crossJoin(threshold).select(
        "area_region",
        "attack_rows",
        "threshold",
        F.when(F.col("attack_rows") >= F.col("threshold"), F.col("area_region")).otherwise(F.lit("")).alias("label"),
    )

