"""Where weapons came from and went to, and whether the place dictionaries agree with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvo.functions.lookups import bounded_broadcast
from salvo.operators.silver import REGIONS_ARRAY, with_regions_array
from salvo.plans.conformed import listed_areas


def launch_corridors(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Volume and air-defence success per launch place and destination.

    Listed areas are rolled up to their reporting regions and share a report's
    counts equally; a report without listed areas goes to its macro area.
    """
    reports = with_regions_array(silver).select(
        F.when(F.trim("launch_place") == "", "Unknown").otherwise(F.col("launch_place")).alias("launch_place"),
        "area_macro",
        REGIONS_ARRAY,
        F.coalesce("launched", F.lit(0)).alias("launched"),
        F.coalesce("destroyed", F.lit(0)).alias("destroyed"),
    )
    n = F.size(REGIONS_ARRAY)
    shared = listed_areas(reports, lookup).select(
        "launch_place",
        F.lit("region").alias("destination_kind"),
        F.col("reporting_region").alias("destination"),
        F.col("first_v").alias("reports"),
        (F.col("launched") / n).alias("launched"),
        (F.col("destroyed") / n).alias("destroyed"),
    )
    others = reports.where(n == 0).select("launch_place", F.lit("macro"), "area_macro", F.lit(1), "launched", "destroyed")
    corridors = shared.union(others).groupBy("launch_place", "destination_kind", "destination").agg(
        F.sum("reports").alias("attack_rows"),
        F.sum("launched").alias("launched_total"),
        F.sum("destroyed").alias("destroyed_total"),
    )
    per_place = corridors.groupBy("launch_place").agg(F.sum("launched_total").alias("place_total"))
    return corridors.join(per_place, "launch_place").select(
        *corridors.columns,
        F.try_divide(100 * F.col("destroyed_total"), "launched_total").alias("air_defense_success_pct"),
        F.try_divide(100 * F.col("launched_total"), "place_total").alias("place_share_pct"),
    )


def _closeness(lat: Column, lon: Column, point: Column) -> Column:
    """Haversine of the angle between two places: grows with their great-circle distance."""
    dlat, dlon = F.radians(point["lat"] - lat), F.radians(point["lon"] - lon)
    return F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(point["lat"])) * F.pow(F.sin(dlon / 2), 2)


def region_mapping_check(regions: DataFrame, aliases: DataFrame, lookup: DataFrame, centroids: DataFrame) -> DataFrame:
    """Faults of the place dictionaries, each with the reports of the area concerned.

    * ``no_point``: an area that aliases name has no coordinates;
    * ``no_alias``: no alias leads to an area with coordinates;
    * ``macro_conflict``: an alias and its area's reporting region are in different macro areas;
    * ``broken_rollup``: a reporting region has no row of its own or other coordinates there;
    * ``nearer_macro``: an area lies nearer to the centre of another macro area than to its own.

    ``regions`` is the exploded fact; its areas match in any case.
    """
    named = aliases.select("alias", F.when(F.trim("area_region") != "", F.col("area_region")).alias("area_region"), "area_macro")
    named = named.where("area_region is not null")

    def finding(kind: str, rows: DataFrame, subject: str = "area_region") -> DataFrame:
        return rows.select(F.lit(kind).alias("finding"), F.col(subject).alias("subject"), "area_region").distinct()

    own = lookup.select(
        F.col("area_region").alias("reporting_region"), F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"), F.lit(True).alias("found")
    )
    same_point = F.col("found") & F.col("own_lat").eqNullSafe(F.col("reporting_lat")) & F.col("own_lon").eqNullSafe(F.col("reporting_lon"))
    points = centroids.select("area_macro", F.struct("lat", "lon").alias("point"))
    centred = lookup.join(bounded_broadcast(points.withColumnRenamed("area_macro", "reporting_area_macro")), "reporting_area_macro", "left")
    centres = F.broadcast(points.agg(F.collect_list("point").alias("centres")))
    lat, lon = F.col("lat"), F.col("lon")
    to_own = _closeness(lat, lon, F.col("point"))
    findings = [
        finding("no_point", named.join(lookup, "area_region", "left_anti")),
        finding("no_alias", lookup.join(named, "area_region", "left_anti")),
        finding(
            "macro_conflict",
            named.join(lookup.select("area_region", "reporting_area_macro"), "area_region").where("area_macro <> reporting_area_macro"),
            "alias",
        ),
        finding("broken_rollup", lookup.join(own, "reporting_region", "left").where(~F.coalesce(same_point, F.lit(False)))),
        finding("nearer_macro", centred.crossJoin(centres).where(F.exists("centres", lambda other: _closeness(lat, lon, other) < to_own))),
    ]
    every = findings[0]
    for more in findings[1:]:
        every = every.unionByName(more)
    affected = (
        regions.where("has_specific_area_region")
        .groupBy(F.lower("area_region").alias("area"))
        .agg(F.count("*").alias("rows"), F.sum("launched").alias("launched"))
    )
    return every.join(affected, F.lower("area_region") == F.col("area"), "left").select(
        "finding",
        "subject",
        "area_region",
        F.coalesce("rows", F.lit(0)).alias("attack_rows"),
        F.coalesce("launched", F.lit(0)).alias("launched_total"),
    )
