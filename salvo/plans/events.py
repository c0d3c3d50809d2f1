"""Strikes behind the reports: several reports of one strike become one event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.dates import report_time
from salvo.operators.components import component_labels
from salvo.operators.silver import REGIONS_ARRAY, with_regions_array
from salvo.session import stored


def strike_events(silver: DataFrame) -> DataFrame:
    """One row per strike: all reports that links connect, directly or through others.

    Reports are linked when they name the same known weapon model, share an area
    and their times overlap or touch. A report without an end, or with one before
    its start, lasts for its start alone; one without a readable start is an event
    by itself. Of the counts in its reports an event takes the largest.

    No pairs of reports are formed. Per model and area, reports that overlap make
    up a span of time. Reports of one start are merged before the spans are found,
    so a group has no more rows than its history has seconds. Spans of different
    areas are then connected through the reports that name both.
    """
    start, end, areas = report_time("time_start"), report_time("time_end"), F.col(REGIONS_ARRAY)
    known = (F.trim("weapon_model_key") != "") & ~F.col("weapon_model_key").startswith("unknown")
    reports = stored(
        with_regions_array(silver).select(
            F.struct("source_file", "source_row_number").alias("report"),
            "weapon_model_key",
            areas.alias("areas"),
            start.alias("start"),
            F.when(start.isNotNull(), F.greatest(start, end)).alias("end"),
            "launched",
            "destroyed",
            F.coalesce(known & start.isNotNull() & (F.size(areas) > 0), F.lit(False)).alias("linkable"),
        ),
        "event-reports",
    )
    starts = reports.where("linkable").select("weapon_model_key", F.explode("areas").alias("area"), "start", "end")
    starts = starts.groupBy("weapon_model_key", "area", "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy("weapon_model_key", "area").orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = starts.withColumn("opens", F.when(before.isNull() | (F.col("start") > before), F.col("start")))
    since = F.max("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = stored(
        opened.select("weapon_model_key", "area", "start", F.struct("weapon_model_key", "area", since.alias("since")).alias("span")),
        "event-spans",
    )

    # A report joins the spans of its areas: each of its areas is linked with its first one.
    together = reports.where("linkable and size(areas) > 1").select("weapon_model_key", "start", "areas").distinct()
    pairs = together.select("weapon_model_key", "start", F.col("areas")[0].alias("first"), F.explode("areas").alias("area"))
    first = spans.select("weapon_model_key", "start", F.col("area").alias("first"), F.col("span").alias("a"))
    links = pairs.join(first, ["weapon_model_key", "start", "first"]).join(
        spans.withColumnRenamed("span", "b"), ["weapon_model_key", "start", "area"]
    )
    labels = component_labels(links.select("a", "b").distinct())
    events = spans.join(labels, F.col("span") == F.col("node"), "left").select(
        "weapon_model_key", "area", "start", F.coalesce("component", "span").alias("event")
    )

    linked = reports.where("linkable").withColumn("area", F.col("areas")[0]).join(events, ["weapon_model_key", "area", "start"])
    alone = reports.where("not linkable").withColumn("alone", F.col("report"))
    merged = linked.unionByName(alone, allowMissingColumns=True).groupBy("event", "alone").agg(
        F.min("report").alias("report"),
        F.min("weapon_model_key").alias("weapon_model_key"),
        F.count("*").alias("report_count"),
        F.max(F.size("areas")).cast("long").alias("own_areas"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("launched").alias("launched"),
        F.max("destroyed").alias("destroyed"),
    )
    areas = events.select("event", "area").distinct().groupBy("event").agg(F.count("*").alias("areas"))
    return merged.join(areas, "event", "left").select(
        F.col("report.source_file").alias("first_file"),
        F.col("report.source_row_number").alias("first_row_number"),
        "weapon_model_key",
        "report_count",
        F.coalesce("areas", "own_areas").alias("region_count"),
        F.date_format("start", "yyyy-MM-dd HH:mm:ss").alias("started_at"),
        F.date_format("end", "yyyy-MM-dd HH:mm:ss").alias("ended_at"),
        "launched",
        "destroyed",
    )
