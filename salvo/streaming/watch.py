"""What to look out for while reports land: surges of attacks, and frequent names that no dictionary knows.

Both keep a small summary that each batch of reports brings up to date. A batch writes its
summary to a folder of its own and starts from that of the batch before, so a batch
repeated after a stop gives the same rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salvo.functions.lookups import bounded_broadcast
from salvo.functions.text import clean, model_key
from salvo.operators.reference import build_weapon_reference
from salvo.operators.silver import SILVER_COLUMNS, clean_reports, enrich, stored_targets
from salvo.operators.targets import REGIONS_ARRAY, resolve_targets
from salvo.plans.conformed import region_cube
from salvo.session import stored
from salvo.streaming.reports import landed_reports, run_to_end, unique_lines

KINDS = ("model", "place")
NAME_COUNTS = "kind string, name string, occurrences long"
COUNTERS = 2000
REPORTED_SHARE = 0.01

LANDED = "loaded_at"
REGION_TOTALS = "event_date date, reporting_region string, launched long"
ALERTS = "event_date date, reporting_region string, alerted_at timestamp, day_total long, usual_daily double"
USUAL_DAYS = 28
SURGE = 3.0


def _batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id}"


def _summary_before(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The summary that the batch before left, empty for the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_batch_folder(folder, batch_id - 1))


def _last_summary(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    summaries = spark.read.schema(f"{schema}, batch long").parquet(folder)
    last = summaries.agg(F.max("batch")).first()[0]
    return summaries.where(F.col("batch") == F.lit(last)).drop("batch")


def known_names(catalog: DataFrame, aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """All model keys of the catalog and places of both dictionaries: ``kind, name``."""
    models = build_weapon_reference(catalog).select(F.lit("model").alias("kind"), F.col("weapon_model_key").alias("name"))
    places = [t.select(F.lit("place").alias("kind"), F.col("area_region").alias("name")) for t in (aliases, lookup)]
    return reduce(DataFrame.unionByName, places, models).where("name is not null").distinct()


def written_cells(lines: DataFrame) -> DataFrame:
    """Different model keys and target cells of report lines with their number: ``kind, cell, times``."""
    cells = [F.struct(F.lit(kind).alias("kind"), cell.alias("cell")) for kind, cell in zip(KINDS, (model_key("model"), clean("target")), strict=True)]
    return lines.select(F.inline(F.array(*cells))).where("cell <> ''").groupBy("kind", "cell").agg(F.count("*").alias("times"))


def unknown_names(cells: DataFrame, known: DataFrame, aliases: DataFrame) -> DataFrame:
    """Model keys and listed places that are not among the known ones: ``kind, name, occurrences``, once per cell."""
    models = cells.where("kind = 'model'").select("kind", F.col("cell").alias("name"), "times")
    targets = cells.where("kind = 'place'").select("kind", F.col("cell").alias("target"), "times")
    places = targets.join(resolve_targets(targets, aliases), "target").select("kind", F.explode(REGIONS_ARRAY).alias("name"), "times")
    names = models.unionByName(places).withColumnRenamed("times", "occurrences")
    return names.join(bounded_broadcast(known), ["kind", "name"], "left_anti")


def merged_counts(before: DataFrame, new: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Two summaries of frequent names in one: at most ``counters`` names of each kind.

    A name may have several rows in ``new``. Rows without a name hold the number of all
    occurrences of their kind. If more names than counters have a count, the largest count left
    over is taken off all of them. Each time that removes ``counters + 1`` times as much from the whole, so every count stays within
    ``total / (counters + 1)`` below the true one, in whatever order and parts the names come.
    """
    summed = before.unionByName(new).groupBy("kind", "name").agg(F.sum("occurrences").alias("occurrences"))
    whole = stored(summed, "name-counts")
    most = [
        whole.where((F.col("kind") == kind) & F.col("name").isNotNull()).orderBy(F.desc("occurrences"), "name").limit(counters + 1)
        for kind in KINDS
    ]
    of_kind = Window.partitionBy("kind")
    excess = F.when(F.count("*").over(of_kind) > counters, F.min("occurrences").over(of_kind)).otherwise(0)
    reduced = reduce(DataFrame.unionByName, most).withColumn("occurrences", F.col("occurrences") - excess).where("occurrences > 0")
    return whole.where("name is null").unionByName(reduced)


def frequent_names(summary: DataFrame, share: float = REPORTED_SHARE, counters: int = COUNTERS) -> DataFrame:
    """Every name with at least ``share`` of its kind's occurrences, and none with less than that minus the counting error."""
    totals = summary.where("name is null").select("kind", F.col("occurrences").alias("total"))
    least = (share - 1 / (counters + 1)) * F.col("total")
    return summary.where("name is not null").join(totals, "kind").where(F.col("occurrences") >= least).select("kind", "name", "occurrences")


def stream_unknown_names(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    aliases: DataFrame,
    lookup: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    counters: int = COUNTERS,
) -> DataFrame:
    """Frequent model and place names of the report stream that no dictionary knows, with their estimated counts.

    The summary in ``output_dir`` has at most ``counters`` names of each kind, however many
    different ones the reports hold. Every line read counts, repeated lines too.
    """

    known = stored(known_names(catalog, aliases, lookup), "known-names")

    def count(batch: DataFrame, batch_id: int) -> None:
        names = unknown_names(stored(written_cells(batch), "landed-names", spark), known, aliases)
        new = names.select("kind", F.explode(F.array("name", F.lit(None))).alias("name"), "occurrences")
        before = _summary_before(spark, output_dir, batch_id, NAME_COUNTS)
        merged_counts(before, new, counters).coalesce(1).write.mode("overwrite").parquet(_batch_folder(output_dir, batch_id))

    lines = landed_reports(spark, landing_dir, files_per_trigger)
    run_to_end(spark, lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(count), landing_dir)
    return frequent_names(_last_summary(spark, output_dir, NAME_COUNTS), counters=counters)


def landed_launches(lines: DataFrame, aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Launches of new report lines by event date, reporting region and landing."""
    rows = enrich(clean_reports(lines, stored_targets(lines, aliases), keep=(LANDED,)), None).select(*SILVER_COLUMNS, REGIONS_ARRAY, LANDED)
    cube = region_cube(rows, lookup, LANDED).where("day is not null")
    return cube.groupBy(F.col("day").alias("event_date"), "reporting_region", LANDED).agg(F.sum("launched_v").alias("launched"))


def surges(before: DataFrame, new: DataFrame, factor: float = SURGE) -> DataFrame:
    """The first landing of ``new`` that leaves a region's day at ``factor`` times its usual level or more.

    ``before`` has the launches known until then by ``event_date`` and ``reporting_region``,
    ``new`` those of later landings. The usual level is the daily mean of the 28 days before,
    as known at that landing. Launches count for their own day and for the 28 days after it, so
    running totals in the order of landings give both figures at every landing.
    """
    known = before.withColumn(LANDED, F.lit(None).cast("timestamp")).unionByName(new)
    reached = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(USUAL_DAYS))).alias("back"))
    own = F.col("back") == 0
    changes = reached.groupBy(F.date_add("event_date", F.col("back")).alias("event_date"), "reporting_region", LANDED).agg(
        F.bool_or(own).alias("brings_rows"),
        F.sum(F.when(own, F.col("launched")).otherwise(0)).alias("own"),
        F.sum(F.when(own, 0).otherwise(F.col("launched"))).alias("earlier"),
    )
    until_then = Window.partitionBy("event_date", "reporting_region").orderBy(LANDED).rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select(
        "event_date",
        "reporting_region",
        F.col(LANDED).alias("alerted_at"),
        "brings_rows",
        F.sum("own").over(until_then).alias("day_total"),
        (F.sum("earlier").over(until_then) / USUAL_DAYS).alias("usual_daily"),
    ).where("brings_rows and alerted_at is not null")
    high = levels.where((F.col("usual_daily") > 0) & (F.col("day_total") >= factor * F.col("usual_daily")))
    first = F.min(F.struct("alerted_at", "day_total", "usual_daily")).alias("first")
    return high.groupBy("event_date", "reporting_region").agg(first).select("event_date", "reporting_region", "first.*")


def stream_surge_alerts(
    spark: SparkSession,
    landing_dir: str,
    aliases: DataFrame,
    lookup: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    factor: float = SURGE,
) -> DataFrame:
    """Append one alert for each region and day as soon as landing reports lift it far above its usual level.

    A landing is all lines of one ``loaded_at``; a file must hold whole landings, and files
    must come in their order. Lines read twice count once. An alert is never changed or
    withdrawn. How many files a batch takes makes no difference.
    """
    totals_dir, alerts_dir = f"{output_dir}/totals", f"{output_dir}/alerts"

    def watch(batch: DataFrame, batch_id: int) -> None:
        new = stored(landed_launches(stored(batch, "landed-lines", spark), aliases, lookup), "landed-launches")
        before = _summary_before(spark, totals_dir, batch_id, REGION_TOTALS)
        alerts = surges(before, new, factor)
        if batch_id:
            raised = spark.read.schema(f"{ALERTS}, batch long").parquet(alerts_dir).where(F.col("batch") < batch_id)
            alerts = alerts.join(raised.select("event_date", "reporting_region"), ["event_date", "reporting_region"], "left_anti")
        alerts.write.mode("overwrite").parquet(_batch_folder(alerts_dir, batch_id))
        summed = before.unionByName(new.drop(LANDED)).groupBy("event_date", "reporting_region").agg(F.sum("launched").alias("launched"))
        summed.write.mode("overwrite").parquet(_batch_folder(totals_dir, batch_id))

    lines = unique_lines(landed_reports(spark, landing_dir, files_per_trigger))
    run_to_end(spark, lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(watch), landing_dir)
    return spark.read.schema(f"{ALERTS}, batch long").parquet(alerts_dir).drop("batch")
