"""Deliveries: newly landed report files join a release only if enough of their rows can be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.text import clean
from salvo.operators.reference import build_weapon_reference
from salvo.operators.silver import REGION_COLUMNS, SILVER_COLUMNS, build_silver_attack_regions, clean_reports, enrich, stored_targets
from salvo.plans.conformed import fact_cube, region_cube
from salvo.plans.pipeline import STORED_CENTROIDS, STORED_LOOKUP
from salvo.plans.releases import (
    FACT_HISTORY,
    FACTS,
    LANDED,
    REFERENCE,
    REGION_HISTORY,
    REGIONS,
    Release,
    Releases,
    StoredTable,
    marts_of,
)
from salvo.sources.bronze import land_reports
from salvo.sources.tables import Inputs

FILES, HELD = "delivered_files", "held_attacks"
MOST_UNUSABLE = 0.05


def checked_files(rows: DataFrame, most_unusable: float = MOST_UNUSABLE) -> DataFrame:
    """Per file of silver rows: when it landed, its rows, those without a date or launch count, and whether it may be published."""
    unusable = (F.col("event_date") == "") | F.col("launched").isNull()
    files = rows.groupBy("source_file").agg(
        F.min(LANDED).alias("landed_at"),
        F.count("*").alias("report_rows"),
        F.count_if(unusable).alias("unusable_rows"),
        F.coalesce(F.sum("launched"), F.lit(0)).alias("launched_total"),
    )
    return files.withColumn("published", F.col("unusable_rows") / F.col("report_rows") <= most_unusable)


def publish_deliveries(store: Releases, inputs: Inputs, most_unusable: float = MOST_UNUSABLE) -> DataFrame:
    """Add the files of ``inputs.reports`` that the store doesn't have yet; returns :func:`delivery_log`.

    A file with too many unusable rows is held back as a whole: its rows go to the table
    ``held_attacks`` and no mart shows them. The facts of the others are added to the stored
    ones, whose files stay as they are, and the marts are summed anew from the stored cubes.
    All of it becomes visible with one new release. Files that arrive again change nothing.
    """
    before = store.latest()
    reports = inputs.reports
    if before is None:
        before = Release(
            store.spark,
            tables={
                REFERENCE: store.write(build_weapon_reference(inputs.catalog), REFERENCE),
                STORED_LOOKUP: store.write(inputs.lookup, STORED_LOOKUP),
                STORED_CENTROIDS: store.write(inputs.centroids, STORED_CENTROIDS),
            },
        )
    elif FILES not in before.tables:
        raise ValueError(f"the release below {store.root} was not built from deliveries")
    else:
        known = before.table(FILES).select(F.col("source_file").alias("known_file"))
        reports = reports.join(known, clean("source_file") == F.col("known_file"), "left_anti")
        if reports.isEmpty():
            return delivery_log(before)

    cleaned = clean_reports(land_reports(reports), stored_targets(reports, inputs.aliases), keep=(LANDED,))
    facts = enrich(cleaned, before.table(REFERENCE)).select(*SILVER_COLUMNS, LANDED)
    delivered = before.read(store.write(facts, "delivered_attacks"))
    files = store.write(checked_files(delivered, most_unusable).withColumn("delivery", F.lit(before.number + 1)), FILES)
    published = before.read(files).where("published").select("source_file")
    good = store.write(delivered.join(published, "source_file", "left_semi"), FACTS, "event_date")
    rows = before.read(good)
    parts = {
        FILES: files,
        HELD: store.write(delivered.join(published, "source_file", "left_anti"), HELD),
        FACTS: good,
        REGIONS: store.write(build_silver_attack_regions(rows).select(*REGION_COLUMNS), REGIONS, "event_date"),
        FACT_HISTORY: store.write(fact_cube(rows, LANDED), FACT_HISTORY, "day"),
        REGION_HISTORY: store.write(region_cube(rows, before.table(STORED_LOOKUP), LANDED), REGION_HISTORY, "day"),
    }
    tables = before.tables | {
        name: StoredTable(part.schema, before.tables[name].paths + part.paths if name in before.tables else part.paths)
        for name, part in parts.items()
    }
    return delivery_log(store.publish(tables | store.write_marts(marts_of(Release(store.spark, tables=tables)))))


def delivery_log(release: Release) -> DataFrame:
    """Every file that arrived: its check, and the rows and launches that were stored after its turn."""
    turn = Window.orderBy("delivery", "landed_at", "source_file").rowsBetween(Window.unboundedPreceding, 0)

    def stored_so_far(column: str):
        return F.sum(F.when(F.col("published"), F.col(column)).otherwise(0)).over(turn)

    return release.table(FILES).select(
        "source_file",
        "landed_at",
        "report_rows",
        "unusable_rows",
        "published",
        stored_so_far("report_rows").alias("stored_rows"),
        stored_so_far("launched_total").alias("stored_launched_total"),
    )
