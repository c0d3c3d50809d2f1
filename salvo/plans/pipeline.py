"""Full refresh: raw tables -> silver tables -> gold marts -> published views.

Tables are written below a warehouse folder given by the caller (jobs use
a folder below ``spark.checkpoint.dir``). Each layer is read back from
storage before the next one is built, so the plan of a later layer never
recomputes an earlier one and lost executors cannot take intermediate
results with them. Row counts are collected with observations during the
writes, without extra passes.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salvo.operators.reference import REFERENCE_COLUMNS
from salvo.operators.silver import REGION_COLUMNS, SILVER_COLUMNS, build_silver_attack_regions
from salvo.plans import daily, marts
from salvo.plans.analysis import DailyMarts
from salvo.plans.conformed import fact_cube, region_cube
from salvo.plans.layers import Silver, silver_from_inputs
from salvo.plans.ranges import MONTH_PARTITION
from salvo.sources.tables import Inputs

DAILY_NAMESPACE = "daily"

# Copies of the place dictionaries that questions to the stored marts need.
STORED_LOOKUP = "dim_area_lookup"
STORED_CENTROIDS = "dim_direction_centroids"

SUMMARY_MARTS = (
    "mart_overview_summary",
    "mart_daily_activity",
    "mart_weapon_model_summary",
    "mart_weapon_type_summary",
    "mart_area_macro_summary",
    "mart_directional_macro_summary",
    "mart_region_activity",
)

DAILY_MARTS = (
    "mart_weapon_model_daily",
    "mart_weapon_type_daily",
    "mart_area_macro_daily",
    "mart_directional_macro_daily",
    "mart_region_daily",
)

# Published read names: (view, source table, row order).
VIEWS = (
    ("vw_dashboard_overview", "mart_overview_summary", ()),
    ("vw_dashboard_daily_activity", "mart_daily_activity", ("event_date",)),
    (
        "vw_dashboard_weapon_models_daily",
        "daily.mart_weapon_model_daily",
        ("event_date", "launched_total DESC", "attack_rows DESC", "weapon_model"),
    ),
    (
        "vw_dashboard_weapon_types_daily",
        "daily.mart_weapon_type_daily",
        ("event_date", "launched_total DESC", "attack_rows DESC", "weapon_category", "weapon_type"),
    ),
    (
        "vw_dashboard_area_macros_daily",
        "daily.mart_area_macro_daily",
        ("event_date", "launched_total DESC", "attack_rows DESC", "area_macro", "target_scope"),
    ),
    (
        "vw_dashboard_directional_macros_daily",
        "daily.mart_directional_macro_daily",
        ("event_date", "launched_total DESC", "attack_rows DESC", "area_macro"),
    ),
    (
        "vw_dashboard_region_map_daily",
        "daily.mart_region_daily",
        ("event_date", "attack_rows DESC", "launched_total_allocated DESC", "area_region"),
    ),
    (
        "vw_dashboard_weapon_models",
        "mart_weapon_model_summary",
        ("launched_total DESC", "attack_rows DESC", "weapon_model"),
    ),
    (
        "vw_dashboard_weapon_types",
        "mart_weapon_type_summary",
        ("launched_total DESC", "attack_rows DESC", "weapon_category", "weapon_type"),
    ),
    (
        "vw_dashboard_area_macros",
        "mart_area_macro_summary",
        ("launched_total DESC", "attack_rows DESC", "area_macro"),
    ),
    (
        "vw_dashboard_directional_macros",
        "mart_directional_macro_summary",
        ("launched_total DESC", "attack_rows DESC", "area_macro"),
    ),
    (
        "vw_dashboard_region_map",
        "mart_region_activity",
        ("attack_rows DESC", "launched_total_exploded DESC", "area_region"),
    ),
)


@dataclass
class Warehouse:
    """Folder layout of written tables."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name.replace('.', '/')}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), table: str | None = None) -> int:
    """Overwrite a Parquet table (optionally registered in the catalog) and return its row count.

    The count is observed while writing, so no second pass over the data runs.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        writer.option("path", path).format("parquet").saveAsTable(table)
    else:
        writer.parquet(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


@dataclass
class SilverTables:
    reference: DataFrame
    attacks: DataFrame
    regions: DataFrame
    counts: dict[str, int]


def write_silver(silver: Silver, wh: Warehouse, csv_copies: bool = True) -> SilverTables:
    """Write the three silver tables (and CSV copies) and return them as read back.

    A failed silver write only warns: the returned frames then fall back to
    the lazy silver plans, so the gold build still runs.
    """
    frames = {
        "silver_weapon_reference": silver.reference.select(*REFERENCE_COLUMNS),
        "silver_attacks": silver.attacks.select(*SILVER_COLUMNS),
    }
    counts: dict[str, int] = {}
    out: dict[str, DataFrame] = {}
    for name, df in frames.items():
        try:
            counts[name] = write_counted(df, wh.path(name))
            out[name] = wh.read(name)
            if csv_copies:
                write_csv(out[name], wh.path(f"csv/{name}"))
        except Exception as exc:  # the gold build must not depend on the silver copy
            warnings.warn(f"could not write {name}: {exc}", RuntimeWarning, stacklevel=2)
            out[name] = df
    regions = build_silver_attack_regions(out["silver_attacks"]).select(*REGION_COLUMNS)
    try:
        counts["silver_attack_regions"] = write_counted(regions, wh.path("silver_attack_regions"))
        regions = wh.read("silver_attack_regions")
        if csv_copies:
            write_csv(regions, wh.path("csv/silver_attack_regions"))
    except Exception as exc:
        warnings.warn(f"could not write silver_attack_regions: {exc}", RuntimeWarning, stacklevel=2)
    return SilverTables(out["silver_weapon_reference"], out["silver_attacks"], regions, counts)


def gold_builders(facts: DataFrame, regions: DataFrame, lookup: DataFrame, centroids: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Mart name -> builder, summary marts first, then daily marts (namespace-qualified).

    ``facts`` and ``regions`` are silver rows or their cubes (see
    :func:`salvo.plans.conformed.fact_cube` and ``region_cube``); the marts
    give the same rows from either.
    """
    return {
        "mart_overview_summary": lambda: marts.overview_summary(facts),
        "mart_daily_activity": lambda: marts.daily_activity(facts),
        "mart_weapon_model_summary": lambda: marts.weapon_model_summary(facts),
        "mart_weapon_type_summary": lambda: marts.weapon_type_summary(facts),
        "mart_area_macro_summary": lambda: marts.area_macro_summary(facts),
        "mart_directional_macro_summary": lambda: marts.directional_summary(facts, centroids),
        "mart_region_activity": lambda: marts.region_activity(regions, lookup),
        "daily.mart_weapon_model_daily": lambda: daily.weapon_model_daily(facts),
        "daily.mart_weapon_type_daily": lambda: daily.weapon_type_daily(facts),
        "daily.mart_area_macro_daily": lambda: daily.area_macro_daily(facts),
        "daily.mart_directional_macro_daily": lambda: daily.directional_daily(facts, centroids),
        "daily.mart_region_daily": lambda: daily.region_daily(regions, lookup),
    }


def prepare_namespace(spark: SparkSession, location: str) -> None:
    """Create the daily namespace (at ``location`` when new) and unregister legacy daily
    tables left in the default namespace.

    Only external legacy tables are dropped, which removes their catalog
    entry and leaves their files alone; a managed legacy table (whose drop
    would delete data this refresh did not write) is kept with a warning.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DAILY_NAMESPACE} LOCATION '{location}'")
    for name in DAILY_MARTS:
        if not spark.catalog.tableExists(f"default.{name}"):
            continue
        kind = spark.catalog.getTable(f"default.{name}").tableType
        if kind == "MANAGED":
            warnings.warn(f"legacy managed table default.{name} left in place", RuntimeWarning, stacklevel=2)
        else:
            spark.sql(f"DROP TABLE IF EXISTS default.{name}")


@dataclass
class GoldTables:
    counts: DataFrame  # one row per mart: mart_name, row_count
    tables: dict[str, DataFrame]  # catalog name -> table in its documented column order

    def daily_marts(self, lookup: DataFrame, centroids: DataFrame) -> DailyMarts:
        t = self.tables
        return DailyMarts(
            daily_activity=t["mart_daily_activity"],
            weapon_model_daily=t["daily.mart_weapon_model_daily"],
            weapon_type_daily=t["daily.mart_weapon_type_daily"],
            area_macro_daily=t["daily.mart_area_macro_daily"],
            directional_daily=t["daily.mart_directional_macro_daily"],
            region_daily=t["daily.mart_region_daily"],
            lookup=lookup,
            centroids=centroids,
        )


def build_gold(
    spark: SparkSession,
    attacks: DataFrame,
    lookup: DataFrame,
    centroids: DataFrame,
    wh: Warehouse,
    max_concurrent_marts: int = 4,
) -> GoldTables:
    """Rebuild every mart in order (summary marts, then daily marts) with one row count per mart.

    Daily marts are stored partitioned by month of ``event_date`` (see
    :func:`monthly_layout`); the returned tables hold the documented
    columns in documented order.
    """
    prepare_namespace(spark, wh.path("gold/daily"))
    # One pass over silver for the fact marts and one for the region marts; each cube is
    # written (cutting lineage) and every mart aggregates the small cube instead of silver.
    write_counted(fact_cube(attacks), wh.path("gold/_cube/facts"))
    write_counted(region_cube(attacks, lookup), wh.path("gold/_cube/regions"))
    facts, regions = wh.read("gold/_cube/facts"), wh.read("gold/_cube/regions")
    builders = gold_builders(facts, regions, lookup, centroids)

    def write(name: str) -> tuple[int, list[str]]:
        df = builders[name]()
        if name.startswith(f"{DAILY_NAMESPACE}."):
            n = write_counted(monthly_layout(df), wh.path(f"gold/{name}"), (MONTH_PARTITION,), table=name)
        else:
            n = write_counted(df.coalesce(1), wh.path(f"gold/{name}"), table=name)
        return n, df.columns

    # The marts of one group are independent small jobs over the cubes; submitting them
    # together keeps the cluster busy. Summary marts finish before daily marts start.
    results: dict[str, tuple[int, list[str]]] = {}
    summary = [n for n in builders if not n.startswith(f"{DAILY_NAMESPACE}.")]
    daily_names = [n for n in builders if n.startswith(f"{DAILY_NAMESPACE}.")]
    with ThreadPoolExecutor(max_workers=max_concurrent_marts) as pool:
        for group in (summary, daily_names):
            results.update(zip(group, pool.map(write, group)))
    rows = [(MART_NAMES[name], results[name][0]) for name in builders]
    tables = {name: spark.table(name).select(*results[name][1]) for name in builders}
    return GoldTables(spark.createDataFrame(rows, "mart_name string, row_count bigint"), tables)


def monthly_layout(daily_mart: DataFrame) -> DataFrame:
    """A daily mart laid out for storage: one partition per month, rows sorted by date.

    Months keep the partition count small (a few dozen per history) while
    a refresh can still replace just the months it touched; sorting by date
    lets range filters skip row groups inside a month. Daily marts are
    aggregates (bounded rows per date), so the shuffle by month is cheap
    and no month can be hot.
    """
    return (
        daily_mart.withColumn(MONTH_PARTITION, F.trunc("event_date", "month"))
        .repartition(MONTH_PARTITION)
        .sortWithinPartitions("event_date")
    )


MART_NAMES = {
    "mart_overview_summary": "overview_summary",
    "mart_daily_activity": "daily_activity",
    "mart_weapon_model_summary": "weapon_model_summary",
    "mart_weapon_type_summary": "weapon_type_summary",
    "mart_area_macro_summary": "area_macro_summary",
    "mart_directional_macro_summary": "directional_summary",
    "mart_region_activity": "region_activity",
    "daily.mart_weapon_model_daily": "daily.weapon_model_daily",
    "daily.mart_weapon_type_daily": "daily.weapon_type_daily",
    "daily.mart_area_macro_daily": "daily.area_macro_daily",
    "daily.mart_directional_macro_daily": "daily.directional_daily",
    "daily.mart_region_daily": "daily.region_daily",
}


def publish_views(spark: SparkSession, gold: GoldTables) -> DataFrame:
    """Store the twelve read names over the marts in the catalog, each sorted in its documented order.

    Other sessions can read them, and they show the marts of the latest refresh.
    Returns one row per view with its source table, row order and row count.
    """
    rows = []
    for view, table, order in VIEWS:
        columns = ", ".join(gold.tables[table].columns)
        sorting = f" ORDER BY {', '.join(order)}" if order else ""
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table}{sorting}")
        rows.append((view, table, ", ".join(order)))
    listing = spark.createDataFrame(rows, "view_name string, source_table string, row_order string")
    names = spark.createDataFrame(list(MART_NAMES.items()), "source_table string, mart_name string")
    counts = gold.counts.join(F.broadcast(names), on="mart_name").select("source_table", "row_count")
    return listing.join(counts, on="source_table", how="left").select("view_name", "source_table", "row_order", "row_count")


@dataclass
class RefreshResult:
    silver: SilverTables
    gold: GoldTables
    views: DataFrame
    report: DataFrame


def refresh(spark: SparkSession, inputs: Inputs, wh: Warehouse, csv_copies: bool = True) -> RefreshResult:
    """Full rebuild from raw tables; the report holds row and match counts of the silver layer."""
    silver = write_silver(silver_from_inputs(inputs), wh, csv_copies)
    gold = build_gold(spark, silver.attacks, inputs.lookup, inputs.centroids, wh)
    write_counted(inputs.lookup, wh.path(STORED_LOOKUP), table=STORED_LOOKUP)
    write_counted(inputs.centroids, wh.path(STORED_CENTROIDS), table=STORED_CENTROIDS)
    views = publish_views(spark, gold)
    report = silver.attacks.agg(F.count_if("weapon_reference_match").alias("matched_rows")).select(
        F.lit(_count(silver, "silver_weapon_reference")).cast("bigint").alias("weapon_reference_rows"),
        F.lit(_count(silver, "silver_attacks")).cast("bigint").alias("clean_attack_rows"),
        F.lit(_count(silver, "silver_attack_regions")).cast("bigint").alias("exploded_area_rows"),
        F.col("matched_rows").cast("bigint"),
    )
    return RefreshResult(silver, gold, views, report)


def _count(silver: SilverTables, name: str) -> int:
    if name in silver.counts:
        return silver.counts[name]
    df = {"silver_weapon_reference": silver.reference, "silver_attacks": silver.attacks}.get(name, silver.regions)
    return df.count()


def table_profile(silver: SilverTables, gold: GoldTables) -> DataFrame:
    """Rows, column count and column listing of every silver and gold table."""
    tables = {
        "silver_weapon_reference": silver.reference,
        "silver_attacks": silver.attacks,
        "silver_attack_regions": silver.regions,
    }
    tables.update(gold.tables)
    parts = []
    for name, df in tables.items():
        label = MART_NAMES.get(name, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(label).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                F.lit(", ".join(df.columns)).alias("column_names"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
