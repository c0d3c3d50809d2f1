"""Silver fact: every report line cleaned, parsed, split into areas and enriched.

``build_silver_attacks`` is one narrow pass over the bronze rows (text
cleaning, date and count parsing) joined with the resolved target cells
and with the first catalog row of each key.
``build_silver_attack_regions`` explodes the area list in place, so the
exploded fact needs no shuffle either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.functions.dates import event_date_text
from salvo.functions.lookups import BROADCAST_MAX_ROWS, is_bounded
from salvo.functions.numbers import to_count
from salvo.functions.text import clean
from salvo.operators.reference import reference_winners
from salvo.operators.targets import REGIONS_ARRAY, resolve_targets
from salvo.session import stored
from salvo.sources.bronze import LINEAGE_KEY, REPORT_COLUMNS

# The ten count columns, parsed to nullable bigint.
COUNT_COLUMNS = (
    "launched",
    "destroyed",
    "not_reach_goal",
    "still_attacking",
    "is_shahed",
    "num_hit_location",
    "num_fall_fragment_location",
    "carrier",
    "turbojet",
    "turbojet_destroyed",
)

SILVER_COLUMNS = (
    "source_file",
    "source_row_number",
    "event_date",
    "time_start",
    "time_end",
    "weapon_model",
    "weapon_model_key",
    "weapon_category",
    "weapon_type",
    "weapon_national_origin",
    "weapon_reference_match",
    "launch_place",
    "target",
    "target_main",
    "area_macro",
    "area_count",
    "area_regions",
    "launched",
    "destroyed",
    "not_reach_goal",
    "still_attacking",
    "border_crossing",
    "is_shahed",
    "num_hit_location",
    "num_fall_fragment_location",
    "carrier",
    "turbojet",
    "turbojet_destroyed",
    "affected_region",
    "destroyed_details",
    "launched_details",
    "launch_place_details",
    "source",
)

REGION_COLUMNS = SILVER_COLUMNS + ("area_region", "has_specific_area_region")

_PLAIN_TEXT = (
    "time_start",
    "time_end",
    "launch_place",
    "target",
    "target_main",
    "border_crossing",
    "affected_region",
    "destroyed_details",
    "launched_details",
    "launch_place_details",
    "source",
)


def clean_reports(bronze: DataFrame, targets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaning and parsing of each report line, joined with its resolved target cell.

    ``targets`` comes from :func:`salvo.operators.targets.resolve_targets`. Keeps the area
    list as an array column for the exploded fact, and the bronze columns named in ``keep``.
    """
    missing = [c for c in (*LINEAGE_KEY, *REPORT_COLUMNS) if c not in bronze.columns]
    if missing:
        raise ValueError(f"report rows lack columns: {missing}")
    first, second, third = _cleaning_expressions(bronze.sparkSession)
    parsed = bronze.select(*first, *keep).select(*second, *keep)
    return parsed.join(targets, "target", "left").select(*third, *keep)


def stored_targets(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolved target cells of the reports, written once, so that Spark knows their size when it plans the join."""
    return stored(resolve_targets(reports, aliases), "resolved-targets")


_KEPT = ("source_file", "source_row_number", "event_date", "weapon_model", "weapon_model_key", *_PLAIN_TEXT, *COUNT_COLUMNS)


def _cleaning_columns() -> list:
    """Clean every text cell once; parsing and resolution read the cleaned values."""
    return [
        clean("source_file").alias("source_file"),
        F.col("source_row_number").cast("bigint").alias("source_row_number"),
        clean("model").alias("weapon_model"),
        *[clean(c).alias(c) for c in _PLAIN_TEXT],
        *[clean(c).alias(c) for c in COUNT_COLUMNS],
    ]


def _parsing_columns() -> list:
    return [
        F.col("source_file"),
        F.col("source_row_number"),
        event_date_text("time_start").alias("event_date"),
        F.col("weapon_model"),
        F.lower(F.col("weapon_model")).alias("weapon_model_key"),
        *[F.col(c) for c in _PLAIN_TEXT],
        *[to_count(c).alias(c) for c in COUNT_COLUMNS],
    ]


# Built expression lists per application: building them costs many calls into the
# JVM, and the same lists serve every silver plan of a session.
_EXPRESSIONS: dict = {}


def _cleaning_expressions(spark) -> tuple[list, list, list]:
    key = spark.sparkContext.applicationId
    if key not in _EXPRESSIONS:
        resolved = (REGIONS_ARRAY, "area_macro", "area_count", "area_regions")
        _EXPRESSIONS[key] = (_cleaning_columns(), _parsing_columns(), [F.col(c) for c in (*_KEPT, *resolved)])
    return _EXPRESSIONS[key]


def enrich(cleaned: DataFrame, reference: DataFrame | None) -> DataFrame:
    """Left-join the first catalog row per key; the flag says whether the key was found."""
    if reference is None:
        return (
            cleaned.withColumn("weapon_category", F.lit(""))
            .withColumn("weapon_type", F.lit(""))
            .withColumn("weapon_national_origin", F.lit(""))
            .withColumn("weapon_reference_match", F.lit(False))
        )
    winners = reference_winners(reference).withColumn("_matched", F.lit(True))
    # The catalog bounds the winners (one per key), so its row count decides the join form.
    if is_bounded(reference, BROADCAST_MAX_ROWS):
        winners = F.broadcast(winners)
    joined = cleaned.join(winners, on="weapon_model_key", how="left")
    return (
        joined.withColumn("weapon_reference_match", F.coalesce(F.col("_matched"), F.lit(False)))
        .drop("_matched")
        .na.fill("", subset=["weapon_category", "weapon_type", "weapon_national_origin"])
    )


def silver_projection(df: DataFrame, keep_regions_array: bool = False) -> DataFrame:
    cols = [F.col(c) for c in SILVER_COLUMNS]
    if keep_regions_array:
        cols.append(F.col(REGIONS_ARRAY))
    return df.select(*cols)


def build_silver_attacks(
    bronze: DataFrame,
    reference: DataFrame | None,
    aliases: DataFrame,
    keep_regions_array: bool = False,
    targets: DataFrame | None = None,
) -> DataFrame:
    """The 33-column silver fact, one row per lineage pair of the bronze rows.

    ``bronze`` must already hold one row per lineage pair (see
    :func:`salvo.sources.bronze.land_reports`). With ``keep_regions_array``
    the resolved area list is kept as an extra array column, which the
    region marts explode without re-parsing JSON text. ``targets`` are the
    resolved target cells, if the caller has them already.
    """
    cleaned = clean_reports(bronze, stored_targets(bronze, aliases) if targets is None else targets)
    return silver_projection(enrich(cleaned, reference), keep_regions_array)


def explode_regions(silver_with_array: DataFrame) -> DataFrame:
    """One row per listed area; a row without areas appears once with area_region ''."""
    regions = F.col(REGIONS_ARRAY)
    exploded = silver_with_array.withColumn(
        "area_region",
        F.explode(F.when(F.size(regions) > 0, regions).otherwise(F.array(F.lit("")))),
    ).withColumn("has_specific_area_region", F.col("area_region") != "")
    return exploded.select(*[F.col(c) for c in REGION_COLUMNS])


def with_regions_array(silver: DataFrame) -> DataFrame:
    """Silver rows read back from storage: recover the area list from its JSON text."""
    if REGIONS_ARRAY in silver.columns:
        return silver
    return silver.withColumn(
        REGIONS_ARRAY, F.coalesce(F.from_json("area_regions", "array<string>"), F.array().cast("array<string>"))
    )


def build_silver_attack_regions(silver: DataFrame) -> DataFrame:
    """Exploded silver fact from silver rows (with or without the working array column)."""
    return explode_regions(with_regions_array(silver))
