"""Silver weapon reference: the weapon catalog cleaned, with a case-insensitive key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.text import clean, snake_case

REFERENCE_COLUMNS = (
    "source_file",
    "source_row_number",
    "weapon_model",
    "weapon_model_key",
    "weapon_category",
    "weapon_type",
    "weapon_national_origin",
    "launch_platform",
    "name",
    "name_nato",
    "in_service",
    "designer",
    "manufacturer",
    "guidance_system",
    "unit_cost",
)

# Catalog columns renamed into the weapon vocabulary of the fact.
_RENAMES = {
    "model": "weapon_model",
    "category": "weapon_category",
    "type": "weapon_type",
    "national_origin": "weapon_national_origin",
}


def build_weapon_reference(catalog: DataFrame) -> DataFrame:
    """One cleaned row per catalog row; repeated keys are kept (the fact picks the winner)."""
    snake = catalog.toDF(*[snake_case(c) for c in catalog.columns])
    text_cols = [f.name for f in snake.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = snake.select(
        *[(clean(c) if c in text_cols else F.col(c)).alias(_RENAMES.get(c, c)) for c in snake.columns]
    ).withColumn("weapon_model_key", F.lower(F.col("weapon_model")))
    missing = [c for c in REFERENCE_COLUMNS if c not in cleaned.columns]
    if missing:
        raise ValueError(f"weapon catalog lacks columns: {missing}")
    return cleaned.select(
        F.col("source_file").cast("string"),
        F.col("source_row_number").cast("bigint"),
        *[F.col(c).cast("string") for c in REFERENCE_COLUMNS[2:]],
    )


def reference_winners(reference: DataFrame) -> DataFrame:
    """First catalog row per key (lowest line number, then file): the row that enriches the fact.

    The catalog is a small dimension; the window shuffles only its rows.
    """
    w = Window.partitionBy("weapon_model_key").orderBy("source_row_number", "source_file")
    return (
        reference.select(
            "weapon_model_key",
            "weapon_category",
            "weapon_type",
            "weapon_national_origin",
            F.row_number().over(w).alias("_rank"),
        )
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
