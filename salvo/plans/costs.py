"""What the launched and the destroyed weapons cost, from the price texts of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.conform import category_label
from salvo.functions.dates import to_event_date
from salvo.functions.lookups import bounded_broadcast

# The first number of a text, and the word "million" if it comes next.
PRICE = r"([0-9]+(?:,[0-9]+)*(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)(?:\s*((?i:million))\b)?"


def price(text: str) -> Column:
    """Price in a text such as ``35,000`` or ``approx. 6 million``; null without a number."""
    number = F.regexp_replace(F.regexp_extract(text, PRICE, 1), ",", "").try_cast("double")
    return number * F.when(F.regexp_extract(text, PRICE, 2) != "", 1_000_000).otherwise(1)


def launch_cost(silver: DataFrame, reference: DataFrame) -> DataFrame:
    """Per month and weapon category: launches, those with a known price, and the cost of launched and destroyed weapons.

    A model has the price of the catalog row that gives it its category.
    """
    first = F.row_number().over(Window.partitionBy("weapon_model_key").orderBy("source_row_number", "source_file"))
    prices = reference.withColumn("rank", first).where("rank = 1").select("weapon_model_key", price("unit_cost").alias("price"))
    month = F.trunc(to_event_date("event_date"), "month").alias("month_start")
    volumes = silver.groupBy(month, category_label("weapon_category").alias("weapon_category"), "weapon_model_key").agg(
        F.coalesce(F.sum("launched"), F.lit(0)).alias("launched"), F.coalesce(F.sum("destroyed"), F.lit(0)).alias("destroyed")
    )
    priced = volumes.where("month_start is not null").join(bounded_broadcast(prices), "weapon_model_key", "left")
    return priced.groupBy("month_start", "weapon_category").agg(
        F.sum("launched").alias("launched_total"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("launched")).otherwise(0)).alias("priced_launched_total"),
        F.sum(F.col("price") * F.col("launched")).alias("launched_cost"),
        F.sum(F.col("price") * F.col("destroyed")).alias("destroyed_cost"),
    )
