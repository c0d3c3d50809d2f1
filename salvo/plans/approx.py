"""Approximate aggregates for very large histories.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge map-side, so memory per group stays fixed no matter
how many rows a date or category holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.plans.conformed import conformed, dated, region_rows

# Relative standard deviation of the distinct-count sketches (well inside a 5% error budget).
DISTINCT_RSD = 0.01

# Quantile accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_daily(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per date: exact rows, approximate distinct labels and reporting regions."""
    models = (
        dated(conformed(silver))
        .groupBy(F.col("day").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("attack_rows"),
            F.approx_count_distinct("label", DISTINCT_RSD).cast("double").alias("approx_models"),
        )
    )
    regions = (
        dated(region_rows(silver, lookup))
        .groupBy(F.col("day").alias("event_date"))
        .agg(F.approx_count_distinct("reporting_region", DISTINCT_RSD).cast("double").alias("approx_regions"))
    )
    return models.join(regions, on="event_date", how="left").select(
        "event_date", "attack_rows", "approx_models", F.coalesce("approx_regions", F.lit(0.0)).alias("approx_regions")
    )


def approx_launch_quantiles(silver: DataFrame) -> DataFrame:
    """Per weapon category: rows with a launched count and its approximate 50/90/99th percentiles."""
    q = F.percentile_approx("launched", list(QUANTILES), QUANTILE_ACCURACY)
    g = (
        conformed(silver)
        .where(F.col("launched").isNotNull())
        .groupBy(F.col("category").alias("weapon_category"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    )
    return g.select(
        "weapon_category",
        "rows",
        *[F.col("_q")[i].cast("bigint").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)],
    )
