"""Typical strike sizes and the variety of models for any date range, from stored summaries.

For each date and weapon category two sketches are kept: one of the launched
counts, one of the model keys. Their size is bounded however many reports a day
has, and sketches of several days merge into that of the whole range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.functions.conform import category_label
from salvo.functions.dates import to_event_date

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_SKETCH = 1000  # rank error about 0.4%
DISTINCT_SKETCH = 14  # standard error about 0.8%


def size_summaries(silver: DataFrame) -> DataFrame:
    """Per date and weapon category: number of reports with a launched count, and the two sketches."""
    rows = silver.where("launched is not null").withColumn("event_date", to_event_date("event_date")).where("event_date is not null")
    return rows.groupBy("event_date", category_label("weapon_category").alias("weapon_category")).agg(
        F.count("*").alias("report_rows"),
        F.kll_sketch_agg_bigint("launched", QUANTILE_SKETCH).alias("launched"),
        F.hll_sketch_agg(F.xxhash64("weapon_model_key"), DISTINCT_SKETCH).alias("models"),
    )


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys, "weapon_category").agg(
        F.sum("report_rows").alias("report_rows"),
        F.kll_merge_agg_bigint("launched", QUANTILE_SKETCH).alias("launched"),
        F.hll_union_agg("models").alias("models"),
    )


def quarter_runs(first_year: int, last_year: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every run of one or more consecutive quarters."""
    starts = [dt.date(year, month, 1) for year in range(first_year, last_year + 1) for month in (1, 4, 7, 10)]
    ends = [day - dt.timedelta(1) for day in (*starts[1:], dt.date(last_year + 1, 1, 1))]
    return [(a, b) for i, a in enumerate(starts) for b in ends[i:]]


def range_size_profile(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per range and weapon category: reports, quantiles of launched, and the estimated number of models.

    Days are first merged between neighbouring range bounds, so that overlapping ranges share that work.
    """
    spark = summaries.sparkSession
    cuts = sorted({a for a, _ in ranges} | {b + dt.timedelta(1) for _, b in ranges})
    spans = F.broadcast(spark.createDataFrame(list(zip(cuts, cuts[1:], strict=False)), "span date, until date"))
    asked = F.broadcast(spark.createDataFrame(ranges, "range_start date, range_end date"))
    within = summaries.join(spans, (F.col("event_date") >= F.col("span")) & (F.col("event_date") < F.col("until")))
    parts = merged(within, "span")
    whole = merged(parts.join(asked, F.col("span").between(F.col("range_start"), F.col("range_end"))), "range_start", "range_end")
    return whole.select(
        "range_start",
        "range_end",
        "weapon_category",
        "report_rows",
        *[F.kll_sketch_get_quantile_bigint("launched", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
        F.hll_sketch_estimate("models").cast("double").alias("approx_models"),
    )
