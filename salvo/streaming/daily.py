"""Streaming per-date marts that stay current as reports land, late reports included.

Running totals per date (and per date and reporting region) are kept in
checkpointed streaming state. Every micro-batch emits the groups it changed
(update mode) and writes them to a folder of its own, so replaying a batch
after a restart writes the same rows again instead of adding to them. Readers
take each group as the latest batch left it. So a batch writes a few files,
however many dates and regions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salvo.functions.conform import MIXED_MACRO, round_half_up, single_or_value
from salvo.plans.conformed import conformed, dated, region_rows
from salvo.streaming.reports import run_to_end, silver_stream


def _update_groups(output_dir: str):
    """foreachBatch writer: store the groups that this batch changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    return write


def _current_groups(spark: SparkSession, output_dir: str, schema: T.StructType, keys: tuple[str, ...]) -> DataFrame:
    """The maintained table: each group as the latest batch that changed it left it."""
    versions = spark.read.schema(T.StructType([*schema, T.StructField("batch", T.LongType())])).parquet(output_dir)
    latest = F.max_by(F.struct(*schema.names), "batch").alias("latest")
    return versions.groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(latest).select("latest.*")


def stream_daily_activity(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-date activity totals maintained from the report stream; returns the table."""
    rows = dated(conformed(silver_stream(spark, landing_dir, catalog, aliases, checkpoint_dir, files_per_trigger)))
    totals = rows.groupBy(F.col("day").alias("event_date")).agg(
        F.count(F.lit(1)).alias("attack_rows"),
        F.sum("launched_v").alias("launched_total"),
        F.sum("destroyed_v").alias("destroyed_total"),
        F.sum("not_reach_goal_v").alias("not_reach_goal_total"),
        F.sum("still_attacking_v").alias("still_attacking_total"),
    )
    run_to_end(
        spark,
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
        .foreachBatch(_update_groups(output_dir)),
        landing_dir,
    )
    return _current_groups(spark, output_dir, totals.schema, ("event_date",))


def stream_region_daily(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    aliases: DataFrame,
    lookup: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-date reporting-region mart maintained from the report stream; returns the table.

    Distinct records are counted with the first-listed-area flag, so the
    state per (date, region) is a handful of sums instead of a set of
    record keys.
    """
    silver = silver_stream(spark, landing_dir, catalog, aliases, checkpoint_dir, files_per_trigger)
    rows = dated(region_rows(silver, lookup))
    state = rows.groupBy(F.col("day").alias("event_date"), "reporting_region").agg(
        F.min("reporting_macro").alias("macro_lo"),
        F.max("reporting_macro").alias("macro_hi"),
        F.sum("first_v").alias("attack_rows"),
        F.count(F.lit(1)).alias("exploded_region_rows"),
        F.sum("launched_v").alias("launched_total_exploded"),
        F.sum("launched_alloc").alias("launched_alloc"),
        F.sum("destroyed_alloc").alias("destroyed_alloc"),
    )
    finished = state.select(
        "event_date",
        "reporting_region",
        single_or_value(F.col("macro_lo"), F.col("macro_hi"), MIXED_MACRO).alias("area_macro"),
        "attack_rows",
        "exploded_region_rows",
        "launched_total_exploded",
        round_half_up(F.col("launched_alloc")).alias("launched_total_allocated"),
        round_half_up(F.col("destroyed_alloc")).alias("destroyed_total_allocated"),
    )
    run_to_end(
        spark,
        finished.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
        .foreachBatch(_update_groups(output_dir)),
        landing_dir,
    )
    return _current_groups(spark, output_dir, finished.schema, ("event_date", "reporting_region"))
