"""Laws the marts must keep, and results that must not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salvo.plans import daily, marts
from salvo.plans.layers import silver_from_folder


@pytest.fixture(scope="module")
def silver(spark, sf001):
    s = silver_from_folder(spark, sf001)
    s.attacks.cache()
    return s


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_allocation_preserves_launches(silver):
    regions = marts.region_activity(silver.attacks, silver.lookup)
    launched_with_areas = silver.attacks.where(F.col("area_count") > 0).agg(
        F.sum(F.coalesce("launched", F.lit(0)))
    ).first()[0]
    assert abs(total(regions, "launched_total_allocated") - launched_with_areas) < 0.01 * regions.count() + 1e-6
    assert total(regions, "launched_total_exploded") >= launched_with_areas


def test_rows_add_up(silver):
    n = silver.attacks.count()
    dated_rows = silver.attacks.where(F.col("event_date") != "").count()
    assert total(marts.area_macro_summary(silver.attacks), "attack_rows") == n
    assert total(marts.weapon_model_summary(silver.attacks), "attack_rows") == n
    assert total(daily.weapon_type_daily(silver.attacks), "attack_rows") == dated_rows
    assert total(daily.area_macro_daily(silver.attacks), "attack_rows") == dated_rows
    assert total(marts.daily_activity(silver.attacks), "attack_rows") == dated_rows


def test_daily_rollups_match_summaries(silver):
    by_label = (
        daily.weapon_model_daily(silver.attacks)
        .groupBy("weapon_model")
        .agg(F.sum("launched_total").alias("l"), F.sum("attack_rows").alias("r"))
    )
    summary = (
        marts.weapon_model_summary(silver.attacks.where(F.col("event_date") != ""))
        .select("weapon_model", F.col("launched_total").alias("l"), F.col("attack_rows").alias("r"))
    )
    assert by_label.exceptAll(summary).count() == 0 and summary.exceptAll(by_label).count() == 0


def test_shares_sum_to_100(silver):
    shares = total(marts.weapon_model_summary(silver.attacks), "launched_share_pct")
    assert abs(shares - 100.0) < 0.01 * 500


@pytest.mark.parametrize("partitions", ["1", "37"])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    def build():
        s = silver_from_folder(spark, sf001)
        return {
            "regions": marts.region_activity(s.attacks, s.lookup).collect(),
            "models": daily.weapon_model_daily(s.attacks).collect(),
            "overview": marts.overview_summary(s.attacks).collect(),
        }

    reference = build()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = build()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for name in reference:
        assert sorted(map(tuple, reference[name]), key=repr) == sorted(map(tuple, other[name]), key=repr)


def test_a_large_region_lookup_gives_the_same_rows(spark, silver):
    from salvo.plans.conformed import REGION_CUBE_DIMENSIONS, REGION_MEASURES, region_rows

    cols = [*REGION_CUBE_DIMENSIONS, *REGION_MEASURES, "source_file", "source_row_number"]
    others = spark.range(50_000).select(F.concat(F.lit("No such area "), "id").alias("area_region"))
    small = region_rows(silver.attacks, silver.lookup).select(*cols)
    large = region_rows(silver.attacks, silver.lookup.unionByName(others, allowMissingColumns=True)).select(*cols)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0


def test_empty_range(spark, sf001):
    from salvo import jobs

    start, end = "1990-01-01", "1990-12-31"
    overview = jobs.range_overview(spark, sf001, start, end).first()
    assert overview["total_attack_rows"] == 0 and overview["total_launched"] == 0
    assert overview["first_event_date"] is None
    assert overview["top_uav_weapon_model_key"] == "-" and overview["top_uav_launched"] == 0
    for job in (jobs.range_weapon_models, jobs.range_weapon_types, jobs.range_area_macros, jobs.range_region_map,
                jobs.range_daily_activity, jobs.period_tempo, jobs.surge_days, jobs.category_mix):
        df = job(spark, sf001, start, end)
        assert df.count() == 0 and len(df.columns) > 0
    shares = {r["area_macro"]: (r["share_pct"], r["launched_total"]) for r in jobs.context_shares(spark, sf001, start, end).collect()}
    assert shares == {"nationwide": (0.0, 0), "unknown": (0.0, 0)}
