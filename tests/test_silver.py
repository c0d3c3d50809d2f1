"""Silver layer against its reference SQL and hand-written edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from salvo.operators.silver import SILVER_COLUMNS
from salvo.operators.silver_sql import SILVER_ATTACK_REGIONS_SQL, SILVER_ATTACKS_SQL, WEAPON_REFERENCE_SQL
from salvo.plans.layers import silver_from_folder


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return silver_from_folder(spark, sf001)


def test_silver_attacks_matches_sql(silver, sf001):
    n = assert_same(silver.attacks.select(*SILVER_COLUMNS), duck(sf001), SILVER_ATTACKS_SQL)
    assert n > 0


def test_silver_attack_regions_matches_sql(silver, sf001):
    assert_same(silver.regions, duck(sf001), SILVER_ATTACK_REGIONS_SQL)


def test_weapon_reference_matches_sql(silver, sf001):
    assert_same(silver.reference, duck(sf001), WEAPON_REFERENCE_SQL)


def test_one_row_per_lineage_pair(silver):
    keys = silver.attacks.groupBy("source_file", "source_row_number").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_exploded_row_count_law(silver):
    expected = silver.attacks.agg(F.sum(F.greatest(F.col("area_count"), F.lit(1)))).first()[0]
    assert silver.regions.count() == expected


def test_a_large_alias_dictionary_gives_the_same_silver(spark, silver):
    from salvo.operators.silver import build_silver_attacks
    from salvo.sources.bronze import land_reports

    inputs = silver.inputs
    others = spark.range(300_000).selectExpr("concat('no such place ', id) alias", "concat('Area ', id) area_region", "'north' area_macro")
    aliases = inputs.aliases.select("alias", "area_region", "area_macro").unionByName(others)
    large = build_silver_attacks(land_reports(inputs.reports), silver.reference, aliases)
    a = large.select(*SILVER_COLUMNS)
    b = silver.attacks.select(*SILVER_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
