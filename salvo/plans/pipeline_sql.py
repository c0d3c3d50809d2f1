"""Reference SQL of the landing and refresh jobs, for checking them on an embedded engine."""

from __future__ import annotations

from salvo.operators.silver_sql import SILVER_CTES
from salvo.plans.marts_sql import DAILY_MART_CTES, with_silver

REPORT_TEXT_COLUMNS = (
    "time_start", "time_end", "model", "launch_place", "target", "target_main", "launched", "destroyed",
    "not_reach_goal", "still_attacking", "border_crossing", "is_shahed", "num_hit_location",
    "num_fall_fragment_location", "carrier", "turbojet", "turbojet_destroyed", "affected_region",
    "destroyed_details", "launched_details", "launch_place_details", "source",
)

INGEST_BRONZE_REPORTS_SQL = f"""
WITH {SILVER_CTES}
SELECT source_file, source_row_number, loaded_at,
    {", ".join(f"coalesce({c}, '') AS {c}" for c in REPORT_TEXT_COLUMNS)}
FROM bronze
"""

REFRESH_REPORT_SQL = f"""
WITH {SILVER_CTES}
SELECT (SELECT count(*) FROM weapon_catalog) AS weapon_reference_rows,
    (SELECT count(*) FROM silver_attacks) AS clean_attack_rows,
    (SELECT count(*) FROM silver_attack_regions) AS exploded_area_rows,
    (SELECT count(*) FROM silver_attacks WHERE weapon_reference_match) AS matched_rows
"""

# Summary marts that are single CTEs of their own in the mart SQL are counted from a fresh chain.
_MART_COUNTS = (
    ("overview_summary", "SELECT 1"),
    ("daily_activity", "SELECT * FROM daily_activity"),
    ("weapon_model_summary", "SELECT DISTINCT label FROM conformed"),
    ("weapon_type_summary", "SELECT DISTINCT category, type FROM conformed"),
    ("area_macro_summary", "SELECT DISTINCT macro, scope FROM conformed"),
    (
        "directional_summary",
        "SELECT DISTINCT area_macro FROM conformed WHERE area_macro IN "
        "('north', 'south', 'east', 'west', 'center', 'north-east', 'south-east', 'center-east', 'center-west')",
    ),
    ("region_activity", "SELECT DISTINCT reporting_region FROM region_rows"),
    ("daily.weapon_model_daily", "SELECT * FROM weapon_model_daily"),
    ("daily.weapon_type_daily", "SELECT * FROM weapon_type_daily"),
    ("daily.area_macro_daily", "SELECT * FROM area_macro_daily"),
    ("daily.directional_daily", "SELECT * FROM directional_daily"),
    ("daily.region_daily", "SELECT * FROM region_daily"),
)

BUILD_GOLD_MARTS_SQL = with_silver(
    *DAILY_MART_CTES,
    select="\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart_name, (SELECT count(*) FROM ({query})) AS row_count" for name, query in _MART_COUNTS
    ),
)


def _profile_sql() -> str:
    from salvo.operators.silver_sql import SILVER_ATTACK_REGIONS_SQL, SILVER_ATTACKS_SQL, WEAPON_REFERENCE_SQL
    from salvo.plans import marts_sql

    tables = (
        ("silver_weapon_reference", WEAPON_REFERENCE_SQL),
        ("silver_attacks", SILVER_ATTACKS_SQL),
        ("silver_attack_regions", SILVER_ATTACK_REGIONS_SQL),
        ("overview_summary", marts_sql.OVERVIEW_SUMMARY_SQL),
        ("daily_activity", marts_sql.DAILY_ACTIVITY_SQL),
        ("weapon_model_summary", marts_sql.WEAPON_MODEL_SUMMARY_SQL),
        ("weapon_type_summary", marts_sql.WEAPON_TYPE_SUMMARY_SQL),
        ("area_macro_summary", marts_sql.AREA_MACRO_SUMMARY_SQL),
        ("directional_summary", marts_sql.DIRECTIONAL_SUMMARY_SQL),
        ("region_activity", marts_sql.REGION_ACTIVITY_SQL),
        ("daily.weapon_model_daily", marts_sql.WEAPON_MODEL_DAILY_SQL),
        ("daily.weapon_type_daily", marts_sql.WEAPON_TYPE_DAILY_SQL),
        ("daily.area_macro_daily", marts_sql.AREA_MACRO_DAILY_SQL),
        ("daily.directional_daily", marts_sql.DIRECTIONAL_DAILY_SQL),
        ("daily.region_daily", marts_sql.REGION_DAILY_SQL),
    )
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count, "
        f"(SELECT count(*) FROM (DESCRIBE ({sql}))) AS column_count, "
        f"(SELECT string_agg(column_name, ', ') FROM (DESCRIBE ({sql}))) AS column_names"
        for name, sql in tables
    )


TABLE_PROFILE_SQL = _profile_sql()
