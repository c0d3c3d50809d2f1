"""Reference SQL of the gold marts, for checking the Spark builders on an embedded engine.

Each constant is a complete DuckDB query over the raw tables (registered
under their table names): the silver chain of
:mod:`salvo.operators.silver_sql` followed by the mart. Distinct counts,
joins against the lookup and global windows are written the plain SQL
way, independently of the Spark plans.
"""

from __future__ import annotations

from salvo.operators.silver_sql import SILVER_CTES

CONFORMED_CTE = """
conformed AS (
    SELECT *,
        CAST(NULLIF(event_date, '') AS DATE) AS day,
        CASE WHEN trim(weapon_model) = '' OR lower(weapon_model) LIKE 'unknown%' THEN 'Unknown'
             ELSE weapon_model END AS label,
        CASE WHEN trim(weapon_model_key) = '' THEN 'unknown' ELSE weapon_model_key END AS key,
        CASE WHEN trim(weapon_category) = '' THEN 'Unknown category' ELSE weapon_category END AS category,
        CASE WHEN trim(weapon_type) = '' THEN 'Unknown type' ELSE weapon_type END AS type,
        CASE WHEN trim(area_macro) = '' THEN 'unknown' ELSE area_macro END AS macro,
        CASE WHEN area_macro = 'nationwide' THEN 'nationwide'
             WHEN area_count > 0 THEN 'specific_area_rows'
             WHEN trim(area_macro) = '' OR area_macro = 'unknown' THEN 'unknown'
             ELSE 'directional_or_other_macro' END AS scope,
        coalesce(launched, 0) AS lv,
        coalesce(destroyed, 0) AS dv,
        coalesce(not_reach_goal, 0) AS nv,
        coalesce(still_attacking, 0) AS sv
    FROM silver_attacks
)
"""

REGION_ROWS_CTE = """
region_rows AS (
    SELECT r.source_file, r.source_row_number, r.area_region,
        CAST(NULLIF(r.event_date, '') AS DATE) AS day,
        coalesce(l.reporting_region, r.area_region) AS reporting_region,
        coalesce(l.reporting_area_macro, 'unknown') AS rmacro,
        coalesce(l.reporting_lat, l.lat) AS lat,
        coalesce(l.reporting_lon, l.lon) AS lon,
        coalesce(l.reporting_area_kind, l.area_kind, 'unmapped') AS kind,
        coalesce(r.launched, 0) AS lv,
        coalesce(r.destroyed, 0) AS dv,
        CAST(coalesce(r.launched, 0) AS DOUBLE) / r.area_count AS la,
        CAST(coalesce(r.destroyed, 0) AS DOUBLE) / r.area_count AS da
    FROM silver_attack_regions r
    LEFT JOIN area_lookup l ON l.area_region = r.area_region
    WHERE r.has_specific_area_region
)
"""

DIRECTIONS_SQL_LIST = "('north', 'south', 'east', 'west', 'center', 'north-east', 'south-east', 'center-east', 'center-west')"


def pct_sql(a: str, b: str) -> str:
    return f"round(CAST(100 AS DOUBLE) * {a} / NULLIF(CAST({b} AS DOUBLE), 0), 2)"


def with_silver(*ctes: str, select: str) -> str:
    return "WITH " + ",".join((SILVER_CTES,) + ctes) + "\n" + select


OVERVIEW_SUMMARY_SQL = with_silver(
    CONFORMED_CTE,
    """
fam AS (
    SELECT CASE WHEN lower(category) = 'uav' THEN 'uav'
                WHEN lower(category) = 'cruise missile' THEN 'cruise'
                WHEN lower(category) LIKE '%ballistic%' THEN 'ballistic' END AS family,
           key, sum(lv) AS v
    FROM conformed GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY v DESC, key) AS rk FROM fam WHERE family IS NOT NULL
)
""",
    select="""
SELECT min(day) AS first_event_date, max(day) AS last_event_date,
    count(*) AS total_attack_rows,
    count(DISTINCT day) AS distinct_event_dates,
    count(DISTINCT key) AS distinct_weapon_models,
    count(DISTINCT category) AS distinct_weapon_categories,
    CAST(sum(lv) AS BIGINT) AS total_launched,
    CAST(sum(dv) AS BIGINT) AS total_destroyed,
    CAST(sum(nv) AS BIGINT) AS total_not_reach_goal,
    CAST(sum(sv) AS BIGINT) AS total_still_attacking,
    CAST(sum(CASE WHEN area_macro = 'nationwide' THEN lv ELSE 0 END) AS BIGINT) AS nationwide_launched_total,
    CAST(sum(CASE WHEN area_count > 0 THEN lv ELSE 0 END) AS BIGINT) AS specific_area_launched_total,
    count(*) FILTER (WHERE macro = 'unknown') AS unknown_target_rows,
    count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_weapon_reference_rows,
    (SELECT key FROM ranked WHERE family = 'uav' AND rk = 1) AS top_uav_weapon_model_key,
    (SELECT CAST(v AS BIGINT) FROM ranked WHERE family = 'uav' AND rk = 1) AS top_uav_launched,
    (SELECT key FROM ranked WHERE family = 'cruise' AND rk = 1) AS top_cruise_missile_weapon_model_key,
    (SELECT CAST(v AS BIGINT) FROM ranked WHERE family = 'cruise' AND rk = 1) AS top_cruise_missile_launched,
    (SELECT key FROM ranked WHERE family = 'ballistic' AND rk = 1) AS top_ballistic_missile_weapon_model_key,
    (SELECT CAST(v AS BIGINT) FROM ranked WHERE family = 'ballistic' AND rk = 1) AS top_ballistic_missile_launched
FROM conformed
""",
)

DAILY_ACTIVITY_CTE = """
daily_activity AS (
    SELECT *,
        avg(launched_total) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS launched_7d_avg,
        avg(destroyed_total) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS destroyed_7d_avg
    FROM (
        SELECT day AS event_date, count(*) AS attack_rows, count(DISTINCT label) AS distinct_weapon_models,
            CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total,
            CAST(sum(nv) AS BIGINT) AS not_reach_goal_total, CAST(sum(sv) AS BIGINT) AS still_attacking_total
        FROM conformed WHERE day IS NOT NULL GROUP BY day
    )
)
"""

DAILY_ACTIVITY_SQL = with_silver(CONFORMED_CTE, DAILY_ACTIVITY_CTE, select="SELECT * FROM daily_activity")

WEAPON_MODEL_SUMMARY_SQL = with_silver(
    CONFORMED_CTE,
    """
g AS (
    SELECT label AS weapon_model,
        CASE WHEN count(DISTINCT category) = 1 THEN min(category) ELSE 'Mixed' END AS weapon_category,
        CASE WHEN count(DISTINCT type) = 1 THEN min(type) ELSE 'Mixed/Various' END AS weapon_type,
        count(*) AS attack_rows, count(DISTINCT day) AS active_days,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total,
        count(*) FILTER (WHERE weapon_reference_match) AS matched_rows,
        count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_rows,
        min(day) AS first_seen, max(day) AS last_seen
    FROM conformed GROUP BY label
)
""",
    select=f"""
SELECT weapon_model, weapon_category, weapon_type, attack_rows, active_days, launched_total, destroyed_total,
    matched_rows, unmatched_rows,
    {pct_sql('matched_rows', 'attack_rows')} AS reference_coverage_pct,
    {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct,
    {pct_sql('destroyed_total', 'launched_total')} AS destroyed_to_launched_pct,
    first_seen, last_seen
FROM g
""",
)

WEAPON_TYPE_SUMMARY_SQL = with_silver(
    CONFORMED_CTE,
    """
g AS (
    SELECT category AS weapon_category, type AS weapon_type, count(*) AS attack_rows,
        count(DISTINCT day) AS active_days,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total,
        count(*) FILTER (WHERE weapon_reference_match) AS matched_rows,
        count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_rows
    FROM conformed GROUP BY ALL
)
""",
    select=f"""
SELECT *, {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct FROM g
""",
)

AREA_MACRO_SUMMARY_SQL = with_silver(
    CONFORMED_CTE,
    """
g AS (
    SELECT macro AS area_macro, scope AS target_scope, count(*) AS attack_rows, count(DISTINCT day) AS active_days,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total
    FROM conformed GROUP BY ALL
)
""",
    select=f"""
SELECT *, {pct_sql('destroyed_total', 'launched_total')} AS air_defense_success_pct,
    {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct
FROM g
""",
)

DIRECTIONAL_SUMMARY_SQL = with_silver(
    CONFORMED_CTE,
    f"""
g AS (
    SELECT area_macro, count(*) AS attack_rows, count(DISTINCT day) AS active_days,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total
    FROM conformed WHERE area_macro IN {DIRECTIONS_SQL_LIST} GROUP BY ALL
)
""",
    select=f"""
SELECT g.*, c.lat, c.lon, {pct_sql('destroyed_total', 'launched_total')} AS air_defense_success_pct,
    {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct
FROM g LEFT JOIN direction_centroids c USING (area_macro)
""",
)

REGION_ACTIVITY_SQL = with_silver(
    REGION_ROWS_CTE,
    """
g AS (
    SELECT reporting_region,
        CASE WHEN count(DISTINCT rmacro) = 1 THEN min(rmacro) ELSE 'Mixed' END AS area_macro,
        count(DISTINCT (source_file, source_row_number)) AS attack_rows,
        count(*) AS exploded_region_rows,
        count(DISTINCT area_region) AS source_region_count,
        count(DISTINCT day) AS active_days,
        CAST(sum(lv) AS BIGINT) AS launched_total_exploded, CAST(sum(dv) AS BIGINT) AS destroyed_total_exploded,
        sum(la) AS la, sum(da) AS da, max(lat) AS lat, max(lon) AS lon, max(kind) AS area_kind
    FROM region_rows GROUP BY reporting_region
)
""",
    select=f"""
SELECT reporting_region AS area_region, reporting_region, area_macro, attack_rows, exploded_region_rows,
    source_region_count, active_days, launched_total_exploded, destroyed_total_exploded,
    round(la, 2) AS launched_total_allocated, round(da, 2) AS destroyed_total_allocated,
    lat, lon, area_kind,
    {pct_sql('da', 'la')} AS air_defense_success_pct,
    {pct_sql('la', 'sum(la) OVER ()')} AS launched_share_pct
FROM g
""",
)

WEAPON_MODEL_DAILY_CTE = """
weapon_model_daily AS (
    SELECT day AS event_date, key AS weapon_model_key, label AS weapon_model,
        CASE WHEN count(DISTINCT category) = 1 THEN min(category) ELSE 'Mixed' END AS weapon_category,
        CASE WHEN count(DISTINCT type) = 1 THEN min(type) ELSE 'Mixed/Various' END AS weapon_type,
        CAST(1 AS BIGINT) AS active_days, count(*) AS attack_rows,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total,
        count(*) FILTER (WHERE weapon_reference_match) AS matched_rows,
        count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_rows
    FROM conformed WHERE day IS NOT NULL GROUP BY day, key, label
)
"""

WEAPON_TYPE_DAILY_CTE = """
weapon_type_daily AS (
    SELECT day AS event_date, category AS weapon_category, type AS weapon_type,
        CAST(1 AS BIGINT) AS active_days, count(*) AS attack_rows,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total,
        count(*) FILTER (WHERE weapon_reference_match) AS matched_rows,
        count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_rows
    FROM conformed WHERE day IS NOT NULL GROUP BY day, category, type
)
"""

AREA_MACRO_DAILY_CTE = """
area_macro_daily AS (
    SELECT day AS event_date, macro AS area_macro, scope AS target_scope,
        CAST(1 AS BIGINT) AS active_days, count(*) AS attack_rows,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total
    FROM conformed WHERE day IS NOT NULL GROUP BY day, macro, scope
)
"""

DIRECTIONAL_DAILY_CTE = f"""
directional_daily AS (
    SELECT g.*, c.lat, c.lon FROM (
        SELECT day AS event_date, area_macro, CAST(1 AS BIGINT) AS active_days, count(*) AS attack_rows,
            CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total
        FROM conformed WHERE day IS NOT NULL AND area_macro IN {DIRECTIONS_SQL_LIST} GROUP BY day, area_macro
    ) g LEFT JOIN direction_centroids c USING (area_macro)
)
"""

REGION_DAILY_CTE = """
region_daily AS (
    SELECT day AS event_date, reporting_region AS area_region, reporting_region,
        CASE WHEN count(DISTINCT rmacro) = 1 THEN min(rmacro) ELSE 'Mixed' END AS area_macro,
        max(lat) AS lat, max(lon) AS lon, max(kind) AS area_kind,
        CAST(1 AS BIGINT) AS active_days,
        count(DISTINCT (source_file, source_row_number)) AS attack_rows,
        count(*) AS exploded_region_rows,
        CAST(sum(lv) AS BIGINT) AS launched_total_exploded, CAST(sum(dv) AS BIGINT) AS destroyed_total_exploded,
        round(sum(la), 2) AS launched_total_allocated, round(sum(da), 2) AS destroyed_total_allocated
    FROM region_rows WHERE day IS NOT NULL GROUP BY day, reporting_region
)
"""

WEAPON_MODEL_DAILY_SQL = with_silver(CONFORMED_CTE, WEAPON_MODEL_DAILY_CTE, select="SELECT * FROM weapon_model_daily")
WEAPON_TYPE_DAILY_SQL = with_silver(CONFORMED_CTE, WEAPON_TYPE_DAILY_CTE, select="SELECT * FROM weapon_type_daily")
AREA_MACRO_DAILY_SQL = with_silver(CONFORMED_CTE, AREA_MACRO_DAILY_CTE, select="SELECT * FROM area_macro_daily")
DIRECTIONAL_DAILY_SQL = with_silver(CONFORMED_CTE, DIRECTIONAL_DAILY_CTE, select="SELECT * FROM directional_daily")
REGION_DAILY_SQL = with_silver(REGION_ROWS_CTE, REGION_DAILY_CTE, select="SELECT * FROM region_daily")

# All daily marts as CTEs, for range queries built on top of them.
DAILY_MART_CTES = (
    CONFORMED_CTE,
    REGION_ROWS_CTE,
    DAILY_ACTIVITY_CTE,
    WEAPON_MODEL_DAILY_CTE,
    WEAPON_TYPE_DAILY_CTE,
    AREA_MACRO_DAILY_CTE,
    DIRECTIONAL_DAILY_CTE,
    REGION_DAILY_CTE,
)
