"""Reference SQL of the date-range queries, for checking the Spark jobs on an embedded engine.

Each constant is a DuckDB query over the raw tables for the default report
period of :mod:`salvo.jobs` (2025-07-01 to 2025-09-30): the silver chain,
the daily marts as common table expressions, then the range question.
"""

from __future__ import annotations

from salvo.plans.marts_sql import DAILY_MART_CTES, pct_sql, with_silver

START = "DATE '2025-07-01'"
END = "DATE '2025-09-30'"
IN_RANGE = f"event_date BETWEEN {START} AND {END}"


def over_daily_marts(*ctes: str, select: str) -> str:
    return with_silver(*DAILY_MART_CTES, *ctes, select=select)


REGROUPED_MODELS_CTE = f"""
regrouped AS (
    SELECT weapon_model_key, weapon_model,
        CASE WHEN count(DISTINCT weapon_category) = 1 THEN min(weapon_category) ELSE 'Mixed' END AS weapon_category,
        CASE WHEN count(DISTINCT weapon_type) = 1 THEN min(weapon_type) ELSE 'Mixed/Various' END AS weapon_type,
        CAST(sum(active_days) AS BIGINT) AS active_days, CAST(sum(attack_rows) AS BIGINT) AS attack_rows,
        CAST(sum(launched_total) AS BIGINT) AS launched_total, CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total,
        CAST(sum(matched_rows) AS BIGINT) AS matched_rows, CAST(sum(unmatched_rows) AS BIGINT) AS unmatched_rows,
        min(event_date) AS first_seen, max(event_date) AS last_seen
    FROM weapon_model_daily WHERE {IN_RANGE}
    GROUP BY weapon_model_key, weapon_model
)
"""

FAMILY_CASE = """CASE WHEN lower(weapon_category) = 'uav' THEN 'uav'
                WHEN lower(weapon_category) = 'cruise missile' THEN 'cruise'
                WHEN lower(weapon_category) LIKE '%ballistic%' THEN 'ballistic' END"""

RANGE_OVERVIEW_SQL = over_daily_marts(
    REGROUPED_MODELS_CTE,
    f"""
ranked AS (
    SELECT {FAMILY_CASE} AS family, weapon_model_key AS key, launched_total AS v,
        row_number() OVER (PARTITION BY {FAMILY_CASE} ORDER BY launched_total DESC, weapon_model_key, weapon_model) AS rk
    FROM regrouped
),
d AS (SELECT * FROM daily_activity WHERE {IN_RANGE})
""",
    select="""
SELECT min(event_date) AS first_event_date, max(event_date) AS last_event_date,
    CAST(coalesce(sum(attack_rows), 0) AS BIGINT) AS total_attack_rows,
    count(DISTINCT event_date) AS distinct_event_dates,
    (SELECT count(DISTINCT weapon_model_key) FROM regrouped) AS distinct_weapon_models,
    (SELECT count(DISTINCT weapon_category) FROM regrouped) AS distinct_weapon_categories,
    CAST(coalesce(sum(launched_total), 0) AS BIGINT) AS total_launched,
    CAST(coalesce(sum(destroyed_total), 0) AS BIGINT) AS total_destroyed,
    CAST(coalesce(sum(not_reach_goal_total), 0) AS BIGINT) AS total_not_reach_goal,
    CAST(coalesce(sum(still_attacking_total), 0) AS BIGINT) AS total_still_attacking,
    coalesce((SELECT key FROM ranked WHERE family = 'uav' AND rk = 1), '-') AS top_uav_weapon_model_key,
    CAST(coalesce((SELECT v FROM ranked WHERE family = 'uav' AND rk = 1), 0) AS BIGINT) AS top_uav_launched,
    coalesce((SELECT key FROM ranked WHERE family = 'cruise' AND rk = 1), '-') AS top_cruise_missile_weapon_model_key,
    CAST(coalesce((SELECT v FROM ranked WHERE family = 'cruise' AND rk = 1), 0) AS BIGINT) AS top_cruise_missile_launched,
    coalesce((SELECT key FROM ranked WHERE family = 'ballistic' AND rk = 1), '-') AS top_ballistic_missile_weapon_model_key,
    CAST(coalesce((SELECT v FROM ranked WHERE family = 'ballistic' AND rk = 1), 0) AS BIGINT) AS top_ballistic_missile_launched
FROM d
""",
)

RANGE_DAILY_ACTIVITY_SQL = over_daily_marts(select=f"SELECT * FROM daily_activity WHERE {IN_RANGE}")

RANGE_WEAPON_MODELS_SQL = over_daily_marts(
    REGROUPED_MODELS_CTE,
    select=f"""
SELECT weapon_model_key, weapon_model, weapon_category, weapon_type, active_days, attack_rows, launched_total,
    destroyed_total, matched_rows, unmatched_rows,
    {pct_sql('matched_rows', 'attack_rows')} AS reference_coverage_pct,
    {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct,
    {pct_sql('destroyed_total', 'launched_total')} AS destroyed_to_launched_pct,
    first_seen, last_seen
FROM regrouped
""",
)

RANGE_WEAPON_TYPES_SQL = over_daily_marts(
    f"""
g AS (
    SELECT weapon_category, weapon_type, CAST(sum(active_days) AS BIGINT) AS active_days,
        CAST(sum(attack_rows) AS BIGINT) AS attack_rows, CAST(sum(launched_total) AS BIGINT) AS launched_total,
        CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total, CAST(sum(matched_rows) AS BIGINT) AS matched_rows,
        CAST(sum(unmatched_rows) AS BIGINT) AS unmatched_rows
    FROM weapon_type_daily WHERE {IN_RANGE} GROUP BY ALL
)
""",
    select=f"""
SELECT *, {pct_sql('matched_rows', 'attack_rows')} AS reference_coverage_pct,
    {pct_sql('destroyed_total', 'launched_total')} AS destroyed_to_launched_pct,
    {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct
FROM g
""",
)

CATEGORY_OVER_TIME_SQL = over_daily_marts(
    """
g AS (
    SELECT event_date, weapon_category, CAST(sum(attack_rows) AS BIGINT) AS attack_rows,
        CAST(sum(launched_total) AS BIGINT) AS launched_total, CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total
    FROM weapon_type_daily GROUP BY ALL
)
""",
    select=f"SELECT *, {pct_sql('launched_total', 'sum(launched_total) OVER (PARTITION BY event_date)')} AS launched_share_pct FROM g",
)

TYPE_OVER_TIME_SQL = over_daily_marts(
    select=f"""
SELECT event_date, weapon_category, weapon_type, attack_rows, launched_total, destroyed_total,
    {pct_sql('launched_total', 'sum(launched_total) OVER (PARTITION BY event_date)')} AS launched_share_pct,
    {pct_sql('launched_total', 'sum(launched_total) OVER (PARTITION BY event_date, weapon_category)')}
        AS category_launched_share_pct
FROM weapon_type_daily
"""
)

MODEL_OVER_TIME_SQL = over_daily_marts(
    select="""
SELECT event_date, weapon_model_key, weapon_model, weapon_category, weapon_type,
    CAST(sum(attack_rows) AS BIGINT) AS attack_rows, CAST(sum(launched_total) AS BIGINT) AS launched_total,
    CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total
FROM weapon_model_daily GROUP BY ALL
"""
)

RANGE_AREA_MACROS_SQL = over_daily_marts(
    f"""
g AS (
    SELECT area_macro, target_scope, CAST(sum(active_days) AS BIGINT) AS active_days,
        CAST(sum(attack_rows) AS BIGINT) AS attack_rows, CAST(sum(launched_total) AS BIGINT) AS launched_total,
        CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total
    FROM area_macro_daily WHERE {IN_RANGE} GROUP BY ALL
)
""",
    select=f"""
SELECT *, {pct_sql('destroyed_total', 'launched_total')} AS air_defense_success_pct,
    {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct
FROM g
""",
)

REPORTING_MACRO_CTE = """
reporting_macro AS (SELECT DISTINCT reporting_region, reporting_area_macro FROM area_lookup)
"""

RANGE_DIRECTIONAL_SQL = over_daily_marts(
    REPORTING_MACRO_CTE,
    f"""
per_day AS (
    SELECT event_date, reporting_region, sum(attack_rows) AS attack_rows,
        sum(launched_total_allocated) AS la, sum(destroyed_total_allocated) AS da
    FROM region_daily WHERE {IN_RANGE} GROUP BY ALL
),
g AS (
    SELECT coalesce(m.reporting_area_macro, 'unknown') AS area_macro, count(DISTINCT event_date) AS active_days,
        CAST(sum(attack_rows) AS BIGINT) AS attack_rows, sum(la) AS la, sum(da) AS da
    FROM per_day p LEFT JOIN reporting_macro m USING (reporting_region) GROUP BY 1
)
""",
    select=f"""
SELECT g.area_macro, active_days, attack_rows, round(la, 2) AS launched_total, round(da, 2) AS destroyed_total,
    c.lat, c.lon, {pct_sql('da', 'la')} AS air_defense_success_pct,
    {pct_sql('la', 'sum(la) OVER ()')} AS launched_share_pct
FROM g JOIN direction_centroids c ON c.area_macro = g.area_macro
""",
)

RANGE_REGION_MAP_CTE = f"""
region_map AS (
    SELECT g.reporting_region AS area_region, g.reporting_region,
        coalesce(m.reporting_area_macro, 'unknown') AS area_macro, lat, lon, area_kind, active_days, attack_rows,
        exploded_region_rows, launched_total_exploded, destroyed_total_exploded,
        round(la, 2) AS launched_total_allocated, round(da, 2) AS destroyed_total_allocated,
        {pct_sql('da', 'la')} AS air_defense_success_pct,
        {pct_sql('la', 'sum(la) OVER ()')} AS launched_share_pct
    FROM (
        SELECT reporting_region, max(lat) AS lat, max(lon) AS lon, max(area_kind) AS area_kind,
            CAST(sum(active_days) AS BIGINT) AS active_days, CAST(sum(attack_rows) AS BIGINT) AS attack_rows,
            CAST(sum(exploded_region_rows) AS BIGINT) AS exploded_region_rows,
            CAST(sum(launched_total_exploded) AS BIGINT) AS launched_total_exploded,
            CAST(sum(destroyed_total_exploded) AS BIGINT) AS destroyed_total_exploded,
            sum(launched_total_allocated) AS la, sum(destroyed_total_allocated) AS da
        FROM region_daily WHERE {IN_RANGE} GROUP BY reporting_region
    ) g LEFT JOIN reporting_macro m USING (reporting_region)
)
"""

RANGE_REGION_MAP_SQL = over_daily_marts(REPORTING_MACRO_CTE, RANGE_REGION_MAP_CTE, select="SELECT * FROM region_map")

DATE_BOUNDS_SQL = over_daily_marts(
    select="""
SELECT coalesce(min(event_date), current_date) AS min_date, coalesce(max(event_date), current_date) AS max_date
FROM daily_activity
"""
)

MACRO_ROLLUP_CTE = f"""
macro_rollup AS (
    SELECT *, CASE WHEN sum(launched_total) OVER () = 0 THEN 0.0
        ELSE round_even(CAST(100 AS DOUBLE) * launched_total / sum(launched_total) OVER (), 2) END AS launched_share_pct
    FROM (
        SELECT area_macro, CAST(sum(attack_rows) AS BIGINT) AS attack_rows, max(active_days) AS active_days,
            CAST(sum(launched_total) AS BIGINT) AS launched_total, CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total
        FROM (
            SELECT area_macro, target_scope, sum(active_days) AS active_days, sum(attack_rows) AS attack_rows,
                sum(launched_total) AS launched_total, sum(destroyed_total) AS destroyed_total
            FROM area_macro_daily WHERE {IN_RANGE} GROUP BY ALL
        ) GROUP BY area_macro
    )
)
"""

MACRO_ROLLUP_SQL = over_daily_marts(MACRO_ROLLUP_CTE, select="SELECT * FROM macro_rollup")

REGION_FOCUS_SQL = over_daily_marts(
    REPORTING_MACRO_CTE,
    RANGE_REGION_MAP_CTE,
    select="""
SELECT *,
    CASE WHEN sum(launched_total_allocated) OVER () = 0 THEN 0.0
        ELSE round_even(CAST(100 AS DOUBLE) * launched_total_allocated / sum(launched_total_allocated) OVER (), 2)
    END AS allocated_share_pct
FROM region_map
""",
)

CATEGORY_MIX_SQL = over_daily_marts(
    REGROUPED_MODELS_CTE,
    select="""
SELECT weapon_category, CAST(sum(launched_total) AS BIGINT) AS launched_total,
    CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total, CAST(sum(attack_rows) AS BIGINT) AS attack_rows,
    round_even(CAST(100 AS DOUBLE) * sum(launched_total) / NULLIF(sum(sum(launched_total)) OVER (), 0), 2)
        AS launched_share_pct
FROM regrouped GROUP BY weapon_category
""",
)

MONTHLY_CATEGORY_SHARE_SQL = over_daily_marts(
    """
monthly AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, weapon_category,
        CAST(sum(launched_total) AS BIGINT) AS launched_total
    FROM weapon_type_daily GROUP BY ALL
)
""",
    select="""
SELECT month_start, weapon_category, launched_total,
    CASE WHEN sum(launched_total) OVER (PARTITION BY month_start) = 0 THEN 0.0
        ELSE round_even(CAST(100 AS DOUBLE) * launched_total / sum(launched_total) OVER (PARTITION BY month_start), 2)
    END AS share_pct
FROM monthly
""",
)

PERIOD_TEMPO_SQL = over_daily_marts(
    select=f"""
SELECT event_date, CAST(row_number() OVER (ORDER BY event_date) AS INTEGER) AS period_day,
    launched_total, destroyed_total,
    round_even(CAST(100 AS DOUBLE) * destroyed_total / NULLIF(launched_total, 0), 2) AS air_defense_success_pct,
    avg(launched_total) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS launched_7d,
    avg(destroyed_total) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS destroyed_7d
FROM daily_activity WHERE {IN_RANGE}
"""
)

SURGE_DAYS_SQL = over_daily_marts(
    f"""
d AS (SELECT * FROM daily_activity WHERE {IN_RANGE})
""",
    select="""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY launched_total DESC, destroyed_total DESC, event_date) AS INTEGER) AS rank,
        event_date, launched_total, destroyed_total,
        round_even(CAST(100 AS DOUBLE) * destroyed_total / NULLIF(launched_total, 0), 2) AS air_defense_success_pct,
        CASE WHEN (SELECT avg(launched_total) FROM d) = 0 THEN 0.0
            ELSE launched_total / (SELECT avg(launched_total) FROM d) END AS multiple_of_average
    FROM d
) WHERE rank <= 10
""",
)

DAILY_LONG_SQL = over_daily_marts(
    select="""
SELECT event_date, metric, value FROM (
    SELECT event_date, CAST(launched_total AS DOUBLE) AS launched_total, CAST(destroyed_total AS DOUBLE) AS destroyed_total,
        launched_7d_avg, destroyed_7d_avg
    FROM daily_activity
) UNPIVOT (value FOR metric IN (launched_total, destroyed_total, launched_7d_avg, destroyed_7d_avg))
"""
)
