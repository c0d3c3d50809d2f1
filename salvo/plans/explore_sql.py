"""Reference SQL of the exploration queries, for checking the Spark jobs on an embedded engine."""

from __future__ import annotations

from salvo.plans.marts_sql import CONFORMED_CTE, REGION_ROWS_CTE, pct_sql, with_silver

QUALITY_SUMMARY_SQL = with_silver(
    CONFORMED_CTE,
    select="""
SELECT count(*) AS total_attack_rows, min(day) AS min_event_date, max(day) AS max_event_date,
    count(DISTINCT weapon_model) AS distinct_weapon_models,
    count(*) FILTER (WHERE target = '') AS empty_target_rows,
    count(*) FILTER (WHERE macro = 'unknown') AS unknown_area_macro_rows,
    count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_weapon_reference_rows
FROM conformed
""",
)

MACRO_DISTRIBUTION_SQL = with_silver(
    CONFORMED_CTE,
    select="""
SELECT macro AS area_macro, count(*) AS attack_rows, CAST(sum(lv) AS BIGINT) AS launched_total,
    CAST(sum(dv) AS BIGINT) AS destroyed_total, sum(lv) > 0 AS has_launches
FROM conformed GROUP BY macro
""",
)

TOP_PLUS_UNKNOWN_SQL = with_silver(
    CONFORMED_CTE,
    """
groups AS (
    SELECT label AS weapon_model_group, category AS weapon_category, CAST(sum(lv) AS BIGINT) AS launched_total,
        count(*) AS attack_rows
    FROM conformed GROUP BY ALL
)
""",
    select="""
SELECT * FROM (
    SELECT * FROM groups WHERE weapon_model_group <> 'Unknown'
    ORDER BY launched_total DESC, attack_rows DESC, weapon_model_group, weapon_category LIMIT 19
)
UNION ALL
SELECT * FROM groups WHERE weapon_model_group = 'Unknown'
""",
)

COVERAGE_SQL = with_silver(
    CONFORMED_CTE,
    select="""
SELECT min(day) AS min_event_date, max(day) AS max_event_date, count(*) AS total_attack_rows,
    count(DISTINCT event_date) AS distinct_event_dates, count(DISTINCT weapon_model) AS distinct_weapon_models,
    count(DISTINCT area_macro) AS distinct_area_macros
FROM conformed
""",
)

MONTHLY_TREND_SQL = with_silver(
    CONFORMED_CTE,
    select="""
SELECT month_start, attack_rows, launched_total, destroyed_total,
    row_number() OVER (ORDER BY month_start DESC) <= 12 AS is_last_12
FROM (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS attack_rows,
        CAST(sum(lv) AS BIGINT) AS launched_total, CAST(sum(dv) AS BIGINT) AS destroyed_total
    FROM conformed WHERE day IS NOT NULL GROUP BY 1
)
""",
)

UNMATCHED_MODELS_SQL = with_silver(
    CONFORMED_CTE,
    select="""
SELECT CASE WHEN weapon_model = '' THEN 'Unknown model' ELSE weapon_model END AS weapon_model,
    count(*) AS attack_rows, CAST(sum(lv) AS BIGINT) AS launched_total, min(day) AS first_seen, max(day) AS last_seen
FROM conformed WHERE NOT weapon_reference_match GROUP BY 1
""",
)

QUARTERLY_TOP5_SQL = with_silver(
    CONFORMED_CTE,
    select="""
SELECT quarter_start, CAST(rank AS INTEGER) AS rank, weapon_model, launched_total, attack_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY quarter_start ORDER BY launched_total DESC, attack_rows DESC, weapon_model) AS rank
    FROM (
        SELECT CAST(date_trunc('quarter', day) AS DATE) AS quarter_start, label AS weapon_model,
            CAST(sum(lv) AS BIGINT) AS launched_total, count(*) AS attack_rows
        FROM conformed WHERE day IS NOT NULL GROUP BY 1, 2
    )
) WHERE rank <= 5
""",
)

MONTHLY_TOP_MODELS_SQL = with_silver(
    CONFORMED_CTE,
    """
top_labels AS (
    SELECT label FROM conformed GROUP BY label ORDER BY sum(lv) DESC, count(*) DESC, label LIMIT 12
)
""",
    select="""
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, label AS weapon_model, CAST(sum(lv) AS BIGINT) AS launched_total
FROM conformed WHERE day IS NOT NULL AND label IN (SELECT label FROM top_labels) GROUP BY 1, 2
""",
)

SCOPE_SUMMARY_SQL = with_silver(
    CONFORMED_CTE,
    select=f"""
SELECT scope AS target_scope, count(*) AS attack_rows, CAST(sum(lv) AS BIGINT) AS launched_total,
    CAST(sum(dv) AS BIGINT) AS destroyed_total, {pct_sql('sum(lv)', 'sum(sum(lv)) OVER ()')} AS launched_share_pct
FROM conformed GROUP BY scope
""",
)

REFERENCE_COVERAGE_SQL = with_silver(
    CONFORMED_CTE,
    select="""
SELECT count(*) AS total_attack_rows, count(*) FILTER (WHERE weapon_reference_match) AS matched_rows,
    count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_rows,
    CAST(coalesce(sum(lv) FILTER (WHERE weapon_reference_match), 0) AS BIGINT) AS matched_launched_total,
    CAST(coalesce(sum(lv) FILTER (WHERE NOT weapon_reference_match), 0) AS BIGINT) AS unmatched_launched_total
FROM conformed
""",
)

REGION_EXPLODED_CTE = """
region_exploded AS (
    SELECT area_region, attack_rows, launched_total_exploded, destroyed_total_exploded,
        CASE WHEN r1 <= 15 THEN CAST(r1 AS INTEGER) END AS rank_by_rows,
        CASE WHEN r2 <= 15 THEN CAST(r2 AS INTEGER) END AS rank_by_volume
    FROM (
        SELECT *,
            row_number() OVER (ORDER BY attack_rows DESC, launched_total_exploded DESC, area_region) AS r1,
            row_number() OVER (ORDER BY launched_total_exploded DESC, attack_rows DESC, area_region) AS r2
        FROM (
            SELECT area_region, count(*) AS attack_rows, CAST(sum(lv) AS BIGINT) AS launched_total_exploded,
                CAST(sum(dv) AS BIGINT) AS destroyed_total_exploded
            FROM region_rows GROUP BY area_region
        )
    )
)
"""

REGION_EXPLODED_TOP_SQL = with_silver(REGION_ROWS_CTE, REGION_EXPLODED_CTE, select="SELECT * FROM region_exploded")

LOOKUP_GAPS_CTE = """
lookup_gaps AS (
    SELECT e.area_region, l.area_region IS NOT NULL AS mapped, l.lat, l.lon, e.attack_rows, e.launched_total_exploded
    FROM region_exploded e LEFT JOIN area_lookup l ON l.area_region = e.area_region
)
"""

LOOKUP_GAPS_SQL = with_silver(REGION_ROWS_CTE, REGION_EXPLODED_CTE, LOOKUP_GAPS_CTE, select="SELECT * FROM lookup_gaps")

QUANTILE_LABELS_SQL = with_silver(
    REGION_ROWS_CTE,
    REGION_EXPLODED_CTE,
    LOOKUP_GAPS_CTE,
    """
mapped AS (SELECT * FROM lookup_gaps WHERE mapped),
threshold AS (SELECT quantile_cont(CAST(attack_rows AS DOUBLE), 0.85) AS threshold FROM mapped)
""",
    select="""
SELECT area_region, attack_rows, threshold,
    CASE WHEN attack_rows >= threshold THEN area_region ELSE '' END AS label
FROM mapped, threshold
""",
)

TOP_REGIONS_SQL = with_silver(
    REGION_ROWS_CTE,
    select="""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY attack_rows DESC, launched_total_allocated DESC, reporting_region) AS INTEGER) AS rank,
        reporting_region, area_macro, attack_rows, launched_total_exploded, launched_total_allocated
    FROM (
        SELECT reporting_region,
            CASE WHEN count(DISTINCT rmacro) = 1 THEN min(rmacro) ELSE 'Mixed' END AS area_macro,
            count(DISTINCT (source_file, source_row_number)) AS attack_rows,
            CAST(sum(lv) AS BIGINT) AS launched_total_exploded, round(sum(la), 2) AS launched_total_allocated
        FROM region_rows GROUP BY reporting_region
    )
) WHERE rank <= 20
""",
)

TABLE_COUNTS_SQL = with_silver(
    select="""
SELECT 'silver_weapon_reference' AS table_name, count(*) AS row_count FROM weapon_catalog
UNION ALL SELECT 'silver_attacks', count(*) FROM silver_attacks
UNION ALL SELECT 'silver_attack_regions', count(*) FROM silver_attack_regions
"""
)
