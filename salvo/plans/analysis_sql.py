"""Reference SQL of the period-analysis jobs, for checking them on an embedded engine.

Current period 2025-07-01..2025-09-30 and the default comparison period of
the same length just before it (2025-03-31..2025-06-30), as the jobs use.
Shares rounded half to even use ``round_even``.
"""

from __future__ import annotations

from salvo.plans.marts_sql import pct_sql
from salvo.plans.ranges_sql import (
    MACRO_ROLLUP_CTE,
    RANGE_REGION_MAP_CTE,
    REPORTING_MACRO_CTE,
    over_daily_marts,
)

CUR = ("DATE '2025-07-01'", "DATE '2025-09-30'")
CMP = ("DATE '2025-03-31'", "DATE '2025-06-30'")

# Categories the weapons view keeps by default.
CATEGORIES = "('UAV', 'cruise missile', 'ballistic missile', 'aeroballistic missile')"


def between(period: tuple[str, str]) -> str:
    return f"event_date BETWEEN {period[0]} AND {period[1]}"


def models_cte(name: str, period: tuple[str, str]) -> str:
    """Per (key, label) model rows of a period with their launch share (as the range query gives)."""
    return f"""
{name} AS (
    SELECT *, {pct_sql('launched_total', 'sum(launched_total) OVER ()')} AS launched_share_pct FROM (
        SELECT weapon_model_key, weapon_model,
            CASE WHEN count(DISTINCT weapon_category) = 1 THEN min(weapon_category) ELSE 'Mixed' END AS weapon_category,
            CASE WHEN count(DISTINCT weapon_type) = 1 THEN min(weapon_type) ELSE 'Mixed/Various' END AS weapon_type,
            CAST(sum(attack_rows) AS BIGINT) AS attack_rows, CAST(sum(launched_total) AS BIGINT) AS launched_total,
            CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total
        FROM weapon_model_daily WHERE {between(period)} GROUP BY weapon_model_key, weapon_model
    )
)
"""


def macros_cte(name: str, period: tuple[str, str]) -> str:
    return f"""
{name} AS (
    SELECT area_macro, target_scope, CAST(sum(launched_total) AS BIGINT) AS launched_total
    FROM area_macro_daily WHERE {between(period)} GROUP BY ALL
)
"""


def tempo_cte(name: str, period: tuple[str, str]) -> str:
    return f"""
{name} AS (
    SELECT event_date, CAST(row_number() OVER (ORDER BY event_date) AS INTEGER) AS period_day,
        launched_total, destroyed_total,
        round_even(CAST(100 AS DOUBLE) * destroyed_total / NULLIF(launched_total, 0), 2) AS air_defense_success_pct,
        avg(launched_total) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS launched_7d,
        avg(destroyed_total) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS destroyed_7d
    FROM daily_activity WHERE {between(period)}
)
"""


def kpi_rows(period: tuple[str, str], label: str) -> str:
    return f"""
    SELECT '{label}' AS period,
        CAST(coalesce(sum(attack_rows), 0) AS DOUBLE) AS total_attack_rows,
        CAST(coalesce(sum(launched_total), 0) AS DOUBLE) AS total_launched,
        CAST(coalesce(sum(destroyed_total), 0) AS DOUBLE) AS total_destroyed,
        coalesce(avg(launched_total), 0.0) AS avg_daily_launched,
        CAST(count(DISTINCT event_date) AS DOUBLE) AS active_days
    FROM daily_activity WHERE {between(period)}
"""


PERIOD_OVER_PERIOD_SQL = over_daily_marts(
    f"""
kpis AS ({kpi_rows(CUR, 'current')} UNION ALL {kpi_rows(CMP, 'comparison')}),
kpis2 AS (
    SELECT *, CASE WHEN total_launched = 0 THEN 0.0 ELSE 100.0 * total_destroyed / total_launched END AS success_pct
    FROM kpis
),
long AS (
    UNPIVOT kpis2 ON total_attack_rows, total_launched, total_destroyed, success_pct, avg_daily_launched, active_days
    INTO NAME metric VALUE v
),
paired AS (
    SELECT metric, max(v) FILTER (WHERE period = 'current') AS cur, max(v) FILTER (WHERE period = 'comparison') AS cmp
    FROM long GROUP BY metric
)
""",
    select="""
SELECT metric, cur AS "current", cmp AS comparison, cur - cmp AS delta,
    CASE WHEN cmp = 0 THEN CASE WHEN cur = 0 THEN 0.0 END ELSE 100.0 * (cur - cmp) / cmp END AS pct_change
FROM paired
""",
)

MONTHLY_SHARES_CTE = """
cat_monthly AS (
    SELECT month_start, weapon_category AS key_value,
        CASE WHEN sum(launched_total) OVER (PARTITION BY month_start) = 0 THEN 0.0
            ELSE round_even(CAST(100 AS DOUBLE) * launched_total / sum(launched_total) OVER (PARTITION BY month_start), 2)
        END AS share_pct
    FROM (
        SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, weapon_category,
            sum(launched_total) AS launched_total
        FROM weapon_type_daily GROUP BY ALL
    )
),
model_monthly AS (
    SELECT month_start, weapon_model AS key_value,
        CASE WHEN sum(launched_total) OVER (PARTITION BY month_start) = 0 THEN 0.0
            ELSE round_even(CAST(100 AS DOUBLE) * launched_total / sum(launched_total) OVER (PARTITION BY month_start), 2)
        END AS share_pct
    FROM (
        SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, weapon_model,
            sum(launched_total) AS launched_total
        FROM weapon_model_daily GROUP BY ALL
    )
),
rolling AS (
    SELECT key_kind, key_value, month_start, share_pct,
        CASE WHEN count(*) OVER w >= 3 THEN round_even(avg(share_pct) OVER w, 2) END AS share_pct_3m_avg
    FROM (
        SELECT 'category' AS key_kind, * FROM cat_monthly
        UNION ALL SELECT 'model' AS key_kind, * FROM model_monthly
    )
    WINDOW w AS (PARTITION BY key_kind, key_value ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
"""

ROLLING_SHARE_SQL = over_daily_marts(MONTHLY_SHARES_CTE, select="SELECT * FROM rolling")

FIRST_THRESHOLD_MONTH_SQL = over_daily_marts(
    MONTHLY_SHARES_CTE,
    """
leader AS (
    SELECT weapon_model FROM weapon_model_daily GROUP BY weapon_model
    ORDER BY sum(launched_total) DESC, sum(attack_rows) DESC, weapon_model LIMIT 1
),
questions AS (
    SELECT 'model' AS key_kind, weapon_model AS key_value, CAST(50 AS DOUBLE) AS threshold FROM leader
    UNION ALL SELECT 'model', weapon_model, CAST(70 AS DOUBLE) FROM leader
    UNION ALL SELECT 'category', 'UAV', CAST(50 AS DOUBLE)
)
""",
    select="""
SELECT q.key_kind, q.key_value, q.threshold,
    (SELECT min(month_start) FROM rolling r
     WHERE r.key_kind = q.key_kind AND r.key_value = q.key_value AND r.share_pct_3m_avg >= q.threshold) AS first_month,
    (SELECT min(month_start) FROM rolling WHERE key_kind = 'category') AS history_start
FROM questions q
""",
)

ALIGNED_PERIODS_SQL = over_daily_marts(
    tempo_cte("cur", CUR),
    tempo_cte("cmp", CMP),
    select="""
SELECT 'current' AS period, period_day, event_date, launched_total, destroyed_total, launched_7d, destroyed_7d,
    air_defense_success_pct FROM cur
UNION ALL
SELECT 'comparison', period_day, event_date, launched_total, destroyed_total, launched_7d, destroyed_7d,
    air_defense_success_pct FROM cmp
""",
)

CONCENTRATION_SQL = over_daily_marts(
    models_cte("m", CUR),
    """
ranked AS (
    SELECT *, coalesce(launched_share_pct, 0.0) AS share,
        CAST(row_number() OVER (ORDER BY launched_total DESC, attack_rows DESC, weapon_model, weapon_model_key) AS INTEGER)
            AS rank
    FROM m
)
""",
    select="""
SELECT rank, weapon_model_key, weapon_model, launched_total, share AS launched_share_pct,
    round_even(sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS cumulative_share_pct,
    coalesce((SELECT sum(share) FROM ranked WHERE rank <= 3), 0.0) AS top_three_share_pct
FROM ranked WHERE rank <= 10
""",
)

BUCKET_SERIES_CTE = f"""
bucket_series AS (
    SELECT 'week' AS bucket, CAST(date_trunc('week', event_date) AS DATE) AS period_start,
        weapon_category AS group_value, CAST(sum(attack_rows) AS BIGINT) AS attack_rows,
        CAST(sum(launched_total) AS BIGINT) AS launched_total, CAST(sum(destroyed_total) AS BIGINT) AS destroyed_total
    FROM weapon_type_daily WHERE {between(CUR)} GROUP BY 2, 3
)
"""

BUCKET_SERIES_SQL = over_daily_marts(BUCKET_SERIES_CTE, select="SELECT * FROM bucket_series")

BUCKET_SHARE_SQL = over_daily_marts(
    BUCKET_SERIES_CTE,
    select=f"""
SELECT period_start, group_value AS weapon_category, launched_total,
    CASE WHEN sum(launched_total) OVER (PARTITION BY period_start) = 0 THEN 0.0
        ELSE round_even(CAST(100 AS DOUBLE) * launched_total / sum(launched_total) OVER (PARTITION BY period_start), 2)
    END AS share_pct
FROM bucket_series WHERE group_value IN {CATEGORIES}
""",
)

FILTERED_TOP_MODELS_SQL = over_daily_marts(
    models_cte("m", CUR),
    select=f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY launched_total DESC, attack_rows DESC, weapon_model, weapon_model_key)
            AS INTEGER) AS rank,
        weapon_model_key, weapon_model, weapon_category, launched_total, destroyed_total, launched_share_pct
    FROM m WHERE weapon_category IN {CATEGORIES}
) WHERE rank <= 15
""",
)

MAP_READY_REGIONS_SQL = over_daily_marts(
    REPORTING_MACRO_CTE,
    RANGE_REGION_MAP_CTE,
    select="""
SELECT * FROM region_map
WHERE lat IS NOT NULL AND lon IS NOT NULL AND area_kind <> 'foreign_oblast'
""",
)

CONTEXT_SHARES_SQL = over_daily_marts(
    MACRO_ROLLUP_CTE,
    select="""
SELECT n.area_macro, coalesce(r.launched_share_pct, 0.0) AS share_pct,
    CAST(coalesce(r.launched_total, 0) AS BIGINT) AS launched_total
FROM (VALUES ('nationwide'), ('unknown')) n(area_macro)
LEFT JOIN macro_rollup r USING (area_macro)
""",
)

DRIVERS_CTE = f"""
{models_cte('mc', CUR).strip()},
{models_cte('mp', CMP).strip()},
{macros_cte('ac', CUR).strip()},
{macros_cte('ap', CMP).strip()},
cat_c AS (SELECT weapon_category AS name, sum(launched_total) AS v FROM mc GROUP BY 1),
cat_p AS (SELECT weapon_category AS name, sum(launched_total) AS v FROM mp GROUP BY 1),
macro_c AS (SELECT area_macro AS name, sum(launched_total) AS v FROM ac GROUP BY 1),
macro_p AS (SELECT area_macro AS name, sum(launched_total) AS v FROM ap GROUP BY 1),
drivers AS (
    SELECT 'Weapon category' AS driver_group, coalesce(c.name, p.name, 'Unknown') AS driver_name,
        CAST(coalesce(c.v, 0) AS DOUBLE) AS current_total, CAST(coalesce(p.v, 0) AS DOUBLE) AS comparison_total
    FROM cat_c c FULL OUTER JOIN cat_p p ON c.name = p.name
    UNION ALL
    SELECT 'Area macro', coalesce(c.name, p.name, 'Unknown'), CAST(coalesce(c.v, 0) AS DOUBLE), CAST(coalesce(p.v, 0) AS DOUBLE)
    FROM macro_c c FULL OUTER JOIN macro_p p ON c.name = p.name
),
drivers2 AS (SELECT *, round_even(current_total - comparison_total, 2) AS delta FROM drivers)
"""

TOP_DRIVERS_SQL = over_daily_marts(
    DRIVERS_CTE,
    select="""
SELECT * FROM (
    SELECT 'increase' AS direction,
        CAST(row_number() OVER (ORDER BY delta DESC, current_total DESC, driver_group, driver_name) AS INTEGER) AS rank,
        driver_group, driver_name, current_total, comparison_total, delta
    FROM drivers2 WHERE delta > 0
) WHERE rank <= 6
UNION ALL
SELECT * FROM (
    SELECT 'decline',
        CAST(row_number() OVER (ORDER BY delta, comparison_total DESC, driver_group, driver_name) AS INTEGER) AS rank,
        driver_group, driver_name, current_total, comparison_total, delta
    FROM drivers2 WHERE delta < 0
) WHERE rank <= 6
""",
)

MODEL_CHANGE_CTE = f"""
{models_cte('mc', CUR).strip()},
{models_cte('mp', CMP).strip()},
changes AS (
    SELECT coalesce(c.weapon_model_key, p.weapon_model_key) AS weapon_model_key,
        coalesce(c.weapon_model, p.weapon_model) AS weapon_model,
        CAST(coalesce(c.launched_total, 0) AS DOUBLE) AS launched_total_current,
        CAST(coalesce(p.launched_total, 0) AS DOUBLE) AS launched_total_comparison
    FROM mc c FULL OUTER JOIN mp p ON c.weapon_model_key = p.weapon_model_key
),
changes2 AS (
    SELECT *, round_even(launched_total_current - launched_total_comparison, 2) AS launched_delta,
        CASE WHEN launched_total_comparison = 0 AND launched_total_current > 0 THEN 'New'
             WHEN launched_total_current = 0 AND launched_total_comparison > 0 THEN 'Dropped'
             ELSE 'Continuing' END AS status
    FROM changes
)
"""

GAINERS_DECLINERS_SQL = over_daily_marts(
    MODEL_CHANGE_CTE,
    select="""
SELECT * FROM (
    SELECT 'gainer' AS direction,
        CAST(row_number() OVER (ORDER BY launched_delta DESC, launched_total_current DESC, weapon_model, weapon_model_key)
            AS INTEGER) AS rank,
        weapon_model_key, weapon_model, launched_total_current, launched_total_comparison, launched_delta, status
    FROM changes2 WHERE launched_delta > 0
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
    SELECT 'decliner',
        CAST(row_number() OVER (ORDER BY launched_delta, launched_total_comparison DESC, weapon_model, weapon_model_key)
            AS INTEGER) AS rank,
        weapon_model_key, weapon_model, launched_total_current, launched_total_comparison, launched_delta, status
    FROM changes2 WHERE launched_delta < 0
) WHERE rank <= 10
""",
)

WATCHLIST_SQL = over_daily_marts(
    models_cte("m", CUR),
    REPORTING_MACRO_CTE,
    RANGE_REGION_MAP_CTE,
    MACRO_ROLLUP_CTE,
    """
focus AS (
    SELECT reporting_region, attack_rows, launched_total_allocated,
        CASE WHEN sum(launched_total_allocated) OVER () = 0 THEN 0.0
            ELSE round_even(CAST(100 AS DOUBLE) * launched_total_allocated / sum(launched_total_allocated) OVER (), 2)
        END AS allocated_share_pct
    FROM region_map
)
""",
    select="""
SELECT * FROM (
    SELECT 'models' AS list,
        CAST(row_number() OVER (ORDER BY launched_total DESC, attack_rows DESC, weapon_model, weapon_model_key) AS INTEGER)
            AS rank,
        weapon_model AS name, CAST(launched_total AS DOUBLE) AS value, launched_share_pct AS share
    FROM m
) WHERE rank <= 12
UNION ALL
SELECT * FROM (
    SELECT 'regions',
        CAST(row_number() OVER (ORDER BY launched_total_allocated DESC, attack_rows DESC, reporting_region) AS INTEGER)
            AS rank,
        reporting_region, launched_total_allocated, allocated_share_pct
    FROM focus
) WHERE rank <= 12
UNION ALL
SELECT * FROM (
    SELECT 'macros',
        CAST(row_number() OVER (ORDER BY launched_total DESC, attack_rows DESC, area_macro) AS INTEGER) AS rank,
        area_macro, CAST(launched_total AS DOUBLE), launched_share_pct
    FROM macro_rollup
) WHERE rank <= 12
""",
)


def label_sql(current: str, comparison: str) -> str:
    """Signed percent change with one decimal and thousands separators; 'New' / '+0.0%' at zero."""
    return (
        f"CASE WHEN {comparison} = 0 THEN CASE WHEN {current} = 0 THEN '+0.0%' ELSE 'New' END "
        f"ELSE printf('%+,.1f%%', 100.0 * ({current} - {comparison}) / {comparison}) END"
    )


MODEL_CHANGE_SQL = over_daily_marts(
    models_cte("mc", CUR),
    models_cte("mp", CMP),
    select=f"""
SELECT weapon_model_key, weapon_model, weapon_category, weapon_type, lc AS launched_total_current,
    lp AS launched_total_comparison, sc AS launched_share_pct_current, sp AS launched_share_pct_comparison,
    round_even(lc - lp, 2) AS launched_delta, round_even(sc - sp, 2) AS share_delta_pct,
    {label_sql('lc', 'lp')} AS delta_pct_label,
    CASE WHEN lp = 0 AND lc > 0 THEN 'New' WHEN lc = 0 AND lp > 0 THEN 'Dropped' ELSE 'Continuing' END AS status
FROM (
    SELECT coalesce(c.weapon_model_key, p.weapon_model_key) AS weapon_model_key,
        coalesce(c.weapon_model, p.weapon_model) AS weapon_model,
        coalesce(c.weapon_category, p.weapon_category) AS weapon_category,
        coalesce(c.weapon_type, p.weapon_type) AS weapon_type,
        CAST(coalesce(c.launched_total, 0) AS DOUBLE) AS lc, CAST(coalesce(p.launched_total, 0) AS DOUBLE) AS lp,
        coalesce(c.launched_share_pct, 0.0) AS sc, coalesce(p.launched_share_pct, 0.0) AS sp
    FROM mc c FULL OUTER JOIN mp p ON c.weapon_model_key = p.weapon_model_key
)
""",
)

CHANGE_DRIVERS_SQL = over_daily_marts(
    DRIVERS_CTE,
    select=f"""
SELECT driver_group, driver_name, current_total, comparison_total, delta,
    {label_sql('current_total', 'comparison_total')} AS delta_pct_label
FROM drivers2
""",
)


def _type_dictionary_values() -> str:
    from salvo.plans.analysis import TYPE_DESCRIPTIONS

    def quoted(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    return ", ".join(f"({quoted(k)}, {quoted(v)})" for k, v in TYPE_DESCRIPTIONS.items())


TYPE_GUIDE_SQL = over_daily_marts(
    f"""
types AS (
    SELECT weapon_type, min(weapon_category) AS weapon_category
    FROM weapon_type_daily WHERE {between(CUR)} GROUP BY weapon_type
),
dictionary(weapon_type, description) AS (VALUES {_type_dictionary_values()})
""",
    select="""
SELECT t.weapon_type, t.weapon_category, coalesce(d.description, 'No description available.') AS description
FROM types t LEFT JOIN dictionary d USING (weapon_type)
""",
)
