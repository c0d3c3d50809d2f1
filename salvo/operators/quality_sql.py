"""Reference SQL of the quality checks, for checking the Spark jobs on an embedded engine."""

from __future__ import annotations

from salvo.operators.silver_sql import COUNT_COLUMNS, SILVER_CTES, clean_sql, count_sql, event_date_sql

REPORT_TEXT_COLUMNS = (
    "time_start", "time_end", "model", "launch_place", "target", "target_main", "launched", "destroyed",
    "not_reach_goal", "still_attacking", "border_crossing", "is_shahed", "num_hit_location",
    "num_fall_fragment_location", "carrier", "turbojet", "turbojet_destroyed", "affected_region",
    "destroyed_details", "launched_details", "launch_place_details", "source",
)


def _reason_sql(c: str) -> str:
    t = clean_sql(c)
    number = f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN {t} = '' OR ({count_sql(c)}) IS NOT NULL THEN NULL "
        f"WHEN {number} AND {d} <> floor({d}) THEN 'fraction' ELSE 'not_a_number' END"
    )


NUMERIC_QUARANTINE_SQL = (
    f"WITH {SILVER_CTES}, cells AS ("
    + " UNION ALL ".join(
        f"SELECT source_file, source_row_number, '{c}' AS column_name, {c} AS raw_value, {_reason_sql(c)} AS reason FROM bronze"
        for c in COUNT_COLUMNS
    )
    + ") SELECT * FROM cells WHERE reason IS NOT NULL"
)

DATE_PARSE_FAILURES_SQL = f"""
WITH {SILVER_CTES}
SELECT {clean_sql('time_start')} AS time_start_text, count(*) AS failed_rows, count(DISTINCT source_file) AS files
FROM bronze WHERE {event_date_sql('time_start')} = ''
GROUP BY 1
"""

_CONTENT = ", ".join(f"coalesce({c}, '')" for c in REPORT_TEXT_COLUMNS)

DUPLICATE_REPORTS_SQL = f"""
WITH pairs AS (
    SELECT [{_CONTENT}] AS content, source_file, source_row_number, count(*) AS lines
    FROM strike_reports GROUP BY ALL
)
SELECT min({{'f': source_file, 'r': source_row_number}}).f AS first_file,
    min({{'f': source_file, 'r': source_row_number}}).r AS first_row_number,
    count(*) AS copies, CAST(sum(lines) - count(*) AS BIGINT) AS reread_lines
FROM pairs GROUP BY content HAVING count(*) >= 2
"""

IMPOSSIBLE_COUNTS_SQL = f"""
WITH {SILVER_CTES}
SELECT source_file, source_row_number, 'negative' AS reason, launched, destroyed FROM silver_attacks
WHERE {" OR ".join(f"{c} < 0" for c in COUNT_COLUMNS)}
UNION ALL
SELECT source_file, source_row_number, 'destroyed_exceeds_launched', launched, destroyed FROM silver_attacks
WHERE destroyed > launched
"""

CATALOG_CONFLICTS_SQL = f"""
WITH rows AS (
    SELECT lower({clean_sql('model')}) AS weapon_model_key, source_row_number, source_file,
        {clean_sql('category')} AS category
    FROM weapon_catalog
),
winners AS (
    SELECT weapon_model_key, count(*) AS rows, arg_min(source_row_number, (source_row_number, source_file)) AS winning_row_number,
        arg_min(source_file, (source_row_number, source_file)) AS winning_file,
        arg_min(category, (source_row_number, source_file)) AS winning_category
    FROM rows GROUP BY weapon_model_key HAVING count(*) >= 2
)
SELECT w.weapon_model_key, w.rows, w.winning_row_number, w.winning_category,
    coalesce((
        SELECT string_agg(DISTINCT r.category, '|' ORDER BY r.category) FROM rows r
        WHERE r.weapon_model_key = w.weapon_model_key
          AND NOT (r.source_row_number = w.winning_row_number AND r.source_file = w.winning_file)
          AND r.category <> w.winning_category
    ), '') AS other_categories
FROM winners w
"""

LATE_ARRIVALS_SQL = f"""
WITH {SILVER_CTES},
lags AS (
    SELECT source_file, loaded_at, CAST(NULLIF({event_date_sql('time_start')}, '') AS DATE) AS day
    FROM bronze
)
SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS report_rows,
    count(*) FILTER (WHERE day IS NULL) AS undated_rows,
    count(*) FILTER (WHERE date_diff('day', day, CAST(timezone('UTC', loaded_at) AS DATE)) > 7) AS late_rows,
    count(*) FILTER (WHERE date_diff('day', day, CAST(timezone('UTC', loaded_at) AS DATE)) < 0) AS future_rows,
    max(date_diff('day', day, CAST(timezone('UTC', loaded_at) AS DATE))) AS max_lag_days
FROM lags GROUP BY source_file
"""

MODEL_ALIAS_CANDIDATES_SQL = f"""
WITH {SILVER_CTES},
unmatched AS (
    SELECT weapon_model, count(*) AS attack_rows, CAST(coalesce(sum(launched), 0) AS BIGINT) AS launched_total,
        regexp_replace(lower(weapon_model), '[^\\p{{L}}\\p{{N}}]', '', 'g') AS compact
    FROM silver_attacks WHERE NOT weapon_reference_match AND weapon_model <> '' GROUP BY weapon_model
),
keys AS (
    SELECT weapon_model_key AS candidate_key, weapon_category AS candidate_category,
        regexp_replace(weapon_model_key, '[^\\p{{L}}\\p{{N}}]', '', 'g') AS compact
    FROM winners
)
SELECT u.weapon_model, u.attack_rows, u.launched_total, k.candidate_key, k.candidate_category
FROM unmatched u JOIN keys k ON k.compact = u.compact WHERE u.compact <> ''
"""

SOURCE_QUALITY_SQL = f"""
WITH {SILVER_CTES}
SELECT CASE WHEN source = '' THEN '(blank)' ELSE source END AS source, count(*) AS report_rows,
    CAST(coalesce(sum(launched), 0) AS BIGINT) AS launched_total,
    count(*) FILTER (WHERE event_date = '') AS undated_rows,
    count(*) FILTER (WHERE area_macro IN ('unknown', '')) AS unknown_target_rows,
    count(*) FILTER (WHERE NOT weapon_reference_match) AS unmatched_model_rows,
    count(*) FILTER (WHERE launched IS NULL) AS missing_launched_rows,
    count(*) FILTER (WHERE {" OR ".join(f"coalesce({c} < 0, false)" for c in COUNT_COLUMNS)}
        OR coalesce(destroyed > launched, false)) AS impossible_count_rows
FROM silver_attacks GROUP BY 1
"""
