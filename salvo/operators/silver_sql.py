"""Reference SQL of the silver layer, for checking the Spark build on an embedded engine.

The SQL states the silver rules a second, independent way: places are
resolved by joining the alias table to one row per target part and
regrouping, instead of the map lookups inside the row that the Spark build
uses. Tests run it with DuckDB over the same raw tables (registered under
their table names) and compare results.

``SILVER_CTES`` is a chain of common table expressions ending in
``silver_attacks`` and ``silver_attack_regions``; query checks append
their own ``SELECT`` to it.
"""

from __future__ import annotations

COUNT_COLUMNS = (
    "launched",
    "destroyed",
    "not_reach_goal",
    "still_attacking",
    "is_shahed",
    "num_hit_location",
    "num_fall_fragment_location",
    "carrier",
    "turbojet",
    "turbojet_destroyed",
)

PLAIN_TEXT = (
    "time_start",
    "time_end",
    "launch_place",
    "target",
    "target_main",
    "border_crossing",
    "affected_region",
    "destroyed_details",
    "launched_details",
    "launch_place_details",
    "source",
)


def clean_sql(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '\\s+', ' ', 'g'))"


def title_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all(lower({x}), '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda p: upper(p[1]) || p[2:]), '')"
    )


def count_sql(x: str) -> str:
    s = clean_sql(x)
    num = f"regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {num} AND {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END"
    )


def event_date_sql(x: str) -> str:
    s = clean_sql(x)
    shape = f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')"
    parsed = (
        f"coalesce(try_strptime({s}, '%Y-%m-%d %H:%M'), try_strptime({s}, '%Y-%m-%d %H:%M:%S'), "
        f"try_strptime({s}, '%Y-%m-%d'))"
    )
    return f"CASE WHEN {shape} AND {parsed} IS NOT NULL THEN strftime({parsed}, '%Y-%m-%d') ELSE '' END"


_TEXT_SELECT = ",\n        ".join(f"{clean_sql(c)} AS {c}" for c in PLAIN_TEXT)
_COUNT_SELECT = ",\n        ".join(f"{count_sql(c)} AS {c}" for c in COUNT_COLUMNS)

SILVER_CTES = f"""
bronze AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, source_row_number) AS copy_no
        FROM strike_reports
    ) WHERE copy_no = 1
),
cleaned AS (
    SELECT
        {clean_sql('source_file')} AS source_file,
        source_row_number,
        {event_date_sql('time_start')} AS event_date,
        {clean_sql('model')} AS weapon_model,
        lower({clean_sql('model')}) AS weapon_model_key,
        {_TEXT_SELECT},
        {_COUNT_SELECT}
    FROM bronze
),
parts AS (
    SELECT source_file, source_row_number, pos, {clean_sql('parts_list[pos]')} AS part
    FROM (
        SELECT source_file, source_row_number, parts_list, unnest(range(1, len(parts_list) + 1)) AS pos
        FROM (
            SELECT source_file, source_row_number,
                   regexp_split_to_array(target, '(?i)\\s+and\\s+') AS parts_list
            FROM cleaned WHERE target <> ''
        )
    )
),
part_keys AS (
    SELECT *, lower(part) AS part_key,
           regexp_extract(lower(part), '^(.+? oblast),\\s+.+?\\s+raion$', 1) AS oblast_key
    FROM parts
),
resolved AS (
    SELECT k.source_file, k.source_row_number, k.pos,
           CASE
               WHEN k.part = '' THEN ''
               WHEN a1.alias IS NOT NULL THEN coalesce(a1.area_region, '')
               WHEN k.oblast_key <> '' AND a2.alias IS NOT NULL THEN coalesce(a2.area_region, '')
               WHEN k.oblast_key <> '' THEN {title_sql('k.oblast_key')}
               ELSE {title_sql('k.part')}
           END AS region,
           a1.area_macro AS part_macro
    FROM part_keys k
    LEFT JOIN area_aliases a1 ON a1.alias = k.part_key
    LEFT JOIN area_aliases a2 ON a2.alias = k.oblast_key
),
resolved_macro AS (
    SELECT r.*, coalesce(r.part_macro, CASE WHEN r.region <> '' THEN a3.area_macro END) AS macro
    FROM resolved r LEFT JOIN area_aliases a3 ON a3.alias = lower(r.region)
),
first_regions AS (
    SELECT source_file, source_row_number, region, min(pos) AS first_pos
    FROM resolved_macro WHERE region <> ''
    GROUP BY ALL
),
region_lists AS (
    SELECT source_file, source_row_number, list(region ORDER BY first_pos) AS regions
    FROM first_regions GROUP BY ALL
),
macros AS (
    SELECT source_file, source_row_number,
           CASE WHEN count(DISTINCT macro) = 0 THEN 'unknown'
                WHEN count(DISTINCT macro) = 1 THEN min(macro)
                ELSE 'multi' END AS area_macro
    FROM resolved_macro GROUP BY ALL
),
reference AS (
    SELECT {clean_sql('source_file')} AS source_file, source_row_number,
           lower({clean_sql('model')}) AS weapon_model_key,
           {clean_sql('category')} AS weapon_category,
           {clean_sql('type')} AS weapon_type,
           {clean_sql('national_origin')} AS weapon_national_origin
    FROM weapon_catalog
),
winners AS (
    SELECT weapon_model_key, weapon_category, weapon_type, weapon_national_origin FROM (
        SELECT *, row_number() OVER (PARTITION BY weapon_model_key ORDER BY source_row_number, source_file) AS rk
        FROM reference
    ) WHERE rk = 1
),
silver_attacks_lists AS (
    SELECT
        c.source_file, c.source_row_number, c.event_date, c.time_start, c.time_end,
        c.weapon_model, c.weapon_model_key,
        coalesce(w.weapon_category, '') AS weapon_category,
        coalesce(w.weapon_type, '') AS weapon_type,
        coalesce(w.weapon_national_origin, '') AS weapon_national_origin,
        w.weapon_model_key IS NOT NULL AS weapon_reference_match,
        c.launch_place, c.target, c.target_main,
        coalesce(m.area_macro, 'unknown') AS area_macro,
        CAST(len(coalesce(r.regions, [])) AS BIGINT) AS area_count,
        coalesce(r.regions, CAST([] AS VARCHAR[])) AS regions_list,
        c.launched, c.destroyed, c.not_reach_goal, c.still_attacking, c.border_crossing,
        c.is_shahed, c.num_hit_location, c.num_fall_fragment_location, c.carrier, c.turbojet,
        c.turbojet_destroyed, c.affected_region, c.destroyed_details, c.launched_details,
        c.launch_place_details, c.source
    FROM cleaned c
    LEFT JOIN region_lists r USING (source_file, source_row_number)
    LEFT JOIN macros m USING (source_file, source_row_number)
    LEFT JOIN winners w ON w.weapon_model_key = c.weapon_model_key
),
silver_attacks AS (
    SELECT
        source_file, source_row_number, event_date, time_start, time_end, weapon_model,
        weapon_model_key, weapon_category, weapon_type, weapon_national_origin,
        weapon_reference_match, launch_place, target, target_main, area_macro, area_count,
        '[' || array_to_string(list_transform(regions_list, lambda x: CAST(to_json(x) AS VARCHAR)), ', ') || ']'
            AS area_regions,
        launched, destroyed, not_reach_goal, still_attacking, border_crossing, is_shahed,
        num_hit_location, num_fall_fragment_location, carrier, turbojet, turbojet_destroyed,
        affected_region, destroyed_details, launched_details, launch_place_details, source
    FROM silver_attacks_lists
),
silver_attack_regions AS (
    SELECT *, area_region <> '' AS has_specific_area_region
    FROM (
        SELECT s.*, unnest(CASE WHEN len(l.regions_list) > 0 THEN l.regions_list ELSE [''] END) AS area_region
        FROM silver_attacks s
        JOIN silver_attacks_lists l USING (source_file, source_row_number)
    )
)
"""

SILVER_ATTACKS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_attacks"

SILVER_ATTACK_REGIONS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_attack_regions"

WEAPON_REFERENCE_SQL = f"""
SELECT {clean_sql('source_file')} AS source_file, source_row_number,
       {clean_sql('model')} AS weapon_model, lower({clean_sql('model')}) AS weapon_model_key,
       {clean_sql('category')} AS weapon_category, {clean_sql('type')} AS weapon_type,
       {clean_sql('national_origin')} AS weapon_national_origin,
       {clean_sql('launch_platform')} AS launch_platform, {clean_sql('name')} AS name,
       {clean_sql('name_nato')} AS name_nato, {clean_sql('in_sevice')} AS in_service,
       {clean_sql('designer')} AS designer, {clean_sql('manufacturer')} AS manufacturer,
       {clean_sql('guidance_system')} AS guidance_system, {clean_sql('unit_cost')} AS unit_cost
FROM weapon_catalog
"""
