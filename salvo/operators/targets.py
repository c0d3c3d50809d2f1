"""Target text -> list of canonical areas and a macro-area class.

A report's target cell names one or several places joined by the word
"and". Each part is resolved through the place-alias dictionary; the
result is an ordered, de-duplicated list of areas plus one macro area
for the whole cell. Cells repeat a lot, so each distinct one is resolved
once and the fact is then joined with the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salvo.functions.lookups import bounded_broadcast, remembered
from salvo.functions.text import clean, title_case
from salvo.session import stored

# Separator between places in one target cell: the word "and" between white space, any case.
AREA_SEPARATOR = r"(?i)\s+and\s+"

# A district and the oblast it lies in: "<oblast> oblast, <district> raion".
DISTRICT = "_% oblast, _% raion"

# Column holding the resolved area list as an array.
REGIONS_ARRAY = "_area_regions_list"

MACRO_UNKNOWN = "unknown"
MACRO_MULTI = "multi"


def oblast_of_district(key: Column) -> Column:
    """The oblast of a cleaned lower-case district name, '' for any other name."""
    return F.when(key.like(DISTRICT), F.concat(F.substring_index(key, " oblast, ", 1), F.lit(" oblast"))).otherwise(F.lit(""))


def target_parts(target: Column) -> Column:
    """Cleaned parts of a target cell (empty array for a blank cell)."""
    text = clean(target)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(text, AREA_SEPARATOR), lambda p: clean(p))
    )


def resolve_targets(targets: DataFrame, aliases: DataFrame) -> DataFrame:
    """``target``, its resolved areas (as array, count and JSON text) and macro area, one row per distinct cleaned target cell.

    Each part of a cell is looked up in ``aliases`` (alias, area_region, area_macro) with
    ordinary joins, which broadcast the dictionary if it is proven small. A part has the macro
    area of its own alias, else that of the area it resolves to. Of rows repeated under
    one alias the smallest counts.
    """
    entry = F.struct(F.coalesce("area_region", F.lit("")).alias("region"), F.col("area_macro").alias("macro"))
    unique = aliases.where("alias is not null").groupBy("alias").agg(F.min(entry).alias("entry"))
    names = remembered("place-names", aliases, lambda: stored(unique, "place-names"))

    def looked_up(rows: DataFrame, key: str, found: str) -> DataFrame:
        entries = bounded_broadcast(names.select(F.col("alias").alias(key), F.col("entry").alias(found)), source=aliases)
        return rows.join(entries, key, "left")

    distinct = targets.select(clean("target").alias("target")).distinct()
    parts = distinct.select("target", F.posexplode_outer(target_parts(F.col("target"))).alias("at", "part"))
    keyed = parts.withColumn("key", F.lower("part")).withColumn("oblast", oblast_of_district(F.col("key")))
    direct = looked_up(looked_up(keyed, "key", "own"), "oblast", "upper")
    region = F.when(F.col("part") == "", F.lit("")).otherwise(
        F.coalesce(
            F.col("own.region"),
            F.when(F.col("oblast") != "", F.coalesce(F.col("upper.region"), title_case("oblast"))),
            title_case("part"),
        )
    )
    named = direct.withColumn("region", region).withColumn("area", F.when(F.col("region") != "", F.lower("region")))
    placed = looked_up(named, "area", "wider")
    resolved = F.struct("at", "region", F.coalesce("own.macro", "wider.macro").alias("macro"))
    listed = placed.groupBy("target").agg(F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), resolved))).alias("parts"))
    regions = F.col(REGIONS_ARRAY)
    return listed.select("target", area_regions(F.col("parts")).alias(REGIONS_ARRAY), area_macro(F.col("parts")).alias("area_macro")).select(
        "*", F.size(regions).cast("bigint").alias("area_count"), json_text(regions).alias("area_regions")
    )


def area_regions(parts: Column) -> Column:
    """Ordered distinct non-blank areas of resolved parts (first occurrence kept)."""
    return F.array_distinct(F.filter(F.transform(parts, lambda s: s["region"]), lambda r: r != ""))


def area_macro(parts: Column) -> Column:
    """'unknown' when no part has a macro, the macro when all agree, else 'multi'."""
    macros = F.array_distinct(F.filter(F.transform(parts, lambda s: s["macro"]), lambda m: m.isNotNull()))
    return (
        F.when(F.size(macros) == 0, F.lit(MACRO_UNKNOWN))
        .when(F.size(macros) == 1, F.element_at(macros, 1))
        .otherwise(F.lit(MACRO_MULTI))
    )


def json_text(values: Column) -> Column:
    """JSON list text of a string array, items separated by ', ' (``["a", "b"]``)."""
    items = F.transform(values, lambda v: F.regexp_extract(F.to_json(F.array(v)), r"^\[(.*)\]$", 1))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
