"""Known places for target texts that the place dictionaries miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.lookups import bounded_broadcast

MOST_EDITS = 2


def shortened(text: Column) -> Column:
    """Every text left after deleting one character."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def deletions(text: Column, edits: int = MOST_EDITS) -> Column:
    """The text and every text left after deleting up to ``edits`` characters.

    Two texts within that many edits of each other always share one of these.
    """
    found = last = F.array(text)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, shortened)))
        found = F.array_union(found, last)
    return found


def known_places(aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """``known`` names in lower case with the ``place`` each stands for."""
    named = aliases.where(F.trim("area_region") != "").select(F.lower("alias").alias("known"), F.col("area_region").alias("place"))
    return named.union(lookup.select(F.lower("area_region"), "area_region")).where("known is not null").distinct()


def nearest_places(pieces: DataFrame, known: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """``piece, place, edits``: the places of the nearest known names within ``edits`` of each distinct piece.

    Candidates come from an index of both sides by their deletions, joined on equal
    texts, so no piece is compared with every name. Pieces too long to be near any name are left out first.
    """
    longest = known.agg(F.max(F.length("known"))).first()[0] or 0
    near = pieces.where(F.length("piece") <= longest + edits).withColumn("text", F.lower("piece"))
    posted = [df.select("*", F.explode(deletions(F.col(c), edits)).alias("left")) for df, c in ((near, "text"), (known, "known"))]
    pairs = posted[0].join(bounded_broadcast(posted[1]), "left").select("piece", "text", "known", "place").distinct()
    measured = pairs.withColumn("edits", F.levenshtein("text", "known")).where(F.col("edits") <= edits)
    least = F.min("edits").over(Window.partitionBy("piece"))
    return measured.withColumn("least", least).where("edits = least").select("piece", "place", "edits").distinct()


def place_repairs(regions: DataFrame, aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unresolved areas of the exploded fact with the known places their pieces may mean, and the reports affected.

    An area is cut at commas, since one text may list several places.
    """
    resolved = aliases.select("area_region").union(lookup.select("area_region")).where("area_region is not null").distinct()
    areas = regions.where("has_specific_area_region").groupBy("area_region")
    affected = areas.agg(F.count("*").alias("attack_rows"), F.coalesce(F.sum("launched"), F.lit(0)).alias("launched_total"))
    unresolved = affected.join(bounded_broadcast(resolved), "area_region", "left_anti")
    cut = unresolved.select("area_region", F.explode(F.array_distinct(F.transform(F.split("area_region", ","), lambda piece: F.trim(piece)))).alias("piece"))
    cut = cut.where("piece <> ''")
    suggested = cut.join(nearest_places(cut.select("piece").distinct(), known_places(aliases, lookup)), "piece")
    repairs = suggested.groupBy("area_region", F.col("place").alias("suggested_region")).agg(F.min("edits").alias("edits"))
    return repairs.join(unresolved, "area_region").select("area_region", "suggested_region", "edits", "attack_rows", "launched_total")
