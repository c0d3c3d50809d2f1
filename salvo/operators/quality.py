"""Data quality checks on landed reports, the silver fact and the weapon catalog.

All checks are aggregates or filters over the whole tables. Grouping keys
are spread (lineage pairs, content hashes, files); where a group could be
hot (many copies of one content), counts are taken in two algebraic steps
so partial aggregation collapses the hot group before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.functions.dates import event_date_text, to_event_date, utc_date
from salvo.functions.lookups import bounded_broadcast
from salvo.functions.numbers import count_reject_reason, to_count
from salvo.functions.text import clean, model_key
from salvo.operators.reference import reference_winners
from salvo.operators.silver import COUNT_COLUMNS
from salvo.sources.bronze import REPORT_COLUMNS

# Days between event date and landing date above which a report counts as late.
LATE_AFTER_DAYS = 7


def numeric_quarantine(bronze: DataFrame) -> DataFrame:
    """One row per count cell that cannot become an integer, with the rejecting rule.

    Blank cells pass (they become null in silver); negative integers pass.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), clean(c).alias("text"))
            for c in COUNT_COLUMNS
        ]
    )
    per_cell = bronze.select("source_file", "source_row_number", F.inline(cells))
    parsed = per_cell.select("*", to_count("text").alias("parsed"))
    return (
        parsed.select("*", count_reject_reason("text", "parsed").alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("source_file", "source_row_number", "column_name", "raw_value", "reason")
    )


def date_parse_failures(bronze: DataFrame) -> DataFrame:
    """Lines whose start time gives no event date, grouped by the cleaned time text."""
    return (
        bronze.where(event_date_text("time_start") == "")
        .groupBy(clean("time_start").alias("time_start_text"))
        .agg(F.count(F.lit(1)).alias("failed_rows"), F.count_distinct("source_file").alias("files"))
    )


def content_hash(columns) -> F.Column:
    """SHA-256 of a row's content; null and '' are the same value."""
    return F.sha2(F.to_json(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])), 256)


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Contents found under two or more lineage pairs, with the first pair, copies and re-read lines.

    ``reports`` are the landed rows before de-duplication.
    """
    per_pair = (
        reports.select(content_hash(REPORT_COLUMNS).alias("h"), "source_file", "source_row_number")
        .groupBy("h", "source_file", "source_row_number")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_content = per_pair.groupBy("h").agg(
        F.min(F.struct("source_file", "source_row_number")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.sum("lines").alias("lines"),
    )
    return per_content.where(F.col("copies") >= 2).select(
        F.col("first.source_file").alias("first_file"),
        F.col("first.source_row_number").alias("first_row_number"),
        "copies",
        (F.col("lines") - F.col("copies")).alias("reread_lines"),
    )


def impossible_counts(silver: DataFrame) -> DataFrame:
    """Silver rows with a negative count or more destroyed than launched, one row per reason."""
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in COUNT_COLUMNS])
    exceeds = F.coalesce(F.col("destroyed") > F.col("launched"), F.lit(False))
    reasons = F.filter(
        F.array(
            F.when(negative, F.lit("negative")),
            F.when(exceeds, F.lit("destroyed_exceeds_launched")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        silver.where(negative | exceeds)
        .select("source_file", "source_row_number", F.explode(reasons).alias("reason"), "launched", "destroyed")
    )


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog keys on several rows: the winning (lowest line) row's category and the others'."""
    rows = catalog.select(
        model_key("model").alias("weapon_model_key"),
        F.col("source_row_number").cast("bigint").alias("row_number"),
        F.col("source_file"),
        clean("category").alias("category"),
    )
    keys = (
        rows.groupBy("weapon_model_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.struct("row_number", "source_file", "category")).alias("w"),
        )
        .where(F.col("rows") >= 2)
    )
    others = (
        rows.alias("r")
        .join(keys.alias("k"), on="weapon_model_key")
        .where(
            ~((F.col("r.row_number") == F.col("k.w.row_number")) & (F.col("r.source_file") == F.col("k.w.source_file")))
            & (F.col("r.category") != F.col("k.w.category"))
        )
        .select("weapon_model_key", F.col("r.category").alias("category"))
        .distinct()
        .groupBy("weapon_model_key")
        .agg(F.array_join(F.array_sort(F.collect_list("category")), "|").alias("other_categories"))
    )
    return keys.join(others, on="weapon_model_key", how="left").select(
        "weapon_model_key",
        "rows",
        F.col("w.row_number").alias("winning_row_number"),
        F.col("w.category").alias("winning_category"),
        F.coalesce("other_categories", F.lit("")).alias("other_categories"),
    )


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Per landed file: reports, undated, late (more than a week) and future reports, largest lag."""
    day = F.to_date(F.nullif(event_date_text("time_start"), F.lit("")))
    lag = F.datediff(utc_date("loaded_at"), day)
    rows = bronze.select("source_file", "loaded_at", day.alias("day"), lag.alias("lag"))
    return rows.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col("day").isNull()).alias("undated_rows"),
        F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
        F.max("lag").cast("bigint").alias("max_lag_days"),
    )


def _compact_key(text):
    """Model text reduced to lower-case letters and digits (spacing and punctuation dropped)."""
    return F.regexp_replace(F.lower(clean(text)), r"[^\p{L}\p{N}]", "")


def model_alias_candidates(silver: DataFrame, reference: DataFrame) -> DataFrame:
    """Unmatched model texts that equal a catalog key once spacing and punctuation are ignored.

    Such texts ('Falcon -B-355' for 'falcon-b-355') are catalog aliases
    waiting to be added. Unmatched texts are grouped first, so the join
    with the catalog keys (a small dimension, broadcast after its size
    check) sees one row per distinct text.
    """
    unmatched = (
        silver.where(~F.col("weapon_reference_match") & (F.col("weapon_model") != ""))
        .groupBy("weapon_model")
        .agg(F.count(F.lit(1)).alias("attack_rows"), F.coalesce(F.sum("launched"), F.lit(0)).alias("launched_total"))
        .withColumn("_compact", _compact_key(F.col("weapon_model")))
    )
    keys = reference_winners(reference).select(
        F.col("weapon_model_key").alias("candidate_key"),
        F.col("weapon_category").alias("candidate_category"),
        _compact_key(F.col("weapon_model_key")).alias("_compact"),
    )
    return (
        unmatched.join(bounded_broadcast(keys), on="_compact", how="inner")
        .where(F.col("_compact") != "")
        .select("weapon_model", "attack_rows", "launched_total", "candidate_key", "candidate_category")
    )


def source_quality(silver: DataFrame) -> DataFrame:
    """Per publishing source: rows, volume and how many rows fail each quality rule."""
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in COUNT_COLUMNS])
    exceeds = F.coalesce(F.col("destroyed") > F.col("launched"), F.lit(False))
    return silver.groupBy(F.when(F.col("source") == "", F.lit("(blank)")).otherwise(F.col("source")).alias("source")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.coalesce(F.sum("launched"), F.lit(0)).alias("launched_total"),
        F.count_if(F.col("event_date") == "").alias("undated_rows"),
        F.count_if(F.col("area_macro").isin("unknown", "")).alias("unknown_target_rows"),
        F.count_if(~F.col("weapon_reference_match")).alias("unmatched_model_rows"),
        F.count_if(F.col("launched").isNull()).alias("missing_launched_rows"),
        F.count_if(negative | exceeds).alias("impossible_count_rows"),
    )


def restated_days(landed: DataFrame) -> DataFrame:
    """How far late reports changed each day's launches after they first became known.

    ``landed`` holds one row per report line. A day has settled at the first
    landing from which on its running total stays within 5% of the final one.
    """
    landings = (
        landed.select(
            to_event_date(event_date_text("time_start")).alias("event_date"),
            "loaded_at",
            F.coalesce(to_count(clean("launched")), F.lit(0)).alias("launched"),
        )
        .where("event_date is not null")
        .groupBy("event_date", "loaded_at")
        .agg(F.sum("launched").alias("launched"))
    )
    day = Window.partitionBy("event_date")
    running = landings.select(
        "*",
        F.sum("launched").over(day.orderBy("loaded_at")).alias("running"),
        F.sum("launched").over(day).alias("total"),
    )
    off = F.abs(F.col("running") - F.col("total")).cast("decimal(38,0)") * 20 > F.abs("total")
    marked = running.withColumn("last_off", F.max(F.when(off, F.col("loaded_at"))).over(day))
    settled = F.col("last_off").isNull() | (F.col("loaded_at") > F.col("last_off"))
    per_day = marked.groupBy("event_date").agg(
        F.count("*").alias("landings"),
        F.min("loaded_at").alias("first_known_at"),
        F.max("loaded_at").alias("last_changed_at"),
        F.min_by("launched", "loaded_at").alias("first_launched_total"),
        F.sum("launched").alias("launched_total"),
        F.min(F.when(settled, F.col("loaded_at"))).alias("settled_at"),
    )
    first = F.col("first_launched_total")
    return per_day.select(
        *per_day.columns[:-1],
        F.try_divide(100 * (F.col("launched_total") - first), first).alias("restated_pct"),
        "settled_at",
        F.date_diff(utc_date("settled_at"), "event_date").cast("bigint").alias("settled_after_days"),
    )


def recent_days_estimate(landed: DataFrame, days: int = 28) -> DataFrame:
    """Expected final launches of the latest days, whose reports are still coming in.

    ``landed`` holds one row per report line; its latest landing is today. Days that old or
    older have settled: of their launches, the share that was known at a given age tells
    how much of a recent day of that age is still missing.
    """
    rows = landed.select(
        to_event_date(event_date_text("time_start")).alias("event_date"),
        utc_date("loaded_at").alias("landed"),
        F.coalesce(to_count(clean("launched")), F.lit(0)).alias("launched"),
    )
    by_day = rows.groupBy("event_date", "landed").agg(F.sum("launched").alias("launched"))
    today = F.broadcast(landed.agg(utc_date(F.max("loaded_at")).alias("today")))
    aged = by_day.where("event_date is not null").crossJoin(today).withColumn("age", F.date_diff("today", "event_date"))
    ages = today.select("today", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age_days"))
    delays = aged.where(F.col("age") >= days).groupBy(F.date_diff("landed", "event_date").alias("delay")).agg(F.sum("launched").alias("settled"))
    known = ages.join(delays, F.col("delay").isNotNull(), "left").groupBy("age_days").agg(
        (F.sum(F.when(F.col("delay") <= F.col("age_days"), F.col("settled")).otherwise(0)) / F.nullif(F.sum("settled"), F.lit(0))).alias("share")
    )
    recent = aged.groupBy(F.col("age").alias("age_days")).agg(F.sum("launched").alias("reported"))
    reported = F.coalesce("reported", F.lit(0)).cast("bigint")
    return ages.join(known, "age_days").join(recent, "age_days", "left").select(
        F.date_sub("today", F.col("age_days")).alias("event_date"),
        "age_days",
        reported.alias("reported_launched"),
        F.col("share").alias("reported_share"),
        (reported / F.nullif("share", F.lit(0.0))).alias("estimated_launched"),
    )
