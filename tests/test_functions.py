"""Row expressions on small hand-built rows: cleaning, title case, dates, counts, targets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from salvo.functions.dates import event_date_text
from salvo.operators.targets import REGIONS_ARRAY, json_text, resolve_targets


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02 10:00", "2024-01-02"),
        (" 2024-01-02 10:00:59 ", "2024-01-02"),
        ("2024-01-02", "2024-01-02"),
        ("2024-02-29 23:59", "2024-02-29"),
        ("2024-02-30 11:00", ""),
        ("2024-13-45", ""),
        ("2023-02-29", ""),
        ("02.03.2024 10:00", ""),
        ("2025/07/01", ""),
        ("2024-01-02 25:00", ""),
        ("2024-1-02", ""),
        ("n/a", ""),
        ("unknown", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_event_date_text(spark, text, expected):
    assert one_column(spark, [text], event_date_text) == [expected]


COUNT_CASES = [
    ("3", 3, None),
    (" 3 ", 3, None),
    ("\t7", 7, None),
    ("1e1", 10, None),
    ("12.0", 12, None),
    ("-1", -1, None),
    ("+4", 4, None),
    ("1,000", None, "not_a_number"),
    ("2.5", None, "fraction"),
    ("0.00000000000000000001", None, "fraction"),
    ("7.0000000000000000000001", None, "fraction"),
    ("1e-20", None, "fraction"),
    ("3.00000000000000000000", 3, None),
    ("x", None, "not_a_number"),
    ("n/a", None, "not_a_number"),
    ("NaN", None, "not_a_number"),
    ("Infinity", None, "not_a_number"),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
]


# Made-up place dictionary for the target tests (names invented, same shape as area_aliases).
TEST_ALIASES = [
    ("velmarsk", "Velmarsk", "north"),
    ("velmar oblast", "Velmar oblast", "north"),
    ("sevrany oblast", "Sevrany oblast", "south"),
    ("karvesk oblast", "Karvesk oblast", "north-east"),
    ("valmora", None, "nationwide"),
    ("south", None, "south"),
    ("east", None, "east"),
    ("south-east", None, "south-east"),
    ("south and east", None, "south-east"),
    ("velmar oblast (south)", "Velmar oblast", None),
]

TARGET_CASES = [
    ("", [], "unknown"),
    ("Valmora", [], "nationwide"),
    ("south and east", [], "multi"),
    ("south-east", [], "south-east"),
    ("south and Sevrany oblast", ["Sevrany oblast"], "south"),
    ("Valmora and Sevrany oblast", ["Sevrany oblast"], "multi"),
    ("Sevrany oblast and  SEVRANY OBLAST", ["Sevrany oblast"], "south"),
    ("Velmarsk and Velmar oblast", ["Velmarsk", "Velmar oblast"], "north"),
    ("Karvesk oblast AND Sevrany oblast", ["Karvesk oblast", "Sevrany oblast"], "multi"),
    ("Sevrany oblast, Izmir raion", ["Sevrany oblast"], "south"),
    ("Tarnov oblast, Some raion", ["Tarnov Oblast"], "unknown"),
    ("ivano-kamensk oblast", ["Ivano-Kamensk Oblast"], "unknown"),
    ("Velmar oblast (south)", ["Velmar oblast"], "north"),
    ("Nowhere and Velmarsk", ["Nowhere", "Velmarsk"], "north"),
    ("\tVelmarsk\tand\tnowhere ", ["Velmarsk", "Nowhere"], "north"),
    ("Sevrany oblast, Velmar oblast", ["Sevrany Oblast, Velmar Oblast"], "unknown"),
    ("and Velmarsk", ["And Velmarsk"], "unknown"),
]


def test_target_resolution(spark):
    aliases = spark.createDataFrame(TEST_ALIASES, "alias string, area_region string, area_macro string")
    df = spark.createDataFrame([(t,) for t, _, _ in TARGET_CASES], "target string")
    found = resolve_targets(df.union(df), aliases)
    out = {r["target"]: (r[REGIONS_ARRAY], r["area_macro"]) for r in found.collect()}
    assert out == {re.sub(r"\s+", " ", target).strip(): (regions, macro) for target, regions, macro in TARGET_CASES}


def test_json_text_matches_python_layout(spark):
    df = spark.createDataFrame([(["a", 'b"c', "Київ"],), ([],)], "v array<string>")
    got = [r[0] for r in df.select(json_text(F.col("v"))).collect()]
    assert got == ['["a", "b\\"c", "Київ"]', "[]"]
