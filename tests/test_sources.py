"""Landed CSV files: all-text read, lineage, blanks kept, missing path fails."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException, PythonException

from salvo.sources.bronze import CATALOG_COLUMNS, REPORT_COLUMNS, land_reports, read_catalog_files, read_report_files


def write_csv(path: str, header: list[str], rows: list[list[str]]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def report_row(model: str, details: str = "", launched: str = "1") -> list[str]:
    row = [""] * len(REPORT_COLUMNS)
    row[REPORT_COLUMNS.index("time_start")] = "2024-01-02 10:00"
    row[REPORT_COLUMNS.index("model")] = model
    row[REPORT_COLUMNS.index("launched")] = launched
    row[REPORT_COLUMNS.index("destroyed_details")] = details
    return row


def test_report_files_keep_text_and_number_records_per_file(spark):
    folder = tempfile.mkdtemp(prefix="salvo-landed-")
    # Made-up report lines; one detail cell spans lines and holds quotes and commas.
    write_csv(
        f"{folder}/a.csv",
        list(REPORT_COLUMNS),
        [report_row("Lark-20K", 'line one,\n"quoted", line two'), report_row("  Moth ", "", " 3 "), report_row("")],
    )
    write_csv(f"{folder}/b.csv", list(REPORT_COLUMNS), [report_row("Gadfly-12ER"), report_row("x")])
    rows = read_report_files(spark, folder).orderBy("source_file", "source_row_number").collect()
    assert [(os.path.basename(r["source_file"]), r["source_row_number"]) for r in rows] == [
        ("a.csv", 1),
        ("a.csv", 2),
        ("a.csv", 3),
        ("b.csv", 1),
        ("b.csv", 2),
    ]
    assert rows[0]["destroyed_details"] == 'line one,\n"quoted", line two'
    assert rows[1]["model"] == "  Moth " and rows[1]["launched"] == " 3 "
    assert rows[2]["model"] == "" and rows[2]["source"] == ""
    assert all(r["loaded_at"] is not None for r in rows)


def test_same_named_files_and_reordered_headers(spark):
    folder = tempfile.mkdtemp(prefix="salvo-landed-")
    header = [*reversed(REPORT_COLUMNS)]
    for name, names, row in (("x", list(REPORT_COLUMNS), report_row("Moth")), ("y", header, report_row("Lark-20K")[::-1])):
        os.makedirs(f"{folder}/{name}")
        write_csv(f"{folder}/{name}/r.csv", names, [row])
    rows = read_report_files(spark, [f"{folder}/x", f"{folder}/y"]).orderBy("model").collect()
    assert [(r["model"], r["time_start"], r["launched"]) for r in rows] == [(m, "2024-01-02 10:00", "1") for m in ("Lark-20K", "Moth")]
    write_csv(f"{folder}/x/s.csv", [*REPORT_COLUMNS[1:], "unheard of"], [report_row("x")])
    with pytest.raises(PythonException, match="unheard_of"):
        read_report_files(spark, f"{folder}/x").collect()


def test_catalog_header_is_snake_cased(spark):
    folder = tempfile.mkdtemp(prefix="salvo-catalog-")
    header = ["Model", "Category", "Type", "National Origin", "Launch Platform", "Name", "Name NATO", "In Sevice",
              "Designer", "Manufacturer", "Guidance System", "Unit Cost"]
    write_csv(f"{folder}/catalog.csv", header, [["Lark-20K", "UAV", "", "", "", "", "", "yes", "", "", "", ""]])
    df = read_catalog_files(spark, f"{folder}/catalog.csv", header)
    assert df.columns == ["source_file", "source_row_number", *[c.replace("in_sevice", "in_service") for c in CATALOG_COLUMNS]]
    assert df.first()["in_service"] == "yes"


def test_missing_path_fails(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="salvo-empty-"), "nothing-here")
    with pytest.raises(AnalysisException):
        read_report_files(spark, missing).collect()


def test_land_reports_keeps_one_row_per_lineage_pair(spark):
    cols = ["source_file", "source_row_number", "loaded_at", *REPORT_COLUMNS]
    base = ["f.csv", 1, None] + [None] * len(REPORT_COLUMNS)
    copy = list(base)
    other = ["g.csv", 1, None] + ["x"] * len(REPORT_COLUMNS)
    df = spark.createDataFrame([tuple(base), tuple(copy), tuple(other)], schema=", ".join(
        [f"{c} string" if c not in ("source_row_number", "loaded_at") else f"{c} {'bigint' if c == 'source_row_number' else 'timestamp'}" for c in cols]
    ))
    out = land_reports(df).orderBy("source_file").collect()
    assert len(out) == 2
    assert out[0]["model"] == "" and out[1]["model"] == "x"
