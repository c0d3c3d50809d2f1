"""Bronze layer: landed report files and the weapon catalog, every cell kept as text.

Two ways in:

* :func:`read_report_files` reads CSV files as landed (header row, quoted
  multi-line cells) with a declared all-text schema and attaches lineage
  (file path, 1-based record number, landing time).
* :func:`land_reports` takes report rows that already carry lineage (for
  example a landed table) and produces the bronze table: one row per
  lineage pair, nulls turned into blanks, nothing else touched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salvo.functions.text import snake_case

LINEAGE_KEY = ("source_file", "source_row_number")

# Raw report columns, in landed order.
REPORT_COLUMNS = (
    "time_start",
    "time_end",
    "model",
    "launch_place",
    "target",
    "target_main",
    "launched",
    "destroyed",
    "not_reach_goal",
    "still_attacking",
    "border_crossing",
    "is_shahed",
    "num_hit_location",
    "num_fall_fragment_location",
    "carrier",
    "turbojet",
    "turbojet_destroyed",
    "affected_region",
    "destroyed_details",
    "launched_details",
    "launch_place_details",
    "source",
)

# Raw weapon catalog columns, in landed order (header misspelling included).
CATALOG_COLUMNS = (
    "model",
    "category",
    "type",
    "national_origin",
    "launch_platform",
    "name",
    "name_nato",
    "in_sevice",
    "designer",
    "manufacturer",
    "guidance_system",
    "unit_cost",
)

BRONZE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("source_row_number", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), False) for c in REPORT_COLUMNS]
)


def all_text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _records_by_header(names: Sequence[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Place the cells of each file by its own header row, and number its records from 1.

    Multi-line CSV files are read whole by one task, so a file's header comes
    before its records, though a file may span several Arrow batches. A header
    name that isn't expected is an error; an expected one that a file lacks gives
    blanks.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, header, done = None, [], 0
        for batch in batches:
            cells = [c for c in batch.columns if c.startswith("cell_")]
            for _, rows in batch.groupby(batch["source_file"].ne(batch["source_file"].shift()).cumsum(), sort=False):
                if rows["source_file"].iloc[0] != file:
                    file, done = rows["source_file"].iloc[0], 0
                    header = [snake_case(c) if isinstance(c, str) else None for c in rows[cells].iloc[0]]
                    if unknown := {c for c in header if c} - set(names):
                        raise ValueError(f"{file} has unknown columns: {sorted(unknown)}")
                    rows = rows.iloc[1:]
                numbers = range(done + 1, done + len(rows) + 1)
                done += len(rows)
                placed = {n: rows[cells[header.index(n)]] if n in header else None for n in names}
                fixed = {"source_file": file, "source_row_number": numbers, "loaded_at": rows["loaded_at"]}
                yield pd.DataFrame(fixed | placed, index=rows.index)

    return place


def read_csv_with_lineage(spark: SparkSession, paths: str | Sequence[str], header: Sequence[str]) -> DataFrame:
    """Read landed CSV files with every cell as text and attach lineage.

    ``header`` names the expected columns in any order; they are renamed to
    snake_case. ``source_file`` is the whole path, as files in different folders
    may share a name. A missing path raises Spark's path-not-found error.
    """
    names = [snake_case(c) for c in header]
    raw = (
        spark.read.option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .schema(all_text_schema([f"cell_{k}" for k in range(len(names) + 1)]))
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    with_file = raw.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("loaded_at"), "*"
    )
    lineage = "source_file string, source_row_number long, loaded_at timestamp"
    placed = with_file.mapInPandas(_records_by_header(names), ", ".join([lineage, *(f"{n} string" for n in names)]))
    return placed.na.fill("", subset=names)


def read_report_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Landed report CSV files -> bronze report rows."""
    return land_reports(read_csv_with_lineage(spark, paths, REPORT_COLUMNS))


def read_catalog_files(spark: SparkSession, paths: str | Sequence[str], header: Sequence[str] = CATALOG_COLUMNS):
    """Landed weapon catalog CSV files -> raw catalog rows with lineage (loaded_at dropped)."""
    return read_csv_with_lineage(spark, paths, header).drop("loaded_at")


def land_reports(reports: DataFrame) -> DataFrame:
    """Bronze report table from rows carrying lineage.

    One row per (source_file, source_row_number): a file read twice lands
    identical rows, so any copy is the row. Re-entered reports with other
    lineage stay separate. Text cells keep their exact content; null -> ''.
    Copies collapse within each task before the shuffle, so hot copy groups stay small.
    """
    missing = [c for c in (*LINEAGE_KEY, "loaded_at", *REPORT_COLUMNS) if c not in reports.columns]
    if missing:
        raise ValueError(f"report rows lack columns: {missing}")
    projected = reports.select(
        F.col("source_file").cast("string"),
        F.col("source_row_number").cast("bigint"),
        F.col("loaded_at").cast("timestamp"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in REPORT_COLUMNS],
    )
    return projected.dropDuplicates(list(LINEAGE_KEY))
