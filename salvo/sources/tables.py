"""Named input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

REPORTS = "strike_reports"
CATALOG = "weapon_catalog"
ALIASES = "area_aliases"
LOOKUP = "area_lookup"
CENTROIDS = "direction_centroids"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; a missing table raises Spark's path-not-found error."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Inputs:
    """The raw report tables of one landing folder, read lazily by name."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def reports(self) -> DataFrame:
        return self.table(REPORTS)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table(CATALOG)

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table(ALIASES)

    @cached_property
    def lookup(self) -> DataFrame:
        return self.table(LOOKUP)

    @cached_property
    def centroids(self) -> DataFrame:
        return self.table(CENTROIDS)
