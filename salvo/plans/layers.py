"""Assemble the silver layer from a landing folder of raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salvo.operators.reference import build_weapon_reference
from salvo.operators.silver import build_silver_attack_regions, build_silver_attacks, stored_targets
from salvo.sources.bronze import land_reports
from salvo.sources.tables import ALIASES, CATALOG, CENTROIDS, LOOKUP, REPORTS, Inputs, table_path

RAW_TABLES = (REPORTS, CATALOG, ALIASES, LOOKUP, CENTROIDS)


@dataclass
class Silver:
    """Lazy silver frames of one landing folder plus the curated dimensions."""

    inputs: Inputs
    reference: DataFrame
    attacks: DataFrame  # 33 silver columns + the working area array

    @property
    def regions(self) -> DataFrame:
        return build_silver_attack_regions(self.attacks)

    @property
    def lookup(self) -> DataFrame:
        return self.inputs.lookup

    @property
    def centroids(self) -> DataFrame:
        return self.inputs.centroids


def silver_from_inputs(inputs: Inputs) -> Silver:
    reference = build_weapon_reference(inputs.catalog)
    targets = stored_targets(inputs.reports, inputs.aliases)
    attacks = build_silver_attacks(land_reports(inputs.reports), reference, inputs.aliases, keep_regions_array=True, targets=targets)
    return Silver(inputs=inputs, reference=reference, attacks=attacks)


# Silver plans per (application, session, folder, identity of the raw tables). A plan is lazy, so
# reusing it re-reads the data on every action; only building it (many calls into the
# JVM) is saved. Any added, removed or rewritten file changes the key.
_PLANS: dict = {}


def folder_identity(spark: SparkSession, data_dir: str) -> tuple:
    """Size, number of files and modification time of each raw table, asked once per table however many files it has."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            stamps.append((name, None))
            continue
        content, changed = fs.getContentSummary(path), fs.getFileStatus(path).getModificationTime()
        stamps.append((name, int(content.getLength()), int(content.getFileCount()), int(changed)))
    return tuple(stamps)


def silver_from_folder(spark: SparkSession, data_dir: str) -> Silver:
    """Silver frames computed from the raw tables in ``data_dir`` (nothing is written)."""
    key = (spark.sparkContext.applicationId, id(spark), data_dir, folder_identity(spark, data_dir))
    if key not in _PLANS:
        _PLANS[key] = silver_from_inputs(Inputs(spark, data_dir))
    return _PLANS[key]
