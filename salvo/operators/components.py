"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.session import stored


def component_labels(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns, ``a`` and ``b``, of one type that can be ordered, in
    any order and with any repeats. Returns ``node, component`` for every node that is not the smallest
    of its component; nodes without a row stand for themselves.

    Each pass hooks all neighbours of a node to the smallest one, first the
    larger neighbours and then the smaller ones, until every component is a star
    around its smallest node. A pass takes minima, which combine before the
    shuffle, and joins, whose hot keys adaptive execution splits, so a hub never
    gathers in one task. Every pass is written to shared storage.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while (state := _checksum(stars)) != seen:
        seen = state
        stars = stored(_small_star(_large_star(stars)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("root", "b")).distinct()
