"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from salvo.sources.tables import read_table

WORD_SPACE = b" \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_udf(function: Callable, returns: DataType | str) -> Callable[..., Column]:
    """A Python function of one whole text, sent to the workers in small pickled batches.

    Batches hold a hundred rows, so memory stays bounded by the texts themselves.
    It is marked nondeterministic only so that the optimizer never runs it twice
    for one row.
    """
    return F.udf(function, returns).asNondeterministic()


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return text.encode().split() if text else []
