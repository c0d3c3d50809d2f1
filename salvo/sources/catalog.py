"""Read-only access to published tables and views: parameterised queries and introspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, sql: str, params: Mapping[str, object] | Sequence[object] | None = None) -> DataFrame:
    """Run a read-only SQL query with bound parameters (``:name`` markers for a mapping, ``?`` for a list).

    Parameters are bound as literals by Spark, never pasted into the SQL text.
    """
    if params is None:
        return spark.sql(sql)
    return spark.sql(sql, args=dict(params) if isinstance(params, Mapping) else list(params))


def relation_has_column(spark: SparkSession, relation: str, column: str, schema: str | None = None) -> bool:
    """True when a table or view exists and has the column (case-insensitive, like Spark's resolver)."""
    name = f"{schema}.{relation}" if schema else relation
    if not spark.catalog.tableExists(name):
        return False
    return column.lower() in {c.name.lower() for c in spark.catalog.listColumns(name)}


def list_relations(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Tables and views of a namespace (the session's current one by default), one row each."""
    rows = [(t.name, t.database or "", t.tableType, bool(t.isTemporary)) for t in spark.catalog.listTables(schema)]
    return spark.createDataFrame(rows, "name string, namespace string, table_type string, is_temporary boolean")
