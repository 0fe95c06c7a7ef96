"""Flatten nested structs into named, typed columns."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def has_path(schema: StructType, path: str) -> bool:
    """True when a dot-separated path resolves through nested structs."""
    node: DataType = schema
    for part in path.split("."):
        if not isinstance(node, StructType) or part not in node.fieldNames():
            return False
        node = node[part].dataType
    return True


def path_or_null(schema: StructType, path: str, dtype: str) -> Column:
    """The field cast to ``dtype``, or a typed NULL when the path is absent.

    A NULL parent struct yields NULL, and a field missing from the whole input
    becomes a typed NULL rather than an analysis error.
    """
    if has_path(schema, path):
        return F.col(path).try_cast(dtype)
    return F.lit(None).cast(dtype)


def _quote_path(path: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in path.split("."))


def flatten(df: DataFrame, fields: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Project ``(output name, nested path, type)`` triples, in order.

    Only the referenced leaves are read, so Parquet scans prune every other
    nested field. The projection is issued as one list of SQL expressions.
    Values that do not fit the declared type (an out-of-range or NaN number
    for an integer column) become NULL instead of failing the job, and then
    fail their validity rule.
    """
    schema = df.schema
    exprs = []
    for name, path, dtype in fields:
        src = _quote_path(path) if has_path(schema, path) else "NULL"
        exprs.append(f"TRY_CAST({src} AS {dtype}) AS `{name}`")
    return df.selectExpr(*exprs)
