"""Whole-batch JSON schema inference: leaf paths with widened types.

Payloads are parsed once into Spark's VARIANT type and walked level by level
with ``variant_explode``; each level is a distributed explode, and the walk
stops when no object values remain (one cheap emptiness check per nesting
level). Types widen the way a JSON reader would: integers alone stay
``bigint``, integers mixed with fractions become ``double``, and any other
mix becomes ``string``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from nimbus.session import write_and_read

_KIND_SQL = """
CASE
  WHEN t = 'VOID' THEN NULL
  WHEN t IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'bigint'
  WHEN t LIKE 'DECIMAL%' OR t IN ('DOUBLE', 'FLOAT') THEN 'double'
  WHEN t = 'BOOLEAN' THEN 'boolean'
  ELSE 'string'
END
"""

# A key that itself has a dot stands in backquotes, as in Spark's column names.
_KEY_SQL = "CASE WHEN key RLIKE '[.`]' THEN concat('`', replace(key, '`', '``'), '`') ELSE key END"
_KEY = re.compile(r"(?:^|\.)(?:`((?:[^`]|``)+)`|([^.`]*))")


def leaf_values(payloads: DataFrame, id_col: str = "pid", variant_col: str = "v") -> DataFrame:
    """One row per (payload, leaf path) with the JSON kind of its value.

    ``payloads`` holds a payload id and a VARIANT object. Returns
    ``id, path, kind`` with kind one of bigint, double, boolean, string or
    NULL (a JSON null).
    """
    level = payloads.select(
        F.col(id_col).alias("__id"), F.lit(None).cast("string").alias("__prefix"), F.col(variant_col).alias("__v")
    )
    leaves = None
    while True:
        entries = _explode(level)
        # Stored, so that deeper levels don't parse and unfold the ones above again.
        typed = write_and_read(entries.withColumn("t", F.expr("schema_of_variant(value)")), "json-level")
        is_obj = F.col("t").startswith("OBJECT")
        path = F.concat_ws(".", "__prefix", F.expr(_KEY_SQL))
        here = typed.filter(~is_obj).select(
            F.col("__id"), path.alias("path"), F.expr(_KIND_SQL).alias("kind")
        )
        leaves = here if leaves is None else leaves.unionByName(here)
        level = typed.filter(is_obj).select("__id", path.alias("__prefix"), F.col("value").alias("__v"))
        if level.isEmpty():
            break
    return leaves.withColumnRenamed("__id", id_col)


def _explode(level: DataFrame) -> DataFrame:
    """Keys and values of each VARIANT object, as a lateral table function."""
    view = f"__nimbus_level_{uuid.uuid4().hex}"
    level.createOrReplaceTempView(view)
    spark = level.sparkSession
    out = spark.sql(
        f"SELECT l.__id, l.__prefix, e.key, e.value FROM {view} l, LATERAL variant_explode(l.__v) e"
    )
    spark.catalog.dropTempView(view)
    return out


def infer_leaf_types(leaves: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per leaf path: the widened type and how many payloads hold it."""
    kinds = F.collect_set("kind")
    agg = leaves.groupBy(*group_cols, "path").agg(
        F.count_distinct("pid").alias("payloads"),
        kinds.alias("__kinds"),
    )
    widened = F.expr(
        "CASE WHEN size(__kinds) = 0 THEN NULL "
        "WHEN size(array_except(__kinds, array('bigint'))) = 0 THEN 'bigint' "
        "WHEN size(array_except(__kinds, array('bigint', 'double'))) = 0 THEN 'double' "
        "WHEN size(array_except(__kinds, array('boolean'))) = 0 THEN 'boolean' "
        "ELSE 'string' END"
    )
    return agg.select(*group_cols, "path", widened.alias("data_type"), "payloads")


def infer_batch_types(payloads: DataFrame) -> DataFrame:
    """Leaf types of each batch's payloads; the struct ``pid`` holds their ``batch_id``.

    The batch travels with every leaf. Leaves take little room on disk but much
    in memory, so joining them to their batches could broadcast all of them.
    """
    leaves = leaf_values(payloads).withColumn("batch_id", F.col("pid.batch_id"))
    return infer_leaf_types(leaves, ("batch_id",))


_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def struct_from_paths(paths: list[tuple[str, str | None]]) -> StructType:
    """A nested StructType from (dot path, type) pairs; NULL types become string.

    Runs on the driver over schema metadata only (one entry per leaf path).
    """
    tree: dict = {}
    for path, dtype in sorted(paths):
        node = tree
        parts = [quoted.replace("``", "`") or plain for quoted, plain in _KEY.findall(path)]
        for p in parts[:-1]:
            nxt = node.setdefault(p, {})
            if not isinstance(nxt, dict):
                nxt = node[p] = {}
            node = nxt
        if parts[-1] not in node:
            node[parts[-1]] = _TYPES.get(dtype or "string", StringType())

    def build(d: dict) -> StructType:
        return StructType(
            [StructField(k, build(v) if isinstance(v, dict) else v, True) for k, v in d.items()]
        )

    return build(tree)


def widen(a: DataType, b: DataType) -> DataType:
    """The narrowest type both values fit: long and double widen to double,
    structs merge field by field, and any other conflict becomes string."""
    if a == b:
        return a
    if isinstance(a, StructType) and isinstance(b, StructType):
        fields = {f.name: f.dataType for f in a.fields}
        order = [f.name for f in a.fields]
        for f in b.fields:
            if f.name in fields:
                fields[f.name] = widen(fields[f.name], f.dataType)
            else:
                fields[f.name] = f.dataType
                order.append(f.name)
        return StructType([StructField(n, fields[n], True) for n in order])
    nums = (LongType, DoubleType)
    if isinstance(a, nums) and isinstance(b, nums):
        return DoubleType()
    return StringType()


def conform(col: Column, have: DataType | None, want: DataType) -> Column:
    """Reshape a column of type ``have`` (None when absent) to type ``want``.

    Missing fields, nested or not, become typed NULLs; numbers widen by cast.
    """
    if have == want:
        return col
    if have is None or (isinstance(want, StructType) and not isinstance(have, StructType)):
        return F.lit(None).cast(want)
    if isinstance(want, StructType):
        types = {f.name: f.dataType for f in have.fields}
        fields = [conform(col.getField(f.name), types.get(f.name), f.dataType).alias(f.name) for f in want.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    return F.to_json(col) if isinstance(have, StructType) else col.cast(want)
