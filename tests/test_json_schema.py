"""Leaf-path inference with type widening over made-up payloads."""

from pyspark.sql import functions as F

from nimbus.sources import json_schema


def test_leaf_types_widen(spark):
    bodies = [
        '{"a": 1, "b": {"c": "x", "d": 1}, "e": null, "f": true}',
        '{"a": 2.5, "b": {"c": 3, "d": 2}, "e": null, "g": {"h": 1e3}}',
        '{"a": 7, "b": {"d": -4}}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")
    payloads = df.select(F.struct("id").alias("pid"), F.parse_json("body").alias("v"))
    got = {
        r["path"]: (r["data_type"], r["payloads"])
        for r in json_schema.infer_leaf_types(json_schema.leaf_values(payloads)).collect()
    }
    assert got == {
        "a": ("double", 3), "b.c": ("string", 2), "b.d": ("bigint", 3), "e": (None, 2),
        "f": ("boolean", 1), "g.h": ("double", 1),
    }


def test_whole_numbers_written_with_a_fraction_are_double(spark):
    df = spark.createDataFrame([(1, '{"t": 10.0, "n": 3}'), (2, '{"t": 0.0, "n": 4}')], "id int, body string")
    payloads = df.select(F.struct("id").alias("pid"), F.parse_json("body").alias("v"))
    types = {r["path"]: r["data_type"] for r in json_schema.infer_leaf_types(json_schema.leaf_values(payloads)).collect()}
    assert types == {"t": "double", "n": "bigint"}


def test_deep_payloads_are_read_whole(spark):
    body = '{"a":' * 34 + "1" + "}" * 34
    df = spark.createDataFrame([(1, body)], "id int, body string")
    payloads = df.select(F.struct("id").alias("pid"), F.parse_json("body").alias("v"))
    assert [r["path"] for r in json_schema.leaf_values(payloads).collect()] == [".".join("a" * 34)]
