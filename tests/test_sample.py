"""Seeded per-group sampling: sizes, membership and repeatability."""

from nimbus.operators.sample import sample_per_group


def test_sample_sizes_and_determinism(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(5)
    a = sorted(tuple(r) for r in sample_per_group(df, "g", 20, 11, ["x"]).collect())
    b = sorted(tuple(r) for r in sample_per_group(df.repartition(3), "g", 20, 11, ["x"]).collect())
    assert a == b
    assert sum(1 for g, _ in a if g == "hot") == 20
    assert sorted(x for g, x in a if g == "cold") == list(range(7))
    c = sorted(tuple(r) for r in sample_per_group(df, "g", 20, 12, ["x"]).collect())
    assert c != a
