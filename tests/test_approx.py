"""Approximate summaries against exact answers, within their stated bounds."""

import math

from pyspark.sql import functions as F

from nimbus.plans import jobs


def test_distinct_places_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r["day"]: r["places_estimate"] for r in jobs.approx_distinct_places_per_day(spark, folder).collect()}
    valid = jobs.valid_rows(spark, folder)
    exact = {
        r["day"]: r["n"]
        for r in valid.groupBy(F.to_date(F.try_to_timestamp("last_updated", F.lit("yyyy-MM-dd H:mm"))).alias("day"))
        .agg(F.countDistinct("name", "region", "country").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    silver = jobs.silver_table(spark, folder).filter(~F.isnan("temp_celsius"))
    values = {}
    for r in silver.select("country", "temp_celsius").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_temperature_quantiles(spark, folder).collect():
        v = sorted(values[r["country"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, math.ceil(0.01 * n))


def test_top_places_cover_heavy_places(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    bronze = spark.read.parquet(f"{folder}/bronze_observations.parquet").filter(F.col("location").isNotNull())
    n = bronze.count()
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in bronze.groupBy("location.name", "location.region", "location.country").count().collect()
    }
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_top_places(spark, folder).collect()}
    assert len(got) <= 50
    assert all(k in got for k, c in exact.items() if c >= 0.01 * n)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_ingest_lag_quantiles_within_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    bronze = spark.read.parquet(f"{folder}/bronze_observations.parquet")
    lag = F.unix_seconds("ingestion_timestamp") - F.col("current.last_updated_epoch")
    lags = {}
    for r in bronze.select("batch_id", lag.alias("lag")).filter(F.col("lag").isNotNull()).collect():
        lags.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_ingest_lag_quantiles(spark, folder).collect():
        v = sorted(lags[r["batch_id"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50_lag_seconds"]), (0.95, r["p95_lag_seconds"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, math.ceil(0.01 * n))
