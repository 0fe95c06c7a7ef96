"""Spark jobs against independent DuckDB statements of the same results."""

import duckdb
import pytest

from conftest import assert_same_rows, norm, spark_rows
from nimbus.plans import jobs
from nimbus.plans.oracle import ORACLE_SQL

TABLES = [
    "bronze_observations", "weather_locations", "fetch_requests", "fetch_attempts",
    "table_files", "run_log", "check_log",
]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, duck, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    expected = [tuple(norm(x) for x in r) for r in duck.sql(ORACLE_SQL[name]).fetchall()]
    got = spark_rows(df)
    assert_same_rows(got, expected)
