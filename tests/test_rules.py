"""Validity rules at their bounds, just outside them, and with NULLs."""

from datetime import datetime

import pytest

from nimbus.plans import silver
from nimbus.plans.weather import SILVER_FIELDS

# A made-up reading that passes every rule.
BASE = {
    "temp_celsius": 21.5, "feels_like_celsius": 20.0, "humidity": 50, "cloud": 40, "uv_index": 3.0,
    "visibility": 10.0, "condition": "Sunny", "condition_code": 1000, "precipitation_mm": 0.0,
    "chances_of_rain": 10, "will_it_rain": 0, "chances_of_snow": 0, "will_it_snow": 0,
    "wind_direction": "NE", "wind_degree": 45, "wind_speed": 12.0, "gust_speed": 20.0,
    "pressure": 1012.0, "dew_point": 10.0, "wet_bulb": 15.0, "solar_radiation": 100.0,
    "direct_normal_irradiance": 200.0, "global_total_irradiance": 300.0,
    "solar_shortwave_radiation": 400.0, "last_updated": "2025-01-05 09:15",
    "last_updated_epoch": 1736068500, "country": "Testland", "latitude": 10.0,
    "localtime": "2025-01-05 9:20", "localtime_epoch": 1736068800, "longitude": 20.0,
    "name": "Testville", "region": "North", "timezone_id": "UTC",
    "ingestion_timestamp": datetime(2025, 1, 5, 10, 0), "batch_id": "b1", "source_system": "test",
}
SCHEMA = ", ".join(f"`{n}` {t}" for n, _, t in SILVER_FIELDS)


def verdicts(spark, rows):
    df = spark.createDataFrame([tuple(r[n] for n, _, _ in SILVER_FIELDS) for r in rows], SCHEMA)
    return [r["failed_rules"] for r in silver.validate(df).collect()]


def row(**kw):
    r = dict(BASE)
    r.update(kw)
    return r


VALID_EDGES = [
    dict(humidity=0), dict(humidity=100), dict(cloud=0), dict(cloud=100), dict(wind_degree=0),
    dict(wind_degree=360), dict(latitude=-90.0), dict(latitude=90.0), dict(longitude=-180.0),
    dict(longitude=180.0), dict(uv_index=0.0), dict(visibility=0.0), dict(precipitation_mm=0.0),
    dict(will_it_rain=1), dict(will_it_snow=1), dict(temp_celsius=-99.0), dict(region=""),
    dict(feels_like_celsius=None), dict(localtime=None), dict(localtime_epoch=None),
    dict(temp_celsius=float("nan")), dict(uv_index=float("nan")), dict(pressure=float("nan")),
    dict(last_updated="2024-01-05 9:15"),
]

INVALID_EDGES = [
    (dict(humidity=101), ["humidity"]), (dict(humidity=-10), ["humidity"]),
    (dict(wind_degree=361), ["wind_degree"]), (dict(longitude=180.1), ["longitude"]),
    (dict(latitude=91.0), ["latitude"]), (dict(pressure=0.0), ["pressure"]),
    (dict(will_it_rain=2), ["will_it_rain"]), (dict(visibility=-1.0), ["visibility"]),
    (dict(latitude=float("nan")), ["latitude"]), (dict(last_updated="junk"), ["last_updated_format"]),
    (dict(last_updated="2025-01-05T09:15Z"), ["last_updated_format"]),
    (dict(last_updated="2025-02-30 10:00"), ["last_updated_format"]),
    (dict(last_updated=None), ["last_updated"]), (dict(name=None), ["name"]),
    (dict(humidity=None, cloud=None), ["cloud", "humidity"]),
]


def test_edges_that_pass(spark):
    assert verdicts(spark, [row(**e) for e in VALID_EDGES]) == [[] for _ in VALID_EDGES]


@pytest.mark.parametrize("change,expected", INVALID_EDGES)
def test_edges_that_fail(spark, change, expected):
    assert verdicts(spark, [row(**change)]) == [expected]


def test_every_checked_column_rejects_null(spark):
    checked = sorted({r.column for r in silver.SILVER_RULES})
    got = verdicts(spark, [row(**{c: None}) for c in checked])
    assert got == [[c] for c in checked]


def test_valid_and_quarantine_partition_the_rows(spark):
    rows = [row(**e) for e in VALID_EDGES] + [row(**c) for c, _ in INVALID_EDGES]
    rows += [rows[-1]]  # an exact repeat of a rejected row
    df = spark.createDataFrame([tuple(r[n] for n, _, _ in SILVER_FIELDS) for r in rows], SCHEMA)
    valid = silver.valid_rows(df).count()
    quarantined = silver.quarantine_rows(df).count()
    assert valid == len(VALID_EDGES)
    assert quarantined == len(INVALID_EDGES)
