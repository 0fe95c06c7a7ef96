"""The weather-observation data model: field map, validity rules and measures.

Everything specific to current-conditions payloads lives here as data, so the
generic operators in :mod:`nimbus.operators` stay reusable for other feeds.
"""

from __future__ import annotations

from nimbus.operators.rules import Rule

# Silver columns in table order: (silver column, bronze path, Spark type).
SILVER_FIELDS: list[tuple[str, str, str]] = [
    ("temp_celsius", "current.temp_c", "double"),
    ("feels_like_celsius", "current.feelslike_c", "double"),
    ("humidity", "current.humidity", "bigint"),
    ("cloud", "current.cloud", "bigint"),
    ("uv_index", "current.uv", "double"),
    ("visibility", "current.vis_km", "double"),
    ("condition", "current.condition.text", "string"),
    ("condition_code", "current.condition.code", "bigint"),
    ("precipitation_mm", "current.precip_mm", "double"),
    ("chances_of_rain", "current.chance_of_rain", "bigint"),
    ("will_it_rain", "current.will_it_rain", "bigint"),
    ("chances_of_snow", "current.chance_of_snow", "bigint"),
    ("will_it_snow", "current.will_it_snow", "bigint"),
    ("wind_direction", "current.wind_dir", "string"),
    ("wind_degree", "current.wind_degree", "bigint"),
    ("wind_speed", "current.wind_kph", "double"),
    ("gust_speed", "current.gust_kph", "double"),
    ("pressure", "current.pressure_mb", "double"),
    ("dew_point", "current.dewpoint_c", "double"),
    ("wet_bulb", "current.wetbulb_c", "double"),
    ("solar_radiation", "current.diff_rad", "double"),
    ("direct_normal_irradiance", "current.dni", "double"),
    ("global_total_irradiance", "current.gti", "double"),
    ("solar_shortwave_radiation", "current.short_rad", "double"),
    ("last_updated", "current.last_updated", "string"),
    ("last_updated_epoch", "current.last_updated_epoch", "bigint"),
    ("country", "location.country", "string"),
    ("latitude", "location.lat", "double"),
    ("localtime", "location.localtime", "string"),
    ("localtime_epoch", "location.localtime_epoch", "bigint"),
    ("longitude", "location.lon", "double"),
    ("name", "location.name", "string"),
    ("region", "location.region", "string"),
    ("timezone_id", "location.tz_id", "string"),
    ("ingestion_timestamp", "ingestion_timestamp", "timestamp"),
    ("batch_id", "batch_id", "string"),
    ("source_system", "source_system", "string"),
]

SILVER_COLUMNS: list[str] = [name for name, _, _ in SILVER_FIELDS]

# The 34 silver validity rules, one per checked column; ranges are inclusive.
SILVER_RULES: list[Rule] = [
    Rule.not_null("temp_celsius"),
    Rule.between("humidity", 0, 100),
    Rule.between("cloud", 0, 100),
    Rule.at_least("uv_index", 0),
    Rule.at_least("visibility", 0),
    Rule.not_null("condition"),
    Rule.not_null("condition_code"),
    Rule.at_least("precipitation_mm", 0),
    Rule.between("chances_of_rain", 0, 100),
    Rule.between("chances_of_snow", 0, 100),
    Rule.one_of("will_it_rain", [0, 1]),
    Rule.one_of("will_it_snow", [0, 1]),
    Rule.not_null("wind_direction"),
    Rule.between("wind_degree", 0, 360),
    Rule.at_least("wind_speed", 0),
    Rule.at_least("gust_speed", 0),
    Rule.above("pressure", 0),
    Rule.not_null("dew_point"),
    Rule.not_null("wet_bulb"),
    Rule.at_least("solar_radiation", 0),
    Rule.at_least("direct_normal_irradiance", 0),
    Rule.at_least("global_total_irradiance", 0),
    Rule.at_least("solar_shortwave_radiation", 0),
    Rule.not_null("last_updated"),
    Rule.not_null("last_updated_epoch"),
    Rule.not_null("country"),
    Rule.between("latitude", -90, 90),
    Rule.between("longitude", -180, 180),
    Rule.not_null("name"),
    Rule.not_null("region"),
    Rule.not_null("timezone_id"),
    Rule.not_null("ingestion_timestamp"),
    Rule.not_null("batch_id"),
    Rule.not_null("source_system"),
]

# Natural key of silver and the order that decides which reading of a key wins:
# newest ingest, then greatest batch id, then greatest local clock.
SILVER_KEY: list[str] = ["name", "last_updated_epoch"]
SILVER_RECENCY: list[str] = ["ingestion_timestamp", "batch_id", "localtime_epoch"]

# Observation fact: surrogate key, condition, three time columns, 22 measures, lineage.
FACT_MEASURES: list[str] = [
    "temp_celsius", "feels_like_celsius", "humidity", "cloud", "visibility",
    "chances_of_rain", "chances_of_snow", "will_it_rain", "will_it_snow", "dew_point",
    "solar_radiation", "direct_normal_irradiance", "global_total_irradiance",
    "solar_shortwave_radiation", "wet_bulb", "wind_degree", "gust_speed",
    "precipitation_mm", "wind_speed", "wind_direction", "pressure", "uv_index",
]
FACT_COLUMNS: list[str] = (
    ["location_key", "condition_code", "observation_epoch", "observation_date",
     "observation_timestamp"]
    + FACT_MEASURES
    + ["batch_id", "ingestion_timestamp"]
)
FACT_KEY: list[str] = ["location_key", "observation_epoch"]

# Daily rollup: (output column, aggregate, fact column, rounded to 2 places).
DAILY_MEASURES: list[tuple[str, str, str, bool]] = [
    ("avg_temp_celsius", "avg", "temp_celsius", True),
    ("max_temp_celsius", "max", "temp_celsius", False),
    ("min_temp_celsius", "min", "temp_celsius", False),
    ("avg_feels_like_celsius", "avg", "feels_like_celsius", True),
    ("avg_humidity", "avg", "humidity", True),
    ("avg_pressure_mb", "avg", "pressure", True),
    ("avg_dew_point_celsius", "avg", "dew_point", True),
    ("avg_wet_bulb_celsius", "avg", "wet_bulb", True),
    ("total_precipitation_mm", "sum", "precipitation_mm", True),
    ("avg_cloud_cover_pct", "avg", "cloud", True),
    ("rained_flag", "max", "will_it_rain", False),
    ("snowed_flag", "max", "will_it_snow", False),
    ("max_wind_speed_kph", "max", "wind_speed", True),
    ("max_gust_speed_kph", "max", "gust_speed", True),
    ("avg_solar_radiation", "avg", "solar_radiation", True),
    ("max_uv_index", "max", "uv_index", True),
]
DAILY_KEY: list[str] = ["location_key", "observation_date"]

# Location dimension columns (city is silver's name).
DIM_LOCATION_COLUMNS: list[str] = [
    "location_key", "city", "region", "country", "latitude", "longitude", "timezone_id",
]

# Names the audit tables record as check targets.
QUARANTINE_TABLE = "silver.slv_invalid_records"
FACT_TABLE = "gold.fact_weather_observations"

# Value stamped on landed rows as their origin.
SOURCE_SYSTEM = "WeatherAPI"

# Tables that compaction and retention look after, and the retention window.
MAINTAINED_TABLES: list[str] = [
    "bronze_weather", "silver_weather", "fact_weather", "daily_weather_metrics",
]
RETENTION_HOURS = 168
SMALL_FILE_BYTES = 134_217_728
