"""SQL statements of what selected jobs compute, for cross-checking in DuckDB.

Each statement runs over views named after the source tables and states the
result directly (window functions, grouped aggregates), independently of the
Spark plans. The test suite runs them in DuckDB and compares the rows with
the Spark jobs. The statements are assembled from the weather data model so
that the column lists cannot drift from it.
"""

from __future__ import annotations

from nimbus.functions.times import WALL_TIME_PATTERN
from nimbus.plans.weather import (
    DAILY_MEASURES,
    FACT_MEASURES,
    SILVER_FIELDS,
    SILVER_RULES,
)


def _path(p: str) -> str:
    return ".".join(f'"{x}"' for x in p.split("."))


_FLAT_SELECT = ",\n  ".join(f'CAST({_path(p)} AS {t.upper()}) AS "{n}"' for n, p, t in SILVER_FIELDS)
_COLS = [n for n, _, _ in SILVER_FIELDS]
_QCOLS = ", ".join(f'"{c}"' for c in _COLS)

_WALL_OK = (
    f"(regexp_full_match(last_updated, '{WALL_TIME_PATTERN.strip('^$')}') "
    "AND try_strptime(last_updated, '%Y-%m-%d %H:%M') IS NOT NULL)"
)


def _rule_sql(rule) -> str:
    return rule.raw_sql().replace("`", '"')


_RULES = [(r.name, _rule_sql(r)) for r in SILVER_RULES] + [
    ("last_updated_format", f"(last_updated IS NULL OR {_WALL_OK})")
]
_VALID = " AND ".join(f"coalesce({sql}, false)" for _, sql in _RULES)
_FAILED = "list_sort(list_filter([" + ", ".join(
    f"CASE WHEN NOT coalesce({sql}, false) THEN '{name}' END" for name, sql in sorted(_RULES)
) + "], lambda x: x IS NOT NULL))"

_TIE = ", ".join(
    f'"{c}" ASC NULLS FIRST' for c in _COLS if c not in ("name", "last_updated_epoch", "ingestion_timestamp", "batch_id", "localtime_epoch")
)

def _silver_cte(source: str) -> str:
    """Flattened rows of ``source``, the valid rows, and silver (latest reading per key)."""
    return f"""
flat AS (
  SELECT
  {_FLAT_SELECT}
  FROM {source}
),
valid AS (SELECT * FROM flat WHERE {_VALID}),
silver AS (
  SELECT {_QCOLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name, last_updated_epoch
      ORDER BY ingestion_timestamp DESC NULLS LAST, batch_id DESC NULLS LAST,
               localtime_epoch DESC NULLS LAST, {_TIE}) AS rn
    FROM valid) WHERE rn = 1
)"""


# Flattened bronze, the valid rows, and silver over all of bronze.
SILVER_CTE = _silver_cte("bronze_observations")

_FACT_SELECT = ", ".join(f'"{c}"' for c in FACT_MEASURES)
FACT_CTE = f"""
fact AS (
  SELECT md5(concat_ws('||', name, region, country)) AS location_key, condition_code,
         last_updated_epoch AS observation_epoch,
         CAST(CASE WHEN {_WALL_OK} THEN strptime(last_updated, '%Y-%m-%d %H:%M') END AS DATE) AS observation_date,
         CASE WHEN {_WALL_OK} THEN strptime(last_updated, '%Y-%m-%d %H:%M') END AS observation_timestamp,
         {_FACT_SELECT}, batch_id, ingestion_timestamp
  FROM silver
)"""


def _agg(fn: str, col: str, rounded: bool, out: str) -> str:
    e = f'{fn}("{col}")'
    return f"round({e}, 2) AS {out}" if rounded else f"{e} AS {out}"


DAILY_CTE = (
    "daily AS (\n  SELECT location_key, observation_date, "
    + ", ".join(_agg(fn, col, r, out) for out, fn, col, r in DAILY_MEASURES)
    + ", count(*) AS total_observations\n  FROM fact GROUP BY location_key, observation_date\n)"
)

DIM_LOCATION_CTE = """
dim_location AS (
  SELECT location_key, city, region, country, latitude, longitude, timezone_id FROM (
    SELECT md5(concat_ws('||', name, region, country)) AS location_key, name AS city, region, country,
           latitude, longitude, timezone_id,
           row_number() OVER (PARTITION BY md5(concat_ws('||', name, region, country))
             ORDER BY last_updated_epoch DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
                      batch_id DESC NULLS LAST, localtime_epoch DESC NULLS LAST,
                      name ASC NULLS FIRST, region ASC NULLS FIRST, country ASC NULLS FIRST,
                      latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, timezone_id ASC NULLS FIRST) AS rn
    FROM silver) WHERE rn = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


ALL_GOLD = (SILVER_CTE, FACT_CTE, DAILY_CTE, DIM_LOCATION_CTE)

# Flattened bronze rows with the sorted names of the rules they break.
VALIDATE_RULES_SQL = _with(SILVER_CTE) + f"SELECT *, {_FAILED} AS failed_rules FROM flat"

# Silver: one valid row per (name, last_updated_epoch), most recent reading.
SILVER_SQL = _with(SILVER_CTE) + "SELECT * FROM silver"

# Distinct flattened rows failing any rule.
QUARANTINE_SQL = _with(SILVER_CTE) + f"SELECT DISTINCT *, {_FAILED} AS failed_rules FROM flat WHERE NOT ({_VALID})"

# The observation fact over silver.
FACT_SQL = _with(SILVER_CTE, FACT_CTE) + "SELECT * FROM fact"

# Daily rollup of the fact.
DAILY_METRICS_SQL = _with(SILVER_CTE, FACT_CTE, DAILY_CTE) + "SELECT * FROM daily"

# Location dimension: latest attributes per key.
DIM_LOCATION_SQL = _with(SILVER_CTE, DIM_LOCATION_CTE) + "SELECT * FROM dim_location"

# Condition dimension: latest text per code.
DIM_CONDITION_SQL = _with(SILVER_CTE) + """
SELECT condition_code, condition_text FROM (
  SELECT condition_code, "condition" AS condition_text,
         row_number() OVER (PARTITION BY condition_code
           ORDER BY last_updated_epoch DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
                    batch_id DESC NULLS LAST, localtime_epoch DESC NULLS LAST, "condition" ASC NULLS FIRST) AS rn
  FROM silver) WHERE rn = 1"""

# Daily temperature per city.
TEMPERATURE_TRENDS_SQL = _with(*ALL_GOLD) + """
SELECT d.location_key, l.city, d.observation_date, d.avg_temp_celsius, d.min_temp_celsius, d.max_temp_celsius
FROM daily d JOIN dim_location l USING (location_key)"""

# Rain and wind totals per city.
RAIN_WIND_SUMMARY_SQL = _with(*ALL_GOLD) + """
SELECT d.location_key, l.city, l.country, round(sum(total_precipitation_mm), 2) AS cumulative_rain_mm,
       max(max_wind_speed_kph) AS peak_wind_kph, count(*) FILTER (WHERE rained_flag = 1) AS rainy_days,
       count(*) AS days
FROM daily d JOIN dim_location l USING (location_key)
GROUP BY d.location_key, l.city, l.country"""

# Monthly climate per country.
MONTHLY_COUNTRY_CLIMATE_SQL = _with(SILVER_CTE) + f"""
SELECT country,
       CAST(date_trunc('month', CASE WHEN {_WALL_OK} THEN strptime(last_updated, '%Y-%m-%d %H:%M') END) AS DATE) AS month,
       avg(temp_celsius) AS mean_temp, sum(precipitation_mm) AS total_precip_mm, max(gust_speed) AS max_gust_kph,
       count(DISTINCT (name, region)) AS places, count(*) AS observations
FROM silver GROUP BY ALL"""

# Five strongest gusts per country.
TOP_GUSTS_BY_COUNTRY_SQL = _with(SILVER_CTE) + """
SELECT country, CAST(rank AS INTEGER) AS rank, name, last_updated_epoch, gust_speed FROM (
  SELECT country, name, last_updated_epoch, gust_speed,
         row_number() OVER (PARTITION BY country ORDER BY gust_speed DESC NULLS LAST,
                            last_updated_epoch ASC, name ASC) AS rank
  FROM silver) WHERE rank <= 5"""

# Gaps over six hours between a location's observations.
OBSERVATION_GAPS_SQL = _with(SILVER_CTE, FACT_CTE) + """
SELECT location_key, observation_epoch AS gap_start_epoch, nxt AS gap_end_epoch, nxt - observation_epoch AS gap_seconds
FROM (SELECT location_key, observation_epoch,
             lead(observation_epoch) OVER (PARTITION BY location_key ORDER BY observation_epoch) AS nxt
      FROM (SELECT DISTINCT location_key, observation_epoch FROM fact))
WHERE nxt - observation_epoch > 21600"""

# Quarantined rows per batch.
DQ_QUARANTINE_CHECK_SQL = _with(SILVER_CTE) + f"""
SELECT b.batch_id, 'quarantine_record_check' AS check_name,
       CASE WHEN coalesce(q.n, 0) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       CAST(coalesce(q.n, 0) AS BIGINT) AS failed_records
FROM (SELECT DISTINCT batch_id FROM bronze_observations) b
LEFT JOIN (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM flat WHERE NOT ({_VALID})) GROUP BY batch_id) q
USING (batch_id)"""

# Late readings per batch.
LATE_ARRIVAL_REPORT_SQL = """
SELECT batch_id, count(lag) AS checked, count(*) FILTER (WHERE lag > 10800) AS late_rows, max(lag) AS max_lag_seconds
FROM (SELECT batch_id, epoch(ingestion_timestamp)::BIGINT - "current".last_updated_epoch AS lag FROM bronze_observations)
GROUP BY batch_id"""

# Quality checks per check and UTC day.
DQ_TREND_SQL = """
SELECT check_name, CAST(timezone('UTC', execution_timestamp) AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, sum(failed_records) AS failed_records,
       count(DISTINCT batch_id) AS batches
FROM (SELECT DISTINCT * FROM check_log) GROUP BY ALL"""

# File inventory: additions per table and UTC day.
TABLE_GROWTH_BY_DAY_SQL = """
SELECT table_name, CAST(timezone('UTC', added_at) AS DATE) AS day, count(*) AS files_added,
       sum(size_bytes) AS bytes_added, sum(row_count) AS rows_added
FROM (SELECT DISTINCT * FROM table_files) GROUP BY ALL"""

# Small live files per partition of maintained tables.
COMPACTION_PLAN_SQL = """
SELECT table_name, partition_value, count(*) AS small_files, sum(size_bytes) AS small_bytes,
       CAST(greatest(1, ceil(sum(size_bytes) / 134217728.0)) AS BIGINT) AS target_files
FROM (SELECT DISTINCT * FROM table_files)
WHERE table_name IN ('bronze_weather', 'silver_weather', 'fact_weather', 'daily_weather_metrics')
  AND retired_at IS NULL AND size_bytes < 134217728
GROUP BY ALL HAVING count(*) >= 2"""

# Retired files past retention.
RETENTION_CANDIDATES_SQL = """
SELECT DISTINCT file_id, table_name, path, size_bytes, retired_at
FROM table_files
WHERE table_name IN ('bronze_weather', 'silver_weather', 'fact_weather', 'daily_weather_metrics')
  AND retired_at IS NOT NULL AND retired_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'
  AND starts_with(path, 'warehouse/' || table_name || '/')"""

# Enabled locations: current-conditions requests.
CURRENT_REQUESTS_SQL = """
SELECT location_id, 'current.json' AS endpoint, q FROM weather_locations WHERE enabled"""

# Distinct places named in bronze with their keys.
SURROGATE_KEY_SQL = """
SELECT DISTINCT "location".name AS name, "location".region AS region, "location".country AS country,
       md5(concat_ws('||', "location".name, "location".region, "location".country)) AS location_key
FROM bronze_observations WHERE "location" IS NOT NULL"""

# Observation date and wall-clock time of each bronze reading.
OBSERVATION_TIMES_SQL = f"""
SELECT batch_id, last_updated, last_updated_epoch,
       CAST(CASE WHEN {_WALL_OK} THEN strptime(last_updated, '%Y-%m-%d %H:%M') END AS DATE) AS observation_date,
       CASE WHEN {_WALL_OK} THEN strptime(last_updated, '%Y-%m-%d %H:%M') END AS observation_timestamp
FROM (SELECT batch_id, "current".last_updated AS last_updated, "current".last_updated_epoch AS last_updated_epoch
      FROM bronze_observations WHERE "current" IS NOT NULL)"""

# Heat streaks: runs of 3+ consecutive days at or above 30 degrees.
HEAT_STREAKS_SQL = _with(SILVER_CTE, FACT_CTE, DAILY_CTE) + """
SELECT location_key, min(observation_date) AS start_date, max(observation_date) AS end_date,
       count(*) AS days, max(max_temp_celsius) AS peak_temp
FROM (SELECT *, observation_date - CAST(row_number() OVER (PARTITION BY location_key ORDER BY observation_date) AS INTEGER) AS grp
      FROM daily WHERE observation_date IS NOT NULL AND NOT isnan(max_temp_celsius) AND max_temp_celsius >= 30)
GROUP BY location_key, grp HAVING count(*) >= 3"""

# Dry spells: runs of 5+ consecutive days without precipitation.
DRY_SPELLS_SQL = _with(SILVER_CTE, FACT_CTE, DAILY_CTE) + """
SELECT location_key, min(observation_date) AS start_date, max(observation_date) AS end_date, count(*) AS days
FROM (SELECT *, observation_date - CAST(row_number() OVER (PARTITION BY location_key ORDER BY observation_date) AS INTEGER) AS grp
      FROM daily WHERE observation_date IS NOT NULL AND total_precipitation_mm = 0)
GROUP BY location_key, grp HAVING count(*) >= 5"""

# Seven-day rolling mean of daily mean temperature.
ROLLING_7DAY_TEMPERATURE_SQL = _with(SILVER_CTE, FACT_CTE, DAILY_CTE) + """
SELECT location_key, observation_date,
       avg(avg_temp_celsius) OVER w AS rolling_avg_temp, count(*) OVER w AS days_in_window
FROM daily WHERE observation_date IS NOT NULL
WINDOW w AS (PARTITION BY location_key ORDER BY observation_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

# Condition codes with more than one text among valid rows.
CONDITION_TEXT_CONFLICTS_SQL = _with(SILVER_CTE) + """
SELECT condition_code, list_sort(list(DISTINCT "condition")) AS texts, count(*) AS rows
FROM valid GROUP BY condition_code HAVING count(DISTINCT "condition") >= 2"""

# Rejected rows per batch and rule.
RULE_FAILURE_SUMMARY_SQL = _with(SILVER_CTE) + f"""
SELECT batch_id, rule, count(*) AS failed_rows
FROM (SELECT batch_id, unnest(failed_rules) AS rule
      FROM (SELECT DISTINCT *, {_FAILED} AS failed_rules FROM flat WHERE NOT ({_VALID})))
GROUP BY batch_id, rule"""

# Most recently ingested batch and its row count.
LATEST_BATCH_SQL = """
SELECT batch_id, max(ingestion_timestamp) AS ingestion_timestamp, count(*) AS rows
FROM bronze_observations GROUP BY batch_id
ORDER BY ingestion_timestamp DESC, batch_id DESC LIMIT 1"""

# Successful reply bodies as a payload source.
JSON_SOURCE_SQL = """
SELECT DISTINCT request_id, attempt, body AS json_str
FROM fetch_attempts WHERE status_code = 200 AND body IS NOT NULL AND body <> ''"""

# Per-table maintenance summary.
MAINTAIN_TABLES_SQL = """
WITH f AS (SELECT DISTINCT * FROM table_files
           WHERE table_name IN ('bronze_weather', 'silver_weather', 'fact_weather', 'daily_weather_metrics')),
small AS (SELECT table_name, sum(n) AS small_live_files FROM (
            SELECT table_name, partition_value, count(*) AS n FROM f
            WHERE retired_at IS NULL AND size_bytes < 134217728 GROUP BY ALL HAVING count(*) >= 2)
          GROUP BY table_name)
SELECT f.table_name, count(*) FILTER (WHERE retired_at IS NULL) AS live_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE retired_at IS NULL), 0) AS BIGINT) AS live_bytes,
       CAST(coalesce(any_value(small.small_live_files), 0) AS BIGINT) AS small_live_files,
       count(*) FILTER (WHERE retired_at < TIMESTAMPTZ '2025-03-25 00:00:00+00') AS stale_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE retired_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'), 0) AS BIGINT) AS stale_bytes
FROM f LEFT JOIN small USING (table_name) GROUP BY f.table_name"""

# Names shared by several (region, country) pairs among valid rows.
LOCATION_NAME_COLLISIONS_SQL = _with(SILVER_CTE) + """
SELECT n.name, n.places, n.rows, coalesce(k.colliding_keys, 0) AS colliding_keys
FROM (SELECT name, count(DISTINCT (region, country)) AS places, count(*) AS rows FROM valid GROUP BY name) n
LEFT JOIN (SELECT name, count(*) AS colliding_keys FROM (
             SELECT name, last_updated_epoch FROM valid GROUP BY ALL HAVING count(DISTINCT (region, country)) >= 2)
           GROUP BY name) k USING (name)
WHERE n.places >= 2"""

# Enabled locations with their latest silver observation.
STATION_FRESHNESS_SQL = _with(SILVER_CTE) + """
SELECT l.location_id, s.last_epoch, CAST(floor((1743465600 - s.last_epoch) / 3600) AS BIGINT) AS stale_hours,
       coalesce(s.observations, 0) AS observations
FROM weather_locations l
LEFT JOIN (SELECT name, region, country, max(last_updated_epoch) AS last_epoch, count(*) AS observations
           FROM silver GROUP BY ALL) s
  ON l.name = s.name AND l.region = s.region AND l.country = s.country
WHERE l.enabled"""

# Silver size after each batch, batches in ingestion order.
FOLD_BATCHES_TO_SILVER_SQL = _with(SILVER_CTE) + """
, b AS (SELECT batch_id, row_number() OVER (ORDER BY max(ingestion_timestamp), batch_id) AS position
        FROM bronze_observations GROUP BY batch_id),
first_seen AS (SELECT min(b.position) AS position FROM valid JOIN b USING (batch_id)
               GROUP BY name, last_updated_epoch)
SELECT b.batch_id, b.position,
       CAST((SELECT count(*) FROM first_seen f WHERE f.position <= b.position) AS BIGINT) AS silver_rows
FROM b"""

# Suspicious run-log entries and unlogged batches.
RUN_LOG_ANOMALIES_SQL = """
WITH per AS (
  SELECT batch_id, count(*) AS rows,
         count(*) FILTER (WHERE status = 'FAILED') AS failed,
         count(*) FILTER (WHERE silver_count IS NULL OR gold_fact_count IS NULL) AS missing,
         count(*) FILTER (WHERE silver_count > bronze_count OR gold_fact_count > silver_count) AS inverted
  FROM run_log GROUP BY batch_id)
SELECT batch_id, 'repeated_run' AS anomaly, rows FROM per WHERE rows >= 2
UNION ALL SELECT batch_id, 'failed_run', rows FROM per WHERE failed > 0
UNION ALL SELECT batch_id, 'missing_counts', rows FROM per WHERE missing > 0
UNION ALL SELECT batch_id, 'count_inversion', rows FROM per WHERE inverted > 0
UNION ALL SELECT DISTINCT batch_id, 'never_logged', CAST(0 AS BIGINT) FROM bronze_observations
  WHERE batch_id NOT IN (SELECT batch_id FROM run_log)"""

# Received, distinct, valid, quarantined and still-owned rows per batch.
BATCH_RECONCILIATION_SQL = _with(SILVER_CTE) + f"""
SELECT r.batch_id, r.received, d.distinct_rows, d.valid, d.quarantined,
       coalesce(o.n, 0) AS silver_owned, d.valid - coalesce(o.n, 0) AS superseded
FROM (SELECT batch_id, count(*) AS received FROM flat GROUP BY batch_id) r
LEFT JOIN (SELECT batch_id, count(*) AS distinct_rows,
                  count(*) FILTER (WHERE {_VALID}) AS valid,
                  count(*) FILTER (WHERE NOT ({_VALID})) AS quarantined
           FROM (SELECT DISTINCT * FROM flat) GROUP BY batch_id) d USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM silver GROUP BY batch_id) o USING (batch_id)"""

# Fetch health per endpoint and final status, from outcomes stated as SQL.
FETCH_ERROR_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT request_id, attempt, status_code FROM fetch_attempts WHERE attempt BETWEEN 1 AND 3),
p AS (SELECT request_id,
             max(CASE WHEN attempt = 1 THEN 1 END) AS p1, max(CASE WHEN attempt = 1 THEN status_code END) AS s1,
             max(CASE WHEN attempt = 2 THEN 1 END) AS p2, max(CASE WHEN attempt = 2 THEN status_code END) AS s2,
             max(CASE WHEN attempt = 3 THEN 1 END) AS p3, max(CASE WHEN attempt = 3 THEN status_code END) AS s3
      FROM a GROUP BY request_id),
r AS (SELECT DISTINCT ON (request_id) request_id, endpoint FROM fetch_requests),
o AS (
  SELECT r.request_id, r.endpoint,
         CASE WHEN p.p1 IS NULL THEN 0
              WHEN p.s1 IS NOT NULL AND p.s1 NOT IN (429, 500, 502, 503, 504) THEN 1
              WHEN p.p2 IS NULL THEN 1
              WHEN p.s2 IS NOT NULL AND p.s2 NOT IN (429, 500, 502, 503, 504) THEN 2
              WHEN p.p3 IS NULL THEN 2 ELSE 3 END AS made, p.s1, p.s2, p.s3
  FROM r LEFT JOIN p USING (request_id)),
f AS (SELECT endpoint, made,
             CASE made WHEN 1 THEN s1 WHEN 2 THEN s2 WHEN 3 THEN s3 END AS final_status FROM o)
SELECT endpoint, final_status, count(*) AS requests, count(*) FILTER (WHERE made > 1) AS retried,
       CAST(sum(made) AS BIGINT) AS attempts_made,
       count(*) FILTER (WHERE final_status IS DISTINCT FROM 200) AS failed
FROM f GROUP BY endpoint, final_status"""

# Region and time-zone history of each place as epoch validity ranges.
DIM_LOCATION_HISTORY_SQL = _with(SILVER_CTE) + """
SELECT name, country, region, timezone_id, last_updated_epoch AS valid_from_epoch,
       lead(last_updated_epoch) OVER (PARTITION BY name, country ORDER BY last_updated_epoch) AS valid_to_epoch,
       lead(last_updated_epoch) OVER (PARTITION BY name, country ORDER BY last_updated_epoch) IS NULL AS is_current
FROM (SELECT *, lag(region) OVER w AS pr, lag(timezone_id) OVER w AS pt, row_number() OVER w AS rn
      FROM silver WINDOW w AS (PARTITION BY name, country ORDER BY last_updated_epoch))
WHERE rn = 1 OR region IS DISTINCT FROM pr OR timezone_id IS DISTINCT FROM pt"""

# Location-days three or more standard deviations from the location mean.
TEMPERATURE_ANOMALIES_SQL = _with(SILVER_CTE, FACT_CTE, DAILY_CTE) + """
SELECT location_key, observation_date, avg_temp_celsius, m AS location_mean, (avg_temp_celsius - m) / sd AS z
FROM (SELECT *, count(*) OVER w AS n, avg(avg_temp_celsius) OVER w AS m, stddev_samp(avg_temp_celsius) OVER w AS sd
      FROM daily WHERE observation_date IS NOT NULL AND avg_temp_celsius IS NOT NULL AND NOT isnan(avg_temp_celsius)
      WINDOW w AS (PARTITION BY location_key))
WHERE n >= 10 AND sd > 0 AND abs(avg_temp_celsius - m) >= 3 * sd"""

# Extreme-weather days per country.
EXTREME_WEATHER_DAYS_SQL = _with(*ALL_GOLD) + """
SELECT l.country,
       count(*) FILTER (WHERE g) AS gust_days, count(*) FILTER (WHERE r) AS heavy_rain_days, count(*) AS extreme_days
FROM (SELECT location_key,
             coalesce(NOT isnan(max_gust_speed_kph) AND max_gust_speed_kph >= 60, false) AS g,
             coalesce(NOT isnan(total_precipitation_mm) AND total_precipitation_mm >= 20, false) AS r
      FROM daily) d
JOIN dim_location l USING (location_key)
WHERE g OR r GROUP BY l.country"""

# Keys whose valid readings disagree.
CONFLICTING_DUPLICATES_SQL = _with(SILVER_CTE) + f"""
SELECT name, last_updated_epoch, count(*) AS rows,
       count(DISTINCT (condition_code, {_FACT_SELECT})) AS versions, count(DISTINCT batch_id) AS batches
FROM valid GROUP BY name, last_updated_epoch
HAVING count(DISTINCT (condition_code, {_FACT_SELECT})) >= 2"""

# Latest logged run, quarantine count and latency per logged batch.
RUN_HEALTH_SQL = """
WITH l AS (
  SELECT batch_id, count(*) OVER (PARTITION BY batch_id) AS runs, status, bronze_count, silver_count,
         gold_fact_count, execution_timestamp,
         row_number() OVER (PARTITION BY batch_id ORDER BY execution_timestamp DESC, (status = 'FAILED') DESC,
                            bronze_count DESC NULLS LAST, silver_count DESC NULLS LAST,
                            gold_fact_count DESC NULLS LAST) AS rn
  FROM run_log),
q AS (SELECT batch_id, failed_records AS quarantined FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY execution_timestamp DESC, failed_records DESC) AS rn
        FROM check_log WHERE check_name = 'quarantine_record_check') WHERE rn = 1),
b AS (SELECT batch_id, max(ingestion_timestamp) AS t FROM bronze_observations GROUP BY batch_id)
SELECT l.batch_id, l.runs, l.status, l.bronze_count, l.silver_count, l.gold_fact_count, q.quarantined,
       CAST(floor((epoch_us(l.execution_timestamp) - epoch_us(b.t)) / 1000000) AS BIGINT) AS latency_seconds
FROM l LEFT JOIN q USING (batch_id) LEFT JOIN b USING (batch_id) WHERE l.rn = 1"""

# The earliest-ingested batch's rows, flattened.
BATCH_SLICE_SQL = _with(SILVER_CTE) + """
SELECT * FROM flat WHERE batch_id = (
  SELECT batch_id FROM bronze_observations ORDER BY ingestion_timestamp, batch_id LIMIT 1)"""

# Silver over the batches up to the middle one, in ingestion order.
SILVER_AS_OF_BATCH_SQL = (
    "WITH o AS (SELECT batch_id, row_number() OVER (ORDER BY max(ingestion_timestamp), batch_id) - 1 AS pos,\n"
    "                  count(*) OVER () AS n FROM bronze_observations GROUP BY batch_id),\n"
    "early AS (SELECT * FROM bronze_observations WHERE batch_id IN (SELECT batch_id FROM o WHERE pos <= n // 2)),\n"
    + _silver_cte("early").strip()
    + "\nSELECT * FROM silver"
)

# Key-uniqueness check over the undeduplicated fact of valid rows.
DQ_UNIQUENESS_CHECK_SQL = _with(SILVER_CTE) + """
SELECT 'fact_uniqueness_check' AS check_name, CASE WHEN n = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       CAST(n AS BIGINT) AS failed_records
FROM (SELECT count(*) AS n FROM (
        SELECT md5(concat_ws('||', name, region, country)), last_updated_epoch FROM valid
        GROUP BY ALL HAVING count(*) > 1))"""

def _pick(prefix: str) -> str:
    return f"CASE made WHEN 1 THEN {prefix}1 WHEN 2 THEN {prefix}2 WHEN 3 THEN {prefix}3 END"


# Each logged request resolved under the retry policy.
REST_FETCH_RETRY_SQL = f"""
WITH a AS (SELECT DISTINCT request_id, attempt, status_code, error, body FROM fetch_attempts
           WHERE attempt BETWEEN 1 AND 3),
p AS (SELECT request_id,
             {", ".join(
                 f"max(CASE WHEN attempt = {k} THEN 1 END) AS p{k}, "
                 f"max(CASE WHEN attempt = {k} THEN status_code END) AS s{k}, "
                 f"max(CASE WHEN attempt = {k} THEN error END) AS e{k}, "
                 f"max(CASE WHEN attempt = {k} THEN body END) AS b{k}"
                 for k in (1, 2, 3))}
      FROM a GROUP BY request_id),
o AS (SELECT r.request_id, p.*,
             CASE WHEN p.p1 IS NULL THEN 0
                  WHEN p.s1 IS NOT NULL AND p.s1 NOT IN (429, 500, 502, 503, 504) THEN 1
                  WHEN p.p2 IS NULL THEN 1
                  WHEN p.s2 IS NOT NULL AND p.s2 NOT IN (429, 500, 502, 503, 504) THEN 2
                  WHEN p.p3 IS NULL THEN 2 ELSE 3 END AS made
      FROM (SELECT DISTINCT request_id FROM fetch_requests) r LEFT JOIN p ON p.request_id = r.request_id),
f AS (SELECT request_id, made, {_pick("s")} AS st, {_pick("e")} AS er, {_pick("b")} AS bd FROM o)
SELECT request_id, CASE WHEN st = 200 THEN 'success' ELSE 'failed' END AS outcome,
       CAST(made AS INTEGER) AS attempts, CAST(st AS INTEGER) AS final_status,
       CASE WHEN st = 200 THEN bd END AS body,
       CASE WHEN st = 200 OR made = 0 THEN NULL WHEN st IS NULL THEN er ELSE 'HTTP ' || st END AS error,
       CAST(CASE made WHEN 2 THEN 1000 WHEN 3 THEN 2500 ELSE 0 END AS BIGINT) AS wait_ms
FROM f"""

# Payload rows stamped with batch, a fixed clock and the source name.
LINEAGE_STAMP_SQL = """
SELECT s.request_id, s.attempt, r.batch_id, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS ingestion_timestamp,
       'WeatherAPI' AS source_system
FROM (SELECT DISTINCT request_id, attempt FROM fetch_attempts
      WHERE status_code = 200 AND body IS NOT NULL AND body <> '') s
LEFT JOIN (SELECT DISTINCT ON (request_id) request_id, batch_id FROM fetch_requests) r USING (request_id)"""

# History requests: enabled locations times the first week of March 2025.
HISTORY_REQUESTS_SQL = """
SELECT location_id, 'history.json' AS endpoint, q, strftime(d, '%Y-%m-%d') AS dt
FROM weather_locations, range(DATE '2025-03-01', DATE '2025-03-08', INTERVAL 1 DAY) t(d)
WHERE enabled"""

# Three-day forecast requests per enabled location.
FORECAST_REQUESTS_SQL = """
SELECT location_id, 'forecast.json' AS endpoint, q, CAST(3 AS INTEGER) AS days FROM weather_locations WHERE enabled"""

ORACLE_SQL: dict[str, str] = {
    "lineage_stamp": LINEAGE_STAMP_SQL,
    "history_requests": HISTORY_REQUESTS_SQL,
    "forecast_requests": FORECAST_REQUESTS_SQL,
    "rest_fetch_retry": REST_FETCH_RETRY_SQL,
    "stream_fetch_outcomes": REST_FETCH_RETRY_SQL,
    "batch_slice": BATCH_SLICE_SQL,
    "silver_as_of_batch": SILVER_AS_OF_BATCH_SQL,
    "dq_uniqueness_check": DQ_UNIQUENESS_CHECK_SQL,
    # Stages whose result equals a one-shot query over all of bronze.
    "upsert_silver": SILVER_SQL,
    "resume_after_stop": SILVER_SQL,
    "stream_bronze_to_silver": SILVER_SQL,
    "model_gold": FACT_SQL,
    "incremental_daily_metrics": DAILY_METRICS_SQL,
    "stream_daily_metrics": DAILY_METRICS_SQL,
    "run_health": RUN_HEALTH_SQL,
    "dim_location_history": DIM_LOCATION_HISTORY_SQL,
    "temperature_anomalies": TEMPERATURE_ANOMALIES_SQL,
    "extreme_weather_days": EXTREME_WEATHER_DAYS_SQL,
    "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
    "location_name_collisions": LOCATION_NAME_COLLISIONS_SQL,
    "station_freshness": STATION_FRESHNESS_SQL,
    "fold_batches_to_silver": FOLD_BATCHES_TO_SILVER_SQL,
    "run_log_anomalies": RUN_LOG_ANOMALIES_SQL,
    "batch_reconciliation": BATCH_RECONCILIATION_SQL,
    "fetch_error_summary": FETCH_ERROR_SUMMARY_SQL,
    "surrogate_key": SURROGATE_KEY_SQL,
    "observation_times": OBSERVATION_TIMES_SQL,
    "heat_streaks": HEAT_STREAKS_SQL,
    "dry_spells": DRY_SPELLS_SQL,
    "rolling_7day_temperature": ROLLING_7DAY_TEMPERATURE_SQL,
    "condition_text_conflicts": CONDITION_TEXT_CONFLICTS_SQL,
    "rule_failure_summary": RULE_FAILURE_SUMMARY_SQL,
    "latest_batch": LATEST_BATCH_SQL,
    "json_source": JSON_SOURCE_SQL,
    "maintain_tables": MAINTAIN_TABLES_SQL,
    "validate_rules": VALIDATE_RULES_SQL,
    "clean_to_silver": SILVER_SQL,
    "quarantine_rows": QUARANTINE_SQL,
    "fact_observations": FACT_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "bronze_to_daily_metrics": DAILY_METRICS_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_condition": DIM_CONDITION_SQL,
    "temperature_trends": TEMPERATURE_TRENDS_SQL,
    "rain_wind_summary": RAIN_WIND_SUMMARY_SQL,
    "monthly_country_climate": MONTHLY_COUNTRY_CLIMATE_SQL,
    "top_gusts_by_country": TOP_GUSTS_BY_COUNTRY_SQL,
    "observation_gaps": OBSERVATION_GAPS_SQL,
    "dq_quarantine_check": DQ_QUARANTINE_CHECK_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "dq_trend": DQ_TREND_SQL,
    "table_growth_by_day": TABLE_GROWTH_BY_DAY_SQL,
    "compaction_plan": COMPACTION_PLAN_SQL,
    "retention_candidates": RETENTION_CANDIDATES_SQL,
    "current_requests": CURRENT_REQUESTS_SQL,
}
