"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the source tables as ``<name>.parquet``. Each job states in
its docstring what it computes. Jobs that only read are single lazy plans;
jobs that maintain tables write them under the session's scratch root (see
:mod:`nimbus.session`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.times import utc_date, utc_instant, wall_date, wall_timestamp
from nimbus.operators import changes, components, sample
from nimbus.operators.upsert import upsert
from nimbus.plans import analytics, approx, audit, drift, gold, incremental, maintenance, models, silver, stages
from nimbus.sources import fetch, json_schema, landing
from nimbus.plans.weather import FACT_KEY, SILVER_COLUMNS, SILVER_KEY
from nimbus.session import new_folder, write_and_read
from nimbus.sources.warehouse import Warehouse
from nimbus.sources.tables import read_table, table_path
from nimbus.streaming import stages as streams


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_observations")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_from_bronze(_bronze(spark, folder))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return gold.fact_from_silver(_silver(spark, folder))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return gold.daily_metrics(_fact(spark, folder))


# -- bronze to silver -------------------------------------------------------

def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row as the 37 silver columns, exact repeats included."""
    return silver.flatten_bronze(_bronze(spark, folder))


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every flattened bronze row with the sorted names of the rules it breaks."""
    return silver.validate(silver.flatten_bronze(_bronze(spark, folder)))


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened bronze rows passing all 35 rules; repeats kept."""
    return silver.valid_rows(silver.flatten_bronze(_bronze(spark, folder)))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flattened rows failing any rule, with the rules they break."""
    return silver.quarantine_rows(silver.flatten_bronze(_bronze(spark, folder)))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows staged per batch: one row per (batch_id, name, last_updated_epoch)."""
    return silver.dedup_batch(silver.valid_rows(silver.flatten_bronze(_bronze(spark, folder))))


def silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from all of bronze as one read-only plan."""
    return _silver(spark, folder)


# -- silver to gold ---------------------------------------------------------

def fact_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The 29-column observation fact over silver from all of bronze."""
    return _fact(spark, folder)


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rolled up to 17 daily measures per location and local day."""
    return _daily(spark, folder)


def bronze_to_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather metrics straight from bronze in one read-only plan."""
    return _daily(spark, folder)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension: one row per key with its latest attributes."""
    return gold.dim_location(_silver(spark, folder))


def dim_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Condition dimension: one row per code with its latest text."""
    return gold.dim_condition(_silver(spark, folder))


# -- cut-off states ---------------------------------------------------------

# Split point used to show a table's change between two states: bronze rows
# ingested before 2025-02-15 00:00:00 UTC form the earlier state.
DEFAULT_CUTOFF_EPOCH = 1_739_577_600
# Instant the freshness report is computed for: 2025-04-01 00:00 UTC.
DEFAULT_AS_OF_EPOCH = 1_743_465_600


def _bronze_before(spark: SparkSession, folder: str, cutoff_epoch: int = DEFAULT_CUTOFF_EPOCH) -> DataFrame:
    return _bronze(spark, folder).filter(F.unix_seconds("ingestion_timestamp") < cutoff_epoch)


def _bronze_from(spark: SparkSession, folder: str, cutoff_epoch: int = DEFAULT_CUTOFF_EPOCH) -> DataFrame:
    return _bronze(spark, folder).filter(~(F.unix_seconds("ingestion_timestamp") < cutoff_epoch))


# -- analytics --------------------------------------------------------------

def temperature_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Daily average, minimum and maximum temperature per city."""
    s = _silver(spark, folder)
    return analytics.temperature_trends(gold.daily_metrics(gold.fact_from_silver(s)), gold.dim_location(s))


def rain_wind_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative rain, peak wind and rainy days per city over the whole period."""
    s = _silver(spark, folder)
    return analytics.rain_wind_summary(gold.daily_metrics(gold.fact_from_silver(s)), gold.dim_location(s))


def rolling_7day_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day rolling mean of daily mean temperature per location."""
    return analytics.rolling_7day_temperature(_daily(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Location-days three or more standard deviations from the location mean."""
    return analytics.temperature_anomalies(_daily(spark, folder))


def heat_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive days reaching 30 °C."""
    return analytics.heat_streaks(_daily(spark, folder))


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of five or more consecutive observed days without precipitation."""
    return analytics.dry_spells(_daily(spark, folder))


def monthly_country_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate summary per country."""
    return analytics.monthly_country_climate(_silver(spark, folder))


def top_gusts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The five strongest gusts observed in each country."""
    return analytics.top_gusts_by_country(_silver(spark, folder))


def extreme_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with strong gusts or heavy rain, per country."""
    s = _silver(spark, folder)
    return analytics.extreme_weather_days(gold.daily_metrics(gold.fact_from_silver(s)), gold.dim_location(s))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps over six hours between consecutive observations of a location."""
    return analytics.observation_gaps(_fact(spark, folder))


def station_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Last observation and staleness of every enabled poll-list location."""
    locs = read_table(spark, folder, "weather_locations")
    return analytics.station_freshness(locs, _silver(spark, folder), DEFAULT_AS_OF_EPOCH)


def dim_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Region and time-zone history of each place as epoch validity ranges."""
    return analytics.dim_location_history(_silver(spark, folder))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return silver.valid_rows(silver.flatten_bronze(_bronze(spark, folder)))


def location_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Place names shared by several (region, country) pairs."""
    return analytics.location_name_collisions(_valid(spark, folder))


def condition_text_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Condition codes reported with more than one text."""
    return analytics.condition_text_conflicts(_valid(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Silver keys whose valid readings disagree across polls."""
    return analytics.conflicting_duplicates(_valid(spark, folder))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Location key of every distinct place named in bronze."""
    return analytics.surrogate_keys(_bronze(spark, folder))


def observation_times(spark: SparkSession, folder: str) -> DataFrame:
    """Observation date and wall-clock timestamp of each bronze reading."""
    b = _bronze(spark, folder).filter(F.col("current").isNotNull())
    lu = F.col("current.last_updated")
    return b.select(
        "batch_id",
        lu.alias("last_updated"),
        F.col("current.last_updated_epoch").alias("last_updated_epoch"),
        wall_date(lu).alias("observation_date"),
        wall_timestamp(lu).alias("observation_timestamp"),
    )


# -- audits -----------------------------------------------------------------

def _quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return silver.quarantine_rows(silver.flatten_bronze(_bronze(spark, folder)))


def dq_quarantine_check(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine-volume check for every bronze batch."""
    b = _bronze(spark, folder)
    return audit.quarantine_check(audit.batches(b), audit.quarantine_counts(_quarantine(spark, folder)))


def dq_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key-uniqueness check over the fact projection of valid rows, undeduplicated."""
    return audit.uniqueness_check(gold.fact_keys(_valid(spark, folder)))


def rule_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per batch and broken rule."""
    return audit.rule_failure_summary(_quarantine(spark, folder), [r.name for r in silver.ALL_RULES])


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings landed more than three hours after they were taken, per batch."""
    return audit.late_arrival_report(_bronze(spark, folder))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Latest logged run, quarantine count and latency per logged batch."""
    return audit.run_health(
        read_table(spark, folder, "run_log"), read_table(spark, folder, "check_log"), _bronze(spark, folder)
    )


def run_log_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious run-log entries and batches never logged."""
    return audit.run_log_anomalies(read_table(spark, folder, "run_log"), audit.batches(_bronze(spark, folder)))


def dq_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs, failures and flagged records of each logged quality check."""
    return audit.dq_trend(read_table(spark, folder, "check_log"))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Received, distinct, valid, quarantined and still-owned rows per batch."""
    flat = silver.flatten_bronze(_bronze(spark, folder))
    checked = silver.validate(flat.distinct())
    return audit.batch_reconciliation(flat, checked, silver.latest_per_key(silver.valid_rows(flat)))


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently ingested bronze batch with its row count."""
    return audit.latest_batch(_bronze(spark, folder))


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received per batch and the silver and fact rows it owns now."""
    b = _bronze(spark, folder)
    s = silver.silver_from_bronze(b)
    return audit.run_metrics(b, s, gold.fact_from_silver(s))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine-volume and fact-uniqueness checks for every batch."""
    b = _bronze(spark, folder)
    fact = gold.fact_from_silver(silver.silver_from_bronze(b))
    dups = audit.duplicated_key_count(fact).first()["failed_records"]
    counts = audit.quarantine_counts(_quarantine(spark, folder))
    return audit.dq_report(audit.quarantine_check(audit.batches(b), counts), dups)


def batch_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest-ingested batch's rows, flattened (exact repeats kept)."""
    b = _bronze(spark, folder)
    first = audit.batch_order_first(b)
    if first is None:
        return silver.flatten_bronze(b.limit(0))
    return silver.flatten_bronze(b.filter(F.col("batch_id") == F.lit(first)))


def fold_batches_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver size after applying each batch in ingestion order."""
    b = _bronze(spark, folder)
    return audit.fold_sizes(audit.batch_order(b), _valid(spark, folder))


def silver_as_of_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as it stood right after the middle batch (in ingestion order)."""
    b = _bronze(spark, folder)
    return silver.silver_from_bronze(audit.bronze_through_middle_batch(b))


# -- merges, change sets and writing stages ---------------------------------

def _silver_before(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_from_bronze(_bronze_before(spark, folder))


def change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level changes of silver between the cut-off state and the full state."""
    return changes.change_set(_silver_before(spark, folder), _silver(spark, folder), SILVER_KEY)


def incremental_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics refreshed from silver's change set, touched groups only."""
    before = _silver_before(spark, folder)
    fact_before = gold.fact_from_silver(before)
    daily_before = gold.daily_metrics(fact_before)
    delta = changes.change_set(before, _silver(spark, folder), SILVER_KEY)
    fact_after = incremental.apply_changes_to_fact(fact_before, delta)
    return incremental.refresh_daily(daily_before, fact_after, delta)


def _upserted_fact(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    target = gold.fact_from_silver(_silver_before(spark, folder))
    staged = _fact(spark, folder)
    return upsert(target, staged, FACT_KEY, check=check)


def orphan_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merged fact rows whose location key is missing from the rebuilt dimension."""
    return analytics.orphan_fact_rows(_upserted_fact(spark, folder), gold.dim_location(_silver(spark, folder)))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_folder(spark, label))


def upsert_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the early batches, merged with silver of the later ones.

    Writes the early silver, then replaces only the day partitions the later
    rows touch; fails when the staged rows repeat a key.
    """
    wh = _warehouse(spark, "upsert-silver")
    stages.clean_stage(wh, _bronze_before(spark, folder))
    staged = silver.silver_from_bronze(_bronze_from(spark, folder))
    stages.merge_partitions(wh, "silver", staged, list(SILVER_KEY), "last_updated_epoch")
    return stages.read_silver(wh)


def upsert_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The early fact merged with the fact of all of bronze, by fact key."""
    wh = _warehouse(spark, "upsert-fact")
    # Stored first, since checking its keys and writing the table read it twice.
    before = write_and_read(gold.fact_from_silver(_silver_before(spark, folder)), "fact-before")
    stages.merge_partitions(wh, "fact", before, list(FACT_KEY), "observation_epoch")
    stages.merge_partitions(wh, "fact", _fact(spark, folder), list(FACT_KEY), "observation_epoch")
    return stages.read_fact(wh)


def clean_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run the clean stage over all of bronze and return the silver table."""
    wh = _warehouse(spark, "clean")
    stages.clean_stage(wh, _bronze(spark, folder))
    return stages.read_silver(wh)


def model_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run clean and model stages and return the observation fact."""
    wh = _warehouse(spark, "gold")
    stages.clean_stage(wh, _bronze(spark, folder))
    stages.gold_stage(wh)
    return stages.read_fact(wh)


def audit_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run clean, model and audit stages; return the latest batch's check rows."""
    wh = _warehouse(spark, "audit")
    b = _bronze(spark, folder)
    stages.clean_stage(wh, b)
    stages.gold_stage(wh)
    rows = stages.audit_stage(wh, b)
    if rows is None:
        return spark.createDataFrame([], audit.CHECK_ROW_SCHEMA)
    return rows.select("check_name", "target_table", "status", "failed_records", "execution_timestamp", "batch_id")


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Clean batch by batch, stop after half the batches, restart to the end."""
    wh = _warehouse(spark, "resume")
    b = _bronze(spark, folder)
    n = audit.batch_order(b).count()
    stages.run_batches(wh, b, max_batches=n // 2)
    stages.run_batches(wh, b)
    return stages.read_silver(wh)


# -- fetch log, request sets and landing ------------------------------------

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_requests")


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts")


# Date range of the history request set, inclusive.
HISTORY_FIRST_DAY = "2025-03-01"
HISTORY_LAST_DAY = "2025-03-07"
# Clock stamped on landed rows by the lineage job, 2025-04-01 00:00:00 UTC.
LINEAGE_CLOCK = "2025-04-01 00:00:00"


def rest_fetch_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request resolved into its outcome under the retry policy."""
    return fetch.request_outcomes(_requests(spark, folder), _attempts(spark, folder))


def fetch_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, retries, attempts and failures per endpoint and final status."""
    return fetch.fetch_error_summary(_requests(spark, folder), _attempts(spark, folder))


def current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Current-conditions request set: one per enabled location."""
    return fetch.current_requests(read_table(spark, folder, "weather_locations"))


def history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """History request set: one per enabled location and day of the range."""
    return fetch.history_requests(read_table(spark, folder, "weather_locations"), HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast request set: one three-day forecast per enabled location."""
    return fetch.forecast_requests(read_table(spark, folder, "weather_locations"))


def json_source(spark: SparkSession, folder: str) -> DataFrame:
    """Successful reply bodies as a one-column JSON source."""
    return fetch.json_source(_attempts(spark, folder))


def json_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf paths of all current-conditions payloads with widened types."""
    payloads = fetch.current_payloads(_requests(spark, folder), _attempts(spark, folder))
    return json_schema.infer_leaf_types(json_schema.leaf_values(payloads))


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed payload rows stamped with batch id, ingestion time and source."""
    src = fetch.json_source(_attempts(spark, folder))
    parsed = landing.parse_current(src, "json_str")
    req = fetch.distinct_requests(_requests(spark, folder)).select("request_id", "batch_id")
    stamped = landing.stamp_lineage(
        parsed.join(req.withColumnRenamed("batch_id", "__b"), "request_id", "left"),
        F.col("__b"),
        utc_instant(LINEAGE_CLOCK),
    )
    return stamped.select("request_id", "attempt", "batch_id", "ingestion_timestamp", "source_system")


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.land_bronze(_requests(spark, folder), _attempts(spark, folder))


def append_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Landed batches appended one by one with drifting schemas, read back as one."""
    wh = _warehouse(spark, "evolving")
    landing.append_batches(wh, "bronze_evolving", _landed(spark, folder))
    t = wh.read("bronze_evolving")
    cur = t.schema["current"].dataType
    names = cur.fieldNames()

    def leaf(name):
        return F.col(f"current.{name}").cast("double") if name in names else F.lit(None).cast("double")

    aq = (
        F.col("current.air_quality.pm2_5").cast("double")
        if "air_quality" in names and "pm2_5" in cur["air_quality"].dataType.fieldNames()
        else F.lit(None).cast("double")
    )
    return t.select(
        "request_id", "batch_id", leaf("humidity").alias("humidity"), leaf("precip_mm").alias("precip_mm"),
        aq.alias("air_quality_pm2_5"), leaf("wetbulb_c").alias("wetbulb_c"),
    )


def _forecast_days(spark: SparkSession, folder: str, endpoint: str, table: str) -> DataFrame:
    wh = _warehouse(spark, table)
    replies = fetch.successful_replies(_requests(spark, folder), _attempts(spark, folder), endpoint)
    wh.replace_partitions(replies.select("request_id", "batch_id", "requested_at", "body"), table, ["batch_id"])
    return fetch.forecast_days(wh.read(table))


def land_history(spark: SparkSession, folder: str) -> DataFrame:
    """History replies kept whole in bronze, landed as one row per requested day."""
    return fetch.history_rows(_forecast_days(spark, folder, fetch.HISTORY, "bronze_history"))


def land_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast replies kept whole in bronze, landed as one row per forecast day."""
    return fetch.forecast_rows(_forecast_days(spark, folder, fetch.FORECAST, "bronze_forecast"))


def forecast_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast skill for daily maximum temperature by lead time."""
    days = _forecast_days(spark, folder, fetch.FORECAST, "bronze_forecast")
    with_lead = days.withColumn(
        "lead_days", F.datediff("forecast_date", utc_date("requested_at")).cast("int")
    )
    return fetch.forecast_skill(fetch.compare_with_observed(with_lead, _daily(spark, folder)))


def history_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """History daily maxima compared with observed daily maxima."""
    days = _forecast_days(spark, folder, fetch.HISTORY, "bronze_history")
    pairs = fetch.compare_with_observed(days, _daily(spark, folder))
    return pairs.select(
        "request_id", "location_key", "forecast_date",
        F.col("maxtemp_c").alias("history_max"),
        F.col("max_temp_celsius").alias("observed_max"),
        (F.col("maxtemp_c") - F.col("max_temp_celsius")).alias("diff"),
    )


def raw_to_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Land the fetch log as bronze, clean, model, and return the daily rollup."""
    wh = _warehouse(spark, "raw")
    wh.replace_partitions(stages.with_landing_day(_landed(spark, folder).drop("request_id")), "bronze", [stages.LANDED])
    stages.clean_stage(wh, wh.read("bronze"))
    stages.gold_stage(wh)
    return wh.read("daily_metrics")


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields added, removed or retyped in payloads from one batch to the next."""
    req = fetch.distinct_requests(_requests(spark, folder))
    payloads = fetch.current_payloads(_requests(spark, folder), _attempts(spark, folder))
    types = json_schema.infer_batch_types(payloads.withColumn("pid", F.struct("batch_id", "request_id", "attempt")))
    return drift.schema_drift(write_and_read(types, "batch-types"), req)


def alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Request texts grouped by the places their replies resolve to."""
    landed = _landed(spark, folder).filter(F.col("location.name").isNotNull())
    req = fetch.distinct_requests(_requests(spark, folder)).select("request_id", "q")
    edges = landed.join(req, "request_id").select(
        "q",
        F.to_json(F.struct("location.name", "location.region", "location.country")).alias("place"),
    ).distinct()
    comp = components.bipartite_components(edges, "q", "place")
    places = edges.groupBy("q").agg(F.count(F.lit(1)).alias("places"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return places.join(comp, "q").join(sizes, "component").select(
        "q", "places", F.col("component").alias("group_q"), "group_size"
    )


# -- maintenance ------------------------------------------------------------

# Instant the maintenance plans are made for: 2025-04-01 00:00:00 UTC.
MAINTENANCE_AS_OF = "2025-04-01 00:00:00"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_files")


def maintain_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Live, compactable and stale files per maintained table."""
    return maintenance.maintenance_summary(_files(spark, folder), MAINTENANCE_AS_OF)


def retention_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Retired files past the 168-hour retention (a dry-run listing)."""
    return maintenance.retention_candidates(_files(spark, folder), MAINTENANCE_AS_OF)


def compaction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions with two or more small live files and the files to write."""
    return maintenance.compaction_plan(_files(spark, folder))


def table_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and rows added per table and UTC day."""
    return maintenance.table_growth_by_day(_files(spark, folder))


# -- approximate summaries, sampling and models -----------------------------

def approx_distinct_places_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct places with valid readings per local day."""
    return approx.distinct_places_per_day(_valid(spark, folder))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate temperature percentiles per country."""
    return approx.temperature_quantiles(_silver(spark, folder))


def approx_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 places with most bronze rows."""
    return approx.top_places(_bronze(spark, folder))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th-percentile ingestion lag per batch."""
    return approx.ingest_lag_quantiles(_bronze(spark, folder))


# Seed of the review sample; the same seed draws the same rows.
SAMPLE_SEED = 20250401


def sample_quarantine_per_rule(spark: SparkSession, folder: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to 20 quarantined rows per broken rule, drawn uniformly with a seed."""
    q = _quarantine(spark, folder)
    names = sorted(r.name for r in silver.ALL_RULES)
    flags = q.select(
        *SILVER_COLUMNS,
        *[F.array_contains("failed_rules", n).alias(f"r{i}") for i, n in enumerate(names)],
    )
    long = flags.unpivot(SILVER_COLUMNS, [f"r{i}" for i in range(len(names))], "__rule", "__hit").filter("__hit")
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.substring("__rule", 2, 10).cast("int") + 1)
    per_rule = long.select(label.alias("rule"), *SILVER_COLUMNS)
    return sample.sample_per_group(per_rule, "rule", 20, seed, SILVER_COLUMNS)


# Models train on days before 2025-03-15 and score the rest.
MODEL_SPLIT_DAY = "2025-03-15"
MODEL_SPLIT_EPOCH = 1_741_996_800


def next_day_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted daily maximum temperature from the three previous days."""
    return models.predict_next_day_max(_daily(spark, folder), MODEL_SPLIT_DAY)


def condition_from_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted condition code of later silver rows from their measures."""
    return models.predict_condition(_silver(spark, folder), MODEL_SPLIT_EPOCH)


# -- streaming --------------------------------------------------------------

def _bronze_stream(spark: SparkSession, folder: str, **limit: int | None) -> DataFrame:
    path = table_path(folder, "bronze_observations")
    return streams.read_stream(spark, path, spark.read.parquet(path).schema, **limit)


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze through quarantine and the silver upsert; return silver."""
    wh = _warehouse(spark, "stream-silver")
    streams.silver_stream(_bronze_stream(spark, folder, max_bytes_per_trigger=None), wh, streams.checkpoint_dir(wh, "silver"))
    return stages.read_silver(wh)


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze while keeping silver, the fact and daily metrics current."""
    wh = _warehouse(spark, "stream-daily")
    streams.daily_stream(_bronze_stream(spark, folder, max_bytes_per_trigger=None), wh, streams.checkpoint_dir(wh, "daily"))
    return stages.read_daily(wh)


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running received and quarantined counts per batch over streamed bronze."""
    wh = _warehouse(spark, "stream-quarantine")
    streams.quarantine_count_stream(_bronze_stream(spark, folder), wh, streams.checkpoint_dir(wh, "quarantine"))
    return streams.quarantine_counts(wh)


def stream_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcomes kept current as attempt rows stream in, in any order."""
    wh = _warehouse(spark, "stream-fetch")
    path = table_path(folder, "fetch_attempts")
    stream = streams.read_stream(spark, path, spark.read.parquet(path).schema)
    requests = _requests(spark, folder)
    streams.attempt_stream(stream, requests, wh, streams.checkpoint_dir(wh, "attempts"))
    return fetch.request_outcomes(requests, wh.read("attempts").drop("epoch"))


def stream_hourly_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature windows per place with a two-hour watermark."""
    wh = _warehouse(spark, "stream-hourly")
    out = wh.path("hourly")
    streams.write_append(streams.hourly_windows(_bronze_stream(spark, folder)), out, streams.checkpoint_dir(wh, "hourly"))
    return spark.read.parquet(out)


def land_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Successful current-conditions replies landed as bronze rows."""
    return _landed(spark, folder)
