"""A standing warehouse: runs, corrections and upkeep against tables built from nothing."""

import json
import math
import os
import statistics
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from nimbus.functions.times import utc_instant
from nimbus.plans import corrections, gold, neighbours, silver, stages
from nimbus.plans.weather import SILVER_COLUMNS
from nimbus.session import write_and_read
from nimbus.sources import fetch, fetcher
from nimbus.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def bronze(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "bronze_observations.parquet"))


@pytest.fixture
def new(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="nimbus-test-wh-"))


def _fill(wh, bronze):
    wh.replace_partitions(bronze, "bronze", ["batch_id"])
    stages.clean_stage(wh, wh.read("bronze"))
    stages.gold_stage(wh)


def _equals_rebuild(wh, clean):
    """Every layer is what building it from ``clean`` gives."""
    clean = write_and_read(clean, "clean")
    fact = gold.fact_from_silver(clean)
    for stored, built in (
        (stages.read_silver(wh), clean), (stages.read_fact(wh), fact), (stages.read_daily(wh), gold.daily_metrics(fact)),
        (wh.read("dim_location"), gold.dim_location(clean)),
    ):
        assert_same_rows(spark_rows(stored), spark_rows(built.select(*stored.columns)))


def test_run_adds_a_batch_and_can_be_repeated(new, bronze):
    last = bronze.agg(F.max("batch_id")).first()[0]
    _fill(new, bronze.where(F.col("batch_id") != last))
    landed = bronze.where(F.col("batch_id") == last).drop("batch_id")
    batch = stages.run_workflow(new, landed)
    assert batch != last and new.read("bronze").where(F.col("batch_id") == batch).count() == landed.count()
    renamed = F.when(F.col("batch_id") == last, batch).otherwise(F.col("batch_id"))
    everything = write_and_read(bronze.withColumn("batch_id", renamed), "renamed")
    _equals_rebuild(new, silver.silver_from_bronze(everything))
    rejected = silver.quarantine_rows(silver.flatten_bronze(everything)).count()
    assert new.read("quarantine").count() == rejected
    assert (new.read("dq_results").count(), new.read("pipeline_runs").count()) == (2, 1)

    tables = ("bronze", "silver", "fact", "quarantine", "daily_metrics")
    stored = lambda name: sorted(map(repr, spark_rows(new.read(name))))
    before = {name: stored(name) for name in tables}
    assert stages.run_workflow(new, landed, batch) == batch
    for name, rows in before.items():
        assert stored(name) == rows


def test_retracted_batches_leave_no_trace(new, bronze):
    _fill(new, bronze)
    batches = [r[0] for r in bronze.select("batch_id").distinct().orderBy(F.desc("batch_id")).collect()]
    faulty = new.spark.createDataFrame([(b,) for b in batches[::2]], "batch_id string")
    others = write_and_read(bronze.join(faulty, "batch_id", "left_anti"), "others")
    for _ in range(2):
        corrections.retract_batches(new, faulty)
        _equals_rebuild(new, silver.silver_from_bronze(others))
    assert new.read("bronze").count() == others.count()
    assert new.read("quarantine").count() == silver.quarantine_rows(silver.flatten_bronze(others)).count()


def test_corrected_places_get_one_key(new, bronze):
    # One place gets another region in its later readings, made up for the test.
    place, country, cut = bronze.where("location.country IS NOT NULL").groupBy("location.name", "location.country").agg(
        F.count("*").alias("n"), F.median("current.last_updated_epoch").alias("cut")
    ).orderBy(F.desc("n")).select("name", "country", "cut").first()
    same_place = (F.col("name") == place) & (F.col("country") == country)
    later = (F.col("location.name") == place) & (F.col("location.country") == country) & (F.col("current.last_updated_epoch") > cut)
    region = F.when(later, "Corrected").otherwise(F.col("location.region"))
    _fill(new, bronze.withColumn("location", F.when(F.col("location").isNotNull(), F.col("location").withField("region", region))))
    before = stages.read_silver(new)
    count, old = before.count(), corrections.corrected_places(before).where(same_place).first()
    assert old["current_region"] == "Corrected"
    corrections.rekey_places(new)
    clean = stages.read_silver(new)
    assert clean.count() == count and corrections.corrected_places(clean).isEmpty()
    _equals_rebuild(new, clean)
    assert {r["region"] for r in clean.where(same_place).collect()} == {"Corrected"}


def test_repaired_times_leave_quarantine(new, bronze):
    good = silver.silver_from_bronze(bronze).where("localtime RLIKE '^....-..-.. .?.:..$' AND localtime_epoch IS NOT NULL").select("batch_id", *[F.col(c) for c in ("name", "last_updated_epoch", "last_updated")]).limit(40).collect()
    keys = new.spark.createDataFrame([(r["name"], r["last_updated_epoch"], k) for k, r in enumerate(good)], "n string, e bigint, k int")
    match = (F.col("location.name") == F.col("n")) & (F.col("current.last_updated_epoch") == F.col("e"))
    # Update times lost or garbled on purpose.
    broken = F.when(F.col("k") % 2 == 0, F.lit(None)).when(F.col("k") % 2 == 1, "today").otherwise(F.col("current.last_updated"))
    damaged = bronze.join(keys, match, "left").withColumn(
        "current", F.when(F.col("current").isNotNull(), F.col("current").withField("last_updated", broken))
    ).drop("n", "e", "k")
    _fill(new, write_and_read(damaged, "damaged"))
    waiting = new.read("quarantine").count()
    repaired = corrections.repair_times(new)
    keys_back = {(r["name"], r["last_updated_epoch"]) for r in repaired.collect()}
    assert {(r["name"], r["last_updated_epoch"]) for r in good} <= keys_back
    stored = {(r["name"], r["last_updated_epoch"]): r["last_updated"] for r in stages.read_silver(new).collect()}
    pad = lambda text: text if len(text) == 16 else text.replace(" ", " 0")
    same = [stored[r["name"], r["last_updated_epoch"]] == pad(r["last_updated"]) for r in good]
    assert sum(same) >= 0.9 * len(same)  # some readings state another time than their own clocks
    assert waiting - new.read("quarantine").count() == repaired.distinct().count() > 0
    assert corrections.repair_times(new).isEmpty()
    _equals_rebuild(new, stages.read_silver(new).select(*SILVER_COLUMNS))


def test_rejected_new_and_retyped_fields_come_out_whole(new, data_dir):
    replies = new.spark.read.parquet(os.path.join(data_dir, "sf0.001", "recorded_replies.parquet"))
    body = json.loads(replies.where("endpoint = 'current.json' AND status_code = 200 AND body LIKE '{%}'").first()["body"])

    def land(batch, **fields):
        payload = json.dumps({**body, "current": {**body["current"], **fields}})
        rows = new.spark.createDataFrame([(payload,)], "json_str string")
        stages.bronze_stage(new, rows, batch, utc_instant("2025-04-01 00:00:00"))
        stages.clean_stage(new, new.read("bronze").where(F.col("batch_id") == batch))

    land("a", humidity=-5, temp_c=10)
    assert stages.read_silver(new).count() == 0 and new.read("quarantine").count() == 1
    land("b", temp_c=10, last_updated_epoch=1)
    land("c", temp_c=11.5, last_updated_epoch=2, **{"pm2.5": 3})
    assert {r["temp_celsius"] for r in stages.read_silver(new).collect()} == {10.0, 11.5}
    found = new.read("bronze").select("batch_id", "current.temp_c", F.col("current").getField("pm2.5").alias("pm"))
    assert {tuple(r) for r in found.collect()} == {("a", 10.0, None), ("b", 10.0, None), ("c", 11.5, 3)}


def test_compaction_and_retention(new):
    rows = new.spark.range(90).withColumn("day", F.col("id") % 3)
    new.now = utc_instant("2025-03-01 00:00:00")
    new.overwrite(rows.where("day < 2").repartition(3), "t", ["day"])
    new.append(rows.where("day = 2").coalesce(1), "t", ["day"])
    old, alone = new.read("t"), {r["path"] for r in new.live_files("t").where("partition_value = 'day=2'").collect()}
    assert new.compact("t") == 6 and new.compact("t") == 0
    live = {r["path"]: r["partition_value"] for r in new.live_files("t").collect()}
    assert alone < set(live) and sorted(live.values()) == ["day=0", "day=1", "day=2"]
    assert sorted(old.collect()) == sorted(new.read("t").collect())  # a reader that began earlier is not disturbed

    at = lambda time: utc_instant(f"2025-03-08 {time}")
    assert new.delete_expired("t", at("00:00:00"), dry_run=False).isEmpty()
    assert new.delete_expired("t", at("00:00:01")).count() == 6
    listed = new.files("t").where("path IS NOT NULL")
    assert new.on_disk("t", listed).where("found").count() == 9
    other = Warehouse(new.spark, new.root)
    assert other.delete_expired("t", at("00:00:01"), dry_run=False).isEmpty()  # not its own files
    assert new.delete_expired("t", at("00:00:01"), dry_run=False).count() == 6
    assert new.on_disk("t", listed).where("found").count() == 3 and new.read("t").count() == 90


def test_neighbours_equal_all_pairs(spark):
    spots = [("a", 0.0, 179.9), ("b", 1.0, -179.5), ("c", 89.0, 10.0), ("d", 89.5, -170.0), ("e", 3.0, 178.0), ("f", -50.0, 5.0)]
    spots += [(f"p{i}", -60 + i * 7.3 % 120, -180 + i * 37.7 % 360) for i in range(80)]

    def km(a, b):
        (p, q), (r, s) = (tuple(map(math.radians, x[1:])) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    near = {a[0]: [b[0] for b in spots if b != a and km(a, b) <= 500] for a in spots}
    assert "b" in near["a"] and "d" in near["c"]
    day = date(2025, 1, 1)
    heat = {s[0]: float(i * 31 % 17) for i, s in enumerate(spots)} | {"e": float("nan")}
    daily = spark.createDataFrame([(k, day, t) for k, t in heat.items()], "location_key string, observation_date date, max_temp_celsius double")
    places = spark.createDataFrame(spots, "location_key string, latitude double, longitude double")
    expected = {}
    for key, others in near.items():
        values = [heat[o] for o in others if o != "e"]
        if values and key != "e":
            expected[key] = (len(values), statistics.median(values))
    rows = neighbours.compare_with_neighbours(daily, places, 500.0).collect()
    assert {r["location_key"]: (r["neighbours"], r["neighbour_median"]) for r in rows} == expected


def test_recorded_replies_answer_the_fetcher(spark):
    requests = spark.createDataFrame(
        [(1, "current.json", "x", None), (2, "history.json", "x", "2025-03-01"), (3, "current.json", "gone", None), (4, "current.json", "no", None)],
        "request_id bigint, endpoint string, q string, dt string",
    )
    day = '{"location": {"name": "X", "country": "%s"}, "forecast": {"forecastday": [{"date": "2025-03-01", "day": {"maxtemp_c": 7}}]}}'
    replies = spark.createDataFrame(
        [
            ("current.json", "x", "", 1, None, "timeout", None), ("current.json", "x", "", 2, 503, None, "busy"),
            ("current.json", "x", "", 3, 200, None, "{}"), ("current.json", "x", "", 3, 200, None, "{}"),
            ("current.json", "x", "", 4, 200, None, "late"), ("history.json", "x", "2025-03-01", 1, 200, None, day % "Y"),
            ("current.json", "no", "", 1, 403, None, "denied"), ("current.json", "no", "", 2, 200, None, "{}"),
        ],
        "endpoint string, q string, dt string, attempt int, status_code int, error string, body string",
    )
    log = fetcher.replay_requests(requests, replies)
    found = sorted(log.select("request_id", "attempt", "status_code", "error", "body").collect(), key=lambda r: r[:2])
    assert [tuple(r) for r in found] == [
        (1, 1, None, "timeout", None), (1, 2, 503, None, "busy"), (1, 3, 200, None, "{}"), (2, 1, 200, None, day % "Y"),
        (3, 1, None, None, None), (3, 2, None, None, None), (3, 3, None, None, None), (4, 1, 403, None, "denied"),
    ]
    for country, outcome in (("Y", ("filled", 7.0)), ("Z", ("other_place", None))):
        asked = requests.where("request_id = 2").selectExpr(
            "*", "5L AS location_id", "'X' AS name", f"'{country}' AS country", "DATE'2025-03-01' AS observation_date"
        )
        row = fetch.filled_days(asked, log).first()
        assert (row["outcome"], row["maxtemp_c"]) == outcome
