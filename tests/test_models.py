"""Models read stored rows, so what they learn from is computed once."""

from pyspark.sql import functions as F

from nimbus.plans import models


def _counted(rows, seen):
    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return rows.mapInPandas(count, rows.schema)


def test_days_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)
    daily = spark.range(40).select(
        F.format_string("p%d", F.col("id") % 2).alias("location_key"),
        F.date_add(F.lit("2025-03-01").cast("date"), F.floor(F.col("id") / 2).cast("int")).alias("observation_date"),
        (F.col("id") % 7).cast("double").alias("max_temp_celsius"), (F.col("id") % 5).cast("double").alias("avg_temp_celsius"),
    )
    predicted = models.predict_next_day_max(_counted(daily, seen), "2025-03-15")
    assert predicted.count() == 12
    assert seen.value == 40


def test_measures_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.range(60).select(
        F.lit("p").alias("name"), F.col("id").alias("last_updated_epoch"), (F.col("id") % 2).alias("condition_code"),
        *[(F.col("id") % 2 * 10).cast("double").alias(c) for c in models.CONDITION_FEATURES],
    )
    predicted = models.predict_condition(_counted(rows, seen), 40)
    assert predicted.where(F.col("predicted_code") == F.col("last_updated_epoch") % 2).count() == 20
    assert seen.value == 60
