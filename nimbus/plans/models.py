"""Learned predictors on the gold tables, trained with Spark ML.

Both models train and score as distributed Spark ML pipelines; features are
built with window functions and built-in expressions only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.session import write_and_read


def _finite(c):
    return F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col(c))


def next_day_features(daily: DataFrame, train_before: str) -> DataFrame:
    """Per location-day: the three previous days' maxima and means, when all
    three previous calendar days have daily rows, plus the location's mean
    maximum over the training period (so features use earlier rows only)."""
    d = daily.filter(F.col("observation_date").isNotNull()).select(
        "location_key", "observation_date", "max_temp_celsius", "avg_temp_celsius"
    )
    w = Window.partitionBy("location_key").orderBy("observation_date")
    feats = d
    for k in (1, 2, 3):
        feats = feats.withColumn(f"date{k}", F.lag("observation_date", k).over(w))
        feats = feats.withColumn(f"max{k}", F.lag(_finite("max_temp_celsius"), k).over(w))
        feats = feats.withColumn(f"avg{k}", F.lag(_finite("avg_temp_celsius"), k).over(w))
    consecutive = F.lit(True)
    for k in (1, 2, 3):
        consecutive = consecutive & (F.datediff("observation_date", f"date{k}") == k)
    feats = feats.filter(F.coalesce(consecutive, F.lit(False)))
    train_mean = d.filter(F.col("observation_date") < F.to_date(F.lit(train_before))).groupBy("location_key").agg(
        F.avg(_finite("max_temp_celsius")).alias("loc_mean")
    )
    global_mean = F.avg("loc_mean").over(Window.partitionBy())
    feats = feats.join(train_mean, "location_key", "left")
    fallback = F.coalesce(F.col("loc_mean"), F.col("max1"), F.col("avg1"), F.lit(0.0))
    cols = []
    for k in (1, 2, 3):
        cols.append(F.coalesce(F.col(f"max{k}"), fallback).alias(f"f_max{k}"))
        cols.append(F.coalesce(F.col(f"avg{k}"), fallback).alias(f"f_avg{k}"))
    del global_mean
    return feats.select(
        "location_key", "observation_date", "max_temp_celsius", *cols, fallback.alias("f_loc_mean")
    )


def predict_next_day_max(daily: DataFrame, train_before: str) -> DataFrame:
    """Linear model of a day's maximum from the three days before it.

    Trains on days before ``train_before``; scores days on or after it.
    """
    # Stored first: the features read the days twice, the fit and the prediction read the features.
    daily = write_and_read(daily.select("location_key", "observation_date", "max_temp_celsius", "avg_temp_celsius"), "days")
    feats = write_and_read(next_day_features(daily, train_before), "features")
    names = [c for c in feats.columns if c.startswith("f_")]
    cut = F.to_date(F.lit(train_before))
    train = feats.filter((F.col("observation_date") < cut)).filter(
        F.col("max_temp_celsius").isNotNull() & ~F.isnan("max_temp_celsius")
    )
    score = feats.filter(F.col("observation_date") >= cut)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="max_temp_celsius", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    return model.transform(score).select(
        "location_key", "observation_date", F.col("prediction").alias("predicted_max_temp")
    )


CONDITION_FEATURES = ["cloud", "humidity", "precipitation_mm", "temp_celsius", "visibility"]


def predict_condition(silver: DataFrame, train_before_epoch: int, seed: int = 7) -> DataFrame:
    """Random-forest classifier of the condition code from five measures.

    Trains on rows observed before ``train_before_epoch`` and predicts the
    rest, each from that row's measures only.
    """
    prepared = silver.select(
        "name", "last_updated_epoch", F.col("condition_code").cast("string").alias("label_code"),
        *[F.coalesce(_finite(c).cast("double"), F.lit(0.0)).alias(c) for c in CONDITION_FEATURES],
    )
    # Stored first: labels, splits and trees each read the rows, and so does the prediction.
    prepared = write_and_read(prepared, "measures")
    train = prepared.filter(F.col("last_updated_epoch") < train_before_epoch)
    score = prepared.filter(F.col("last_updated_epoch") >= train_before_epoch)
    indexer = StringIndexer(inputCol="label_code", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=CONDITION_FEATURES, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=10, seed=seed)
    fitted = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    out = back.transform(fitted.transform(score))
    return out.select("name", "last_updated_epoch", F.col("predicted_label").cast("bigint").alias("predicted_code"))
