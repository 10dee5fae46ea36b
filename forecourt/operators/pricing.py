"""A list-price model learnt from car attributes with Spark MLlib.

Features: model, bodywork, category, transmission and engine (indexed and
one-hot encoded, unseen or NULL values get their own slot), engine volume
and production year (NULLs imputed with the median, plus a flag). The label
is the logarithm of the price, so errors are relative, and a gradient-boosted
tree ensemble is fitted. Training is distributed: each boosting round is a
pass over the partitioned training rows, and more cars mean more partitions,
not larger ones.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import ordered_scan
from .versions import latest_profiles

CATEGORICAL = ("model", "bodywork", "category", "transmission", "engine")
NUMERIC = ("engine_volume", "year")

# Encoded features (cars times columns, one for each label) that one task trains on. The trees keep
# four bytes for each, and every pass reads them up to three times: about 260 MB a task.
TRAIN_FEATURES_PER_TASK = 20_000_000


def price_features(profiles: DataFrame) -> DataFrame:
    """Current profiles of usable cars (price above 0, model known) with feature columns."""
    cur = latest_profiles(profiles).where((F.col("price") > 0) & F.col("model").isNotNull())
    # Labels are prefixed so that an empty text value still names its own category.
    return cur.select(
        "car_id", "price", *[F.concat(F.lit("v:"), F.col(c)).alias(c) for c in CATEGORICAL],
        F.col("engine_volume").cast("double").alias("engine_volume"),
        F.year("date_of_production").cast("double").alias("year"),
        F.col("engine_volume").isNull().cast("double").alias("engine_volume_missing"),
        F.col("date_of_production").isNull().cast("double").alias("year_missing"),
        F.log(F.col("price").cast("double")).alias("label"))


def price_pipeline(max_iter: int = 60, max_depth: int = 5, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC]
        + ["engine_volume_missing", "year_missing"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                       stepSize=0.1, seed=seed)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, gbt])


def fit_price_model(train: DataFrame, **kw) -> PipelineModel:
    """Fit the pipeline; ``train`` is counted and read several times, so it should be stored.

    The trees train on cars dealt out by the size of their encoded features, which are kept for all
    rounds and take far more room than the few short columns of ``train``.
    """
    *encoding, trees = price_pipeline(**kw).getStages()
    encoder = Pipeline(stages=encoding).fit(train)
    width = encoder.transform(train).schema["features"].metadata["ml_attr"]["num_attrs"]
    parts = max(train.rdd.getNumPartitions(), math.ceil(train.count() * width / TRAIN_FEATURES_PER_TASK))
    fitted = trees.fit(encoder.transform(train.repartition(parts, "car_id")))
    return PipelineModel([*encoder.stages, fitted])


def predict_prices(model: PipelineModel, cars: DataFrame) -> DataFrame:
    scored = model.transform(cars)
    return scored.select("car_id", "price", F.exp("prediction").alias("predicted_price"))


def median_relative_error(predictions: DataFrame) -> DataFrame:
    """One row: the exact median of |predicted - price| / price, from an ordered scan over all tasks."""
    err = F.abs(F.col("predicted_price") - F.col("price").cast("double")) / F.col("price").cast("double")
    placed = ordered_scan(predictions.select(F.lit("all").alias("cars"), err.alias("error")), "cars", "error", [])
    # The middle row, or both of an even number.
    return placed.where((F.col("_pos") * 2 - F.col("_n")).isin(0, 1, 2)).agg(F.avg("error").alias("median_relative_error"))
