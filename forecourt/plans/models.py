"""Learnt models over the snapshot: the list-price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pricing
from ..session import new_work_dir, stage
from ..sources.tables import read_table, table_path


def list_price_model(spark: SparkSession, root: str, report_dir: str) -> DataFrame:
    """Train on usable cars whose id is not divisible by 5, predict the others.

    The held-out cars never reach the training pipeline: the split is a
    filter applied before ``fit``. The test median relative error is written
    to ``report_dir`` as a one-row table; the predictions are returned.
    Features and predictions are stored once, since training and the report
    read them again and again.
    """
    profiles = read_table(spark, table_path(root, "profiles"), "profiles")
    features = stage(pricing.price_features(profiles), "price-features")
    is_test = F.col("car_id") % 5 == 0
    model = pricing.fit_price_model(features.where(~is_test))
    predictions = stage(pricing.predict_prices(model, features.where(is_test)), "predicted-prices")
    pricing.median_relative_error(predictions).write.mode("errorifexists").parquet(report_dir)
    return predictions.select("car_id", "price", "predicted_price")


def run_list_price_model(spark: SparkSession, root: str) -> DataFrame:
    return list_price_model(spark, root, new_work_dir(spark, "list-price-model"))
