"""Households as connected components, and the held-out quality of the price model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from forecourt.operators import pricing
from forecourt.operators.components import connected_components
from forecourt.operators.households import households
from forecourt.plans.models import list_price_model
from forecourt.schema import TABLES

STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_households_follow_chains_and_ignore_blank_mail(spark):
    # Made-up buyers: 1-2 share a mail (case and padding differ), 2-3 a phone, 3-4 a mail;
    # 5 and 6 have blank or NULL mail and distinct phones; 7 repeats as an exact copy.
    rows = [(1, "a", "b", " Ann@Example.com", "+1", STAMP, STAMP), (2, "a", "b", "ann@example.com", "+2", STAMP, STAMP),
            (3, "a", "b", "x@y.z", "+2", STAMP, STAMP), (4, "a", "b", "x@y.z", "+4", STAMP, STAMP),
            (5, "a", "b", "  ", "+5", STAMP, STAMP), (6, "a", "b", None, "+6", STAMP, STAMP),
            (7, "a", "b", "  ", "+7", STAMP, STAMP), (7, "a", "b", "  ", "+7", STAMP, STAMP)]
    df = spark.createDataFrame(rows, TABLES["buyers"].schema)
    got = sorted(tuple(r) for r in households(df).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1), (6, 6, 1), (7, 7, 1)]


def test_long_chains_of_links_settle(spark):
    n = 1000
    shuffled = [(i * 617) % n for i in range(n)]  # 617 and 1000 share no factor: every id once
    links = spark.createDataFrame(list(zip(shuffled, shuffled[1:])) + [(5000, 5001)], "a long, b long")
    got = {r.id: r.label for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(n)}, 5000: 5000, 5001: 5000}


def test_price_model_held_out_error(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    pred = list_price_model(spark, root, f"{scratch}/report")
    assert pred.where(F.col("car_id") % 5 != 0).count() == 0
    assert pred.where(F.col("predicted_price") <= 0).count() == 0
    err = spark.read.parquet(f"{scratch}/report").first()[0]
    assert err <= 0.15


def test_price_model_trains_in_parts_of_bounded_size(spark, monkeypatch):
    # Made-up cars, all in one partition.
    cars = spark.range(0, 1000, 1, 1).select(
        F.col("id").alias("car_id"), *[F.concat(F.lit("v:"), F.col("id") % 3).alias(c) for c in pricing.CATEGORICAL],
        *[(F.col("id") % 7).cast("double").alias(c) for c in pricing.NUMERIC],
        *[F.lit(0.0).alias(f"{c}_missing") for c in pricing.NUMERIC], (F.col("id") % 3).cast("double").alias("label"))
    parts, fit = [], GBTRegressor.fit

    def counted_fit(self, rows, *args):
        parts.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return fit(self, rows, *args)

    monkeypatch.setattr(GBTRegressor, "fit", counted_fit)
    monkeypatch.setattr(pricing, "TRAIN_FEATURES_PER_TASK", 2000, raising=False)
    pricing.fit_price_model(cars, max_iter=1)
    assert sum(parts) == 1000
    assert max(parts) <= 150


@pytest.mark.parametrize("predicted, median", [([], None), ([110], 0.1), ([150, 90, 100], 0.1), ([100, 80, 140, 200], 0.3),
                                               ([120, 80, 120, 100, 300, 80], 0.2)])
def test_median_relative_error_is_exact(spark, predicted, median):
    rows = spark.createDataFrame([(i, 100, float(p)) for i, p in enumerate(predicted)], "car_id long, price int, predicted_price double")
    got = [r[0] for r in pricing.median_relative_error(rows).collect()]
    assert got == [median if median is None else pytest.approx(median)]
