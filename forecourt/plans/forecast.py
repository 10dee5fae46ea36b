"""What each dealer will take in over the next months, from exponentially weighted past months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import local_date
from ..session import new_work_dir
from ..sources.tables import read_table, table_path
from .defaults import BATCH_TIME

MONTHS_AHEAD = 3
#: How much a month weighs next to the month after it.
DECAY = 0.85


def _month_number(c: Column) -> Column:
    day = local_date(c)
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def revenue_forecast(car_sales: DataFrame, now: dt.datetime = BATCH_TIME, decay: float = DECAY) -> DataFrame:
    """``(dealer_id, month, actual_revenue, forecast, backtest_error)`` for the three months before and after ``now``.

    ``now`` is the start of a UTC month. Simple exponential smoothing: the forecast is the mean revenue of all months
    since the dealer's first sale, each weighing ``decay`` times as much as the next, so it is one grouped sum and
    months without sales count as 0. The months before ``now`` are forecast from what was sold before them;
    ``backtest_error`` is their mean absolute error. Repeated sales count once; sales without a time or from ``now`` on
    don't count. Dealers whose first sale falls within the last three months have no rows. Months are UTC months.
    """
    end = now.year * 12 + now.month - 1
    starts = {"past": end - MONTHS_AHEAD, "next": end}
    sold = car_sales.where(F.col("sold_at") < F.lit(now)).select("id", "dealer_id", "sale_price", "sold_at").distinct()
    monthly = sold.groupBy("dealer_id", _month_number(F.col("sold_at")).alias("m")).agg(F.sum("sale_price").alias("revenue"))

    def weighted(start: int) -> Column:
        return F.sum(F.when(F.col("m") < start, F.col("revenue").cast("double") * F.pow(F.lit(decay), start - 1 - F.col("m"))))

    dealers = monthly.groupBy("dealer_id").agg(
        F.min("m").alias("first"), *[weighted(s).alias(k) for k, s in starts.items()],
        *[F.coalesce(F.sum(F.when(F.col("m") == starts["past"] + i, F.col("revenue"))), F.lit(0)).cast("decimal(22,2)").alias(f"actual{i}")
          for i in range(MONTHS_AHEAD)]).where(F.col("first") < starts["past"])

    def forecast(k: str) -> Column:
        return F.col(k) * (1 - decay) / (1 - F.pow(F.lit(decay), starts[k] - F.col("first")))

    error = sum(F.abs(F.col(f"actual{i}").cast("double") - forecast("past")) for i in range(MONTHS_AHEAD)) / MONTHS_AHEAD
    rows = [F.struct(F.lit(starts["past"] + i).alias("m"), F.col(f"actual{i}").alias("actual_revenue"), forecast("past").alias("forecast"))
            for i in range(MONTHS_AHEAD)]
    rows += [F.struct(F.lit(end + i).alias("m"), F.lit(None).cast("decimal(22,2)").alias("actual_revenue"), forecast("next").alias("forecast"))
             for i in range(MONTHS_AHEAD)]
    month = F.make_timestamp(F.expr("r.m div 12").cast("int"), F.col("r.m") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return dealers.select("dealer_id", F.explode(F.array(*rows)).alias("r"), error.alias("backtest_error")) \
        .select("dealer_id", month.alias("month"), "r.actual_revenue", "r.forecast", "backtest_error")


def forecast_quality(forecast: DataFrame, car_sales: DataFrame, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """One row: squared error of the backtest, and of repeating each dealer's revenue of the month before it."""
    last = now.year * 12 + now.month - 2 - MONTHS_AHEAD
    before = car_sales.where(_month_number(F.col("sold_at")) == last).select("id", "dealer_id", "sale_price").distinct() \
        .groupBy("dealer_id").agg(F.sum("sale_price").cast("double").alias("repeated"))
    actual = F.col("actual_revenue").cast("double")
    return forecast.where(F.col("actual_revenue").isNotNull()).join(before, "dealer_id", "left").agg(
        F.sum(F.pow(F.col("forecast") - actual, F.lit(2))).alias("forecast_error"),
        F.sum(F.pow(F.coalesce("repeated", F.lit(0.0)) - actual, F.lit(2))).alias("repeated_month_error"))


def run_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast; its quality is written to a table of its own."""
    sales = read_table(spark, table_path(root, "car_sales"), "car_sales")
    found = revenue_forecast(sales)
    forecast_quality(found, sales).write.parquet(table_path(new_work_dir(spark, "revenue-forecast"), "quality"))
    return found
