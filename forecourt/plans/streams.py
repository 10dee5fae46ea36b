"""Streaming jobs run over a snapshot's stored tables, each in a fresh work folder.

Each job reads the stored table as a stream, runs until the data available
now is processed, and returns what its sink holds. Calling the streaming
functions again with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..sources.tables import table_path
from ..streaming import feed as feed_streams
from ..streaming import sales as sales_streams
from .defaults import BATCH_TIME


def run_stream_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "stream-monthly-sales")
    return sales_streams.stream_monthly_sales(spark, table_path(root, "car_sales"), f"{w}/out", f"{w}/checkpoint")


def run_stream_dealer_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "stream-dealer-revenue")
    return sales_streams.stream_dealer_revenue(spark, table_path(root, "car_sales"), f"{w}/out", f"{w}/checkpoint")


def run_stream_sales_dedup(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "stream-sales-dedup")
    return sales_streams.stream_sales_dedup(spark, table_path(root, "car_sales"), f"{w}/out", f"{w}/checkpoint")


def run_stream_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "stream-feed-quarantine")
    return feed_streams.stream_feed_quarantine(spark, table_path(root, "profile_feed"), f"{w}/quarantine",
                                               f"{w}/passed", f"{w}/checkpoint")


def run_stream_profile_feed(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "stream-profile-feed")
    return feed_streams.stream_profile_feed(spark, root, table_path(root, "profile_feed"), f"{w}/work",
                                            f"{w}/checkpoint", BATCH_TIME)


def run_stream_listing_to_sale(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "stream-listing-to-sale")
    return sales_streams.stream_listing_to_sale(spark, table_path(root, "listing_times"), table_path(root, "car_sales"),
                                                f"{w}/out", f"{w}/checkpoint")


STREAM_LISTING_TO_SALE_SQL = """
SELECT l.dealer_id, car_id, listed_at, s.id AS sale_id, s.dealer_id AS selling_dealer_id, sold_at,
       (epoch_us(sold_at) - epoch_us(listed_at)) // 86400000000 AS days
FROM (SELECT DISTINCT * FROM listing_times) l JOIN (SELECT DISTINCT * FROM car_sales) s USING (car_id)
WHERE sold_at BETWEEN listed_at AND listed_at + INTERVAL 2160 HOURS
"""

STREAM_DEALER_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT * FROM car_sales)
SELECT dealer_id, count(*) AS sold_cars, CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue
FROM s GROUP BY dealer_id
"""
