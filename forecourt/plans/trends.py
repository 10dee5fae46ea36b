"""Further dealership analytics: price trends, household purchases, service attach rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import cents, exact_mean, percent, ratio
from ..operators.households import households
from ..operators.versions import latest_profiles
from ..sources.tables import read_table, table_path
from .buyers import HOUSEHOLDS_CTE
from .sales import LATEST_CTE


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), name)


def _rdiv_sql(a: str, b: str) -> str:
    return f"(sign({a}) * sign({b}) * ((2 * abs({a})::HUGEINT + abs({b})) // (2 * abs({b}))))"


def model_price_trend(profiles: DataFrame) -> DataFrame:
    """Mean current list price per model and production year, against the model's previous year.

    Cars need a price and a production date; NULL models are their own group.
    ``previous_average_price`` is that of the calendar year just before (NULL
    when the model has no priced car from it); ``change_percent`` is rounded
    once to hundredths, NULL when there is no previous year or its mean is 0.
    The window runs over one row per (model, year).
    """
    cur = latest_profiles(profiles, ["model", "date_of_production", "price"])
    cur = cur.where(F.col("price").isNotNull() & F.col("date_of_production").isNotNull())
    g = cur.groupBy("model", F.year("date_of_production").alias("year")).agg(
        F.count(F.lit(1)).alias("cars"), F.sum("price").alias("_s"))
    w = Window.partitionBy("model").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(F.struct("_s", "cars")).over(w))
    g = g.withColumn("_prev", prev)
    # The means are compared as fractions of whole cents, so that only the result is rounded.
    now, before = cents("_s") * F.col("_prev.cars"), cents("_prev._s") * F.col("cars")
    return g.select("model", "year", "cars", exact_mean("_s", "cars").alias("average_price"),
                    exact_mean("_prev._s", F.col("_prev.cars")).alias("previous_average_price"),
                    F.when(before != 0, percent(now - before, before, 2, 18)).alias("change_percent"))


MODEL_PRICE_TREND_SQL = f"""
WITH {LATEST_CTE},
g AS (SELECT model, CAST(year(date_of_production) AS INTEGER) AS year, count(*) AS cars, CAST(sum(price) * 100 AS HUGEINT) AS s
      FROM latest WHERE price IS NOT NULL AND date_of_production IS NOT NULL GROUP BY 1, 2),
p AS (SELECT g.*, q.cars AS n, q.s AS t, g.s * q.cars AS a, q.s * g.cars AS b
      FROM g LEFT JOIN g q ON q.model IS NOT DISTINCT FROM g.model AND q.year = g.year - 1)
SELECT model, year, cars, CAST({_rdiv_sql('s', 'cars')} / 100 AS DECIMAL(12,2)) AS average_price,
       CAST({_rdiv_sql('t', 'n')} / 100 AS DECIMAL(12,2)) AS previous_average_price,
       CAST(CASE WHEN b <> 0 THEN {_rdiv_sql('((a - b) * 10000)', 'b')} / 100 END AS DECIMAL(18,2)) AS change_percent
FROM p
"""


def household_purchases(buyers: DataFrame, car_sales: DataFrame) -> DataFrame:
    """Per household with a purchase: buyers, distinct sales, spend, first and last purchase."""
    h = households(buyers)
    sales = car_sales.dropDuplicates(["id"]).select(F.col("client_id").alias("buyer_id"), "sale_price", "sold_at")
    j = sales.join(h.select("buyer_id", "household_id", "household_size"), "buyer_id")
    return j.groupBy("household_id").agg(
        F.first("household_size").alias("buyers"), F.count(F.lit(1)).alias("purchases"),
        F.sum("sale_price").alias("total_spent"), F.min("sold_at").alias("first_purchase"),
        F.max("sold_at").alias("last_purchase"))


HOUSEHOLD_PURCHASES_SQL = f"""
WITH RECURSIVE {HOUSEHOLDS_CTE},
s AS (SELECT DISTINCT * FROM car_sales)
SELECT h.household_id, max(h.household_size) AS buyers, count(*) AS purchases,
       CAST(sum(s.sale_price) AS DECIMAL(22,2)) AS total_spent, min(s.sold_at) AS first_purchase,
       max(s.sold_at) AS last_purchase
FROM s JOIN h ON h.buyer_id = s.client_id GROUP BY h.household_id
"""


def service_attach_rate(car_sales: DataFrame, car_services: DataFrame) -> DataFrame:
    """Per dealer (as stored in sales): distinct sold cars, how many have a service link, and the share."""
    sold = car_sales.select("dealer_id", "car_id").distinct()
    serviced = car_services.select("car_id").distinct().withColumn("_svc", F.lit(1))
    g = sold.join(serviced, "car_id", "left").groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("sold_cars"), F.count("_svc").alias("serviced_cars"))
    return g.select("dealer_id", "sold_cars", "serviced_cars",
                    ratio(F.col("serviced_cars"), F.col("sold_cars"), 4, 5).alias("attach_rate"))


SERVICE_ATTACH_RATE_SQL = """
WITH s AS (SELECT DISTINCT dealer_id, car_id FROM car_sales),
g AS (SELECT dealer_id, count(*) AS sold_cars,
             count(*) FILTER (WHERE car_id IN (SELECT car_id FROM car_services)) AS serviced_cars
      FROM s GROUP BY dealer_id)
SELECT dealer_id, sold_cars, serviced_cars,
       CAST(((2 * serviced_cars * 10000 + sold_cars) // (2 * sold_cars)) / 10000 AS DECIMAL(5,4)) AS attach_rate
FROM g
"""


def run_model_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return model_price_trend(_read(spark, root, "profiles"))


def run_household_purchases(spark: SparkSession, root: str) -> DataFrame:
    return household_purchases(_read(spark, root, "buyers"), _read(spark, root, "car_sales"))


def run_service_attach_rate(spark: SparkSession, root: str) -> DataFrame:
    return service_attach_rate(_read(spark, root, "car_sales"), _read(spark, root, "car_services"))
