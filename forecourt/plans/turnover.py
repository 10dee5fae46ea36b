"""How fast stock turns over: its age, how soon it sells, and what it should sell for.

A car may be listed again later and by several dealers; its earliest listing counts. Times are
compared in microseconds, and a day is 24 hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import cents, percent, ratio
from ..operators.ordered import ordered_scan
from ..operators.versions import latest_profiles
from ..session import new_work_dir
from ..sources.tables import read_table, table_path
from .defaults import BATCH_TIME
from .sales import LATEST_CTE, _rdiv_sql

DAY = 86_400_000_000


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, table_path(root, n), n) for n in names]


def _waited(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _whole_days(start: Column, end: Column) -> Column:
    return F.call_function("div", _waited(start, end), F.lit(DAY))


# --- age of the stock -------------------------------------------------------------------

def days_in_stock(listing_times: DataFrame, car_sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``(dealer_id, car_id, days)`` for each dealer's listed cars that nobody has sold.

    ``days`` is NULL where no listing time up to ``as_of`` is known.
    """
    now = F.lit(as_of).cast("timestamp")
    pairs = listing_times.groupBy("dealer_id", "car_id") \
        .agg(F.min(F.when(F.col("listed_at") <= now, F.col("listed_at"))).alias("_since"))
    return pairs.join(car_sales.select("car_id"), "car_id", "left_anti") \
        .select("dealer_id", "car_id", _whole_days(F.col("_since"), now).alias("days"))


def stock_ageing(stock: DataFrame) -> DataFrame:
    """Cars, mean and greatest age per dealer and age band of ``days_in_stock``."""
    band = F.when(F.col("days") < 30, "0-29").when(F.col("days") < 90, "30-89").when(F.col("days") < 180, "90-179") \
        .when(F.col("days") >= 180, "180+").otherwise("unknown")
    g = stock.groupBy("dealer_id", band.alias("age_band")) \
        .agg(F.count(F.lit(1)).alias("cars"), F.sum("days").alias("_sum"), F.max("days").alias("max_days"))
    return g.select("dealer_id", "age_band", "cars", ratio(F.col("_sum"), F.col("cars"), 2, 12).alias("average_days"),
                    "max_days")


def dealer_stock_ageing(spark: SparkSession, root: str, out_dir: str, as_of: dt.datetime = BATCH_TIME) -> DataFrame:
    """Write each unsold car's days in stock to ``out_dir/stock_days.parquet`` and sum them up by age band."""
    path = table_path(out_dir, "stock_days")
    days_in_stock(*_read(spark, root, "listing_times", "car_sales"), as_of).write.mode("errorifexists").parquet(path)
    return stock_ageing(spark.read.parquet(path))


def run_dealer_stock_ageing(spark: SparkSession, root: str) -> DataFrame:
    return dealer_stock_ageing(spark, root, new_work_dir(spark, "stock-ageing"))


DEALER_STOCK_AGEING_SQL = f"""
WITH p AS (
  SELECT dealer_id, car_id,
         (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(min(listed_at) FILTER (
            WHERE listed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'))) // {DAY} AS days
  FROM listing_times WHERE car_id NOT IN (SELECT car_id FROM car_sales) GROUP BY dealer_id, car_id)
SELECT dealer_id, CASE WHEN days IS NULL THEN 'unknown' WHEN days >= 180 THEN '180+' WHEN days >= 90 THEN '90-179'
                       WHEN days >= 30 THEN '30-89' ELSE '0-29' END AS age_band,
       count(*) AS cars, CAST({_rdiv_sql('(sum(days) * 100)', 'count(*)')} / 100 AS DECIMAL(12,2)) AS average_days,
       max(days) AS max_days
FROM p GROUP BY ALL
"""


# --- how soon cars sell -----------------------------------------------------------------

def dealer_conversion(listing_times: DataFrame, car_sales: DataFrame) -> DataFrame:
    """Of each dealer's listed cars, how many anybody sold within 30, 90 and 180 days of that listing."""
    spans = (30, 90, 180)
    listed = listing_times.where(F.col("listed_at").isNotNull()).groupBy("dealer_id", "car_id") \
        .agg(F.min("listed_at").alias("listed_at"))
    sold = car_sales.where(F.col("sold_at").isNotNull()).select("car_id", "sold_at").distinct()
    wait = _waited(F.col("listed_at"), F.col("sold_at"))
    cars = listed.join(sold, "car_id", "left").groupBy("dealer_id", "car_id") \
        .agg(F.min(F.when(wait >= 0, wait)).alias("_wait"))
    g = cars.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("listed_cars"),
                                      *[F.count_if(F.col("_wait") <= n * DAY).alias(f"sold_{n}") for n in spans])
    return g.select("*", *[ratio(F.col(f"sold_{n}"), F.col("listed_cars"), 4, 5).alias(f"share_{n}") for n in spans])


def run_dealer_conversion(spark: SparkSession, root: str) -> DataFrame:
    return dealer_conversion(*_read(spark, root, "listing_times", "car_sales"))


_SOLD_WITHIN = ", ".join(
    f"count(*) FILTER (WHERE epoch_us(sold_at) BETWEEN t AND t + {n} * {DAY}) > 0 AS in_{n}" for n in (30, 90, 180))

DEALER_CONVERSION_SQL = f"""
WITH l AS (SELECT dealer_id, car_id, epoch_us(min(listed_at)) AS t FROM listing_times
           WHERE listed_at IS NOT NULL GROUP BY dealer_id, car_id),
c AS (SELECT dealer_id, car_id, {_SOLD_WITHIN}
      FROM l LEFT JOIN (SELECT car_id, sold_at FROM car_sales) USING (car_id) GROUP BY dealer_id, car_id),
g AS (SELECT dealer_id, count(*) AS listed_cars, count(*) FILTER (WHERE in_30) AS sold_30,
             count(*) FILTER (WHERE in_90) AS sold_90, count(*) FILTER (WHERE in_180) AS sold_180
      FROM c GROUP BY dealer_id)
SELECT *, CAST({_rdiv_sql('(sold_30 * 10000)', 'listed_cars')} / 10000 AS DECIMAL(5,4)) AS share_30,
       CAST({_rdiv_sql('(sold_90 * 10000)', 'listed_cars')} / 10000 AS DECIMAL(5,4)) AS share_90,
       CAST({_rdiv_sql('(sold_180 * 10000)', 'listed_cars')} / 10000 AS DECIMAL(5,4)) AS share_180
FROM g
"""


def _times_to_sale(listing_times: DataFrame, car_sales: DataFrame) -> DataFrame:
    """``(car_id, listed_at, sold_at)``: each car's first listing and first sale since, NULL while nobody has bought it.

    Cars whose only sales precede their listing or have no time are left out.
    """
    listed = listing_times.where(F.col("listed_at").isNotNull()).groupBy("car_id").agg(F.min("listed_at").alias("listed_at"))
    sales = car_sales.select("car_id", "sold_at", F.lit(True).alias("_sale")).distinct()
    cars = listed.join(sales, "car_id", "left").groupBy("car_id", "listed_at").agg(
        F.min(F.when(F.col("sold_at") >= F.col("listed_at"), F.col("sold_at"))).alias("sold_at"),
        F.max("_sale").alias("_sale"))
    return cars.where(F.col("_sale").isNull() | F.col("sold_at").isNotNull()).drop("_sale")


def model_days_to_sale(listing_times: DataFrame, car_sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Days from listing until half of a model's listed cars are sold, NULL while more than half are not.

    Unsold cars count as not sold yet, so slow sellers don't vanish from the median. The window runs over
    one row per model and day count.
    """
    cars = _times_to_sale(listing_times, car_sales) \
        .select("car_id", _whole_days(F.col("listed_at"), F.col("sold_at")).alias("days"))
    per_day = cars.join(latest_profiles(profiles, ["model"]), "car_id") \
        .groupBy("model", "days").agg(F.count(F.lit(1)).alias("k"))
    so_far = F.sum("k").over(Window.partitionBy("model").orderBy(F.col("days").asc_nulls_last()))
    whole = F.sum("k").over(Window.partitionBy("model"))
    return per_day.select("model", "days", "k", (so_far * 2 >= whole).alias("_half")).groupBy("model").agg(
        F.sum("k").alias("cars"), F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("k"))), F.lit(0)).alias("sold_cars"),
        F.min(F.when(F.col("_half"), F.col("days"))).alias("median_days"))


def run_model_days_to_sale(spark: SparkSession, root: str) -> DataFrame:
    return model_days_to_sale(*_read(spark, root, "listing_times", "car_sales", "profiles"))


MODEL_DAYS_TO_SALE_SQL = f"""
WITH {LATEST_CTE},
l AS (SELECT car_id, min(listed_at) AS t FROM listing_times WHERE listed_at IS NOT NULL GROUP BY car_id),
c AS (SELECT model, (SELECT min(sold_at) FROM car_sales s WHERE s.car_id = l.car_id AND s.sold_at >= l.t) AS sold, t,
             l.car_id IN (SELECT car_id FROM car_sales) AS in_sales
      FROM l JOIN latest USING (car_id)),
d AS (SELECT model, (epoch_us(sold) - epoch_us(t)) // {DAY} AS days FROM c WHERE sold IS NOT NULL OR NOT in_sales),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY days NULLS LAST) AS i, count(*) OVER (PARTITION BY model) AS n
      FROM d)
SELECT model, count(*) AS cars, count(days) AS sold_cars, max(days) FILTER (WHERE i = (n + 1) // 2) AS median_days
FROM r GROUP BY model
"""


def sale_survival(listing_times: DataFrame, car_sales: DataFrame, profiles: DataFrame, as_of: dt.datetime = BATCH_TIME) -> DataFrame:
    """Chance that a car of each model is still unsold after so many days, with a 95 percent confidence band.

    The Kaplan-Meier estimate: unsold cars count for as long as they have been watched, up to ``as_of``, so the
    newest stock neither hides slow sellers nor looks like them. The band follows Greenwood's formula. Windows run
    over one row per model and day count.
    """
    now = F.lit(as_of).cast("timestamp")
    cars = _times_to_sale(listing_times, car_sales).where(F.col("listed_at") <= now) \
        .select("car_id", "sold_at", _whole_days(F.col("listed_at"), F.coalesce("sold_at", now)).alias("days"))
    per_day = cars.join(latest_profiles(profiles, ["model"]), "car_id").groupBy("model", "days") \
        .agg(F.count(F.lit(1)).alias("_cars"), F.count("sold_at").alias("sold"))
    by_days = Window.partitionBy("model").orderBy("days")
    events = per_day.withColumn("at_risk", F.sum("_cars").over(Window.partitionBy("model").orderBy(F.desc("days")))) \
        .where(F.col("sold") > 0)
    left = F.col("at_risk") - F.col("sold")
    share = events.select("model", "days", "at_risk", "sold", F.product(left / F.col("at_risk")).over(by_days).alias("unsold_share"),
                          F.sum(F.when(left > 0, F.col("sold") / (F.col("at_risk") * left))).over(by_days).alias("_v"))

    def bound(sign: int) -> Column:
        edge = F.col("unsold_share") * (1 + sign * 1.96 * F.sqrt("_v"))
        return F.when(F.col("unsold_share") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), edge)))
    return share.select("model", "days", "at_risk", "sold", "unsold_share", bound(-1).alias("lower"), bound(1).alias("upper"))


def run_sale_survival(spark: SparkSession, root: str) -> DataFrame:
    return sale_survival(*_read(spark, root, "listing_times", "car_sales", "profiles"))


SALE_SURVIVAL_SQL = f"""
WITH {LATEST_CTE},
l AS (SELECT car_id, min(listed_at) AS t FROM listing_times WHERE listed_at IS NOT NULL GROUP BY car_id),
c AS (SELECT model, (SELECT min(sold_at) FROM car_sales s WHERE s.car_id = l.car_id AND s.sold_at >= l.t) AS sold_at, t,
             l.car_id IN (SELECT car_id FROM car_sales) AS in_sales
      FROM l JOIN latest USING (car_id) WHERE t <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
d AS (SELECT model, sold_at IS NOT NULL AS is_sold,
             (epoch_us(coalesce(sold_at, TIMESTAMPTZ '2026-01-01 00:00:00+00')) - epoch_us(t)) // {DAY} AS days
      FROM c WHERE sold_at IS NOT NULL OR NOT in_sales),
e AS (SELECT a.model, a.days, count(*) FILTER (WHERE a.is_sold) AS sold,
             (SELECT count(*) FROM d b WHERE b.model IS NOT DISTINCT FROM a.model AND b.days >= a.days) AS at_risk
      FROM d a GROUP BY a.model, a.days),
k AS (SELECT *, product(1 - sold / at_risk) OVER w AS s, sum(sold / nullif(at_risk * (at_risk - sold), 0)) OVER w AS v
      FROM e WHERE sold > 0 WINDOW w AS (PARTITION BY model ORDER BY days))
SELECT model, days, at_risk, sold, s AS unsold_share,
       CASE WHEN s > 0 THEN greatest(0, least(1, s * (1 - 1.96 * sqrt(v)))) END AS lower,
       CASE WHEN s > 0 THEN greatest(0, least(1, s * (1 + 1.96 * sqrt(v)))) END AS upper
FROM k
"""


# --- what stock should sell for ---------------------------------------------------------

def appraise_stock(listings: DataFrame, car_sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each unsold listed car's price against the median sale of its model, built within a year of it.

    A sale counts for three production years. Their medians come from an ordered scan, which splits
    a model with very many sales over tasks.
    """
    current = latest_profiles(profiles, ["model", "date_of_production", "price"]) \
        .where(F.col("model").isNotNull() & F.col("date_of_production").isNotNull()) \
        .select("car_id", "model", F.year("date_of_production").alias("year"), "price")
    stock = listings.select("car_id").distinct().join(car_sales.select("car_id"), "car_id", "left_anti") \
        .join(current, "car_id")
    sales = car_sales.where(F.col("sale_price") > 0).dropDuplicates(["id"]).join(current.drop("price"), "car_id") \
        .select("model", F.explode(F.array(*[F.col("year") + d for d in (-1, 0, 1)])).alias("year"), "sale_price")
    placed = ordered_scan(sales.select(F.struct("model", "year").alias("market"), "sale_price"), "market", "sale_price", [])
    middle = placed.where((F.col("_pos") * 2 - F.col("_n")).isin(0, 1)) \
        .select("market.model", "market.year", F.col("sale_price").alias("market_price"), F.col("_n").alias("comparables"))
    gap = percent(cents("price") - cents("market_price"), cents("market_price"))
    return stock.join(middle, ["model", "year"], "left").select(
        "car_id", "price", F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"), "market_price",
        gap.alias("gap_percent"))


def run_appraise_stock(spark: SparkSession, root: str) -> DataFrame:
    return appraise_stock(*_read(spark, root, "listings", "car_sales", "profiles"))


APPRAISE_STOCK_SQL = f"""
WITH {LATEST_CTE},
p AS (SELECT car_id, model, year(date_of_production) AS y, price FROM latest WHERE model IS NOT NULL AND y IS NOT NULL),
stock AS (SELECT * FROM p WHERE car_id IN (SELECT car_id FROM listings) AND car_id NOT IN (SELECT car_id FROM car_sales)),
sales AS (SELECT DISTINCT id, model, y, sale_price FROM car_sales JOIN p USING (car_id) WHERE sale_price > 0),
market AS (SELECT k.model, k.y, list_sort(list(s.sale_price)) AS prices
           FROM (SELECT DISTINCT model, y FROM stock) k JOIN sales s ON s.model = k.model AND abs(s.y - k.y) <= 1
           GROUP BY k.model, k.y),
j AS (SELECT car_id, price, coalesce(len(prices), 0) AS comparables, prices[(len(prices) + 1) // 2] AS market_price
      FROM stock LEFT JOIN market USING (model, y))
SELECT *, CAST({_rdiv_sql('CAST((price - market_price) * 1000000 AS BIGINT)', 'CAST(market_price * 100 AS BIGINT)')} / 100
               AS DECIMAL(18,2)) AS gap_percent
FROM j
"""
