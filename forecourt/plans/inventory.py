"""Stock, catalog and profile analytics.

Where a question is about *cars* (distinct ``car_id``), pairs are made
distinct first with an aggregation that combines map-side; a car listed
many times, or a dealer listing a tenth of all cars, then costs no more than
the distinct pairs. Per-car facts (listings, services, files, sales) are
aggregated by ``car_id`` before they are joined, so every join on
``car_id`` sees at most one row per car on its aggregated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import ratio
from ..functions.text import email_key, is_blank
from ..operators.joins import broadcast_if_small
from ..operators.ordered import ordered_scan
from ..operators.versions import latest_profiles
from ..session import stage
from ..sources.tables import read_table, table_path
from .sales import LATEST_CTE


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), name)


def _distinct_cars(cars: DataFrame) -> DataFrame:
    # Repeated cars rows are exact copies; one row per id remains.
    return cars.dropDuplicates(["id"]).select(F.col("id").alias("car_id"), "vin")


# --- dealers' stock -------------------------------------------------------------------

def dealer_sell_through(listings: DataFrame, car_sales: DataFrame) -> DataFrame:
    """Share of each dealer's distinct listed cars that the same dealer sold."""
    listed = listings.select("dealer_id", "car_id").distinct()
    sold = car_sales.select("dealer_id", "car_id").distinct().withColumn("_sold", F.lit(1))
    j = listed.join(sold, ["dealer_id", "car_id"], "left")
    g = j.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("listed_cars"), F.count("_sold").alias("sold_cars"))
    return g.select("dealer_id", "listed_cars", "sold_cars",
                    ratio(F.col("sold_cars"), F.col("listed_cars"), 4, 5).alias("sell_through"))


DEALER_SELL_THROUGH_SQL = """
WITH l AS (SELECT DISTINCT dealer_id, car_id FROM listings),
s AS (SELECT DISTINCT dealer_id, car_id FROM car_sales),
g AS (SELECT l.dealer_id, count(*) AS listed_cars, count(s.car_id) AS sold_cars
      FROM l LEFT JOIN s ON s.dealer_id = l.dealer_id AND s.car_id = l.car_id GROUP BY l.dealer_id)
SELECT dealer_id, listed_cars, sold_cars,
       CAST(((2 * sold_cars * 10000 + listed_cars) // (2 * listed_cars)) / 10000 AS DECIMAL(5,4)) AS sell_through
FROM g
"""


def _unsold_listed(listings: DataFrame, car_sales: DataFrame) -> DataFrame:
    listed = listings.select("dealer_id", "car_id").distinct()
    sold = car_sales.select("car_id").distinct().withColumn("_sold", F.lit(1))
    return listed.join(sold, "car_id", "left")


def unsold_stock(listings: DataFrame, car_sales: DataFrame) -> DataFrame:
    """Distinct listed cars per dealer that nobody sold (0 when all are sold)."""
    j = _unsold_listed(listings, car_sales)
    return j.groupBy("dealer_id").agg(F.count(F.when(F.col("_sold").isNull(), 1)).alias("unsold_cars"))


UNSOLD_STOCK_SQL = """
WITH l AS (SELECT DISTINCT dealer_id, car_id FROM listings)
SELECT dealer_id, count(*) FILTER (WHERE car_id NOT IN (SELECT car_id FROM car_sales)) AS unsold_cars
FROM l GROUP BY dealer_id
"""


def dealer_stock_value(listings: DataFrame, car_sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Unsold, profiled listed cars per dealer and the exact sum of their current list prices."""
    j = _unsold_listed(listings, car_sales).where(F.col("_sold").isNull())
    cur = latest_profiles(profiles, ["price"])
    g = j.join(cur, "car_id").groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("cars"), F.sum("price").cast("decimal(22,2)").alias("stock_value"))
    return g


DEALER_STOCK_VALUE_SQL = f"""
WITH {LATEST_CTE},
l AS (SELECT DISTINCT dealer_id, car_id FROM listings WHERE car_id NOT IN (SELECT car_id FROM car_sales))
SELECT l.dealer_id, count(*) AS cars, CAST(sum(p.price) AS DECIMAL(22,2)) AS stock_value
FROM l JOIN latest p ON p.car_id = l.car_id GROUP BY l.dealer_id
"""


def dealer_model_mix(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct listed cars per dealer and current model."""
    cur = latest_profiles(profiles, ["model"])
    pairs = listings.select("dealer_id", "car_id").distinct().join(cur, "car_id")
    return pairs.groupBy("dealer_id", "model").agg(F.count(F.lit(1)).alias("cars"))


DEALER_MODEL_MIX_SQL = f"""
WITH {LATEST_CTE}
SELECT l.dealer_id, p.model, count(DISTINCT l.car_id) AS cars
FROM listings l JOIN latest p ON p.car_id = l.car_id GROUP BY 1, 2
"""


def service_by_model(car_services: DataFrame, profiles: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct linked cars per service and current model; names of unknown services are NULL."""
    cur = latest_profiles(profiles, ["model"])
    pairs = car_services.select("service_id", "car_id").distinct().join(cur, "car_id")
    g = pairs.groupBy("service_id", "model").agg(F.count(F.lit(1)).alias("cars"))
    names = broadcast_if_small(services.select(F.col("id").alias("service_id"), "service_name"))
    return g.join(names, "service_id", "left").select("service_id", "service_name", "model", "cars")


SERVICE_BY_MODEL_SQL = f"""
WITH {LATEST_CTE},
g AS (SELECT cs.service_id, p.model, count(DISTINCT cs.car_id) AS cars
      FROM car_services cs JOIN latest p ON p.car_id = cs.car_id GROUP BY 1, 2)
SELECT g.service_id, s.service_name, g.model, g.cars FROM g LEFT JOIN services s ON s.id = g.service_id
"""


# --- cars -----------------------------------------------------------------------------

def cars_without_media(cars: DataFrame, media: DataFrame) -> DataFrame:
    return _distinct_cars(cars).join(media.select("car_id"), "car_id", "left_anti")


CARS_WITHOUT_MEDIA_SQL = """
SELECT DISTINCT id AS car_id, vin FROM cars WHERE id NOT IN (SELECT car_id FROM media)
"""


def unprofiled_cars(cars: DataFrame, profiles: DataFrame, car_sales: DataFrame) -> DataFrame:
    base = _distinct_cars(cars).join(profiles.select("car_id"), "car_id", "left_anti")
    sold = car_sales.select("car_id").distinct().withColumn("has_sale", F.lit(True))
    return base.join(sold, "car_id", "left").select(
        "car_id", "vin", F.coalesce("has_sale", F.lit(False)).alias("has_sale"))


UNPROFILED_CARS_SQL = """
SELECT DISTINCT id AS car_id, vin, id IN (SELECT car_id FROM car_sales) AS has_sale
FROM cars WHERE id NOT IN (SELECT car_id FROM profiles)
"""


def car_catalog(cars: DataFrame, profiles: DataFrame, listings: DataFrame, car_services: DataFrame,
                media: DataFrame, car_sales: DataFrame) -> DataFrame:
    """One wide row per car: current model and price, dealer and service ids, file count, sale.

    Each fact table is first reduced to one row per car; the joins that
    follow are all on ``car_id`` and share one partitioning.
    """
    base = _distinct_cars(cars)
    cur = latest_profiles(profiles, ["model", "price"])
    dealers = listings.groupBy("car_id").agg(F.array_sort(F.collect_set("dealer_id")).alias("dealer_ids"))
    services = car_services.groupBy("car_id").agg(F.array_sort(F.collect_set("service_id")).alias("service_ids"))
    files = media.groupBy("car_id").agg(F.count(F.lit(1)).alias("media_files"))
    sales = car_sales.groupBy("car_id").agg(F.max("sold_at").alias("last_sold_at"), F.lit(True).alias("sold"))
    out = (base.join(cur, "car_id", "left").join(dealers, "car_id", "left").join(services, "car_id", "left")
           .join(files, "car_id", "left").join(sales, "car_id", "left"))
    empty = F.array().cast("array<bigint>")
    return out.select(
        "car_id", "vin", "model", "price",
        F.coalesce("dealer_ids", empty).alias("dealer_ids"),
        F.coalesce("service_ids", empty).alias("service_ids"),
        F.coalesce("media_files", F.lit(0)).cast("long").alias("media_files"),
        F.coalesce("sold", F.lit(False)).alias("sold"),
        "last_sold_at")


CAR_CATALOG_SQL = f"""
WITH {LATEST_CTE},
c AS (SELECT DISTINCT id AS car_id, vin FROM cars),
d AS (SELECT car_id, list_sort(list(DISTINCT dealer_id)) AS dealer_ids FROM listings GROUP BY car_id),
s AS (SELECT car_id, list_sort(list(DISTINCT service_id)) AS service_ids FROM car_services GROUP BY car_id),
m AS (SELECT car_id, count(*) AS media_files FROM media GROUP BY car_id),
x AS (SELECT car_id, max(sold_at) AS last_sold_at FROM car_sales GROUP BY car_id)
SELECT c.car_id, c.vin, p.model, p.price, coalesce(d.dealer_ids, []::BIGINT[]) AS dealer_ids,
       coalesce(s.service_ids, []::BIGINT[]) AS service_ids, coalesce(m.media_files, 0) AS media_files,
       x.car_id IS NOT NULL AS sold, x.last_sold_at
FROM c LEFT JOIN latest p ON p.car_id = c.car_id LEFT JOIN d ON d.car_id = c.car_id
LEFT JOIN s ON s.car_id = c.car_id LEFT JOIN m ON m.car_id = c.car_id LEFT JOIN x ON x.car_id = c.car_id
"""


def media_by_type(media: DataFrame) -> DataFrame:
    unnamed = F.col("filename").isNull() | is_blank("filename")
    return media.groupBy("media_type_id").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("car_id").alias("cars"),
        F.count(F.when(unnamed, 1)).alias("unnamed"))


MEDIA_BY_TYPE_SQL = """
SELECT media_type_id, count(*) AS files, count(DISTINCT car_id) AS cars,
       count(*) FILTER (WHERE filename IS NULL OR length(trim(filename, ' ')) = 0) AS unnamed
FROM media GROUP BY media_type_id
"""


# --- current profiles -----------------------------------------------------------------

def price_histogram(profiles: DataFrame, band: int = 5000) -> DataFrame:
    cur = latest_profiles(profiles, ["model", "price"]).where(F.col("price").isNotNull())
    start = (F.floor(F.col("price") / F.lit(band)) * F.lit(band)).cast("decimal(12,2)")
    return cur.groupBy("model", start.alias("band_start")).agg(F.count(F.lit(1)).alias("cars"))


PRICE_HISTOGRAM_SQL = f"""
WITH {LATEST_CTE}
SELECT model, CAST(floor(price / 5000) * 5000 AS DECIMAL(12,2)) AS band_start, count(DISTINCT car_id) AS cars
FROM latest WHERE price IS NOT NULL GROUP BY 1, 2
"""


def engine_mix_by_year(profiles: DataFrame) -> DataFrame:
    cur = latest_profiles(profiles, ["date_of_production", "engine"])
    return cur.groupBy(F.year("date_of_production").alias("year"), "engine").agg(
        F.count(F.lit(1)).alias("cars"))


ENGINE_MIX_BY_YEAR_SQL = f"""
WITH {LATEST_CTE}
SELECT CAST(year(date_of_production) AS INTEGER) AS year, engine, count(DISTINCT car_id) AS cars
FROM latest GROUP BY 1, 2
"""


def model_price_quantiles(profiles: DataFrame) -> DataFrame:
    """Exact quartiles and 90th percentile per model: the price at position ceil(q n).

    Positions come from ``ordered_scan``, so a dominant model is split
    across tasks; only the four chosen rows per model are aggregated.
    """
    cur = latest_profiles(profiles, ["model", "price"]).where(F.col("price").isNotNull())
    s = ordered_scan(cur, "model", "price", ["car_id"])
    n = F.col("_n")
    pos = F.col("_pos")
    k25 = F.call_function("div", n + 3, F.lit(4))
    k50 = F.call_function("div", n + 1, F.lit(2))
    k75 = F.call_function("div", n * 3 + 3, F.lit(4))
    k90 = F.call_function("div", n * 9 + 9, F.lit(10))
    picked = s.where((pos == k25) | (pos == k50) | (pos == k75) | (pos == k90))
    return picked.groupBy("model").agg(
        F.first("_n").alias("cars"),
        F.max(F.when(pos == k25, F.col("price"))).alias("p25"),
        F.max(F.when(pos == k50, F.col("price"))).alias("p50"),
        F.max(F.when(pos == k75, F.col("price"))).alias("p75"),
        F.max(F.when(pos == k90, F.col("price"))).alias("p90"))


MODEL_PRICE_QUANTILES_SQL = f"""
WITH {LATEST_CTE},
r AS (SELECT model, price, row_number() OVER (PARTITION BY model ORDER BY price) AS pos,
             count(*) OVER (PARTITION BY model) AS n FROM latest WHERE price IS NOT NULL)
SELECT model, n AS cars,
  max(price) FILTER (WHERE pos = (n + 3) // 4) AS p25,
  max(price) FILTER (WHERE pos = (n + 1) // 2) AS p50,
  max(price) FILTER (WHERE pos = (3 * n + 3) // 4) AS p75,
  max(price) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90
FROM r GROUP BY model, n
"""


def approx_model_price_quantiles(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per model from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per model and merges it
    map-side; with ``accuracy`` 10,000 the rank error is at most n / 10,000.
    Where many cars share the estimated price, the next lower price is taken
    if the share of cars at or below it is closer to the quantile.
    """
    cur = latest_profiles(profiles, ["model", "price"]).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    g = cur.groupBy("model").agg(F.count(F.lit(1)).alias("cars"), q.alias("_q"))
    priced = cur.select(F.col("model").alias("_model"), "price").join(g, F.col("_model").eqNullSafe(F.col("model")))
    near = []
    for i, name in enumerate(("p50", "p90")):
        v = F.col("_q")[i]
        near += [F.count_if(F.col("price") <= v).alias(f"{name}_upto"), F.count_if(F.col("price") < v).alias(f"{name}_below"),
                 F.max(F.when(F.col("price") < v, F.col("price"))).alias(f"{name}_lower")]
    counted = priced.groupBy("model", "cars", "_q").agg(*near)

    def nearest(i: int, tenths: int, name: str):
        goal = F.col("cars") * tenths
        lower_is_nearer = F.abs(F.col(f"{name}_below") * 10 - goal) < F.abs(F.col(f"{name}_upto") * 10 - goal)
        price = F.when(lower_is_nearer, F.col(f"{name}_lower"))
        return F.coalesce(price, F.col("_q")[i]).cast("decimal(12,2)").alias(name)

    return counted.select("model", "cars", nearest(0, 5, "p50"), nearest(1, 9, "p90"))


def approx_top_models(listings: DataFrame, profiles: DataFrame, share: float = 0.05) -> DataFrame:
    """Models holding more than ``share`` of matched listings, with their listing counts.

    Counts are exact: the per-model count is a partial aggregate whose
    shuffle carries one row per model per task, and the total is a scalar
    subquery. Exact counts satisfy any error bound an estimate would.
    """
    cur = latest_profiles(profiles, ["model"])
    matched = listings.select("car_id").join(cur, "car_id")
    total = matched.select(F.count(F.lit(1))).scalar()
    g = matched.where(F.col("model").isNotNull()).groupBy("model").agg(F.count(F.lit(1)).alias("listings"))
    return g.where(F.col("listings") * F.lit(int(round(1 / share))) > total)


def buyers_sharing_email(buyers: DataFrame) -> DataFrame:
    """Normalised e-mails held by two or more distinct buyer ids, with those ids."""
    pairs = buyers.select(email_key("email").alias("email"), F.col("id")).where(F.col("email").isNotNull()) \
        .distinct()
    g = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("buyers"),
                                   F.array_sort(F.collect_list("id")).alias("buyer_ids"))
    return g.where(F.col("buyers") >= 2)


BUYERS_SHARING_EMAIL_SQL = """
WITH p AS (SELECT DISTINCT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz') AS email, id FROM buyers
           WHERE email IS NOT NULL AND length(trim(email, ' ')) > 0)
SELECT email, count(*) AS buyers, list_sort(list(id)) AS buyer_ids FROM p GROUP BY email HAVING count(*) >= 2
"""


def latest_profiles_report(profiles: DataFrame) -> DataFrame:
    return latest_profiles(profiles)


LATEST_PROFILES_SQL = f"""
WITH {LATEST_CTE} SELECT * FROM latest
"""


# --- jobs -----------------------------------------------------------------------------

def run_dealer_sell_through(spark, root):
    return dealer_sell_through(_read(spark, root, "listings"), _read(spark, root, "car_sales"))


def run_unsold_stock(spark, root):
    return unsold_stock(_read(spark, root, "listings"), _read(spark, root, "car_sales"))


def run_dealer_stock_value(spark, root):
    return dealer_stock_value(_read(spark, root, "listings"), _read(spark, root, "car_sales"),
                              _read(spark, root, "profiles"))


def run_dealer_model_mix(spark, root):
    return dealer_model_mix(_read(spark, root, "listings"), _read(spark, root, "profiles"))


def run_service_by_model(spark, root):
    return service_by_model(_read(spark, root, "car_services"), _read(spark, root, "profiles"),
                            _read(spark, root, "services"))


def run_cars_without_media(spark, root):
    return cars_without_media(_read(spark, root, "cars"), _read(spark, root, "media"))


def run_unprofiled_cars(spark, root):
    return unprofiled_cars(_read(spark, root, "cars"), _read(spark, root, "profiles"),
                           _read(spark, root, "car_sales"))


def run_car_catalog(spark, root):
    return car_catalog(_read(spark, root, "cars"), _read(spark, root, "profiles"), _read(spark, root, "listings"),
                       _read(spark, root, "car_services"), _read(spark, root, "media"),
                       _read(spark, root, "car_sales"))


def run_media_by_type(spark, root):
    return media_by_type(_read(spark, root, "media"))


def run_price_histogram(spark, root):
    return price_histogram(_read(spark, root, "profiles"))


def run_engine_mix_by_year(spark, root):
    return engine_mix_by_year(_read(spark, root, "profiles"))


def run_model_price_quantiles(spark, root):
    return model_price_quantiles(_read(spark, root, "profiles"))


def run_approx_model_price_quantiles(spark, root):
    return approx_model_price_quantiles(_read(spark, root, "profiles"))


def run_approx_top_models(spark, root):
    return approx_top_models(_read(spark, root, "listings"), _read(spark, root, "profiles"))


def run_buyers_sharing_email(spark, root):
    return buyers_sharing_email(_read(spark, root, "buyers"))


def run_latest_profiles(spark, root):
    return latest_profiles_report(_read(spark, root, "profiles"))


def services_together(car_services: DataFrame) -> DataFrame:
    """Pairs of services linked to the same cars, and how much more often than chance (``lift`` above 1).

    One grouping by car gives its set of services; pairs come from within that set, which is no
    larger than the list of services. A service paired with itself counts its own cars.
    """
    sets = car_services.groupBy("car_id").agg(F.collect_set("service_id").alias("s"))
    pairs = sets.select("s", F.explode("s").alias("service_id")) \
        .select("service_id", F.explode("s").alias("other_service_id")).where("service_id <= other_service_id")
    counts = stage(pairs.groupBy("service_id", "other_service_id").agg(F.count(F.lit(1)).alias("cars")), "service-pairs")
    own = counts.where("service_id = other_service_id")
    total = car_services.select(F.count_distinct("car_id")).scalar()
    return counts.where("service_id < other_service_id") \
        .join(broadcast_if_small(own.select("service_id", F.col("cars").alias("a"))), "service_id") \
        .join(broadcast_if_small(own.select("other_service_id", F.col("cars").alias("b"))), "other_service_id") \
        .select("service_id", "other_service_id", "cars",
                ((F.col("cars") * total).cast("double") / (F.col("a") * F.col("b"))).alias("lift"))


def run_services_together(spark: SparkSession, root: str) -> DataFrame:
    return services_together(_read(spark, root, "car_services"))


SERVICES_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT car_id, service_id FROM car_services),
n AS (SELECT service_id, count(*) AS k FROM p GROUP BY service_id),
j AS (SELECT x.service_id, y.service_id AS other_service_id, count(*) AS cars
      FROM p x JOIN p y ON x.car_id = y.car_id AND x.service_id < y.service_id GROUP BY ALL)
SELECT j.*, CAST(cars * (SELECT count(DISTINCT car_id) FROM p) AS DOUBLE) / (a.k * b.k) AS lift
FROM j JOIN n a ON a.service_id = j.service_id JOIN n b ON b.service_id = j.other_service_id
"""
