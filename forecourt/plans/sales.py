"""Sales analytics: months, dealers, models and buyers.

Sales are grouped by UTC calendar month with ``month_start``; money stays
exact. Every aggregate combines map-side before its shuffle, so a dealer with
a tenth of all sales is no hotter than any other key after the partial step.
Windows only ever run over already-aggregated rows (months x dealers, or
one row per dealer or model), never over raw sales.

A sale is matched to its car's *current* profile (greatest ``updated_at``);
that profile table has one row per car, so the sales-to-profiles join is a
plain equi-join on ``car_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..functions.money import cents, exact_mean, percent, ratio
from ..operators.versions import latest_profiles
from ..sources.tables import read_table, table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), name)


LATEST_CTE = """latest AS (
  SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY updated_at DESC) = 1)"""

_MONTH = "timezone('UTC', date_trunc('month', timezone('UTC', sold_at)))"


def _rdiv_sql(a: str, b: str) -> str:
    return f"(sign({a}) * sign({b}) * ((2 * abs({a})::HUGEINT + abs({b})) // (2 * abs({b}))))"


def _matched_sales(car_sales: DataFrame, profiles: DataFrame, cols: list[str]) -> DataFrame:
    cur = latest_profiles(profiles, cols)
    return car_sales.join(cur, "car_id")


# --- per dealer and month ------------------------------------------------------------

def dealer_monthly_sales(car_sales: DataFrame) -> DataFrame:
    return car_sales.groupBy("dealer_id", month_start("sold_at").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("sale_price").alias("revenue"))


DEALER_MONTHLY_SALES_SQL = f"""
SELECT dealer_id, {_MONTH} AS month, count(*) AS sales_count,
       CAST(sum(sale_price) AS DECIMAL(22,2)) AS revenue
FROM car_sales GROUP BY 1, 2
"""


def _dealer_month_revenue(car_sales: DataFrame) -> DataFrame:
    return (car_sales.where(F.col("sold_at").isNotNull())
            .groupBy("dealer_id", month_start("sold_at").alias("month"))
            .agg(F.sum("sale_price").alias("revenue")))


def monthly_dealer_rank(car_sales: DataFrame) -> DataFrame:
    """Dealers ranked by revenue within each month (ties share a rank, leaving a gap)."""
    g = _dealer_month_revenue(car_sales)
    w = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return g.select("month", "dealer_id", "revenue", F.rank().over(w).cast("long").alias("month_rank"))


MONTHLY_DEALER_RANK_SQL = f"""
WITH g AS (SELECT {_MONTH} AS month, dealer_id, CAST(sum(sale_price) AS DECIMAL(22,2)) AS revenue
           FROM car_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT month, dealer_id, revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS BIGINT) AS month_rank
FROM g
"""


def running_dealer_revenue(car_sales: DataFrame) -> DataFrame:
    """Each dealer's monthly revenue and its running total to date."""
    g = _dealer_month_revenue(car_sales)
    w = Window.partitionBy("dealer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("dealer_id", "month", "revenue",
                    F.sum("revenue").over(w).cast("decimal(22,2)").alias("cumulative_revenue"))


RUNNING_DEALER_REVENUE_SQL = f"""
WITH g AS (SELECT dealer_id, {_MONTH} AS month, sum(sale_price) AS revenue
           FROM car_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT dealer_id, month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY dealer_id ORDER BY month) AS DECIMAL(22,2)) AS cumulative_revenue
FROM g
"""


def monthly_sales_growth(car_sales: DataFrame) -> DataFrame:
    """Revenue per month against the calendar month just before (a gap is not skipped)."""
    g = (car_sales.where(F.col("sold_at").isNotNull())
         .groupBy(month_start("sold_at").alias("month")).agg(F.sum("sale_price").alias("revenue")))
    prev = g.select(F.col("month").alias("prev_month"), F.col("revenue").alias("previous_revenue"))
    joined = g.withColumn("prev_month", month_start(F.col("month") - F.expr("INTERVAL 1 DAY"))) \
        .join(prev, "prev_month", "left")
    growth = F.when(F.col("previous_revenue") != 0,
                    percent(cents("revenue") - cents("previous_revenue"), cents("previous_revenue"), 2, 18))
    return joined.select("month", "revenue", "previous_revenue", growth.alias("growth_percent"))


MONTHLY_SALES_GROWTH_SQL = f"""
WITH g AS (SELECT {_MONTH} AS month, sum(sale_price) AS revenue FROM car_sales
           WHERE sold_at IS NOT NULL GROUP BY 1),
j AS (SELECT g.month, g.revenue, p.revenue AS previous_revenue,
             CAST(g.revenue * 100 AS HUGEINT) AS a, CAST(p.revenue * 100 AS HUGEINT) AS b
      FROM g LEFT JOIN g p ON p.month = g.month - INTERVAL 1 MONTH)
SELECT month, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(previous_revenue AS DECIMAL(22,2)) AS previous_revenue,
       CAST(CASE WHEN b IS NULL OR b = 0 THEN NULL ELSE {_rdiv_sql('(a - b) * 10000', 'b')} / 100 END
            AS DECIMAL(18,2)) AS growth_percent
FROM j
"""


def dealer_revenue_share(car_sales: DataFrame) -> DataFrame:
    """Each dealer's share of all revenue and the cumulative share, by revenue descending.

    The windows run over one row per dealer id, a bounded set.
    """
    g = car_sales.groupBy("dealer_id").agg(F.sum("sale_price").alias("revenue"))
    order = Window.orderBy(F.desc("revenue"), "dealer_id")
    whole = Window.partitionBy()
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = cents(F.sum("revenue").over(whole))
    return g.select(
        "dealer_id", "revenue",
        ratio(cents("revenue") * F.lit(100), total, 4, 9).alias("share_percent"),
        ratio(cents(F.sum("revenue").over(running)) * F.lit(100), total, 4, 9).alias("cumulative_percent"))


DEALER_REVENUE_SHARE_SQL = f"""
WITH g AS (SELECT dealer_id, sum(sale_price) AS revenue FROM car_sales GROUP BY 1),
w AS (SELECT dealer_id, revenue, CAST(revenue * 100 AS HUGEINT) AS c,
             CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS t,
             CAST(sum(revenue) OVER (ORDER BY revenue DESC, dealer_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS cum
      FROM g)
SELECT dealer_id, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST({_rdiv_sql('c * 10000 * 100', 't')} / 10000 AS DECIMAL(9,4)) AS share_percent,
       CAST({_rdiv_sql('cum * 10000 * 100', 't')} / 10000 AS DECIMAL(9,4)) AS cumulative_percent
FROM w
"""


def repeat_buyers(car_sales: DataFrame) -> DataFrame:
    """Buyers with two or more distinct sales: count, spend, first and last purchase."""
    sales = car_sales.dropDuplicates(["id"])
    g = sales.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("sale_price").alias("total_spent"),
        F.min("sold_at").alias("first_purchase"), F.max("sold_at").alias("last_purchase"))
    return g.where(F.col("purchases") >= 2)


REPEAT_BUYERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM car_sales)
SELECT client_id, count(*) AS purchases, CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_spent,
       min(sold_at) AS first_purchase, max(sold_at) AS last_purchase
FROM s GROUP BY client_id HAVING count(*) >= 2
"""


def approx_distinct_buyers(car_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sales and a HyperLogLog++ estimate of distinct buyers per dealer.

    The sketch merges map-side in fixed memory per dealer, so the job never
    holds a dealer's buyer set; ``rsd`` 0.01 keeps 99% of estimates well
    within 5%.
    """
    return car_sales.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("exact_sales"),
        F.approx_count_distinct("client_id", rsd).cast("long").alias("distinct_buyers"))


# --- per model ------------------------------------------------------------------------

def model_sales_stats(car_sales: DataFrame, profiles: DataFrame) -> DataFrame:
    m = _matched_sales(car_sales, profiles, ["model"])
    g = m.groupBy("model").agg(F.count(F.lit(1)).alias("sold_cars"), F.sum("sale_price").alias("revenue"),
                               F.count("sale_price").alias("_n"))
    return g.select("model", "sold_cars", "revenue", exact_mean("revenue", "_n").alias("average_sale_price"))


MODEL_SALES_STATS_SQL = f"""
WITH {LATEST_CTE}
SELECT l.model, count(*) AS sold_cars, CAST(sum(s.sale_price) AS DECIMAL(22,2)) AS revenue,
       CAST({_rdiv_sql('sum(s.sale_price * 100)', 'count(s.sale_price)')} / 100 AS DECIMAL(12,2))
         AS average_sale_price
FROM car_sales s JOIN latest l ON l.car_id = s.car_id GROUP BY l.model
"""


def top_models_by_revenue(car_sales: DataFrame, profiles: DataFrame, top: int = 10) -> DataFrame:
    """Models ranked by revenue, keeping ranks up to ``top`` (ties at the boundary kept).

    ``rank() <= top`` lets Spark keep only each task's leading rows before the
    single-partition ranking step.
    """
    m = _matched_sales(car_sales, profiles, ["model"]).where(F.col("model").isNotNull())
    g = m.groupBy("model").agg(F.sum("sale_price").alias("revenue"))
    w = Window.orderBy(F.desc("revenue"))
    return (g.select("model", "revenue", F.rank().over(w).cast("long").alias("revenue_rank"))
            .where(F.col("revenue_rank") <= top))


TOP_MODELS_BY_REVENUE_SQL = f"""
WITH {LATEST_CTE},
g AS (SELECT l.model, sum(s.sale_price) AS revenue FROM car_sales s JOIN latest l ON l.car_id = s.car_id
      WHERE l.model IS NOT NULL GROUP BY l.model),
r AS (SELECT model, CAST(revenue AS DECIMAL(22,2)) AS revenue,
             CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS revenue_rank FROM g)
SELECT * FROM r WHERE revenue_rank <= 10
"""


def sale_discount_by_model(car_sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """List against sale totals per model for sales whose current list price is above 0."""
    m = _matched_sales(car_sales, profiles, ["model", "price"]).withColumnRenamed("price", "list_price")
    m = m.where(F.col("list_price") > 0)
    g = m.groupBy("model").agg(F.count(F.lit(1)).alias("sales"), F.sum("list_price").alias("list_total"),
                               F.sum("sale_price").alias("sale_total"))
    return g.select("model", "sales", "list_total", "sale_total",
                    percent(cents("list_total") - cents("sale_total"), cents("list_total"), 2, 18)
                    .alias("discount_percent"))


SALE_DISCOUNT_BY_MODEL_SQL = f"""
WITH {LATEST_CTE},
g AS (SELECT l.model, count(*) AS sales, sum(l.price) AS list_total, sum(s.sale_price) AS sale_total
      FROM car_sales s JOIN latest l ON l.car_id = s.car_id WHERE l.price > 0 GROUP BY l.model)
SELECT model, sales, CAST(list_total AS DECIMAL(22,2)) AS list_total, CAST(sale_total AS DECIMAL(22,2)) AS sale_total,
       CAST({_rdiv_sql('CAST((list_total - sale_total) * 100 AS HUGEINT) * 10000', 'CAST(list_total * 100 AS HUGEINT)')}
            / 100 AS DECIMAL(18,2)) AS discount_percent
FROM g
"""


def bodywork_monthly_sales(car_sales: DataFrame, profiles: DataFrame) -> DataFrame:
    m = _matched_sales(car_sales, profiles, ["bodywork"])
    return m.groupBy("bodywork", month_start("sold_at").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("sale_price").alias("revenue"))


BODYWORK_MONTHLY_SALES_SQL = f"""
WITH {LATEST_CTE}
SELECT l.bodywork, timezone('UTC', date_trunc('month', timezone('UTC', s.sold_at))) AS month,
       count(*) AS sales_count, CAST(sum(s.sale_price) AS DECIMAL(22,2)) AS revenue
FROM car_sales s JOIN latest l ON l.car_id = s.car_id GROUP BY 1, 2
"""


def sales_cube(car_sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sales, revenue and distinct buyers by every choice of dealer, body type and month, grand total included.

    ``by_dealer``, ``by_bodywork`` and ``by_month`` tell which columns a row is grouped by. Sales are summed per buyer
    first, so the eight groupings go over far fewer rows than there are sales.
    """
    dims = ["dealer_id", "bodywork", "month"]
    per_buyer = car_sales.join(latest_profiles(profiles, ["bodywork"]), "car_id", "left") \
        .groupBy("dealer_id", "bodywork", month_start("sold_at").alias("month"), "client_id") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("paid"))
    return per_buyer.cube(*dims).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c.removesuffix('_id')}") for c in dims], F.sum("n").alias("sales_count"),
        F.sum("paid").cast("decimal(22,2)").alias("revenue"), F.count_distinct("client_id").alias("buyers")) \
        .select("by_dealer", "by_bodywork", "by_month", *dims, "sales_count", "revenue", "buyers")


SALES_CUBE_SQL = f"""
WITH {LATEST_CTE},
s AS (SELECT dealer_id, bodywork, {_MONTH} AS month, sale_price, client_id FROM car_sales LEFT JOIN latest USING (car_id))
SELECT grouping(dealer_id) = 0 AS by_dealer, grouping(bodywork) = 0 AS by_bodywork, grouping(month) = 0 AS by_month,
       dealer_id, bodywork, month, count(*) AS sales_count, CAST(sum(sale_price) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT client_id) AS buyers
FROM s GROUP BY CUBE (dealer_id, bodywork, month)
"""


# --- jobs -----------------------------------------------------------------------------

def run_dealer_monthly_sales(spark, root):
    return dealer_monthly_sales(_read(spark, root, "car_sales"))


def run_monthly_dealer_rank(spark, root):
    return monthly_dealer_rank(_read(spark, root, "car_sales"))


def run_running_dealer_revenue(spark, root):
    return running_dealer_revenue(_read(spark, root, "car_sales"))


def run_monthly_sales_growth(spark, root):
    return monthly_sales_growth(_read(spark, root, "car_sales"))


def run_dealer_revenue_share(spark, root):
    return dealer_revenue_share(_read(spark, root, "car_sales"))


def run_repeat_buyers(spark, root):
    return repeat_buyers(_read(spark, root, "car_sales"))


def run_approx_distinct_buyers(spark, root):
    return approx_distinct_buyers(_read(spark, root, "car_sales"))


def run_model_sales_stats(spark, root):
    return model_sales_stats(_read(spark, root, "car_sales"), _read(spark, root, "profiles"))


def run_top_models_by_revenue(spark, root):
    return top_models_by_revenue(_read(spark, root, "car_sales"), _read(spark, root, "profiles"))


def run_sale_discount_by_model(spark, root):
    return sale_discount_by_model(_read(spark, root, "car_sales"), _read(spark, root, "profiles"))


def run_bodywork_monthly_sales(spark, root):
    return bodywork_monthly_sales(_read(spark, root, "car_sales"), _read(spark, root, "profiles"))


def run_sales_cube(spark, root):
    return sales_cube(_read(spark, root, "car_sales"), _read(spark, root, "profiles"))
