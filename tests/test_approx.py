"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from forecourt.plans import inventory, sales
from oracle import duck

LATEST = """latest AS (SELECT * FROM profiles
                      QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY updated_at DESC) = 1)"""


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_distinct_buyers_within_five_percent(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    exact = dict(duck(root).execute(
        "SELECT dealer_id, count(DISTINCT client_id) FROM car_sales GROUP BY dealer_id").fetchall())
    sales_n = dict(duck(root).execute("SELECT dealer_id, count(*) FROM car_sales GROUP BY dealer_id").fetchall())
    got = sales.run_approx_distinct_buyers(spark, root).collect()
    assert {r.dealer_id for r in got} == set(exact)
    within = sum(abs(r.distinct_buyers - exact[r.dealer_id]) <= 0.05 * exact[r.dealer_id] for r in got)
    assert within >= 0.99 * len(got)
    assert all(r.distinct_buyers >= 0 and r.exact_sales == sales_n[r.dealer_id] for r in got)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_quantile_estimates_within_rank_bounds(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    prices = {}
    for model, price in duck(root).execute(
            f"WITH {LATEST} SELECT model, price FROM latest WHERE price IS NOT NULL").fetchall():
        prices.setdefault(model, []).append(price)
    got = inventory.run_approx_model_price_quantiles(spark, root).collect()
    assert {r.model for r in got} == set(prices)
    for r in got:
        ps = prices[r.model]
        n = len(ps)
        assert r.cars == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(p <= v for p in ps)
            assert q * n - 0.01 * n - 1 <= below <= q * n + 0.01 * n + 1, (r.model, q)


def test_quantile_estimates_with_ties(spark):
    # Made-up prices: the 19th and 20th of 37 are equal, so only the 18th splits them in halves.
    prices = [*range(1, 19), 50, 50, *range(60, 77)]
    rows = spark.createDataFrame([(i, "A", p) for i, p in enumerate(prices)], "car_id long, model string, price int") \
        .selectExpr("car_id", "model", "cast(price AS decimal(12,2)) AS price", "timestamp'2024-01-01' AS updated_at")
    [r] = inventory.approx_model_price_quantiles(rows).collect()
    assert (r.cars, r.p50, r.p90) == (37, 18, 72)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_top_models_bounds(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    rows = duck(root).execute(
        f"WITH {LATEST} SELECT p.model FROM listings l JOIN latest p ON p.car_id = l.car_id").fetchall()
    n = len(rows)
    counts = {}
    for (m,) in rows:
        if m is not None:
            counts[m] = counts.get(m, 0) + 1
    got = {r.model: r.listings for r in inventory.run_approx_top_models(spark, root).collect()}
    assert all(m in got for m, c in counts.items() if c > 0.05 * n)
    assert all(counts[m] >= 0.04 * n for m in got)
    assert all(abs(got[m] - counts[m]) <= 0.005 * n for m in got)
