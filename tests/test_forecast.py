"""Revenue forecasts against plain exponential smoothing, and each sale against its car's profile versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from forecourt.plans import feed, forecast
from forecourt.sources.tables import read_table, table_path


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_revenue_forecast(spark, data_dir, which):
    sales = read_table(spark, table_path(os.path.join(data_dir, which), "car_sales"), "car_sales")
    revenue = defaultdict(lambda: defaultdict(Decimal))
    for r in set(sales.selectExpr("id", "dealer_id", "sale_price", "year(sold_at) * 12 + month(sold_at) - 1 AS m").collect()):
        if r.m is not None and r.m < 2026 * 12:
            revenue[r.dealer_id][r.m] += r.sale_price

    def smooth(months, end):
        level = weight = 0.0
        for m in range(min(months), end):
            level, weight = level * forecast.DECAY + float(months.get(m, 0)), weight * forecast.DECAY + 1
        return level / weight
    want = {}
    for dealer, months in revenue.items():
        if min(months) < 2025 * 12 + 9:
            past, ahead = smooth(months, 2025 * 12 + 9), smooth(months, 2026 * 12)
            actual = [months.get(2025 * 12 + 9 + i, Decimal(0)) for i in range(3)]
            error = sum(abs(float(a) - past) for a in actual) / 3
            want |= {(dealer, 2025 * 12 + 9 + i): (a, past, error) for i, a in enumerate(actual)}
            want |= {(dealer, 2026 * 12 + i): (None, ahead, error) for i in range(3)}
    found = forecast.revenue_forecast(sales)
    got = {(r.dealer_id, r.m): (r.actual_revenue, r.forecast, r.backtest_error)
           for r in found.selectExpr("*", "year(month) * 12 + month(month) - 1 AS m").collect()}
    assert set(got) == set(want)
    for k, (actual, expected, error) in want.items():
        assert got[k][0] == actual and got[k][1:] == pytest.approx((expected, error))
    quality = forecast.forecast_quality(found, sales).first()
    assert 0 < quality.forecast_error < quality.repeated_month_error


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_profile_at_sale(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    versions = defaultdict(list)
    for v in feed.run_profile_history(spark, root).collect():
        versions[v.car_id].append(v)
    sales = {r.id: r for r in read_table(spark, table_path(root, "car_sales"), "car_sales").collect()}
    got = feed.run_profile_at_sale(spark, root).collect()
    assert sorted(r.sale_id for r in got) == sorted(sales)
    for r in got:
        s = sales[r.sale_id]
        held = [v for v in versions[s.car_id] if s.sold_at and (v.valid_from or dt.datetime.min) <= s.sold_at < (v.valid_to or dt.datetime.max)]
        assert len(held) <= 1
        v = held[0] if held else None
        assert (r.car_id, r.sold_at, r.sale_price) == (s.car_id, s.sold_at, s.sale_price)
        assert (r.version, r.model, r.bodywork, r.list_price) == ((v.version, v.model, v.bodywork, v.price) if v else (None,) * 4)
        off = ((v.price - s.sale_price) * 100 / v.price).quantize(Decimal("0.01"), ROUND_HALF_UP) if v and v.price and v.price > 0 else None
        assert r.discount_percent == off
    assert any(r.version for r in got)
