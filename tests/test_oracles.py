"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from forecourt.plans import buyers, changes, checks, feed, inventory, sales, storage, streams, trends, turnover
from oracle import same_rows

JOBS = [
    (checks, n) for n in ("check_not_null", "check_enums", "check_lengths", "check_vehicle_ids", "check_contacts",
                          "check_not_blank", "check_ranges", "check_primary_keys", "check_unique",
                          "check_foreign_keys", "check_album_ownership", "audit_snapshot")
] + [
    (sales, n) for n in ("dealer_monthly_sales", "monthly_dealer_rank", "running_dealer_revenue",
                         "monthly_sales_growth", "dealer_revenue_share", "repeat_buyers", "model_sales_stats",
                         "top_models_by_revenue", "sale_discount_by_model", "bodywork_monthly_sales", "sales_cube")
] + [
    (inventory, n) for n in ("dealer_sell_through", "unsold_stock", "dealer_stock_value", "dealer_model_mix",
                             "service_by_model", "cars_without_media", "unprofiled_cars", "car_catalog",
                             "media_by_type", "price_histogram", "engine_mix_by_year", "model_price_quantiles",
                             "buyers_sharing_email", "latest_profiles", "services_together")
] + [
    (feed, n) for n in ("conform_types", "feed_rejects", "price_change_history", "feed_lateness")
] + [
    (changes, n) for n in ("update_rows", "delete_restrict", "delete_cascade", "reassign_media")
] + [
    (storage, n) for n in ("read_table", "write_table", "clustered_lookup", "lookup_layouts")
] + [(buyers, "buyer_households"), (streams, "stream_dealer_revenue"), (streams, "stream_listing_to_sale")] + [
    (trends, n) for n in ("model_price_trend", "household_purchases", "service_attach_rate")
] + [
    (turnover, n) for n in ("dealer_conversion", "dealer_stock_ageing", "model_days_to_sale", "sale_survival", "appraise_stock")
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_duckdb(spark, data_dir, module, name, which):
    root = os.path.join(data_dir, which)
    ok, msg = same_rows(getattr(module, f"run_{name}")(spark, root), getattr(module, f"{name.upper()}_SQL"), root)
    assert ok, msg
