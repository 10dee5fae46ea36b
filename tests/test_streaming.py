"""Streaming jobs resumed from their checkpoints give the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from forecourt.operators import feed as feed_ops
from forecourt.plans import streams
from forecourt.sources.tables import read_table, table_path
from forecourt.streaming import feed as feed_streams
from forecourt.streaming import sales as sales_streams
from oracle import rows_of_spark, same_rows

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _land(src: str, folder: str, parts: range, pieces: int) -> None:
    """Copy slices of a stored table, in stored order, into a landing folder as separate files."""
    t = pq.read_table(src)
    step = -(-t.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for i in parts:
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _same(a, b):
    from collections import Counter
    return Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_dedup_and_dealer_revenue_resume(spark, sf01, scratch):
    src = table_path(sf01, "car_sales")
    landing = f"{scratch}/landing"
    _land(src, landing, range(0, 2), 4)
    sales_streams.stream_sales_dedup(spark, landing, f"{scratch}/dedup", f"{scratch}/ck1", max_files=1)
    sales_streams.stream_dealer_revenue(spark, landing, f"{scratch}/rev", f"{scratch}/ck2", max_files=1)
    _land(src, landing, range(2, 4), 4)
    # A second delivery of every sale arrives long after the first.
    _land(src, f"{scratch}/copies", range(0, 1), 1)
    os.replace(f"{scratch}/copies/part-000.parquet", f"{landing}/part-999.parquet")
    dedup = sales_streams.stream_sales_dedup(spark, landing, f"{scratch}/dedup", f"{scratch}/ck1", max_files=1)
    rev = sales_streams.stream_dealer_revenue(spark, landing, f"{scratch}/rev", f"{scratch}/ck2", max_files=1)
    stored = read_table(spark, src, "car_sales")
    assert _same(dedup, stored.dropDuplicates(["id"]))
    d = stored.dropDuplicates(["id"]).groupBy("dealer_id").agg({"*": "count", "sale_price": "sum"})
    assert _same(rev, d.select("dealer_id", "count(1)", "sum(sale_price)"))


def test_profile_feed_stream_matches_batch_merge(spark, sf01, scratch):
    src = table_path(sf01, "profile_feed")
    landing = f"{scratch}/landing"
    _land(src, landing, range(0, 2), 5)
    feed_streams.stream_profile_feed(spark, sf01, landing, f"{scratch}/work", f"{scratch}/ck", NOW, max_files=1)
    _land(src, landing, range(2, 5), 5)
    got = feed_streams.stream_profile_feed(spark, sf01, landing, f"{scratch}/work", f"{scratch}/ck", NOW,
                                           max_files=1, compact_after=2)
    t = {n: read_table(spark, table_path(sf01, n), n) for n in ("profiles", "profile_feed", "cars")}
    want, _ = feed_ops.merge_feed(t["profiles"], t["profile_feed"], t["cars"], NOW)
    assert _same(got, want)
    # With at most two parts per bucket allowed, the change log was compacted along the way.
    commits = os.listdir(f"{scratch}/work/changes/_commits")
    assert any(c.endswith("c") for c in commits)


def test_feed_quarantine_stream_matches_rejects(spark, sf01, scratch):
    src = table_path(sf01, "profile_feed")
    landing = f"{scratch}/landing"
    _land(src, landing, range(0, 3), 3)
    got = feed_streams.stream_feed_quarantine(spark, landing, f"{scratch}/q", f"{scratch}/p", f"{scratch}/ck",
                                              max_files=1)
    want = feed_ops.feed_rejects(read_table(spark, src, "profile_feed"))
    assert _same(got, want)


def test_listing_to_sale_resumes_whichever_side_comes_first(spark, sf001, scratch):
    listings, sales = table_path(sf001, "listing_times"), table_path(sf001, "car_sales")
    out = [f"{scratch}/{x}" for x in ("listings", "sales", "out", "ck")]
    _land(sales, out[1], range(0, 1), 2)
    _land(listings, out[0], range(0, 2), 3)
    first = sales_streams.stream_listing_to_sale(spark, *out, max_files=1).count()
    _land(sales, out[1], range(1, 2), 2)
    _land(listings, out[0], range(2, 3), 3)
    sales_streams.stream_listing_to_sale(spark, *out, max_files=1)
    got = sales_streams.stream_listing_to_sale(spark, *out, max_files=1)
    ok, msg = same_rows(got, streams.STREAM_LISTING_TO_SALE_SQL, sf001)
    assert ok and 0 < first < got.count(), msg
