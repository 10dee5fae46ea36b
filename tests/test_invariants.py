"""Invariants across reports and change operators."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from forecourt.operators import changes, quality
from forecourt.plans import snapshot
from forecourt.sources.tables import read_table, table_path

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
TABLES = ("cars", "profiles", "dealers", "listings", "services", "car_services", "buyers", "car_sales", "media",
          "photo_albums", "album_media")


def test_clean_snapshot_stays_clean_after_changes(spark, data_dir, scratch):
    snapshot.load_snapshot(spark, os.path.join(data_dir, "odd"), f"{scratch}/clean", f"{scratch}/checked") \
        .collect()
    t = {n: read_table(spark, table_path(f"{scratch}/clean", n), n) for n in TABLES}
    # Delete one unblocked car with everything that depends on it.
    car = changes.removable_cars(t).orderBy("id").limit(1)
    t = changes.delete_rows(t, "cars", car)
    # Update some profiles' colours and stamp them.
    chg = t["profiles"].orderBy("car_id").limit(5).select("car_id", F.lit("graphite").alias("color"))
    t = changes.update_rows(t, "profiles", chg, NOW)
    # Link a known car to a known dealer it is not yet listed by.
    dealer = t["dealers"].agg(F.min("dealer_id")).first()[0]
    pair = (t["cars"].select(F.col("id").alias("car_id"), F.lit(dealer).cast("long").alias("dealer_id"))
            .join(t["listings"], ["car_id", "dealer_id"], "left_anti").orderBy("car_id").limit(1))
    t, rejected = changes.insert_rows(t, "listings", pair, NOW)
    assert rejected.count() == 0
    audit = quality.audit_snapshot(t)
    assert audit.where(F.col("violations") > 0).count() == 0
