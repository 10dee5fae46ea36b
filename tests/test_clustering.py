"""Clustered tables let a lookup skip files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from forecourt.sources.tables import read_table, table_path, write_table


def test_lookup_of_one_dealer_touches_few_files(spark, data_dir, tmp_path):
    listings = read_table(spark, table_path(os.path.join(data_dir, "sf0.01"), "listings"), "listings")
    out = str(tmp_path / "listings")
    write_table(listings, out, "listings", cluster_by=["dealer_id", "car_id"], files=8)
    ranges = []
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            ids = pq.read_table(os.path.join(out, name), columns=["dealer_id"])["dealer_id"].to_pylist()
            assert ids == sorted(ids)
            ranges.append((ids[0], ids[-1]))
    assert len(ranges) == 8
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert read_table(spark, out, "listings").exceptAll(listings).count() == 0
    assert read_table(spark, out, "listings").count() == listings.count()
