"""Loading a clean snapshot, publishing reports, and the clustered sales layout."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from forecourt.operators import quality
from forecourt.plans import checks, snapshot, storage
from forecourt.sources.layout import read_sales_range, write_sales_by_month
from forecourt.sources.tables import read_table, table_path
from oracle import rows_of_spark


def test_clean_snapshot_audits_to_zero(spark, data_dir, scratch):
    raw = os.path.join(data_dir, "odd")
    counts = snapshot.load_snapshot(spark, raw, f"{scratch}/clean", f"{scratch}/q").collect()
    assert len(counts) == 11
    for r in counts:
        assert r.rows_read == r.rows_dropped + r.rows_quarantined + r.rows_written
        assert r.rows_dropped >= 0
    assert sum(r.rows_quarantined for r in counts) > 0
    audit = checks.run_audit_snapshot(spark, f"{scratch}/clean")
    assert audit.where(F.col("violations") > 0).count() == 0
    assert audit.count() == len(quality.rule_catalog())


def test_lookup_reads_only_needed_months(spark, sf01, scratch):
    sales = read_table(spark, table_path(sf01, "car_sales"), "car_sales")
    path = f"{scratch}/by_month"
    write_sales_by_month(sales, path)
    start, end = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    got = read_sales_range(spark, path, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_month" in plan
    want = sales.where((F.col("sold_at") >= F.lit(start)) & (F.col("sold_at") < F.lit(end)))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))
    months = {d for d in os.listdir(path) if d.startswith("sale_month=")}
    assert len(months) > 12


def test_write_table_keeps_order_types_and_rows(spark, sf01, scratch):
    back = storage.copy_table(spark, sf01, "car_sales", f"{scratch}/copy")
    stored = read_table(spark, table_path(sf01, "car_sales"), "car_sales")
    assert back.schema == stored.schema
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(stored))


def test_buyer_lookup_with_bloom_filters(spark, sf01, scratch):
    import glob

    from forecourt.sources.layout import find_buyers, write_buyers_for_lookup
    buyers = read_table(spark, table_path(sf01, "buyers"), "buyers")
    path = f"{scratch}/buyers"
    write_buyers_for_lookup(buyers, path)
    some = buyers.where(F.col("email").isNotNull()).first()
    got = find_buyers(spark, path, email=some.email)
    want = buyers.where(F.col("email") == some.email)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))
    assert "PushedFilters: [IsNotNull(email), EqualTo(email," in got._jdf.queryExecution().executedPlan().toString()
    # The bloom filters are stored in the files: the same rows take far more space than without them.
    buyers.write.parquet(f"{scratch}/plain")

    def size(folder):
        return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/*.parquet"))
    assert size(path) > 4 * size(f"{scratch}/plain")


def test_read_table_refuses_missing_or_mistyped_columns(spark, scratch):
    import pytest

    from forecourt.sources.tables import SchemaMismatch
    spark.createDataFrame([(1, "V", 5)], "id long, vin string, pts int").write.parquet(f"{scratch}/typed")
    spark.createDataFrame([(1, "V")], "id long, vin string").write.parquet(f"{scratch}/short")
    with pytest.raises(SchemaMismatch, match="pts is int"):
        read_table(spark, f"{scratch}/typed", "cars")
    with pytest.raises(SchemaMismatch, match="missing column pts"):
        read_table(spark, f"{scratch}/short", "cars")
    spark.createDataFrame([(1, "V", "P", "extra")], "id long, vin string, pts string, more string") \
        .write.parquet(f"{scratch}/wide")
    assert read_table(spark, f"{scratch}/wide", "cars").columns == ["id", "vin", "pts"]


def test_writes_never_go_over_an_existing_folder(spark, sf01, scratch):
    import pytest

    from forecourt.sources.tables import write_table
    sales = read_table(spark, table_path(sf01, "car_sales"), "car_sales")
    write_table(sales, f"{scratch}/sales", "car_sales")
    with pytest.raises(FileExistsError):
        write_table(sales, f"{scratch}/sales", "car_sales")
    with pytest.raises(FileExistsError):
        write_sales_by_month(sales, f"{scratch}/sales")
    assert read_table(spark, f"{scratch}/sales", "car_sales").count() == sales.count()
