"""Ordered scans over enough rows for many slices, against plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators.ordered import carry_forward, last_before, ordered_scan


def _rows(spark, n):
    """``n`` rows: a third in one group, many ties, a NULL group."""
    h = F.xxhash64("id")
    return spark.range(n).select(
        F.when(F.pmod(h, F.lit(3)) == 0, "hot").when(F.pmod(h, F.lit(50)) == 1, None)
        .otherwise(F.concat(F.lit("g"), F.pmod(h, F.lit(40)))).alias("g"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5000)).alias("v"), "id")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ordered_scan_over_many_slices(spark):
    df = _rows(spark, 120_000)
    w = Window.partitionBy("g").orderBy("v", "id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("g")
    want = df.select("g", "v", "id", F.row_number().over(w).cast("long"), F.sum("v").over(run), F.lag("v").over(w),
                     (F.rank().over(Window.partitionBy("g").orderBy("v")) - 1).cast("long"),
                     F.count("*").over(Window.partitionBy("g", "v")), F.count("*").over(whole), F.sum("v").over(whole))
    for slices in (1, 16):
        assert _same(ordered_scan(df, "g", "v", ["id"], partitions=slices), want)


def test_last_before_over_many_slices(spark):
    df = _rows(spark, 120_000).withColumn("x", F.when(F.col("v") % 7 == 0, F.col("id")))
    w = Window.partitionBy("g").orderBy("v", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("y", F.last("x", ignorenulls=True).over(w))
    assert _same(last_before(df, "g", ["v", "id"], "x", "y", partitions=16), want)


def test_carry_forward_over_many_slices(spark):
    df = _rows(spark, 120_000).withColumn("x", F.when(F.col("v") % 7 == 0, F.col("id"))) \
        .withColumn("s", F.col("id") % 3 == 0)
    w = Window.partitionBy("g").orderBy("v", "id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("g", "v", "id", F.last("x", ignorenulls=True).over(run), "s", F.count_if("s").over(run),
                     F.lead("id").over(w))
    for slices in (1, 16):
        assert _same(carry_forward(df, "g", ["v", "id"], ["x"], "s", "id", partitions=slices), want)
