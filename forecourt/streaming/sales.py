"""Streaming jobs over the sales table.

Sales are read with the file stream source (a landing folder of Parquet
files, or one stored file) and processed in micro-batches. Exactly-once
results come from two places:

* Spark's own state (deduplication by sale id, running aggregates) lives in
  the query's checkpoint folder and is restored on restart.
* Every sink write is keyed by the micro-batch id (``sources.batches``): a
  replayed micro-batch finds its batch committed and writes nothing.

No watermark evicts state, because copies and late sales may arrive weeks
apart and must still be recognised; the state is spread over the shuffle
partitions by key (sale id, month or dealer), so it grows across the cluster,
not in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start
from ..schema import CAR_SALES, TABLES, TableSpec
from ..session import is_file, list_dir, path_exists
from ..sources.batches import append_batch, read_batch

DAY_MICROS = 86_400_000_000

MONTHLY = TableSpec("monthly_sales", T.StructType([
    T.StructField("month", T.TimestampType()), T.StructField("sales_count", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2))]), key=("month",))

DEALER_REVENUE = TableSpec("dealer_revenue", T.StructType([
    T.StructField("dealer_id", T.LongType()), T.StructField("sold_cars", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(22, 2))]), key=("dealer_id",))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, spec: TableSpec, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(spec.schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_path(spark, path))


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def latest_version(spark: SparkSession, table: str, spec: TableSpec) -> DataFrame:
    """The newest committed version of a table that each micro-batch rewrites whole."""
    names = [n for n in list_dir(spark, f"{table.rstrip('/')}/_commits") if n.isdigit()]
    if not names:
        return spark.createDataFrame([], spec.schema)
    return read_batch(spark, table, max(names), spec)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_monthly_sales(spark: SparkSession, source: str, out_table: str, checkpoint: str, tz: str = "UTC",
                         max_files: int | None = None) -> DataFrame:
    """Keep a monthly sales table current from a sales stream; late sales land in their month.

    The running aggregate is Spark state (one row per month); after each
    micro-batch the whole monthly table, a small one, is written as a new
    committed version.
    """
    sales = read_stream(spark, source, CAR_SALES, max_files)
    agg = sales.groupBy(month_start("sold_at", tz).alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("sale_price").alias("revenue"))

    def write(df: DataFrame, batch_id: int) -> None:
        append_batch(df, out_table, _batch_name(batch_id), MONTHLY)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return latest_version(spark, out_table, MONTHLY)


def stream_dealer_revenue(spark: SparkSession, source: str, out_table: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Per-dealer sales and revenue from a sales stream, each sale id counted once."""
    sales = read_stream(spark, source, CAR_SALES, max_files).dropDuplicates(["id"])
    agg = sales.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("sold_cars"),
                                         F.sum("sale_price").alias("total_revenue"))

    def write(df: DataFrame, batch_id: int) -> None:
        append_batch(df, out_table, _batch_name(batch_id), DEALER_REVENUE)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return latest_version(spark, out_table, DEALER_REVENUE)


def stream_sales_dedup(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Pass each sale id on once into a Parquet folder; copies arriving much later are dropped.

    The Parquet file sink commits files through its own log, so a restart
    never emits an id twice.
    """
    sales = read_stream(spark, source, CAR_SALES, max_files).dropDuplicates(["id"])
    _run(sales.writeStream.format("parquet").outputMode("append").option("path", out_dir), checkpoint)
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], CAR_SALES.schema)
    return spark.read.schema(CAR_SALES.schema).parquet(out_dir).select(*CAR_SALES.columns)


def stream_listing_to_sale(spark: SparkSession, listings: str, sales: str, out_dir: str, checkpoint: str, days: int = 90,
                           max_files: int | None = None) -> DataFrame:
    """Each listing whose car sells within ``days`` days, appended to a Parquet folder once both are known.

    Listings and sales are joined as streams, whichever comes first. Rows may be weeks late, so the state keeps every
    distinct listing and sale, spread by car. The file sink's log and the checkpoint keep a restart from losing or
    repeating a match. Rows without a time match nothing.
    """
    listed = read_stream(spark, listings, TABLES["listing_times"], max_files).select("dealer_id", "car_id", "listed_at") \
        .where(F.col("listed_at").isNotNull()).dropDuplicates()
    sold = read_stream(spark, sales, CAR_SALES, max_files).where(F.col("sold_at").isNotNull()).dropDuplicates(["id"]) \
        .select(F.col("id").alias("sale_id"), F.col("car_id").alias("sold_car"), F.col("dealer_id").alias("selling_dealer_id"), "sold_at")
    waited = F.unix_micros("sold_at") - F.unix_micros("listed_at")
    matches = listed.join(sold, (F.col("car_id") == F.col("sold_car")) & waited.between(0, days * DAY_MICROS)) \
        .select("dealer_id", "car_id", "listed_at", "sale_id", "selling_dealer_id", "sold_at",
                F.call_function("div", waited, F.lit(DAY_MICROS)).alias("days"))
    _run(matches.writeStream.format("parquet").outputMode("append").option("path", out_dir), checkpoint)
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], matches.schema)
    return spark.read.schema(matches.schema).parquet(out_dir)
