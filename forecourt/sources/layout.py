"""Sales laid out for time-range and dealer lookups.

``write_sales_by_month`` partitions the sales folder by UTC sale month and,
inside each month, range-partitions and sorts by dealer, so each file holds
a narrow dealer range. A lookup then reads only the month folders its time
range touches (partition pruning), and Parquet min/max statistics on
``dealer_id`` let a dealer filter skip row groups. The layout changes only
speed: a lookup returns exactly the rows a filter on the unlaid table would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import local_date
from ..schema import CAR_SALES
from ..schema import spec as table_spec
from ..session import path_exists
from .tables import write_table

PARTITION = "sale_month"


def sale_month(ts: str = "sold_at") -> F.Column:
    """First day of the UTC month of a sale, as ``yyyy-mm-dd`` text (NULL for NULL)."""
    return F.trunc(local_date(ts), "month").cast("string")


def write_sales_by_month(sales: DataFrame, path: str, files_per_month: int | None = None) -> None:
    """Write sales partitioned by month and clustered by dealer to a new folder."""
    if path_exists(sales.sparkSession, path):
        raise FileExistsError(f"refusing to write over existing path {path}")
    laid = sales.select(*[F.col(f.name).cast(f.dataType) for f in CAR_SALES.schema.fields],
                        sale_month().alias(PARTITION))
    keys = [PARTITION, "dealer_id", "sold_at"]
    laid = laid.repartitionByRange(files_per_month, *keys) if files_per_month else laid.repartitionByRange(*keys)
    laid.sortWithinPartitions(*keys).write.mode("errorifexists").partitionBy(PARTITION).parquet(path)


def _month_text(t: dt.datetime) -> str:
    u = t.astimezone(dt.timezone.utc)
    return f"{u.year:04d}-{u.month:02d}-01"


def read_sales_range(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime,
                     dealer_ids: list[int] | None = None) -> DataFrame:
    """Sales with ``start <= sold_at < end`` (and, if given, of those dealers) from the laid-out folder."""
    schema = T.StructType(CAR_SALES.schema.fields + [T.StructField(PARTITION, T.StringType())])
    df = spark.read.schema(schema).parquet(path)
    last = end - dt.timedelta(microseconds=1)
    df = df.where((F.col(PARTITION) >= _month_text(start)) & (F.col(PARTITION) <= _month_text(last)))
    df = df.where((F.col("sold_at") >= F.lit(start)) & (F.col("sold_at") < F.lit(end)))
    if dealer_ids is not None:
        df = df.where(F.col("dealer_id").isin(*dealer_ids))
    return df.select(*CAR_SALES.columns)


def write_buyers_for_lookup(buyers: DataFrame, path: str) -> None:
    """Write buyers with Parquet bloom filters on ``email`` and ``phone`` to a new folder.

    Rows are sorted by e-mail within each file, so min/max statistics skip
    row groups too. An equality lookup then reads only the row groups whose
    bloom filter may hold the value.
    """
    from ..schema import BUYERS
    if path_exists(buyers.sparkSession, path):
        raise FileExistsError(f"refusing to write over existing path {path}")
    (buyers.select(*[F.col(f.name).cast(f.dataType) for f in BUYERS.schema.fields])
     .sortWithinPartitions("email", "phone")
     .write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#email", "true")
     .option("parquet.bloom.filter.enabled#phone", "true")
     .parquet(path))


def find_buyers(spark: SparkSession, path: str, email: str | None = None, phone: str | None = None) -> DataFrame:
    """Buyers with exactly this e-mail and/or phone, from a folder written for lookups."""
    from ..schema import BUYERS
    df = spark.read.schema(BUYERS.schema).parquet(path)
    if email is not None:
        df = df.where(F.col("email") == email)
    if phone is not None:
        df = df.where(F.col("phone") == phone)
    return df


#: The columns that lookups go by, for each table that has any beside its own key.
LOOKUP_COLUMNS = {
    "listings": ("dealer_id",),
    "photo_albums": ("car_id",),
    "media": ("car_id", "media_type_id"),
    "album_media": ("media_id", "car_id"),
    "car_services": ("service_id",),
    "buyers": ("email", "phone"),
    "car_sales": ("client_id", "dealer_id", "sold_at"),
}


def write_lookup_copy(df: DataFrame, path: str, table: str, column: str, files: int | None = None) -> None:
    """Write all of ``table`` to a new folder, dealt into files by ranges of ``column``.

    A lookup of a value or range reads only the files and row groups whose statistics admit it.
    The table's key follows in the order, so a value with very many rows still fills several files.
    """
    key = [c for c in table_spec(table).key if c != column]
    write_table(df, path, table, cluster_by=[column, *key], files=files)
