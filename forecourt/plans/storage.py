"""Table input and output jobs: typed reads, writes to new folders, clustered lookups."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import CAR_SALES
from ..session import new_work_dir
from ..sources.layout import LOOKUP_COLUMNS, read_sales_range, write_lookup_copy, write_sales_by_month
from ..sources.tables import read_table, table_path, write_table

LOOKUP_FROM = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LOOKUP_TO = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def run_read_table(spark: SparkSession, root: str) -> DataFrame:
    """Profiles under the declared schema, every stored row as it is."""
    return read_table(spark, table_path(root, "profiles"), "profiles")


READ_TABLE_SQL = "SELECT * FROM profiles"


def copy_table(spark: SparkSession, root: str, name: str, out_path: str) -> DataFrame:
    """Write a table in declared order and types to ``out_path`` (a new folder) and read it back."""
    write_table(read_table(spark, table_path(root, name), name), out_path, name)
    return read_table(spark, out_path, name)


def run_write_table(spark: SparkSession, root: str) -> DataFrame:
    return copy_table(spark, root, "car_sales", new_work_dir(spark, "car-sales-copy"))


WRITE_TABLE_SQL = "SELECT * FROM car_sales"


def clustered_lookup(spark: SparkSession, root: str, out_path: str, start: dt.datetime = LOOKUP_FROM,
                     end: dt.datetime = LOOKUP_TO) -> DataFrame:
    """Lay sales out by month and dealer in ``out_path``, then look up ``start <= sold_at < end``."""
    write_sales_by_month(read_table(spark, table_path(root, "car_sales"), CAR_SALES), out_path)
    return read_sales_range(spark, out_path, start, end)


def run_clustered_lookup(spark: SparkSession, root: str) -> DataFrame:
    return clustered_lookup(spark, root, new_work_dir(spark, "sales-by-month"))


CLUSTERED_LOOKUP_SQL = """
SELECT * FROM car_sales
WHERE sold_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND sold_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


def lookup_layouts(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write ``out_dir/<table>-by-<column>`` for every lookup column, and describe each copy as read back."""
    found = []
    for table, columns in LOOKUP_COLUMNS.items():
        rows = read_table(spark, table_path(root, table), table)
        for column in columns:
            path = f"{out_dir.rstrip('/')}/{table}-by-{column}"
            write_lookup_copy(rows, path, table, column)
            found.append(read_table(spark, path, table).agg(
                F.count(F.lit(1)).alias("rows_written"), F.count_distinct(column).alias("distinct_values"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows_written",
                        "distinct_values"))
    return reduce(DataFrame.unionByName, found)


def run_lookup_layouts(spark: SparkSession, root: str) -> DataFrame:
    return lookup_layouts(spark, root, new_work_dir(spark, "lookup-copies"))


LOOKUP_LAYOUTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows_written, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, columns in LOOKUP_COLUMNS.items() for c in columns)
