"""An append-only table made of committed batches, safe to rerun.

Layout of a table folder::

    <table>/batch=<name>/attempt=<id>/part-*.parquet   rows of one write attempt
    <table>/_commits/<name>                             names the committed attempt

A batch becomes visible only when its commit marker is written, after its
rows are complete. Rerunning a batch that is already committed appends
nothing; rerunning after a partial run writes a fresh attempt and commits
that one, so no row is ever appended twice. Failed attempts are left in
place and never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schema import TableSpec
from ..session import list_dir, read_marker, write_marker
from .tables import conform_columns


def _commit_path(table: str, batch: str) -> str:
    return f"{table.rstrip('/')}/_commits/{batch}"


def committed_attempt(spark: SparkSession, table: str, batch: str) -> str | None:
    text = read_marker(spark, _commit_path(table, batch))
    return text.strip() if text else None


def committed_paths(spark: SparkSession, table: str) -> list[str]:
    paths = []
    for batch in list_dir(spark, f"{table.rstrip('/')}/_commits"):
        if batch.startswith(".") or ".tmp-" in batch:
            continue
        attempt = committed_attempt(spark, table, batch)
        if attempt:
            paths.append(f"{table.rstrip('/')}/batch={batch}/attempt={attempt}")
    return paths


def read_batches(spark: SparkSession, table: str, spec: TableSpec) -> DataFrame:
    """Every committed row of the table, typed."""
    paths = committed_paths(spark, table)
    if not paths:
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(*paths).select(*spec.columns)


def append_batch(df: DataFrame, table: str, batch: str, spec: TableSpec) -> bool:
    """Write ``df`` as batch ``batch`` unless it is already committed. Returns whether it wrote."""
    spark = df.sparkSession
    if committed_attempt(spark, table, batch):
        return False
    attempt = uuid.uuid4().hex
    conform_columns(df, spec).write.mode("errorifexists").parquet(
        f"{table.rstrip('/')}/batch={batch}/attempt={attempt}")
    write_marker(spark, _commit_path(table, batch), attempt)
    return True


def read_batch(spark: SparkSession, table: str, batch: str, spec: TableSpec) -> DataFrame:
    """The committed rows of one batch (empty when the batch is not committed)."""
    attempt = committed_attempt(spark, table, batch)
    if not attempt:
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(
        f"{table.rstrip('/')}/batch={batch}/attempt={attempt}").select(*spec.columns)
