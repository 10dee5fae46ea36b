"""A keyed table stored in hash buckets, rewritten one bucket at a time.

Rows are placed in ``BUCKETS`` buckets by a hash of their key. A new version
rewrites only the buckets that changed and records, in its commit marker,
the write attempt and the buckets it holds. The current table is, for every
bucket, the bucket of the newest committed version that wrote it. A version
is written at most once: rerunning it after it committed does nothing, and a
partial attempt is never read.

Layout::

    <table>/v=<version>/attempt=<id>/_bucket=<b>/part-*.parquet
    <table>/_commits/<version>        "<attempt id>", the bucket numbers, "base" for a compaction

An append-only table (a change log) keeps every version's rows; once a
bucket has many parts, ``compact`` writes its whole history as one base
version, and later reads of that bucket start there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TableSpec
from ..session import list_dir, path_exists, read_marker, write_marker
from .tables import conform_columns

BUCKETS = 64


def bucket_of(key: Column | str, buckets: int = BUCKETS) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, table: str) -> list[tuple[str, str, list[int], bool]]:
    """(version, attempt, buckets, is_base) of every committed version, oldest first."""
    out = []
    for name in list_dir(spark, f"{table.rstrip('/')}/_commits"):
        if ".tmp-" in name or name.startswith("."):
            continue
        text = read_marker(spark, f"{table.rstrip('/')}/_commits/{name}") or ""
        lines = text.split("\n")
        if not lines[0]:
            continue
        buckets = [int(b) for b in lines[1].split(",") if b] if len(lines) > 1 else []
        out.append((name, lines[0], buckets, len(lines) > 2 and lines[2] == "base"))
    return sorted(out)


def is_committed(spark: SparkSession, table: str, version: str) -> bool:
    return bool(read_marker(spark, f"{table.rstrip('/')}/_commits/{version}"))


def bucket_paths(spark: SparkSession, table: str, buckets: list[int] | None = None) -> list[str]:
    """Folders that hold the current rows of the chosen buckets (all when ``None``)."""
    current: dict[int, str] = {}
    for version, attempt, written, _ in _commits(spark, table):
        for b in written:
            current[b] = f"{table.rstrip('/')}/v={version}/attempt={attempt}/_bucket={b}"
    wanted = current if buckets is None else {b: current[b] for b in buckets if b in current}
    return [p for _, p in sorted(wanted.items()) if path_exists(spark, p)]


def read_current(spark: SparkSession, table: str, spec: TableSpec, buckets: list[int] | None = None) -> DataFrame:
    paths = bucket_paths(spark, table, buckets)
    if not paths:
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(*paths).select(*spec.columns)


def write_version(df: DataFrame, table: str, version: str, buckets: list[int], key: str, spec: TableSpec,
                  base: bool = False) -> bool:
    """Write the rows of ``buckets`` as ``version``; False if it is already committed.

    For a table that is replaced bucket by bucket, the rows are the buckets'
    full new content. For an append-only table they are the new rows, unless
    ``base`` is set: then they are the buckets' whole history so far, and
    readers of the history start from this version.
    """
    spark = df.sparkSession
    if is_committed(spark, table, version):
        return False
    attempt = uuid.uuid4().hex
    rows = conform_columns(df, spec).withColumn("_bucket", bucket_of(key))
    rows.write.mode("errorifexists").partitionBy("_bucket").parquet(
        f"{table.rstrip('/')}/v={version}/attempt={attempt}")
    text = attempt + "\n" + ",".join(str(b) for b in sorted(buckets)) + ("\nbase" if base else "")
    write_marker(spark, f"{table.rstrip('/')}/_commits/{version}", text)
    return True


def _history(spark: SparkSession, table: str, buckets: list[int]) -> dict[int, list[str]]:
    wanted = set(buckets)
    parts: dict[int, list[str]] = {b: [] for b in wanted}
    for version, attempt, written, is_base in _commits(spark, table):
        for b in written:
            if b in wanted:
                path = f"{table.rstrip('/')}/v={version}/attempt={attempt}/_bucket={b}"
                parts[b] = [path] if is_base else parts[b] + [path]
    return parts


def history_paths(spark: SparkSession, table: str, buckets: list[int]) -> list[str]:
    """Folders holding the whole history of ``buckets`` of an append-only table."""
    paths = [p for ps in _history(spark, table, buckets).values() for p in ps]
    return [p for p in paths if path_exists(spark, p)]


def parts_per_bucket(spark: SparkSession, table: str, buckets: list[int]) -> dict[int, int]:
    """How many committed versions hold the history of each bucket since its last base."""
    return {b: len(ps) for b, ps in _history(spark, table, buckets).items()}


def compact(spark: SparkSession, table: str, version: str, buckets: list[int], key: str,
            spec: TableSpec) -> bool:
    """Fold the history of ``buckets`` into one base version named ``version``."""
    if not buckets or is_committed(spark, table, version):
        return False
    return write_version(read_history(spark, table, spec, buckets), table, version, buckets, key, spec, base=True)


def read_history(spark: SparkSession, table: str, spec: TableSpec, buckets: list[int]) -> DataFrame:
    paths = history_paths(spark, table, buckets)
    if not paths:
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(*paths).select(*spec.columns)


def read_version(spark: SparkSession, table: str, version: str, spec: TableSpec, buckets: list[int]) -> DataFrame:
    """The rows that one committed version wrote to ``buckets``."""
    wanted = set(buckets)
    paths = [f"{table.rstrip('/')}/v={v}/attempt={attempt}/_bucket={b}"
             for v, attempt, written, _ in _commits(spark, table) if v == version for b in written if b in wanted]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(*paths).select(*spec.columns)
