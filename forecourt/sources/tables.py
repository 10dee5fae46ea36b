"""Typed table input and output.

A snapshot folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). ``read_table`` applies the declared
schema at read time and refuses files whose columns are missing or typed
otherwise, instead of silently producing NULL columns. ``write_table`` keeps
declared column order and types and only ever writes to a new folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TABLES, TableSpec, spec as table_spec
from ..session import path_exists


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_type(stored.elementType, declared.elementType)
    return stored == declared


def check_stored_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in fields:
            problems.append(f"missing column {f.name}")
        elif not _same_type(fields[f.name], f.dataType):
            problems.append(f"column {f.name} is {fields[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, spec: TableSpec | str) -> DataFrame:
    """Read a table under its declared schema, every stored row as it is.

    The footer schema is checked first (a metadata read); the scan itself uses
    the declared schema, so Parquet column pruning and filter pushdown apply.
    """
    s = table_spec(spec) if isinstance(spec, str) else spec
    stored = spark.read.parquet(path).schema
    check_stored_schema(stored, s.schema, path)
    df = spark.read.schema(_read_schema(stored, s.schema)).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) if not _exact(stored, f)
                      else F.col(f.name) for f in s.schema.fields])


def _exact(stored: T.StructType, f: T.StructField) -> bool:
    return stored[f.name].dataType == f.dataType


def _read_schema(stored: T.StructType, declared: T.StructType) -> T.StructType:
    # Read each declared column with its stored type (timestamps may be stored
    # without a zone); the select in read_table casts to the declared type.
    return T.StructType([T.StructField(f.name, stored[f.name].dataType, True) for f in declared.fields])


def read_snapshot(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Every named table of a snapshot folder, typed."""
    names = list(names) if names is not None else [n for n in TABLES]
    return {n: read_table(spark, table_path(root, n), TABLES[n]) for n in names}


def conform_columns(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    s = table_spec(spec) if isinstance(spec, str) else spec
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in s.schema.fields])


def write_table(df: DataFrame, path: str, spec: TableSpec | str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, cluster_by: list[str] | None = None,
                files: int | None = None) -> None:
    """Write a table in declared column order and types to a folder that does not exist yet.

    ``cluster_by`` deals rows into files by ranges of these columns and sorts them, so that a
    lookup by them skips files and row groups by their statistics; ``files`` fixes their number.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to write over existing path {path}")
    s = table_spec(spec) if isinstance(spec, str) else spec
    extra = [c for c in (partition_by or []) if c not in s.columns]
    out = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in s.schema.fields]
                    + [F.col(c) for c in extra])
    if cluster_by:
        out = out.repartitionByRange(*([files] if files else []), *cluster_by)
        sort_within = sort_within or cluster_by
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_snapshot(tables: Mapping[str, DataFrame], root: str) -> None:
    for name, df in tables.items():
        write_table(df, table_path(root, name), TABLES[name])
