"""Loading raw exports into a clean snapshot, and publishing the reports from it.

``load_snapshot`` reads every table under its declared schema, drops exact
repeated rows (and, for profiles, every version but the newest), and then,
parents before children, quarantines each row that breaks a rule: a row
rule, a key clash (every clashing row), or a reference to a parent row that
is missing or was itself quarantined. Kept rows form the clean snapshot.
Each table is written before its children are checked, so children are
checked against the written parents and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.joins import broadcast_if_small
from ..operators.versions import latest_profiles
from ..schema import MODEL_TABLES, TableSpec
from ..session import new_work_dir
from ..sources.tables import read_table, table_path, write_table
from . import reports


def _flag(df: DataFrame, flags: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Left-join a set of key values as a boolean column ``name``."""
    return df.join(flags.withColumn(name, F.lit(True)), cols, "left")


def rule_breaks(df: DataFrame, s: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``rules``: every rule the row breaks (row rules, key clashes, missing parents)."""
    hits = [F.when(pred, F.lit(rule)) for rule, pred in quality.row_rules(s, quality.ROW_RULE_KINDS)]
    out = df
    checks = [(s.pk_rule, list(s.key))] + [(r, list(c)) for r, c in s.unique.items()]
    for i, (rule, cols) in enumerate(checks):
        present = df
        for c in cols:
            present = present.where(F.col(c).isNotNull())
        clashing = (present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                    .select(*cols))
        out = _flag(out, clashing, cols, f"_k{i}")
        hits.append(F.when(F.col(f"_k{i}"), F.lit(rule)))
    for j, ref in enumerate(s.references):
        parent = parents[ref.parent].select(*[F.col(p).alias(c) for c, p in zip(ref.columns, ref.parent_columns)])
        if ref.parent in quality.BOUNDED_TABLES:
            parent = broadcast_if_small(parent.distinct())
        else:
            parent = parent.distinct()
        out = _flag(out, parent, list(ref.columns), f"_p{j}")
        present = None
        for c in ref.columns:
            e = F.col(c).isNotNull()
            present = e if present is None else present & e
        hits.append(F.when(present & F.col(f"_p{j}").isNull(), F.lit(ref.rule)))
    return out.select(*df.columns, F.array_compact(F.array(*hits)).alias("rules"))


def load_snapshot(spark: SparkSession, raw_root: str, clean_root: str, checked_root: str) -> DataFrame:
    """Write the clean snapshot and the checked rows; return row counts per table.

    Each table's rules are evaluated once: the checked rows are written to
    ``<checked_root>/<table>.parquet`` partitioned by ``quarantined``, so the
    quarantine (with the rules each row breaks) is its ``quarantined=true``
    part, and the clean table is copied from the other part.
    """
    kept: dict[str, DataFrame] = {}
    counts = []
    for s in MODEL_TABLES:
        raw = read_table(spark, table_path(raw_root, s.name), s)
        unique_rows = latest_profiles(raw) if s.name == "profiles" else raw.dropDuplicates()
        checked = rule_breaks(unique_rows, s, kept).withColumn("quarantined", F.size("rules") > 0)
        checked_path = table_path(checked_root, s.name)
        checked.write.mode("errorifexists").partitionBy("quarantined").parquet(checked_path)
        # Partition values come back as text; compare them as booleans.
        stored = spark.read.parquet(checked_path).withColumn("quarantined", F.col("quarantined").cast("boolean"))
        write_table(stored.where(~F.col("quarantined")), table_path(clean_root, s.name), s)
        kept[s.name] = read_table(spark, table_path(clean_root, s.name), s)
        tagged = (raw.select(F.lit("r").alias("_t"))
                  .unionByName(stored.select(F.when(F.col("quarantined"), F.lit("q")).otherwise(F.lit("w"))
                                             .alias("_t"))))
        row = tagged.agg(*[F.count(F.when(F.col("_t") == t, 1)).alias(n) for t, n in
                           (("r", "rows_read"), ("q", "rows_quarantined"), ("w", "rows_written"))])
        counts.append(row.select(F.lit(s.name).alias("table_name"), "rows_read",
                                 (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_written"))
                                 .alias("rows_dropped"), "rows_quarantined", "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "snapshot")
    return load_snapshot(spark, root, f"{w}/clean", f"{w}/checked")


# Reports whose output has one row per car are written in report order.
def _report_order(name: str) -> list | None:
    return {
        "cars_above_average": [F.desc("price"), F.col("car_id")],
        "prices_above_average": [F.desc("price"), F.asc_nulls_first("model")],
        "model_price_analytics": [F.col("model"), F.desc("price"), F.col("car_id")],
        "model_top_decile": [F.col("model"), F.desc("price"), F.col("car_id")],
    }.get(name)


def publish_reports(spark: SparkSession, clean_root: str, out_root: str) -> DataFrame:
    """Run the twelve reports on a clean snapshot; write each to ``out_root/<report>``.

    Returns one row per report with the number of rows written.
    """
    summary = []
    for name, job in reports.REPORTS.items():
        df = job(spark, clean_root)
        order = _report_order(name)
        if order:
            df = df.orderBy(*order)
        path = f"{out_root.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        summary.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("report"), "rows"))
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out


def run_publish_reports(spark: SparkSession, root: str) -> DataFrame:
    w = new_work_dir(spark, "published")
    load_snapshot(spark, root, f"{w}/clean", f"{w}/checked").collect()
    return publish_reports(spark, f"{w}/clean", f"{w}/reports")
