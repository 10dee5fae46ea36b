"""Data-quality checks over whole tables.

Each check returns *violations*: ``(table_name, rule, row_key)``, one row per
stored offending row and rule, so repeated rows repeat. ``row_key`` is the
row's primary key as decimal text (composite keys joined by a comma).

Cost model:

* Row rules (NULLs, enum labels, lengths, formats, blanks, ranges) need no
  shuffle: one scan per table evaluates every rule into an array of rule
  names, which is exploded. Adding rules does not add scans.
* Key clashes aggregate the key (map-side combined), then semi-join the
  clashing keys back to the rows. A key held by a huge number of rows is
  split by adaptive skew-join handling rather than landing in one task.
* References anti-join children to parent keys. ``dealers`` and
  ``services`` are small reference tables, broadcast after a size check; all
  other parents are shuffled with the child.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import declared_length, is_blank, key_text, matches
from ..schema import MODEL_TABLES, TABLES, Reference, TableSpec
from .joins import broadcast_if_small

# Reference tables expected to stay small; broadcast after a size check.
BOUNDED_TABLES = frozenset({"dealers", "services"})

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("row_key", T.StringType(), True),
])

ROW_RULE_KINDS = ("not_null", "enum", "length", "pattern", "blank", "range", "allowed")


def row_rules(s: TableSpec, kinds: Iterable[str]) -> list[tuple[str, Column]]:
    """(rule, predicate that is TRUE for an offending row) for the chosen kinds of row rule."""
    kinds = set(kinds)
    out: list[tuple[str, Column]] = []
    if "not_null" in kinds:
        out += [(f"not_null_{c}", F.col(c).isNull()) for c in s.required]
    if "enum" in kinds:
        out += [(r, F.col(c).isNotNull() & ~F.col(c).isin(*labels)) for r, (c, labels) in s.enums.items()]
    if "length" in kinds:
        out += [(f"length_{c}", declared_length(c) > n) for c, n in s.lengths.items()]
    if "pattern" in kinds:
        out += [(r, F.col(c).isNotNull() & ~matches(c, p)) for r, (c, p) in s.patterns.items()]
    if "blank" in kinds:
        out += [(r, is_blank(c)) for r, c in s.not_blank.items()]
    if "range" in kinds:
        for r, (c, op, bound) in s.ranges.items():
            bad = F.col(c) < F.lit(bound) if op == ">=" else F.col(c) <= F.lit(bound)
            out.append((r, bad))
    if "allowed" in kinds:
        out += [(r, F.col(c).isNotNull() & ~F.col(c).isin(*vals)) for r, (c, vals) in s.allowed_values.items()]
    return out


def row_rule_violations(df: DataFrame, s: TableSpec, kinds: Iterable[str]) -> DataFrame | None:
    """All row-rule violations of one table in a single scan; None when the table has no such rule."""
    rules = row_rules(s, kinds)
    if not rules:
        return None
    hits = F.array(*[F.when(pred, F.lit(rule)) for rule, pred in rules])
    needed = sorted({*s.key, *_rule_columns(s, kinds)})
    return (df.select(*needed)
            .select(F.lit(s.name).alias("table_name"), F.explode(hits).alias("rule"),
                    key_text(*s.key).alias("row_key"))
            .where(F.col("rule").isNotNull()))


def _rule_columns(s: TableSpec, kinds: Iterable[str]) -> set[str]:
    kinds = set(kinds)
    cols: set[str] = set()
    if "not_null" in kinds:
        cols |= set(s.required)
    if "enum" in kinds:
        cols |= {c for c, _ in s.enums.values()}
    if "length" in kinds:
        cols |= set(s.lengths)
    if "pattern" in kinds:
        cols |= {c for c, _ in s.patterns.values()}
    if "blank" in kinds:
        cols |= set(s.not_blank.values())
    if "range" in kinds:
        cols |= {c for c, _, _ in s.ranges.values()}
    if "allowed" in kinds:
        cols |= {c for c, _ in s.allowed_values.values()}
    return cols


def duplicate_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Stored rows whose non-NULL value of ``cols`` is carried by two or more stored rows."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    clashing = (present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).select(*cols))
    return present.join(clashing, cols, "left_semi")


def key_violations(df: DataFrame, s: TableSpec, rule: str, cols: list[str]) -> DataFrame:
    return duplicate_rows(df.select(*sorted({*s.key, *cols})), cols).select(
        F.lit(s.name).alias("table_name"), F.lit(rule).alias("rule"), key_text(*s.key).alias("row_key"))


def orphan_rows(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Child rows whose non-NULL reference matches no stored parent row."""
    present = child
    for c in ref.columns:
        present = present.where(F.col(c).isNotNull())
    keys = parent.select(*[F.col(pc).alias(f"_p{i}") for i, pc in enumerate(ref.parent_columns)])
    if ref.parent in BOUNDED_TABLES:
        keys = broadcast_if_small(keys)
    cond = None
    for i, c in enumerate(ref.columns):
        e = present[c] == keys[f"_p{i}"]
        cond = e if cond is None else cond & e
    return present.join(keys, cond, "left_anti")


def reference_violations(t: Mapping[str, DataFrame], s: TableSpec, ref: Reference) -> DataFrame:
    child = t[s.name].select(*sorted({*s.key, *ref.columns}))
    return orphan_rows(child, t[ref.parent], ref).select(
        F.lit(s.name).alias("table_name"), F.lit(ref.rule).alias("rule"), key_text(*s.key).alias("row_key"))


def _union(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    parts = [p for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _spark_of(t: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(t.values())).sparkSession


def _specs(t: Mapping[str, DataFrame]) -> list[TableSpec]:
    return [s for s in MODEL_TABLES if s.name in t]


def check_not_null(t: Mapping[str, DataFrame]) -> DataFrame:
    return _union([row_rule_violations(t[s.name], s, ["not_null"]) for s in _specs(t)], _spark_of(t))


def check_enums(t: Mapping[str, DataFrame]) -> DataFrame:
    return _union([row_rule_violations(t[s.name], s, ["enum"]) for s in _specs(t)], _spark_of(t))


def check_lengths(t: Mapping[str, DataFrame]) -> DataFrame:
    return _union([row_rule_violations(t[s.name], s, ["length"]) for s in _specs(t)], _spark_of(t))


def check_patterns(t: Mapping[str, DataFrame], tables: Iterable[str]) -> DataFrame:
    return _union([row_rule_violations(t[n], TABLES[n], ["pattern"]) for n in tables if n in t], _spark_of(t))


def check_vehicle_ids(t: Mapping[str, DataFrame]) -> DataFrame:
    return check_patterns(t, ["cars"])


def check_contacts(t: Mapping[str, DataFrame]) -> DataFrame:
    return check_patterns(t, ["dealers", "buyers"])


def check_not_blank(t: Mapping[str, DataFrame]) -> DataFrame:
    return _union([row_rule_violations(t[s.name], s, ["blank"]) for s in _specs(t)], _spark_of(t))


def check_ranges(t: Mapping[str, DataFrame]) -> DataFrame:
    return _union([row_rule_violations(t[s.name], s, ["range"]) for s in _specs(t)], _spark_of(t))


def check_primary_keys(t: Mapping[str, DataFrame]) -> DataFrame:
    return _union([key_violations(t[s.name], s, s.pk_rule, list(s.key)) for s in _specs(t)], _spark_of(t))


def check_unique(t: Mapping[str, DataFrame]) -> DataFrame:
    return _union([key_violations(t[s.name], s, rule, list(cols))
                   for s in _specs(t) for rule, cols in s.unique.items()], _spark_of(t))


def single_column_references(s: TableSpec) -> list[Reference]:
    return [r for r in s.references if len(r.columns) == 1]


def check_foreign_keys(t: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for s in _specs(t):
        parts += [reference_violations(t, s, r) for r in single_column_references(s) if r.parent in t]
        parts.append(row_rule_violations(t[s.name], s, ["allowed"]))
    return _union(parts, _spark_of(t))


def check_album_ownership(t: Mapping[str, DataFrame]) -> DataFrame:
    s = TABLES["album_media"]
    return _union([reference_violations(t, s, r) for r in s.references if len(r.columns) > 1],
                  _spark_of(t))


def _row_rule_counts(df: DataFrame, s: TableSpec) -> DataFrame:
    """Rows that break each row rule of a table, counted in one scan."""
    rules = row_rules(s, ROW_RULE_KINDS)
    counts = df.agg(*[F.count_if(pred).alias(f"n{i}") for i, (_, pred) in enumerate(rules)])
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"n{i}").alias("violations"))
                               for i, (rule, _) in enumerate(rules)]))
    return counts.select(each.alias("r")).select("r.*")


def _clash_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """How many rows share their non-NULL value of ``cols`` with another row: the sizes of such groups, summed."""
    size = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return size.where(F.col("n") > 1).agg(F.sum("n").alias("violations"))


def violation_counts(t: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, violations)``; counts only, so no violating row is looked up or sent on."""
    parts = []
    for s in _specs(t):
        if row_rules(s, ROW_RULE_KINDS):
            parts.append(_row_rule_counts(t[s.name], s).select(F.lit(s.name).alias("table_name"), "rule", "violations"))
        counts = {rule: _clash_count(t[s.name], list(cols)) for rule, cols in {s.pk_rule: s.key, **s.unique}.items()}
        counts |= {r.rule: orphan_rows(t[s.name].select(*r.columns), t[r.parent], r).agg(F.count(F.lit(1)).alias("violations"))
                   for r in s.references if r.parent in t}
        parts += [n.select(F.lit(s.name).alias("table_name"), F.lit(rule).alias("rule"), "violations") for rule, n in counts.items()]
    return _union(parts, _spark_of(t))


def rule_catalog(tables: Iterable[TableSpec] = MODEL_TABLES) -> list[tuple[str, str]]:
    """Every (table_name, rule) the checks define, in table order."""
    out = []
    for s in tables:
        out += [(s.name, r) for r, _ in row_rules(s, ROW_RULE_KINDS)]
        out.append((s.name, s.pk_rule))
        out += [(s.name, r) for r in s.unique]
        out += [(s.name, r.rule) for r in s.references]
    return out


def audit_snapshot(t: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per (table_name, rule), listing rules without violations as 0."""
    spark = _spark_of(t)
    counts = violation_counts(t)
    catalog = spark.createDataFrame(rule_catalog(_specs(t)), "table_name string, rule string")
    return (F.broadcast(catalog).join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
