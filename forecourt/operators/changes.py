"""Batch changes that keep the dealership model consistent.

Parquet tables have no identity columns, defaults, triggers or constraints,
so these operators provide them for a whole batch at a time:

* ``assign_ids``     unique ids above a high-water mark, independent of partitioning
* ``apply_defaults`` fill omitted audit timestamps with the batch time
* ``validate_sales`` quarantine sales that break a rule against the snapshot
* ``delete_blockers`` and ``cascade_delete``  restrict and cascade rules for deletes

Changes never modify their input; they return new DataFrames for the caller
to write to a new folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import key_text
from ..schema import TABLES, children_of
from ..session import stage
from .joins import broadcast_if_small

# Timestamp columns that take the batch time when a batch omits them.
DEFAULTED_COLUMNS = {
    "profiles": ("created_at", "updated_at"),
    "media": ("created_at", "updated_at"),
    "buyers": ("created_at", "updated_at"),
    "car_services": ("created_at",),
    "car_sales": ("sold_at",),
}


class BatchRejected(ValueError):
    """A batch as a whole breaks a rule (for example, it carries its own ids)."""


def assign_ids(batch: DataFrame, order_by: list[str], start: int, id_col: str = "id") -> DataFrame:
    """Give each row ``start + k``, ``k`` its 0-based place in ascending ``order_by``
    (NULL first, text in code-point order).

    The batch is sorted with a range exchange; each row's slice and place in
    its slice are recorded and the result is written once to the shared work
    folder, so they stay fixed even if an executor is lost. Each slice's
    offset is the row count of the slices before it (a table with one row per
    slice, safe to broadcast). No task ever sees more than its own slice.
    """
    if id_col in batch.columns:
        raise BatchRejected(f"batch already carries a {id_col} column")
    cols = batch.columns
    ordered = batch.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    ordered = stage(ordered.withColumn("_slice", F.spark_partition_id())
                    .withColumn("_seq", F.monotonically_increasing_id()), "sorted-batch")
    sizes = ordered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    w = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", "_first", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    out = ordered.join(F.broadcast(offsets), "_slice")
    new_id = (F.lit(start) + F.col("_offset") + (F.col("_seq") - F.col("_first"))).cast("long")
    return out.select(new_id.alias(id_col), *cols)


def apply_defaults(batch: DataFrame, table: str, now) -> DataFrame:
    """Add each omitted defaulted timestamp column with value ``now``; declared column order.

    A column the batch carries is left alone, NULLs included, for the
    not-NULL check to report.
    """
    s = TABLES[table]
    missing = [c for c in DEFAULTED_COLUMNS.get(table, ()) if c not in batch.columns]
    out = batch.withColumns({c: F.lit(now).cast("timestamp") for c in missing}) if missing else batch
    return out.select(*[F.col(f.name).cast(f.dataType) if f.name in out.columns else F.lit(None).cast(f.dataType)
                        .alias(f.name) for f in s.schema.fields])


def validate_sales(batch: DataFrame, sales: DataFrame, cars: DataFrame, buyers: DataFrame,
                   dealers: DataFrame) -> DataFrame:
    """The batch with ``rules``: the rules each row breaks (empty when it may be inserted).

    A car may be sold once: a batch row is rejected when its car already has a
    stored sale, and every batch row of a car that occurs twice in the batch
    is rejected.
    """
    car_ids = cars.select(F.col("id").alias("car_id")).distinct().withColumn("_car", F.lit(True))
    buyer_ids = buyers.select(F.col("id").alias("client_id")).distinct().withColumn("_buyer", F.lit(True))
    dealer_ids = broadcast_if_small(dealers.select("dealer_id").distinct().withColumn("_dealer", F.lit(True)))
    sold = sales.select("car_id").distinct().withColumn("_sold", F.lit(True))
    repeats = (batch.groupBy("car_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .select("car_id", F.lit(True).alias("_repeat")))
    j = (batch.join(car_ids, "car_id", "left").join(buyer_ids, "client_id", "left")
         .join(dealer_ids, "dealer_id", "left").join(sold, "car_id", "left").join(repeats, "car_id", "left"))
    rules = F.array_compact(F.array(
        F.when(F.col("sold_at").isNull(), F.lit("not_null_sold_at")),
        F.when(F.col("sale_price").isNull(), F.lit("not_null_sale_price")),
        F.when(F.col("sale_price") < 0, F.lit("chk_sales_price")),
        F.when(F.col("_car").isNull(), F.lit("fk_sales_car")),
        F.when(F.col("_buyer").isNull(), F.lit("fk_sales_client")),
        F.when(F.col("_dealer").isNull(), F.lit("fk_sales_dealer")),
        F.when(F.col("_sold").isNotNull() | F.col("_repeat").isNotNull(), F.lit("uq_sales_car")),
    ))
    return j.select(*batch.columns, rules.alias("rules"))


SALE_ORDER = ["sold_at", "car_id", "client_id", "dealer_id", "sale_price"]


def insert_sales(batch: DataFrame, sales: DataFrame, cars: DataFrame, buyers: DataFrame, dealers: DataFrame,
                 start: int, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """``(accepted rows with new ids, rejected rows with their rules)``.

    ``on_error="quarantine"`` keeps the clean rows; ``"fail"`` rejects the
    whole batch, as one failed statement would, when any row breaks a rule.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    checked = validate_sales(batch, sales, cars, buyers, dealers)
    accepted = checked.where(F.size("rules") == 0).drop("rules")
    rejected = checked.where(F.size("rules") > 0)
    if on_error == "fail" and rejected.limit(1).count():
        raise BatchRejected("the sales batch has rows that break a rule")
    with_ids = assign_ids(accepted, SALE_ORDER, start)
    return with_ids.select("id", "car_id", "client_id", "dealer_id", "sale_price", "sold_at"), rejected


# --- deletes ------------------------------------------------------------------------------

def delete_blockers(t: Mapping[str, DataFrame], table: str, keys: DataFrame) -> DataFrame:
    """``(table_name, rule, row_key)`` for requested keys that a restricting reference blocks.

    ``keys`` has the parent's key column(s). One row per distinct blocked key and rule.
    """
    s = TABLES[table]
    parts = []
    for child, ref in children_of(table):
        if ref.on_delete != "restrict" or child.name not in t:
            continue
        used = t[child.name].select(*[F.col(c).alias(p) for c, p in zip(ref.columns, ref.parent_columns)])
        blocked = keys.select(*ref.parent_columns).distinct().join(used, list(ref.parent_columns), "left_semi")
        parts.append(blocked.select(F.lit(table).alias("table_name"), F.lit(ref.rule).alias("rule"),
                                    key_text(*s.key).alias("row_key")))
    if not parts:
        return keys.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def removable_cars(t: Mapping[str, DataFrame]) -> DataFrame:
    """Car ids that no profile and no sale refer to, so nothing blocks their deletion."""
    ids = t["cars"].select("id").distinct()
    ids = ids.join(t["profiles"].select(F.col("car_id").alias("id")), "id", "left_anti")
    return ids.join(t["car_sales"].select(F.col("car_id").alias("id")), "id", "left_anti")


CASCADE_FROM_CARS = ("listings", "car_services", "media", "photo_albums")


def cascade_delete_cars(t: Mapping[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """The tables after deleting the cars ``keys`` (column ``id``) and every dependent row.

    Dependants: listings, services links, files and albums of the cars, and
    album entries of the cars or of any removed album or file. Profiles and
    sales restrict deletion, so callers check ``delete_blockers`` first.
    """
    k = keys.select(F.col("id").alias("car_id")).distinct()
    out = dict(t)
    out["cars"] = t["cars"].join(k.withColumnRenamed("car_id", "id"), "id", "left_anti")
    for name in CASCADE_FROM_CARS:
        if name in t:
            out[name] = t[name].join(k, "car_id", "left_anti")
    if "album_media" in t:
        gone_albums = t["photo_albums"].join(k, "car_id", "left_semi").select(F.col("id").alias("album_id"))
        gone_files = t["media"].join(k, "car_id", "left_semi").select(F.col("id").alias("media_id"))
        am = t["album_media"].join(k, "car_id", "left_anti")
        am = am.join(gone_albums, "album_id", "left_anti").join(gone_files, "media_id", "left_anti")
        out["album_media"] = am
    return out


# --- any table ---------------------------------------------------------------------------

IDENTITY_TABLES = frozenset({"cars", "dealers", "photo_albums", "media", "services", "buyers", "car_sales"})


def _violations(rows: DataFrame, table: str, t: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``rules``: row rules, key clashes with stored rows or within ``rows``, missing parents."""
    from .quality import BOUNDED_TABLES, ROW_RULE_KINDS, row_rules

    s = TABLES[table]
    hits = [F.when(pred, F.lit(rule)) for rule, pred in row_rules(s, ROW_RULE_KINDS)]
    out = rows
    stored = t.get(table)
    checks = [(s.pk_rule, list(s.key))] + [(r, list(c)) for r, c in s.unique.items()]
    for i, (rule, cols) in enumerate(checks):
        present = rows
        for c in cols:
            present = present.where(F.col(c).isNotNull())
        repeated = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*cols)
        taken = repeated if stored is None else repeated.unionByName(stored.select(*cols)).distinct()
        out = out.join(taken.withColumn(f"_k{i}", F.lit(True)), cols, "left")
        hits.append(F.when(F.col(f"_k{i}"), F.lit(rule)))
    for j, ref in enumerate(s.references):
        if ref.parent not in t:
            continue
        parent = t[ref.parent].select(*[F.col(p).alias(c) for c, p in zip(ref.columns, ref.parent_columns)]).distinct()
        if ref.parent in BOUNDED_TABLES:
            parent = broadcast_if_small(parent)
        out = out.join(parent.withColumn(f"_p{j}", F.lit(True)), list(ref.columns), "left")
        present = None
        for c in ref.columns:
            e = F.col(c).isNotNull()
            present = e if present is None else present & e
        hits.append(F.when(present & F.col(f"_p{j}").isNull(), F.lit(ref.rule)))
    return out.select(*rows.columns, F.array_compact(F.array(*hits)).alias("rules"))


def insert_rows(t: Mapping[str, DataFrame], table: str, batch: DataFrame, now, start_id: int | None = None,
                on_error: str = "fail") -> tuple[dict[str, DataFrame], DataFrame]:
    """Insert a batch into ``table`` of snapshot ``t``: ``(new snapshot, rejected rows with rules)``.

    Tables with an identity key get ids from ``start_id`` upward (the batch
    must not carry them; the caller keeps the high-water mark), omitted audit
    timestamps take ``now``, and every row is checked against the table's
    rules, the stored keys and the parent tables. ``on_error="fail"`` rejects
    the whole batch on any broken rule; ``"quarantine"`` keeps the clean rows.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    s = TABLES[table]
    rows = batch
    if table in IDENTITY_TABLES:
        if start_id is None:
            raise ValueError(f"{table} assigns ids: give start_id above the high-water mark")
        rows = assign_ids(rows, [c for c in rows.columns], start_id, s.key[0])
    rows = apply_defaults(rows, table, now)
    checked = _violations(rows, table, t)
    rejected = checked.where(F.size("rules") > 0)
    if on_error == "fail" and rejected.limit(1).count():
        raise BatchRejected(f"the {table} batch has rows that break a rule")
    accepted = checked.where(F.size("rules") == 0).select(*s.columns)
    out = dict(t)
    out[table] = t[table].unionByName(accepted) if table in t else accepted
    return out, rejected


def update_rows(t: Mapping[str, DataFrame], table: str, changes: DataFrame, now) -> dict[str, DataFrame]:
    """Apply ``changes`` (the key columns plus the columns to set) to ``table`` by key.

    A column present in ``changes`` is set on every matched row, NULL
    included; a column it lacks stays. Keys that match nothing are skipped.
    A key given twice, or a result that breaks a row rule, a unique key or a
    reference, fails the whole update, and so does a new value for columns
    by which another table still references the row. Tables with an
    ``updated_at`` column get ``updated_at = now`` on every matched row, even
    when nothing changed or the change brings its own time.
    """
    s = TABLES[table]
    key = list(s.key)
    missing = [k for k in key if k not in changes.columns]
    if missing:
        raise BatchRejected(f"changes lack key columns {missing}")
    if changes.groupBy(*key).count().where(F.col("count") > 1).limit(1).count():
        raise BatchRejected("a key occurs more than once in the changes")
    setting = [c for c in changes.columns if c not in key and c != "updated_at"]
    incoming = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in setting]).withColumn("_hit", F.lit(True))
    j = t[table].join(incoming, key, "left")
    for child, ref in children_of(table):
        moving = [c for c in ref.parent_columns if c in setting]
        if child.name not in t or not moving:
            continue
        same = F.lit(True)
        for c in moving:
            same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}").cast(s.schema[c].dataType))
        moved = j.where(F.col("_hit") & ~same) \
            .select(*[F.col(p).alias(c) for c, p in zip(ref.columns, ref.parent_columns)])
        if t[child.name].join(moved, list(ref.columns), "left_semi").limit(1).count():
            raise BatchRejected(f"{child.name} still references a {table} row whose {', '.join(moving)} would change")
    cols = []
    for f in s.schema.fields:
        c = f.name
        if c in setting:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{c}").cast(f.dataType)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_hit"), F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = j.select(*cols, F.coalesce("_hit", F.lit(False)).alias("_hit"))
    result = updated.drop("_hit")
    others = {n: df for n, df in t.items() if n != table}
    checked = _violations(updated.where(F.col("_hit")).drop("_hit"), table,
                          {**others, table: updated.where(~F.col("_hit")).drop("_hit")})
    if checked.where(F.size("rules") > 0).limit(1).count():
        raise BatchRejected(f"an update would break a rule of {table}")
    out = dict(t)
    out[table] = result
    return out


def delete_rows(t: Mapping[str, DataFrame], table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Delete the rows of ``table`` whose key is in ``keys``, following every cascading reference.

    Restricting references are checked first; if any requested key is still
    referenced through one, nothing is deleted. Then, level by level, each
    child row that references a removed row along a cascading edge is removed
    too, and becomes a removed parent for its own children.
    """
    s = TABLES[table]
    if delete_blockers(t, table, keys).limit(1).count():
        raise BatchRejected(f"a requested {table} row is still referenced by a restricting reference")
    out = dict(t)
    removed = {table: keys.select(*s.key).distinct()}
    out[table] = t[table].join(removed[table], list(s.key), "left_anti")
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for child, ref in children_of(parent):
            if ref.on_delete != "cascade" or child.name not in out:
                continue
            gone_parent = t[parent].join(removed[parent], list(TABLES[parent].key), "left_semi") \
                .select(*[F.col(p).alias(c) for c, p in zip(ref.columns, ref.parent_columns)]).distinct()
            gone = out[child.name].join(gone_parent, list(ref.columns), "left_semi")
            out[child.name] = out[child.name].join(gone_parent, list(ref.columns), "left_anti")
            keys_gone = gone.select(*child.key).distinct()
            removed[child.name] = keys_gone if child.name not in removed else \
                removed[child.name].unionByName(keys_gone).distinct()
            frontier.append(child.name)
    return out
