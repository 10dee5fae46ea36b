"""The profile change feed: conversion, validation and merging.

Feed rows carry values as text. ``conform_feed`` converts them to the
declared types with built-in expressions only (no Python per row) and lists
the columns whose non-NULL text did not convert.

``merge_feed`` applies valid changes to the current profiles in change
order (``changed_at``, then ``feed_id``), whatever order they arrived in. It
is written as aggregations instead of a replay loop:

* ``delete`` always leaves a car without a profile, and an ``insert`` of a
  known car always leaves it with one, while an ``update`` changes neither.
  So the state *before* a change is the state set by the last delete or
  insert before it (or the stored state), found with ``last_before``, which
  splits a car with a huge number of changes over many tasks.
* From that, each change is effective or not (an insert needs no profile, an
  update or delete needs one). The final row starts from the last effective
  insert (or the stored profile) and takes, per column, the value of the
  last effective update after it that lists the column: a ``max_by`` per
  column, which aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import local_date
from ..functions.money import cents, percent
from ..functions.text import is_blank
from ..schema import (BODY_TYPES, CATEGORY_TYPES, ENGINE_TYPES, PROFILE_VALUE_COLUMNS, PROFILES,
                      TRANSMISSION_TYPES)
from ..session import stage
from .ordered import carry_forward, last_before
from .versions import latest_profiles

OPS = ("insert", "update", "delete")
MAX_PRICE = "9999999999.99"
ENUM_COLUMNS = {"transmission": TRANSMISSION_TYPES, "engine": ENGINE_TYPES, "category": CATEGORY_TYPES,
                "bodywork": BODY_TYPES}


def parse_price(text: Column) -> Column:
    """Text to ``decimal(12,2)``: optional U+0020 padding and sign, digits with at most one
    decimal point; rounded once to cents, half away from zero. NULL when it does not convert.

    Rounding to cents depends only on the third decimal, so the fraction is
    cut to three digits before the exact decimal cast.
    """
    t = F.trim(text, F.lit(" "))
    shape = t.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    negative = t.startswith("-")
    body = F.regexp_replace(t, r"\A[+-]", "")
    whole = F.regexp_replace(F.split_part(body, F.lit("."), F.lit(1)), r"\A0+", "")
    frac = F.split_part(body, F.lit("."), F.lit(2))
    whole_ok = F.length(whole) <= 11
    digits = F.concat(F.when(F.length(whole) == 0, F.lit("0")).otherwise(whole), F.lit("."),
                      F.rpad(F.substring(frac, 1, 3), 3, "0"))
    magnitude = F.round(digits.try_cast("decimal(15,3)"), 2)
    fits = magnitude <= F.lit(MAX_PRICE).cast("decimal(12,2)")
    value = F.when(negative, -magnitude).otherwise(magnitude).cast("decimal(12,2)")
    return F.when(shape & whole_ok & fits, value)


def parse_int(text: Column) -> Column:
    """Text to int: optional U+0020 padding and sign, digits, within the int range."""
    t = F.trim(text, F.lit(" "))
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def parse_date(text: Column) -> Column:
    """``yyyy-mm-dd`` naming a real calendar date."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def conform_feed(feed: DataFrame, *keep: str) -> DataFrame:
    """Convert every feed row's text to declared types and list the columns that failed; columns in ``keep`` stay too."""
    price, volume, day = parse_price(F.col("price")), parse_int(F.col("engine_volume")), \
        parse_date(F.col("date_of_production"))
    bad = F.array_sort(F.array_compact(F.array(
        F.when(F.col("date_of_production").isNotNull() & day.isNull(), F.lit("date_of_production")),
        F.when(F.col("engine_volume").isNotNull() & volume.isNull(), F.lit("engine_volume")),
        F.when(F.col("price").isNotNull() & price.isNull(), F.lit("price")),
    )))
    return feed.select(
        "feed_id", "car_id", "op", "changed_at", "set_columns", "model", day.alias("date_of_production"),
        "category", "color", "bodywork", price.alias("price"), "transmission", "engine",
        volume.alias("engine_volume"), bad.alias("bad_columns"), *keep)


def _lists(c: str) -> Column:
    return F.coalesce(F.array_contains("set_columns", c), F.lit(False))


def breaks_rule(col: str) -> Column:
    """TRUE when a converted value breaks its profile rule (labels, not blank, ranges)."""
    if col in ENUM_COLUMNS:
        return F.col(col).isNotNull() & ~F.col(col).isin(*ENUM_COLUMNS[col])
    if col == "model":
        return F.coalesce(is_blank("model"), F.lit(False))
    if col == "price":
        return F.coalesce(F.col("price") < 0, F.lit(False))
    if col == "engine_volume":
        return F.coalesce(F.col("engine_volume") <= 0, F.lit(False))
    return F.lit(False)


def reject_reason(conformed: DataFrame) -> Column:
    """The first reason a conformed feed row can never apply, NULL when it is valid."""
    op_bad = F.col("op").isNull() | ~F.col("op").isin(*OPS)
    unknown = F.exists("set_columns", lambda c: F.coalesce(~c.isin(*PROFILE_VALUE_COLUMNS), F.lit(True)))
    rule = F.lit(False)
    for c in PROFILE_VALUE_COLUMNS:
        rule = rule | (_lists(c) & breaks_rule(c))
    rule = (rule | (_lists("price") & F.col("price").isNull())
            | ((F.col("op") == "insert") & ~_lists("price")))
    return (F.when(op_bad, F.lit("op"))
            .when(F.col("car_id").isNull(), F.lit("car_id"))
            .when(F.coalesce(unknown, F.lit(False)), F.lit("set_columns"))
            .when(F.size("bad_columns") > 0, F.lit("conversion"))
            .when(rule, F.lit("rule")))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Drop second deliveries of a ``feed_id`` (deliveries of one id are exact copies)."""
    return feed.dropDuplicates(["feed_id"])


def classify_feed(feed: DataFrame) -> DataFrame:
    """First deliveries, conformed, with ``reason`` (NULL for valid rows)."""
    c = conform_feed(first_deliveries(feed))
    return c.withColumn("reason", reject_reason(c))


def feed_rejects(feed: DataFrame) -> DataFrame:
    return classify_feed(feed).where(F.col("reason").isNotNull()).select("feed_id", "car_id", "reason")


def price_change_history(feed: DataFrame) -> DataFrame:
    """Per car, how its list price moved through valid price-setting feed rows."""
    c = conform_feed(first_deliveries(feed))
    p = c.where(F.col("op").isin("update", "insert") & F.col("car_id").isNotNull() & _lists("price")
                & F.col("price").isNotNull() & (F.col("price") >= 0))
    order = F.struct("changed_at", "feed_id")
    return p.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("changes"), F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Arrivals per UTC day, how many came over a day late, and the longest delay."""
    f = first_deliveries(feed)
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return f.groupBy(local_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(delay > F.lit(86_400_000_000), 1)).alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


# --- merge -----------------------------------------------------------------------------

def _positioned(valid: DataFrame, current: DataFrame, cars: DataFrame) -> DataFrame:
    """Valid changes with the profile state before each, per car in change order."""
    known = cars.select(F.col("id").alias("car_id")).distinct().withColumn("_known", F.lit(True))
    stored = current.select("car_id").withColumn("_stored", F.lit(True))
    v = valid.join(known, "car_id", "left").join(stored, "car_id", "left")
    const = (F.when(F.col("op") == "delete", F.lit("A"))
             .when((F.col("op") == "insert") & F.col("_known").isNotNull(), F.lit("P")))
    initial = F.when(F.col("_stored").isNotNull(), F.lit("P")).otherwise(F.lit("A"))
    v = v.withColumn("_const", const)
    v = last_before(v, "car_id", ["changed_at", "feed_id"], "_const", "_last_const")
    v = v.withColumn("_initial", initial).withColumn("_before", F.coalesce("_last_const", "_initial"))
    effective = (((F.col("op") == "insert") & F.col("_known").isNotNull() & (F.col("_before") == "A"))
                 | (F.col("op").isin("update", "delete") & (F.col("_before") == "P")))
    return v.withColumn("_effective", effective)


def inapplicable_reason(positioned: DataFrame) -> Column:
    return (F.when(F.col("_effective"), F.lit(None))
            .when((F.col("op") == "insert") & F.col("_known").isNull(), F.lit("unknown_car"))
            .when(F.col("op") == "insert", F.lit("profile_exists"))
            .otherwise(F.lit("no_profile")))


def merge_feed(profiles: DataFrame, feed: DataFrame, cars: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Apply the feed to the current profiles. Returns ``(merged, quarantine)``.

    ``merged`` has one row per car with a profile after the merge; touched
    rows get ``updated_at = now`` and inserted ones also ``created_at = now``.
    ``quarantine`` lists first deliveries that are invalid or can not apply,
    with a reason.
    """
    current = latest_profiles(profiles)
    # The classified feed and the positioned changes are each read by several
    # later steps; both are written once to the shared work folder and read
    # back, which avoids computing them twice and cuts the lineage.
    classified = stage(classify_feed(feed), "feed-classified")
    valid = classified.where(F.col("reason").isNull()).drop("reason", "bad_columns")
    pos = stage(_positioned(valid, current, cars), "feed-positions")

    order = F.struct("changed_at", "feed_id")
    eff_insert = F.col("_effective") & (F.col("op") == "insert")
    last_insert = pos.groupBy("car_id").agg(F.max(F.when(eff_insert, order)).alias("_ins_at"))
    pos = pos.join(last_insert, "car_id")
    later = F.col("_ins_at").isNull() | (order > F.col("_ins_at"))
    eff_update = F.col("_effective") & (F.col("op") == "update") & later

    aggs = [
        F.coalesce(F.max_by("_const", F.when(F.col("_const").isNotNull(), order)),
                   F.first("_initial")).alias("_final"),
        F.max_by(F.struct("set_columns", *PROFILE_VALUE_COLUMNS), F.when(eff_insert, order)).alias("_ins"),
        F.max(F.when(eff_update, F.lit(True))).alias("_updated"),
    ]
    for c in PROFILE_VALUE_COLUMNS:
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), F.when(eff_update & _lists(c), order)).alias(f"_u_{c}"))
    changed = pos.groupBy("car_id").agg(*aggs)

    j = current.join(changed, "car_id", "full")
    has_ins = F.col("_ins").isNotNull()
    ts = F.lit(now).cast("timestamp")
    out_cols = []
    for c in PROFILES.columns:
        if c == "car_id":
            out_cols.append(F.col("car_id"))
        elif c == "created_at":
            out_cols.append(F.when(has_ins, ts).otherwise(F.col("created_at")).alias(c))
        elif c == "updated_at":
            out_cols.append(F.when(has_ins | F.coalesce("_updated", F.lit(False)), ts)
                            .otherwise(F.col("updated_at")).alias(c))
        else:
            start = F.when(has_ins, F.when(F.array_contains("_ins.set_columns", c), F.col(f"_ins.{c}"))) \
                .otherwise(F.col(c))
            out_cols.append(F.when(F.col(f"_u_{c}").isNotNull(), F.col(f"_u_{c}.v")).otherwise(start)
                            .cast(PROFILES.schema[c].dataType).alias(c))
    keep = F.col("_final").isNull() | (F.col("_final") == "P")
    merged = j.where(keep).select(*out_cols)

    invalid = classified.where(F.col("reason").isNotNull()).select("feed_id", "car_id", "reason")
    stuck = pos.where(~F.col("_effective")).select("feed_id", "car_id", inapplicable_reason(pos).alias("reason"))
    return merged, invalid.unionByName(stuck)


def profile_history(profiles: DataFrame, feed: DataFrame, cars: DataFrame) -> DataFrame:
    """Every state that a car's profile has had, with the time span in which it held.

    Version 0 is the stored profile; each insert or update that applies makes the next one,
    numbered on after a delete. ``valid_from`` is the time of the change that made the version
    (NULL for version 0), ``valid_to`` that of the car's next applied change, deletes included
    (NULL if none), so the rows without ``valid_to`` are the profiles that ``merge_feed`` returns.
    """
    current = latest_profiles(profiles)
    valid = classify_feed(feed).where(F.col("reason").isNull()).drop("reason", "bad_columns")
    changes = _positioned(valid, current, cars).where("_effective")

    def state(c: str) -> Column:
        # An insert sets every column, to NULL where it names none; an update sets those it names.
        value = F.struct(F.when(_lists(c), F.col(c)).cast(PROFILES.schema[c].dataType).alias("v"))
        return F.when(_lists(c) | (F.col("op") == "insert"), value).alias(c)

    changes = changes.select("car_id", "op", "changed_at", "feed_id", F.col("op").isin("insert", "update").alias("_makes"),
                             *[state(c) for c in PROFILE_VALUE_COLUMNS])
    start = current.select("car_id", F.lit("start").alias("op"), F.lit(None).cast("timestamp").alias("changed_at"),
                           F.lit(None).cast("long").alias("feed_id"), F.lit(False).alias("_makes"),
                           *[F.struct(F.col(c).alias("v")).alias(c) for c in PROFILE_VALUE_COLUMNS])
    states = carry_forward(start.unionByName(changes), "car_id", ["changed_at", "feed_id"], list(PROFILE_VALUE_COLUMNS),
                           "_makes", "changed_at")
    return states.where(F.col("op") != "delete").select(
        "car_id", F.col("_steps").alias("version"), F.col("changed_at").alias("valid_from"),
        F.col("_ahead").alias("valid_to"), *[F.col(f"{c}.v").alias(c) for c in PROFILE_VALUE_COLUMNS])


def profile_at_sale(car_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct sale with the version of the car's profile that was in force, and the discount on its list price.

    ``history`` comes from ``profile_history``. A change dated exactly at the sale counts as made before it. Version
    and attributes are NULL where no profile existed at that moment, and for sales without a time.
    """
    sales = car_sales.select("id", "car_id", "sold_at", "sale_price").distinct()
    versions = history.select("car_id", "version", "valid_from", "valid_to", "model", "bodywork", F.col("price").alias("list_price"))
    in_force = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("sold_at"))) \
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("sold_at"))) & F.col("sold_at").isNotNull()
    known = sales.join(versions, (sales["car_id"] == versions["car_id"]) & in_force, "left").drop(versions["car_id"])
    list_cents = cents("list_price")
    discount = F.when(F.col("list_price") > 0, percent(list_cents - cents("sale_price"), list_cents))
    return known.select(F.col("id").alias("sale_id"), "car_id", "sold_at", "sale_price", "version", "model", "bodywork", "list_price",
                        discount.alias("discount_percent"))


# --- keyed updates ---------------------------------------------------------------------

def latest_updates(feed: DataFrame) -> DataFrame:
    """One update per car: the valid ``update`` row with the greatest (changed_at, feed_id)."""
    c = conform_feed(feed)
    unknown = F.exists("set_columns", lambda x: F.coalesce(~x.isin(*PROFILE_VALUE_COLUMNS), F.lit(True)))
    ok = ((F.col("op") == "update") & F.col("car_id").isNotNull() & ~F.coalesce(unknown, F.lit(False))
          & (F.size("bad_columns") == 0))
    order = F.struct("changed_at", "feed_id")
    return c.where(ok).groupBy("car_id").agg(
        F.max_by(F.struct("set_columns", *PROFILE_VALUE_COLUMNS), order).alias("_chg"))


def _result_breaks_rules() -> Column:
    bad = F.col("price").isNull()
    for c in PROFILE_VALUE_COLUMNS:
        bad = bad | breaks_rule(c)
    return bad


def update_profiles(profiles: DataFrame, feed: DataFrame, now) -> DataFrame:
    """Apply the latest valid update per car to every stored row of that car.

    A change whose result would break a profile rule (NULL or negative price,
    blank model, off-list label, engine volume <= 0) on any row of its car is
    rejected and leaves the car unchanged. Accepted changes stamp
    ``updated_at = now`` on every row of the car, even when nothing changed.
    """
    chg = latest_updates(feed)
    j = profiles.join(chg, "car_id", "left")
    ts = F.lit(now).cast("timestamp")
    new_cols = {}
    for c in PROFILE_VALUE_COLUMNS:
        new_cols[c] = F.when(F.col("_chg").isNotNull() & F.array_contains("_chg.set_columns", c),
                             F.col(f"_chg.{c}")).otherwise(F.col(c)).cast(PROFILES.schema[c].dataType)
    proposed = j.select("car_id", "created_at", "updated_at", F.col("_chg").isNotNull().alias("_has"),
                        *[new_cols[c].alias(c) for c in PROFILE_VALUE_COLUMNS],
                        *[F.col(c).alias(f"_old_{c}") for c in PROFILE_VALUE_COLUMNS])
    rejected = (proposed.where(F.col("_has") & _result_breaks_rules()).select("car_id").distinct()
                .withColumn("_rejected", F.lit(True)))
    p = proposed.join(rejected, "car_id", "left")
    apply = F.col("_has") & F.col("_rejected").isNull()
    cols = []
    for c in PROFILES.columns:
        if c in PROFILE_VALUE_COLUMNS:
            cols.append(F.when(apply, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c))
        elif c == "updated_at":
            cols.append(F.when(apply, ts).otherwise(F.col("updated_at")).alias(c))
        else:
            cols.append(F.col(c))
    return p.select(*cols)
