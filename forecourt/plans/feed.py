"""Jobs over the profile change feed: conversion, rejects, history, lateness and the merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed
from ..schema import PROFILES
from ..session import new_work_dir, read_marker, write_marker
from ..sources.tables import read_table, table_path, write_table
from .defaults import BATCH_TIME


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), name)


def run_conform_types(spark: SparkSession, root: str) -> DataFrame:
    return feed.conform_feed(_read(spark, root, "profile_feed"))


def run_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_rejects(_read(spark, root, "profile_feed"))


def run_price_change_history(spark: SparkSession, root: str) -> DataFrame:
    return feed.price_change_history(_read(spark, root, "profile_feed"))


def run_feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_lateness(_read(spark, root, "profile_feed"))


def apply_profile_feed(spark: SparkSession, root: str, out_dir: str, now=BATCH_TIME) -> DataFrame:
    """Merge the feed into the current profiles and write the result under ``out_dir``.

    Each run writes ``attempt=<id>/profiles.parquet`` (the merged table) and
    ``attempt=<id>/rejects.parquet`` (feed rows that are invalid or can not
    apply, with a reason), then records the attempt and the greatest
    ``feed_id`` applied in ``out_dir/_position``. A rerun that finds the feed
    no further than that position returns the recorded result and applies
    nothing again; a run that was stopped before recording leaves an attempt
    nobody reads. When the feed has grown, the merge is redone from the stored
    profiles so that late changes still take their place in change order.
    """
    profiles = _read(spark, root, "profiles")
    stream = _read(spark, root, "profile_feed")
    marker = f"{out_dir.rstrip('/')}/_position"
    position = stream.agg(F.max("feed_id")).first()[0]
    done = read_marker(spark, marker)
    if done:
        attempt, applied = done.split("\n")[:2]
        if applied != "None" and position is not None and position <= int(applied):
            return read_table(spark, table_path(f"{out_dir.rstrip('/')}/attempt={attempt}", "profiles"), PROFILES)
    attempt = uuid.uuid4().hex
    base = f"{out_dir.rstrip('/')}/attempt={attempt}"
    merged, rejects = feed.merge_feed(profiles, stream, _read(spark, root, "cars"), now)
    write_table(merged, table_path(base, "profiles"), PROFILES)
    rejects.write.mode("errorifexists").parquet(table_path(base, "rejects"))
    write_marker(spark, marker, f"{attempt}\n{position}")
    return read_table(spark, table_path(base, "profiles"), PROFILES)


def run_apply_profile_feed(spark: SparkSession, root: str) -> DataFrame:
    return apply_profile_feed(spark, root, new_work_dir(spark, "profile-merge"))


def run_profile_history(spark: SparkSession, root: str) -> DataFrame:
    return feed.profile_history(*[_read(spark, root, n) for n in ("profiles", "profile_feed", "cars")])


def run_profile_at_sale(spark: SparkSession, root: str) -> DataFrame:
    return feed.profile_at_sale(_read(spark, root, "car_sales"), run_profile_history(spark, root))


# --- reference SQL ---------------------------------------------------------------------------

_PRICE = """CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN
  (SELECT CASE WHEN m <= 9999999999.99 THEN CAST(CASE WHEN starts_with(trim(price, ' '), '-') THEN -m ELSE m END
                                             AS DECIMAL(12,2)) END
   FROM (SELECT round(TRY_CAST(
     coalesce(nullif(ltrim(split_part(regexp_replace(trim(price, ' '), '^[+-]', ''), '.', 1), '0'), ''), '0')
     || '.' || rpad(substr(split_part(regexp_replace(trim(price, ' '), '^[+-]', ''), '.', 2), 1, 3), 3, '0')
     AS DECIMAL(38,3)), 2) AS m))
END"""

_VOLUME = """CASE WHEN regexp_full_match(trim(engine_volume, ' '), '[+-]?[0-9]+')
  THEN TRY_CAST(trim(engine_volume, ' ') AS INTEGER) END"""

_DATE = """CASE WHEN regexp_full_match(date_of_production, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(date_of_production AS DATE) END"""

CONFORMED_CTE = f"""conformed AS (
  SELECT feed_id, car_id, op, changed_at, set_columns, model, {_DATE} AS date_of_production, category, color,
         bodywork, {_PRICE} AS price, transmission, engine, {_VOLUME} AS engine_volume,
         date_of_production AS raw_date, price AS raw_price, engine_volume AS raw_volume
  FROM feed)"""

_BAD = """list_filter([
    CASE WHEN raw_date IS NOT NULL AND date_of_production IS NULL THEN 'date_of_production' END,
    CASE WHEN raw_volume IS NOT NULL AND engine_volume IS NULL THEN 'engine_volume' END,
    CASE WHEN raw_price IS NOT NULL AND price IS NULL THEN 'price' END], lambda x: x IS NOT NULL)"""

CONFORM_TYPES_SQL = f"""
WITH feed AS (SELECT * FROM profile_feed), {CONFORMED_CTE}
SELECT feed_id, car_id, op, changed_at, set_columns, model, date_of_production, category, color, bodywork,
       price, transmission, engine, engine_volume, {_BAD} AS bad_columns
FROM conformed
"""

_FIRST = "feed AS (SELECT DISTINCT * FROM profile_feed)"

_RULE = """(
  (list_contains(set_columns, 'transmission') AND transmission NOT IN ('automatic', 'manual', 'robot', 'DSG'))
  OR (list_contains(set_columns, 'engine') AND engine NOT IN ('petrol', 'diesel', 'hybrid', 'electric'))
  OR (list_contains(set_columns, 'category') AND category NOT IN ('new', 'used'))
  OR (list_contains(set_columns, 'bodywork')
      AND bodywork NOT IN ('coupe', 'wagon', 'sedan', 'suv', 'hatchback', 'convertible'))
  OR (list_contains(set_columns, 'model') AND length(trim(model, ' ')) = 0)
  OR (list_contains(set_columns, 'price') AND (price < 0 OR price IS NULL))
  OR (list_contains(set_columns, 'engine_volume') AND engine_volume <= 0)
  OR (op = 'insert' AND NOT list_contains(set_columns, 'price')))"""

_SETTABLE = ("'model', 'date_of_production', 'category', 'color', 'bodywork', 'price', 'transmission', "
             "'engine', 'engine_volume'")

FEED_REJECTS_SQL = f"""
WITH {_FIRST}, {CONFORMED_CTE},
r AS (SELECT feed_id, car_id, CASE
    WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'op'
    WHEN car_id IS NULL THEN 'car_id'
    WHEN len(list_filter(set_columns, lambda x: x IS NULL OR x NOT IN ({_SETTABLE}))) > 0 THEN 'set_columns'
    WHEN len({_BAD}) > 0 THEN 'conversion'
    WHEN coalesce({_RULE}, false) THEN 'rule' END AS reason
  FROM conformed)
SELECT * FROM r WHERE reason IS NOT NULL
"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH {_FIRST}, {CONFORMED_CTE},
p AS (SELECT * FROM conformed WHERE op IN ('update', 'insert') AND car_id IS NOT NULL
      AND list_contains(set_columns, 'price') AND price IS NOT NULL AND price >= 0)
SELECT car_id, count(*) AS changes, arg_min(price, (changed_at, feed_id)) AS first_price,
       arg_max(price, (changed_at, feed_id)) AS last_price, min(price) AS min_price, max(price) AS max_price
FROM p GROUP BY car_id
"""

FEED_LATENESS_SQL = f"""
WITH {_FIRST},
d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
             epoch_us(received_at) - epoch_us(changed_at) AS delay FROM feed)
SELECT day, count(*) AS arrivals, count(*) FILTER (WHERE delay > 86400000000) AS late,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""
