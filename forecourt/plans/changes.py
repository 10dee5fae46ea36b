"""Jobs that change the dealership tables: sales batches, keyed updates, deletes.

Every job writes its results to new folders; the input snapshot is never
written. ``BATCH_TIME`` is the time these jobs stamp unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import albums, changes, feed
from ..schema import CAR_SALES, TABLES, TableSpec
from ..session import new_work_dir, stage
from ..sources.batches import append_batch, committed_attempt, read_batches
from ..sources.tables import read_table, table_path, write_table
from .defaults import BATCH_TIME, FIRST_BUYER_ID, FIRST_SALE_ID
from .feed import _BAD, _SETTABLE, CONFORMED_CTE

BUYER_ORDER = ["created_at", "lastname", "firstname", "phone", "email", "updated_at"]

# Rejected sales keep their columns and the rules they break.
_QUARANTINE = TableSpec("car_sales_rejected", T.StructType(
    [f for f in CAR_SALES.schema.fields if f.name != "id"]
    + [T.StructField("rules", T.ArrayType(T.StringType()), True)]), key=())


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), name)


def _tables(spark, root, names) -> dict[str, DataFrame]:
    return {n: _read(spark, root, n) for n in names}


# --- inserts -------------------------------------------------------------------------------

def new_buyer_ids(batch: DataFrame, start: int = FIRST_BUYER_ID) -> DataFrame:
    """Ids for a batch of new buyers, ordered by creation time, then name, phone and e-mail."""
    out = changes.assign_ids(batch, BUYER_ORDER, start)
    return out.select(*TABLES["buyers"].columns)


def record_sales(spark: SparkSession, sales_table: str, batch: DataFrame, batch_name: str,
                 cars: DataFrame, buyers: DataFrame, dealers: DataFrame, quarantine: str,
                 start: int = FIRST_SALE_ID) -> DataFrame:
    """Validate a batch of new sales, give accepted rows ids and append them to ``sales_table``.

    Rejected rows go to the ``quarantine`` table with the rules they break.
    Safe to rerun: a committed batch is never appended again, and the batch
    is validated against the table as committed before it. Returns the whole
    sales table after the job.
    """
    stored = read_batches(spark, sales_table, CAR_SALES)
    if committed_attempt(spark, sales_table, batch_name):
        return stored
    accepted, rejected = changes.insert_sales(batch, stored, cars, buyers, dealers, start)
    append_batch(rejected, quarantine, batch_name, _QUARANTINE)
    append_batch(accepted, sales_table, batch_name, CAR_SALES)
    return read_batches(spark, sales_table, CAR_SALES)


# --- keyed updates -------------------------------------------------------------------------

def run_update_rows(spark: SparkSession, root: str, now=BATCH_TIME) -> DataFrame:
    """Every stored profile after applying the latest valid update per car from the feed."""
    return feed.update_profiles(_read(spark, root, "profiles"), _read(spark, root, "profile_feed"), now)


# --- deletes -------------------------------------------------------------------------------

def run_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Which deletions of every stored car, dealer and buyer a restricting reference blocks."""
    t = _tables(spark, root, ["cars", "dealers", "buyers", "profiles", "car_sales"])
    parts = [changes.delete_blockers(t, "cars", t["cars"].select("id")),
             changes.delete_blockers(t, "dealers", t["dealers"].select("dealer_id")),
             changes.delete_blockers(t, "buyers", t["buyers"].select("id"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DELETE_TABLES = ("cars", "profiles", "car_sales", "listings", "car_services", "media", "photo_albums",
                 "album_media")


def delete_cars(spark: SparkSession, root: str, keys: DataFrame, out_root: str) -> DataFrame:
    """Delete cars ``keys`` and their dependants into a new snapshot folder ``out_root``.

    Blockers are checked first; if any key is blocked nothing is written and
    the job fails. Returns row counts per table before and after.
    """
    t = _tables(spark, root, DELETE_TABLES)
    keys = stage(keys.select("id").distinct(), "deleted-cars")
    blocked = changes.delete_blockers(t, "cars", keys).limit(1).count()
    if blocked:
        raise changes.BatchRejected("a requested car is still referenced by a profile or a sale")
    after = changes.cascade_delete_cars(t, keys)
    for name in DELETE_TABLES:
        write_table(after[name], table_path(out_root, name), TABLES[name])
    counts = None
    for name in DELETE_TABLES:
        before = t[name].agg(F.count(F.lit(1)).alias("rows_before"))
        kept = read_table(spark, table_path(out_root, name), name).agg(F.count(F.lit(1)).alias("rows_after"))
        row = _count_row(name, before, kept)
        counts = row if counts is None else counts.unionByName(row)
    return counts


def _count_row(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.select(F.lit(name).alias("table_name"), "rows_before")
    a = after.select(F.lit(name).alias("table_name"), "rows_after")
    return b.join(a, "table_name")


def run_delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete every car that nothing blocks, with its dependants, into a new folder."""
    t = _tables(spark, root, ["cars", "profiles", "car_sales"])
    keys = changes.removable_cars(t)
    return delete_cars(spark, root, keys, new_work_dir(spark, "delete-cascade"))


# --- reference SQL ---------------------------------------------------------------------------

def _update_sql() -> str:
    cols = ["model", "date_of_production", "category", "color", "bodywork", "price", "transmission", "engine",
            "engine_volume"]
    proposed = ",\n       ".join(
        f"CASE WHEN c.car_id IS NOT NULL AND list_contains(c.set_columns, '{x}') THEN c.{x} ELSE p.{x} END AS {x}, "
        f"p.{x} AS old_{x}" for x in cols)
    final = ",\n       ".join(f"CASE WHEN apply THEN {x} ELSE old_{x} END AS {x}" for x in cols)
    return f"""
WITH feed AS (SELECT * FROM profile_feed), {CONFORMED_CTE},
ch AS (SELECT * FROM conformed
       WHERE op = 'update' AND car_id IS NOT NULL
         AND len(list_filter(set_columns, lambda x: x IS NULL OR x NOT IN ({_SETTABLE}))) = 0
         AND len({_BAD}) = 0
       QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY changed_at DESC, feed_id DESC) = 1),
res AS (SELECT p.car_id, p.created_at, p.updated_at, c.car_id IS NOT NULL AS has,
       {proposed}
       FROM profiles p LEFT JOIN ch c ON c.car_id = p.car_id),
bad AS (SELECT DISTINCT car_id FROM res WHERE has AND (
          price IS NULL OR price < 0 OR length(trim(model, ' ')) = 0 OR engine_volume <= 0
          OR transmission NOT IN ('automatic', 'manual', 'robot', 'DSG')
          OR engine NOT IN ('petrol', 'diesel', 'hybrid', 'electric') OR category NOT IN ('new', 'used')
          OR bodywork NOT IN ('coupe', 'wagon', 'sedan', 'suv', 'hatchback', 'convertible'))),
fin AS (SELECT res.*, has AND car_id NOT IN (SELECT car_id FROM bad) AS apply FROM res)
SELECT car_id, {final},
       created_at, CASE WHEN apply THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM fin
"""


UPDATE_ROWS_SQL = _update_sql()

DELETE_RESTRICT_SQL = """
SELECT DISTINCT 'cars' AS table_name, 'fk_profiles_car' AS rule, CAST(id AS VARCHAR) AS row_key
FROM cars WHERE id IN (SELECT car_id FROM profiles)
UNION ALL
SELECT DISTINCT 'cars', 'fk_sales_car', CAST(id AS VARCHAR) FROM cars WHERE id IN (SELECT car_id FROM car_sales)
UNION ALL
SELECT DISTINCT 'dealers', 'fk_sales_dealer', CAST(dealer_id AS VARCHAR)
FROM dealers WHERE dealer_id IN (SELECT dealer_id FROM car_sales)
UNION ALL
SELECT DISTINCT 'buyers', 'fk_sales_client', CAST(id AS VARCHAR) FROM buyers WHERE id IN (SELECT client_id FROM car_sales)
"""


def _gone(col: str, keys: str) -> str:
    return f"coalesce({col} IN (SELECT id FROM {keys}), false)"


DELETE_CASCADE_SQL = f"""
WITH k AS (SELECT DISTINCT id FROM cars
           WHERE id NOT IN (SELECT car_id FROM profiles) AND id NOT IN (SELECT car_id FROM car_sales)),
ga AS (SELECT id FROM photo_albums WHERE {_gone('car_id', 'k')}),
gm AS (SELECT id FROM media WHERE {_gone('car_id', 'k')})
SELECT 'cars' AS table_name, (SELECT count(*) FROM cars) AS rows_before,
       (SELECT count(*) FROM cars WHERE NOT {_gone('id', 'k')}) AS rows_after
UNION ALL SELECT 'profiles', (SELECT count(*) FROM profiles), (SELECT count(*) FROM profiles)
UNION ALL SELECT 'car_sales', (SELECT count(*) FROM car_sales), (SELECT count(*) FROM car_sales)
UNION ALL SELECT 'listings', (SELECT count(*) FROM listings),
       (SELECT count(*) FROM listings WHERE NOT {_gone('car_id', 'k')})
UNION ALL SELECT 'car_services', (SELECT count(*) FROM car_services),
       (SELECT count(*) FROM car_services WHERE NOT {_gone('car_id', 'k')})
UNION ALL SELECT 'media', (SELECT count(*) FROM media), (SELECT count(*) FROM media WHERE NOT {_gone('car_id', 'k')})
UNION ALL SELECT 'photo_albums', (SELECT count(*) FROM photo_albums),
       (SELECT count(*) FROM photo_albums WHERE NOT {_gone('car_id', 'k')})
UNION ALL SELECT 'album_media', (SELECT count(*) FROM album_media),
       (SELECT count(*) FROM album_media WHERE NOT {_gone('car_id', 'k')} AND NOT {_gone('album_id', 'ga')}
                                           AND NOT {_gone('media_id', 'gm')})
"""


# --- misfiled media ------------------------------------------------------------------------

def reassign_media(spark: SparkSession, root: str, out_dir: str, now=BATCH_TIME) -> DataFrame:
    """Write all media after the moves to ``out_dir/media.parquet`` and refused moves to ``refused.parquet``."""
    moved, refused = albums.reassign_media(*[_read(spark, root, n) for n in ("media", "album_media", "photo_albums", "cars")],
                                           now)
    refused.write.mode("errorifexists").parquet(table_path(out_dir, "refused"))
    write_table(moved, table_path(out_dir, "media"), "media")
    return _read(spark, out_dir, "media")


def run_reassign_media(spark: SparkSession, root: str) -> DataFrame:
    return reassign_media(spark, root, new_work_dir(spark, "media-moves"))


REASSIGN_MEDIA_SQL = """
WITH claims AS (
  SELECT DISTINCT am.media_id, am.car_id FROM album_media am
  WHERE am.car_id IN (SELECT id FROM cars)
    AND EXISTS (SELECT 1 FROM photo_albums a WHERE a.id = am.album_id AND a.car_id = am.car_id)),
one AS (SELECT m.id, min(c.car_id) AS target FROM media m JOIN claims c ON c.media_id = m.id AND c.car_id <> m.car_id
        WHERE NOT EXISTS (SELECT 1 FROM album_media x WHERE x.media_id = m.id AND x.car_id = m.car_id)
        GROUP BY m.id HAVING count(*) = 1)
SELECT m.id, media_type_id, coalesce(target, car_id) AS car_id, storage_key, filename, created_at,
       CASE WHEN target IS NULL THEN updated_at ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS updated_at
FROM media m LEFT JOIN one ON one.id = m.id
"""
