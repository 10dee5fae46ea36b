"""Data-quality jobs: each reads the tables it checks from a snapshot folder.

The SQL constants restate every rule independently of ``schema.py`` and are
run by DuckDB in the tests to cross-check the Spark checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..sources.tables import read_table, table_path

ALL_TABLES = ("cars", "profiles", "dealers", "listings", "services", "car_services", "buyers", "car_sales",
              "media", "photo_albums", "album_media")


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, table_path(root, n), n) for n in names}


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, root, ALL_TABLES))


def run_check_enums(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_enums(_tables(spark, root, ["profiles"]))


def run_check_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_lengths(_tables(spark, root, ["cars", "profiles", "dealers", "services", "buyers",
                                                       "photo_albums"]))


def run_check_vehicle_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_vehicle_ids(_tables(spark, root, ["cars"]))


def run_check_contacts(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_contacts(_tables(spark, root, ["dealers", "buyers"]))


def run_check_not_blank(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_blank(_tables(spark, root, ["profiles", "dealers", "photo_albums", "media",
                                                         "services", "buyers"]))


def run_check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(_tables(spark, root, ["profiles", "car_sales"]))


def run_check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, root, ALL_TABLES))


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_tables(spark, root, ["cars", "dealers", "services", "car_sales"]))


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, root, [n for n in ALL_TABLES if n != "album_media"]))


def run_check_album_ownership(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_album_ownership(_tables(spark, root, ["album_media", "photo_albums", "media"]))


def run_audit_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_snapshot(_tables(spark, root, ALL_TABLES))


# --- reference SQL ---------------------------------------------------------------

# (table, row key expression, required columns)
_REQUIRED = [
    ("cars", "CAST(id AS VARCHAR)", ["id", "vin", "pts"]),
    ("profiles", "CAST(car_id AS VARCHAR)", ["car_id", "price", "created_at", "updated_at"]),
    ("dealers", "CAST(dealer_id AS VARCHAR)",
     ["dealer_id", "dealer_name", "dealer_showroom_address", "dealer_phone", "dealer_email"]),
    ("listings", "CAST(car_id AS VARCHAR) || ',' || CAST(dealer_id AS VARCHAR)", ["car_id", "dealer_id"]),
    ("services", "CAST(id AS VARCHAR)", ["id", "service_name"]),
    ("car_services", "CAST(car_id AS VARCHAR) || ',' || CAST(service_id AS VARCHAR)",
     ["car_id", "service_id", "created_at"]),
    ("buyers", "CAST(id AS VARCHAR)", ["id", "firstname", "lastname", "phone", "created_at", "updated_at"]),
    ("car_sales", "CAST(id AS VARCHAR)", ["id", "car_id", "client_id", "dealer_id", "sale_price", "sold_at"]),
    ("media", "CAST(id AS VARCHAR)",
     ["id", "media_type_id", "car_id", "storage_key", "created_at", "updated_at"]),
    ("photo_albums", "CAST(id AS VARCHAR)", ["id", "name", "car_id"]),
    ("album_media", "CAST(album_id AS VARCHAR) || ',' || CAST(media_id AS VARCHAR)",
     ["album_id", "car_id", "media_id"]),
]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null_{c}' AS rule, {k} AS row_key FROM {t} WHERE {c} IS NULL"
    for t, k, cols in _REQUIRED for c in cols)

CHECK_ENUMS_SQL = """
SELECT 'profiles' AS table_name, 'enum_transmission_type' AS rule, CAST(car_id AS VARCHAR) AS row_key
FROM profiles WHERE transmission NOT IN ('automatic', 'manual', 'robot', 'DSG')
UNION ALL
SELECT 'profiles', 'enum_engine_type', CAST(car_id AS VARCHAR)
FROM profiles WHERE engine NOT IN ('petrol', 'diesel', 'hybrid', 'electric')
UNION ALL
SELECT 'profiles', 'enum_category_type', CAST(car_id AS VARCHAR)
FROM profiles WHERE category NOT IN ('new', 'used')
UNION ALL
SELECT 'profiles', 'enum_body_type', CAST(car_id AS VARCHAR)
FROM profiles WHERE bodywork NOT IN ('coupe', 'wagon', 'sedan', 'suv', 'hatchback', 'convertible')
"""

# (table, row key expression, column, limit)
_LIMITS = [
    ("cars", "CAST(id AS VARCHAR)", "vin", 17), ("cars", "CAST(id AS VARCHAR)", "pts", 15),
    ("profiles", "CAST(car_id AS VARCHAR)", "model", 100), ("profiles", "CAST(car_id AS VARCHAR)", "color", 100),
    ("dealers", "CAST(dealer_id AS VARCHAR)", "dealer_name", 50),
    ("dealers", "CAST(dealer_id AS VARCHAR)", "dealer_showroom_address", 100),
    ("dealers", "CAST(dealer_id AS VARCHAR)", "dealer_phone", 16),
    ("dealers", "CAST(dealer_id AS VARCHAR)", "dealer_email", 100),
    ("services", "CAST(id AS VARCHAR)", "service_name", 255),
    ("buyers", "CAST(id AS VARCHAR)", "firstname", 50), ("buyers", "CAST(id AS VARCHAR)", "lastname", 50),
    ("buyers", "CAST(id AS VARCHAR)", "email", 120), ("buyers", "CAST(id AS VARCHAR)", "phone", 16),
    ("photo_albums", "CAST(id AS VARCHAR)", "name", 255),
]

CHECK_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'length_{c}' AS rule, {k} AS row_key FROM {t} "
    f"WHERE length(rtrim({c}, ' ')) > {n}" for t, k, c, n in _LIMITS)

CHECK_VEHICLE_IDS_SQL = """
SELECT 'cars' AS table_name, 'chk_cars_vin' AS rule, CAST(id AS VARCHAR) AS row_key
FROM cars WHERE NOT regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}')
UNION ALL
SELECT 'cars', 'chk_cars_pts', CAST(id AS VARCHAR) FROM cars WHERE NOT regexp_full_match(pts, '[0-9]{15}')
"""

CHECK_CONTACTS_SQL = """
SELECT 'dealers' AS table_name, 'chk_dealers_phone' AS rule, CAST(dealer_id AS VARCHAR) AS row_key
FROM dealers WHERE NOT regexp_full_match(dealer_phone, '\\+[1-9][0-9]{7,14}')
UNION ALL
SELECT 'dealers', 'chk_dealers_email', CAST(dealer_id AS VARCHAR)
FROM dealers WHERE NOT regexp_full_match(dealer_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')
UNION ALL
SELECT 'buyers', 'chk_clients_phone', CAST(id AS VARCHAR)
FROM buyers WHERE NOT regexp_full_match(phone, '\\+[1-9][0-9]{7,14}')
"""

_BLANK = [
    ("profiles", "CAST(car_id AS VARCHAR)", "chk_profiles_model", "model"),
    ("dealers", "CAST(dealer_id AS VARCHAR)", "chk_dealers_name", "dealer_name"),
    ("dealers", "CAST(dealer_id AS VARCHAR)", "chk_dealers_showroom_address", "dealer_showroom_address"),
    ("photo_albums", "CAST(id AS VARCHAR)", "chk_photo_albums_name", "name"),
    ("media", "CAST(id AS VARCHAR)", "chk_media_storage_key", "storage_key"),
    ("services", "CAST(id AS VARCHAR)", "chk_services_service_name", "service_name"),
    ("buyers", "CAST(id AS VARCHAR)", "chk_clients_firstname", "firstname"),
    ("buyers", "CAST(id AS VARCHAR)", "chk_clients_lastname", "lastname"),
]

CHECK_NOT_BLANK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, {k} AS row_key FROM {t} WHERE length(trim({c}, ' ')) = 0"
    for t, k, r, c in _BLANK)

CHECK_RANGES_SQL = """
SELECT 'profiles' AS table_name, 'chk_profiles_price' AS rule, CAST(car_id AS VARCHAR) AS row_key
FROM profiles WHERE price < 0
UNION ALL
SELECT 'profiles', 'chk_profiles_engine_volume', CAST(car_id AS VARCHAR) FROM profiles WHERE engine_volume <= 0
UNION ALL
SELECT 'car_sales', 'chk_sales_price', CAST(id AS VARCHAR) FROM car_sales WHERE sale_price < 0
"""

# (table, key columns)
_KEYS = [("cars", ["id"]), ("profiles", ["car_id"]), ("dealers", ["dealer_id"]),
         ("listings", ["car_id", "dealer_id"]), ("services", ["id"]), ("car_services", ["car_id", "service_id"]),
         ("buyers", ["id"]), ("car_sales", ["id"]), ("media", ["id"]), ("photo_albums", ["id"]),
         ("album_media", ["album_id", "media_id"])]


def _dup_sql(table: str, rule: str, key: list[str], cols: list[str]) -> str:
    key_expr = " || ',' || ".join(f"CAST(t.{k} AS VARCHAR)" for k in key)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    join = " AND ".join(f"t.{c} = d.{c}" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, {key_expr} AS row_key FROM {table} t "
            f"JOIN (SELECT {', '.join(cols)} FROM {table} WHERE {nn} GROUP BY ALL HAVING count(*) > 1) d "
            f"ON {join}")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_dup_sql(t, f"pk_{t}", k, k) for t, k in _KEYS)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join([
    _dup_sql("cars", "unique_vin", ["id"], ["vin"]),
    _dup_sql("cars", "unique_pts", ["id"], ["pts"]),
    _dup_sql("dealers", "unique_dealer_name", ["dealer_id"], ["dealer_name"]),
    _dup_sql("services", "unique_service_name", ["id"], ["service_name"]),
    _dup_sql("car_sales", "uq_sales_car", ["id"], ["car_id"]),
])

# (rule, child table, child key columns, child column, parent table, parent column)
_REFS = [
    ("fk_profiles_car", "profiles", ["car_id"], "car_id", "cars", "id"),
    ("fk_cars_dealers_car", "listings", ["car_id", "dealer_id"], "car_id", "cars", "id"),
    ("fk_cars_dealers_dealer", "listings", ["car_id", "dealer_id"], "dealer_id", "dealers", "dealer_id"),
    ("fk_photo_albums_car", "photo_albums", ["id"], "car_id", "cars", "id"),
    ("fk_media_car", "media", ["id"], "car_id", "cars", "id"),
    ("fk_cars_services_car", "car_services", ["car_id", "service_id"], "car_id", "cars", "id"),
    ("fk_cars_services_service", "car_services", ["car_id", "service_id"], "service_id", "services", "id"),
    ("fk_sales_car", "car_sales", ["id"], "car_id", "cars", "id"),
    ("fk_sales_dealer", "car_sales", ["id"], "dealer_id", "dealers", "dealer_id"),
    ("fk_sales_client", "car_sales", ["id"], "client_id", "buyers", "id"),
]


def _orphan_sql(rule, child, key, col, parent, pcol) -> str:
    key_expr = " || ',' || ".join(f"CAST(c.{k} AS VARCHAR)" for k in key)
    return (f"SELECT '{child}' AS table_name, '{rule}' AS rule, {key_expr} AS row_key FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    [_orphan_sql(*r) for r in _REFS]
    + ["SELECT 'media', 'fk_media_type', CAST(id AS VARCHAR) FROM media "
       "WHERE media_type_id IS NOT NULL AND media_type_id NOT IN (1, 2, 3, 4, 5)"])

CHECK_ALBUM_OWNERSHIP_SQL = """
SELECT 'album_media' AS table_name, 'fk_album_media_album' AS rule,
       CAST(am.album_id AS VARCHAR) || ',' || CAST(am.media_id AS VARCHAR) AS row_key
FROM album_media am
WHERE am.album_id IS NOT NULL AND am.car_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM photo_albums a WHERE a.id = am.album_id AND a.car_id = am.car_id)
UNION ALL
SELECT 'album_media', 'fk_album_media_media',
       CAST(am.album_id AS VARCHAR) || ',' || CAST(am.media_id AS VARCHAR)
FROM album_media am
WHERE am.media_id IS NOT NULL AND am.car_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM media m WHERE m.id = am.media_id AND m.car_id = am.car_id)
"""

_RULE_SQLS = [CHECK_NOT_NULL_SQL, CHECK_ENUMS_SQL, CHECK_LENGTHS_SQL, CHECK_VEHICLE_IDS_SQL, CHECK_CONTACTS_SQL,
              CHECK_NOT_BLANK_SQL, CHECK_RANGES_SQL, CHECK_PRIMARY_KEYS_SQL, CHECK_UNIQUE_SQL,
              CHECK_FOREIGN_KEYS_SQL, CHECK_ALBUM_OWNERSHIP_SQL]

# Every (table_name, rule) pair, so that rules without violations show 0.
_CATALOG = (
    [(t, f"not_null_{c}") for t, _, cols in _REQUIRED for c in cols]
    + [("profiles", r) for r in ("enum_transmission_type", "enum_engine_type", "enum_category_type",
                                 "enum_body_type")]
    + [(t, f"length_{c}") for t, _, c, _ in _LIMITS]
    + [("cars", "chk_cars_vin"), ("cars", "chk_cars_pts"), ("dealers", "chk_dealers_phone"),
       ("dealers", "chk_dealers_email"), ("buyers", "chk_clients_phone")]
    + [(t, r) for t, _, r, _ in _BLANK]
    + [("profiles", "chk_profiles_price"), ("profiles", "chk_profiles_engine_volume"),
       ("car_sales", "chk_sales_price")]
    + [(t, f"pk_{t}") for t, _ in _KEYS]
    + [("cars", "unique_vin"), ("cars", "unique_pts"), ("dealers", "unique_dealer_name"),
       ("services", "unique_service_name"), ("car_sales", "uq_sales_car")]
    + [(child, rule) for rule, child, *_ in _REFS] + [("media", "fk_media_type")]
    + [("album_media", "fk_album_media_album"), ("album_media", "fk_album_media_media")]
)

AUDIT_SNAPSHOT_SQL = (
    "WITH v AS (" + "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in _RULE_SQLS) + "),\n"
    "catalog(table_name, rule) AS (VALUES " + ", ".join(f"('{t}', '{r}')" for t, r in _CATALOG) + ")\n"
    "SELECT c.table_name, c.rule, CAST(count(v.rule) AS BIGINT) AS violations FROM catalog c "
    "LEFT JOIN v ON v.table_name = c.table_name AND v.rule = c.rule GROUP BY c.table_name, c.rule"
)
