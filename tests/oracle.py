"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("cars", "profiles", "dealers", "listings", "services", "car_services", "buyers", "car_sales",
               "media", "photo_albums", "album_media", "profile_feed", "listing_times")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0").rstrip(".")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(spark_df, sql: str, root: str) -> tuple[bool, str]:
    a = Counter(rows_of_spark(spark_df))
    b = Counter(rows_of_duck(duck(root), sql))
    if a == b:
        return True, f"{sum(a.values())} rows"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; only spark {only_a}; only duckdb {only_b}"
