"""Current versions of rows that are stored more than once.

A car's profile may be stored in several versions (same ``car_id``, other
``updated_at``) and as exact copies. The current profile is the version with
the greatest ``updated_at``. Picking it is an aggregation, not a window: the
``max`` of a struct led by ``updated_at`` combines map-side, so a car with
many stored versions never needs all of them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import PROFILES


def latest_by(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (copies count once)."""
    rest = [c for c in df.columns if c not in key and c != version]
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in rest])).alias("_v")
    out = df.groupBy(*key).agg(packed)
    return out.select(*[F.col(k) for k in key], *[F.col(f"_v.{c}").alias(c) for c in [version, *rest]]) \
        .select(*df.columns)


def latest_profiles(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each car's newest stored profile, unchanged; no validity rule is applied.

    With ``columns``, only ``car_id`` and those columns are returned, and only
    they (with ``updated_at``) travel through the shuffle: versions are
    chosen by ``updated_at`` alone, and rows that tie on it are copies.
    """
    if columns is None:
        return latest_by(profiles, ["car_id"], "updated_at").select(*PROFILES.columns)
    keep = [c for c in columns if c not in ("car_id", "updated_at")]
    narrow = profiles.select("car_id", "updated_at", *keep)
    return latest_by(narrow, ["car_id"], "updated_at").select("car_id", *[c for c in columns if c != "car_id"])
