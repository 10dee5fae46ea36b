"""The feed merge against a sequential replay, and conversion edge cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feed_replay import SETTABLE, replay, replay_history
from forecourt.operators import feed
from forecourt.sources.tables import read_table, table_path

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merge_matches_sequential_replay(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    t = {n: read_table(spark, table_path(root, n), n) for n in ("profiles", "profile_feed", "cars")}
    merged, rejects = feed.merge_feed(t["profiles"], t["profile_feed"], t["cars"], NOW)
    got = {r["car_id"]: r.asDict() for r in merged.collect()}
    car_ids = {r["id"] for r in _rows(root, "cars")}
    want = replay(_rows(root, "profiles"), _rows(root, "profile_feed"), car_ids, NOW)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for col, v in w.items():
            gv = g[col]
            if isinstance(v, dt.datetime):
                assert gv.replace(tzinfo=None) == v.astimezone(dt.timezone.utc).replace(tzinfo=None) or \
                    gv == v, (k, col)
            else:
                assert gv == v, (k, col, gv, v)
    assert rejects.where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_matches_sequential_replay(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    t = {n: read_table(spark, table_path(root, n), n) for n in ("profiles", "profile_feed", "cars")}
    history = feed.profile_history(t["profiles"], t["profile_feed"], t["cars"])
    rows = history.withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()

    def micros(v):
        return v if v is None else (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    want = replay_history(_rows(root, "profiles"), _rows(root, "profile_feed"), {r["id"] for r in _rows(root, "cars")})
    assert len(rows) == len(want)
    assert {(r.car_id, r.version): (r.valid_from, r.valid_to, [r[c] for c in SETTABLE]) for r in rows} \
        == {k: (micros(a), micros(b), v) for k, (a, b, v) in want.items()}
    merged, _ = feed.merge_feed(t["profiles"], t["profile_feed"], t["cars"], NOW)
    final = history.where("valid_to IS NULL").select("car_id", *SETTABLE)
    assert final.exceptAll(merged.select("car_id", *SETTABLE)).count() == 0
    assert final.count() == merged.count()


def test_price_text_rules(spark):
    # Made-up feed values covering each conversion rule.
    cases = [(" 23450.5 ", Decimal("23450.50")), ("23450", Decimal("23450.00")), ("1.005", Decimal("1.01")),
             ("-1.005", Decimal("-1.01")), ("+.5", Decimal("0.50")), ("9999999999.994", Decimal("9999999999.99")),
             ("9999999999.995", None), ("10000000000.00", None), ("NaN", None), ("1,250.00", None), ("", None),
             ("abc", None), ("1.2.3", None), ("0000000000012.30", Decimal("12.30"))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(feed.parse_price(F.col("t"))).collect()]
    assert got == [w for _, w in cases]


def test_volume_and_date_rules(spark):
    df = spark.createDataFrame([(" 1498", "2019-02-28"), ("0", "2019-02-30"), ("abc", "2019-2-01"),
                                ("99999999999", "2020-02-29")], "v string, d string")
    got = df.select(feed.parse_int(F.col("v")).alias("v"), feed.parse_date(F.col("d")).alias("d")).collect()
    assert [r.v for r in got] == [1498, 0, None, None]
    assert [r.d for r in got] == [dt.date(2019, 2, 28), None, None, dt.date(2020, 2, 29)]


def test_apply_profile_feed_rerun_applies_nothing_twice(spark, sf01, scratch):
    from forecourt.plans.feed import apply_profile_feed
    first = apply_profile_feed(spark, sf01, f"{scratch}/merge", NOW)
    again = apply_profile_feed(spark, sf01, f"{scratch}/merge", NOW)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    attempts = [d for d in os.listdir(f"{scratch}/merge") if d.startswith("attempt=")]
    assert len(attempts) == 1
