"""Each rule fires on a made-up offending row and stays quiet on an accepted one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from forecourt.operators import quality
from forecourt.schema import TABLES

STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def _hits(df):
    return sorted((r.table_name, r.rule, r.row_key) for r in df.collect())


def _profile(car_id, **kw):
    base = dict(model="M", date_of_production=None, category="new", color="red", bodywork="suv",
                price=D("10.00"), transmission="DSG", engine="petrol", engine_volume=1600, created_at=STAMP,
                updated_at=STAMP)
    base.update(kw)
    return (car_id, *[base[c] for c in TABLES["profiles"].columns[1:]])


def test_enums_are_exact_and_null_passes(spark):
    rows = [_profile(1, transmission="dsg"), _profile(2, bodywork="SUV"), _profile(3), _profile(4, engine=None)]
    got = _hits(quality.check_enums({"profiles": _df(spark, "profiles", rows)}))
    assert got == [("profiles", "enum_body_type", "2"), ("profiles", "enum_transmission_type", "1")]


def test_lengths_ignore_trailing_spaces_only(spark):
    rows = [(1, "x" * 51, "a", "+15550000001", "a@b.co"), (2, "y" * 50, "a", "+15550000002", "a@b.co"),
            (3, "z" * 50 + "   ", "a", "+15550000003", "a@b.co"), (4, "w" * 50 + "\t", "a", "+15550000004", "a@b.co")]
    got = _hits(quality.check_lengths({"dealers": _df(spark, "dealers", rows)}))
    assert got == [("dealers", "length_dealer_name", "1"), ("dealers", "length_dealer_name", "4")]


def test_vehicle_ids(spark):
    rows = [(1, "ABCDEFGH1JKLMNPRS", "000000000000001"), (2, "ABCDEFGHIJKLMNPRS", "000000000000002"),
            (3, "abcdefgh1jklmnprs", "00000000000003"), (4, "ABCDEFGH1JKLMNPR", "12345678901234x"),
            (5, "ABCDEFGH1JKLMNPRS\n", "000000000000005"), (6, None, "000000000000006")]
    got = _hits(quality.check_vehicle_ids({"cars": _df(spark, "cars", rows)}))
    assert got == [("cars", "chk_cars_pts", "3"), ("cars", "chk_cars_pts", "4"), ("cars", "chk_cars_vin", "2"),
                   ("cars", "chk_cars_vin", "3"), ("cars", "chk_cars_vin", "4"), ("cars", "chk_cars_vin", "5")]


def test_contacts(spark):
    dealers = [(1, "a", "b", "15550000001", "a@b.c"), (2, "a", "b", "+05550000001", "x.y@mail.example.org"),
               (3, "a", "b", "+1555000", "ok@ex.com"), (4, "a", "b", "+15550000001\n", "ok@ex.com"),
               (5, "a", "b", "+12345678", "ok@ex.com"), (6, "a", "b", "+123456789012345", "OK@EX.COM")]
    buyers = [(10, "f", "l", "not an email", "+15550000001", STAMP, STAMP),
              (11, "f", "l", None, "+1 555 000", STAMP, STAMP)]
    got = _hits(quality.check_contacts({"dealers": _df(spark, "dealers", dealers),
                                        "buyers": _df(spark, "buyers", buyers)}))
    assert got == [("buyers", "chk_clients_phone", "11"), ("dealers", "chk_dealers_email", "1"),
                   ("dealers", "chk_dealers_phone", "1"), ("dealers", "chk_dealers_phone", "2"),
                   ("dealers", "chk_dealers_phone", "3"), ("dealers", "chk_dealers_phone", "4")]


def test_blank_means_spaces_only(spark):
    rows = [_profile(1, model=""), _profile(2, model="   "), _profile(3, model="\t"), _profile(4, model=None),
            _profile(5, model=" ")]
    got = _hits(quality.check_not_blank({"profiles": _df(spark, "profiles", rows)}))
    assert got == [("profiles", "chk_profiles_model", "1"), ("profiles", "chk_profiles_model", "2")]


def test_ranges(spark):
    rows = [_profile(1, price=D("-0.01")), _profile(2, price=D("0.00")), _profile(3, engine_volume=0),
            _profile(4, engine_volume=None), _profile(5, engine="electric", engine_volume=1)]
    sales = [(9, 1, 1, 1, D("-1.00"), STAMP), (10, 2, 1, 1, D("0.00"), STAMP)]
    got = _hits(quality.check_ranges({"profiles": _df(spark, "profiles", rows),
                                      "car_sales": _df(spark, "car_sales", sales)}))
    assert got == [("car_sales", "chk_sales_price", "9"), ("profiles", "chk_profiles_engine_volume", "3"),
                   ("profiles", "chk_profiles_price", "1")]


def test_keys_repeat_for_every_holder_and_null_never_clashes(spark):
    cars = [(1, "V1", "1"), (1, "V1", "1"), (1, "V9", "2"), (2, None, "3"), (3, None, "4"), (4, "V1", "5")]
    listings = [(1, 1), (1, 2), (1, 1)]
    t = {"cars": _df(spark, "cars", cars), "listings": _df(spark, "listings", listings)}
    assert _hits(quality.check_primary_keys(t)) == [("cars", "pk_cars", "1")] * 3 + \
        [("listings", "pk_listings", "1,1")] * 2
    assert _hits(quality.check_unique({"cars": t["cars"]})) == [("cars", "unique_pts", "1")] * 2 + \
        [("cars", "unique_vin", "1")] * 2 + [("cars", "unique_vin", "4")]


def test_references_and_album_ownership(spark):
    t = {
        "cars": _df(spark, "cars", [(1, "V1", "1"), (2, "V2", "2")]),
        "dealers": _df(spark, "dealers", [(1, "d", "a", "+15550000001", "d@e.co")]),
        "buyers": _df(spark, "buyers", [(1, "f", "l", None, "+15550000001", STAMP, STAMP)]),
        "car_sales": _df(spark, "car_sales", [(10, 1, 1, 1, D("1.00"), STAMP), (11, 2, 1, 7, D("1.00"), STAMP)]),
        "listings": _df(spark, "listings", [(2, 1)]),
        "media": _df(spark, "media", [(100, 1, 1, "k", None, STAMP, STAMP), (101, 9, 2, "k", "f", STAMP, STAMP)]),
        "photo_albums": _df(spark, "photo_albums", [(50, "a", 1), (51, "b", 1), (52, "c", 2)]),
        "album_media": _df(spark, "album_media", [(50, 1, 100), (51, 1, 100), (52, 2, 100)]),
    }
    assert _hits(quality.check_foreign_keys(t)) == [("car_sales", "fk_sales_dealer", "11"),
                                                    ("media", "fk_media_type", "101")]
    assert _hits(quality.check_album_ownership(t)) == [("album_media", "fk_album_media_media", "52,100")]


def test_not_null_key_text_is_null_when_key_is(spark):
    sales = [(None, 1, 1, 1, D("1.00"), STAMP), (5, 1, 1, 1, D("1.00"), None)]
    got = _hits(quality.check_not_null({"car_sales": _df(spark, "car_sales", sales)}))
    assert sorted(got, key=str) == sorted([("car_sales", "not_null_id", None),
                                           ("car_sales", "not_null_sold_at", "5")], key=str)


def test_audit_lists_every_rule_once(spark):
    cars = _df(spark, "cars", [(1, "lower", "1")])
    got = {(r.table_name, r.rule): r.violations for r in quality.audit_snapshot({"cars": cars}).collect()}
    assert got[("cars", "chk_cars_vin")] == 1 and got[("cars", "pk_cars")] == 0
    assert len(got) == len(quality.rule_catalog([TABLES["cars"]]))
