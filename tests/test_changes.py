"""Id assignment, defaults, sales validation, keyed updates and deletes on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from forecourt.operators import changes, feed
from forecourt.schema import TABLES
from golden import snapshot

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 1, 1, tzinfo=UTC)
STAMP = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(f"f{i % 7}", f"l{i % 5}", None if i % 3 else f"e{i}", "+1555", STAMP, STAMP) for i in range(200)]
    rows += rows[:10]
    base = spark.createDataFrame(rows, "firstname string, lastname string, email string, phone string, "
                                       "created_at timestamp, updated_at timestamp")
    order = ["created_at", "lastname", "firstname", "phone", "email", "updated_at"]
    a = changes.assign_ids(base.repartition(1), order, 100)
    b = changes.assign_ids(base.repartition(7).orderBy(F.rand(3)), order, 100)
    ra = sorted((r.id, r.lastname, r.firstname, r.email) for r in a.collect())
    rb = sorted((r.id, r.lastname, r.firstname, r.email) for r in b.collect())
    assert ra == rb
    assert [r[0] for r in ra] == list(range(100, 100 + len(rows)))
    first = min(ra)
    assert first[1] == "l0" and first[3] is None


def test_supplied_ids_reject_the_batch(spark):
    with pytest.raises(changes.BatchRejected):
        changes.assign_ids(spark.createDataFrame([(1, "x")], "id long, name string"), ["name"], 1)


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, None, D("1.00"))], "car_id long, updated_at timestamp, price decimal(12,2)")
    out = changes.apply_defaults(batch, "profiles", NOW).first()
    assert out.created_at.astimezone(UTC) == NOW
    assert out.updated_at is None
    assert list(out.asDict()) == TABLES["profiles"].columns


def test_sales_validation_rules(spark):
    t = snapshot(spark)
    batch = spark.createDataFrame([
        (9, 1, 5, D("10.00"), NOW),     # accepted: unsold car 9, known buyer and dealer
        (4, 1, 5, D("-1.00"), NOW),     # negative price
        (6, 1, 99, D("1.00"), NOW),     # unknown dealer
        (1, 1, 5, D("1.00"), NOW),      # car 1 is already sold
        (8, 1, 5, D("1.00"), NOW), (8, 1, 5, D("1.00"), NOW),  # car 8 twice in the batch
        (4, 1, 5, D("1.00"), None),     # no sale time
    ], "car_id long, client_id long, dealer_id long, sale_price decimal(12,2), sold_at timestamp")
    accepted, rejected = changes.insert_sales(batch, t["car_sales"], t["cars"], t["buyers"], t["dealers"], 500)
    assert [(r.id, r.car_id) for r in accepted.collect()] == [(500, 9)]
    rules = sorted((r.car_id, tuple(r.rules)) for r in rejected.collect())
    assert rules == [(1, ("uq_sales_car",)), (4, ("chk_sales_price", "uq_sales_car")),
                     (4, ("not_null_sold_at", "uq_sales_car")), (6, ("fk_sales_dealer",)),
                     (8, ("uq_sales_car",)), (8, ("uq_sales_car",))]


def test_fail_mode_rejects_the_whole_batch(spark):
    t = snapshot(spark)
    batch = spark.createDataFrame([(9, 1, 5, D("10.00"), NOW), (4, 1, 5, D("-1.00"), NOW)],
                                  "car_id long, client_id long, dealer_id long, sale_price decimal(12,2), "
                                  "sold_at timestamp")
    with pytest.raises(changes.BatchRejected):
        changes.insert_sales(batch, t["car_sales"], t["cars"], t["buyers"], t["dealers"], 1, on_error="fail")
    ok, _ = changes.insert_sales(batch.where("sale_price > 0"), t["car_sales"], t["cars"], t["buyers"],
                                 t["dealers"], 1, on_error="fail")
    assert ok.count() == 1


def test_delete_restrict_and_cascade(spark):
    t = snapshot(spark)
    t["photo_albums"] = _df(spark, "photo_albums", [(70, "a", 9), (71, "b", 1)])
    t["media"] = _df(spark, "media", [(80, 1, 9, "k", None, STAMP, STAMP), (81, 1, 1, "k", None, STAMP, STAMP)])
    t["album_media"] = _df(spark, "album_media", [(70, 9, 80), (71, 1, 81), (71, 1, 80)])
    blocked = sorted((r.rule, r.row_key) for r in changes.delete_blockers(
        t, "cars", t["cars"].select("id").where("id in (1, 6, 9)")).collect())
    assert blocked == [("fk_profiles_car", "1"), ("fk_profiles_car", "6"), ("fk_sales_car", "1")]
    keys = changes.removable_cars(t)
    assert [r.id for r in keys.collect()] == [9]
    after = changes.cascade_delete_cars(t, keys)
    assert after["cars"].count() == 8 and after["listings"].count() == 4
    assert [r.id for r in after["photo_albums"].collect()] == [71]
    assert [(r.album_id, r.media_id) for r in after["album_media"].collect()] == [(71, 81)]


def _feed_row(fid, car, op, changed, cols, **vals):
    values = {c: vals.get(c) for c in ("model", "date_of_production", "category", "color", "bodywork", "price",
                                       "transmission", "engine", "engine_volume")}
    return (fid, car, op, changed, changed, cols, *values.values())


def test_update_rows_stamps_and_rejects(spark):
    t = snapshot(spark)
    f = _df(spark, "profile_feed", [
        _feed_row(1, 1, "update", STAMP, ["price"], price="-5.00"),          # result has a negative price
        _feed_row(2, 2, "update", STAMP, []),                                # a no-op still stamps
        _feed_row(3, 3, "update", STAMP, ["color"], color="blue"),
        _feed_row(4, 3, "update", STAMP + dt.timedelta(days=1), ["model"], model="A2"),  # the latest wins
        _feed_row(5, 42, "update", STAMP, ["color"], color="x"),             # no such profile
    ])
    out = {r.car_id: r for r in feed.update_profiles(t["profiles"], f, NOW).collect()}
    assert out[1].price == D("100.00") and out[1].updated_at.astimezone(UTC) == STAMP
    assert out[2].updated_at.astimezone(UTC) == NOW
    assert out[3].model == "A2" and out[3].color == "red"
    assert len(out) == 8


def test_generic_insert_assigns_ids_defaults_and_checks(spark):
    t = snapshot(spark)
    batch = spark.createDataFrame([("Dealer 6", "6 Main Street", "+15550000006", "d6@example.com"),
                                   ("Dealer 1", "dup name", "+15550000007", "d7@example.com"),
                                   ("Dealer 8", "8 Main Street", "5550000008", "d8@example.com")],
                                  "dealer_name string, dealer_showroom_address string, dealer_phone string, "
                                  "dealer_email string")
    with pytest.raises(changes.BatchRejected):
        changes.insert_rows(t, "dealers", batch, NOW, start_id=100)
    t2, rejected = changes.insert_rows(t, "dealers", batch, NOW, start_id=100, on_error="quarantine")
    assert sorted((r.dealer_name, tuple(r.rules)) for r in rejected.collect()) == [
        ("Dealer 1", ("unique_dealer_name",)), ("Dealer 8", ("chk_dealers_phone",))]
    added = t2["dealers"].where("dealer_id >= 100").collect()
    assert [(r.dealer_id, r.dealer_name) for r in added] == [(101, "Dealer 6")]
    links = spark.createDataFrame([(9, 101), (9, 1), (77, 1)], "car_id long, dealer_id long")
    _, rej = changes.insert_rows(t2, "listings", links, NOW, on_error="quarantine")
    assert sorted((r.car_id, r.dealer_id, tuple(r.rules)) for r in rej.collect()) == [
        (9, 1, ("pk_listings",)), (77, 1, ("fk_cars_dealers_car",))]


def test_generic_update_sets_nulls_and_stamps(spark):
    t = snapshot(spark)
    chg = spark.createDataFrame([(1, None, D("150.00")), (2, "B", D("100.00")), (99, "X", D("1.00"))],
                                "car_id long, model string, price decimal(12,2)")
    out = {r.car_id: r for r in changes.update_rows(t, "profiles", chg, NOW)["profiles"].collect()}
    assert out[1].model is None and out[1].price == D("150.00")
    assert out[2].updated_at.astimezone(UTC) == NOW and out[3].updated_at.astimezone(UTC) == STAMP
    with pytest.raises(changes.BatchRejected):
        changes.update_rows(t, "profiles", spark.createDataFrame([(1, D("-1.00"))], "car_id long, price decimal(12,2)"),
                            NOW)
    with pytest.raises(changes.BatchRejected):
        changes.update_rows(t, "dealers", spark.createDataFrame([(2, "Dealer 1")], "dealer_id long, dealer_name string"),
                            NOW)


def test_generic_update_always_stamps(spark):
    t = snapshot(spark)
    chg = spark.createDataFrame([(1, STAMP - dt.timedelta(days=9))], "car_id long, updated_at timestamp")
    out = {r.car_id: r for r in changes.update_rows(t, "profiles", chg, NOW)["profiles"].collect()}
    assert out[1].updated_at.astimezone(UTC) == NOW and out[2].updated_at.astimezone(UTC) == STAMP


def test_generic_update_keeps_referenced_columns(spark):
    t = snapshot(spark)
    t["photo_albums"] = _df(spark, "photo_albums", [(70, "a", 9), (71, "b", 1)])
    t["media"] = _df(spark, "media", [(80, 1, 9, "k", None, STAMP, STAMP)])
    t["album_media"] = _df(spark, "album_media", [(70, 9, 80)])
    move = "id long, car_id long"
    with pytest.raises(changes.BatchRejected, match="album_media"):
        changes.update_rows(t, "photo_albums", spark.createDataFrame([(70, 1)], move), NOW)
    # The same value is no change, and nothing references album 71.
    after = changes.update_rows(t, "photo_albums", spark.createDataFrame([(70, 9), (71, 2)], move), NOW)
    assert {(r.id, r.car_id) for r in after["photo_albums"].collect()} == {(70, 9), (71, 2)}


def test_delete_rows_follows_cascades_and_respects_restricts(spark):
    t = snapshot(spark)
    t["photo_albums"] = _df(spark, "photo_albums", [(70, "a", 9), (71, "b", 1)])
    t["media"] = _df(spark, "media", [(80, 1, 9, "k", None, STAMP, STAMP), (81, 1, 1, "k", None, STAMP, STAMP)])
    t["album_media"] = _df(spark, "album_media", [(70, 9, 80), (71, 1, 81)])
    # Dealer 5 has no sales: its deletion goes through; dealer 1 sold cars, so it is blocked.
    after = changes.delete_rows(t, "dealers", spark.createDataFrame([(5,)], "dealer_id long"))
    assert after["dealers"].count() == 4 and after["listings"].count() == 5
    with pytest.raises(changes.BatchRejected):
        changes.delete_rows(t, "dealers", spark.createDataFrame([(1,)], "dealer_id long"))
    # Service 1 cascades to its car links only.
    after = changes.delete_rows(t, "services", spark.createDataFrame([(1,)], "id long"))
    assert [(r.car_id, r.service_id) for r in after["car_services"].collect()] == [(1, 2)]
    # Car 9 (no profile, no sale) cascades to listings, albums, files and album entries.
    after = changes.delete_rows(t, "cars", spark.createDataFrame([(9,)], "id long"))
    assert after["listings"].count() == 4
    assert [r.id for r in after["photo_albums"].collect()] == [71]
    assert [r.id for r in after["media"].collect()] == [81]
    assert [(r.album_id, r.media_id) for r in after["album_media"].collect()] == [(71, 81)]
