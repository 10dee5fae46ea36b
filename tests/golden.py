"""A small hand-worked snapshot: cars 1 to 9 (car 9 has no profile), dealers 1 to 5,
services 1 to 3 and one buyer. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from forecourt.schema import TABLES

UTC = dt.timezone.utc
STAMP = dt.datetime(2024, 1, 1, tzinfo=UTC)

PROFILE_ROWS = [
    # car_id, model, bodywork, price
    (1, "A", "sedan", D("100.00")), (2, "A", "sedan", D("100.00")), (3, "A", "suv", D("200.00")),
    (4, "A", "suv", D("400.01")), (5, "B", None, D("50.00")), (6, None, "suv", D("1000.00")),
    (7, "Z", "coupe", D("0.00")), (8, "Z", "coupe", D("0.00")),
]

SALE_ROWS = [
    # car_id, dealer_id, sale_price, sold_at
    (1, 1, D("100.00"), dt.datetime(2024, 1, 31, 23, 30, tzinfo=UTC)),
    (2, 1, D("200.00"), dt.datetime(2024, 2, 1, 0, 0, tzinfo=UTC)),
    (3, 2, D("300.00"), dt.datetime(2024, 2, 15, 12, 0, tzinfo=UTC)),
    (5, 3, D("50.00"), dt.datetime(2024, 4, 10, 12, 0, tzinfo=UTC)),
    (7, 4, D("0.00"), dt.datetime(2024, 4, 11, 12, 0, tzinfo=UTC)),
]


def vin(i: int) -> str:
    return f"TST{i:014d}"


def snapshot(spark) -> dict:
    def df(name, rows):
        return spark.createDataFrame(rows, TABLES[name].schema)

    cars = [(i, vin(i), f"{i:015d}") for i in range(1, 10)]
    profiles = [(c, m, dt.date(2020, 1, c), "new", "red", b, p, "manual", "petrol", 1600, STAMP, STAMP)
                for c, m, b, p in PROFILE_ROWS]
    dealers = [(i, f"Dealer {i}", f"{i} Main Street", f"+1555000000{i}", f"d{i}@example.com") for i in range(1, 6)]
    listings = [(1, 1), (2, 1), (9, 1), (1, 2), (4, 2)]
    services = [(i, f"Service {i}") for i in range(1, 4)]
    car_services = [(1, 1, STAMP), (2, 1, STAMP), (1, 2, STAMP)]
    buyers = [(1, "Ann", "Example", "ann@example.com", "+15550001111", STAMP, STAMP)]
    sales = [(100 + i, c, 1, d, p, t) for i, (c, d, p, t) in enumerate(SALE_ROWS)]
    return {
        "cars": df("cars", cars), "profiles": df("profiles", profiles), "dealers": df("dealers", dealers),
        "listings": df("listings", listings), "services": df("services", services),
        "car_services": df("car_services", car_services), "buyers": df("buyers", buyers),
        "car_sales": df("car_sales", sales),
    }
