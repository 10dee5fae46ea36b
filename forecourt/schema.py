"""Declared model of the dealership tables.

Each table has an explicit Spark schema, a primary key, the required
columns, length limits, text patterns, not-blank rules, value ranges, unique
keys and references to parent tables. The data-quality operators, the change
operators and the typed readers all take their rules from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
REVENUE = T.DecimalType(22, 2)

# Enum labels in declaration order; matching is exact and case-sensitive.
TRANSMISSION_TYPES = ("automatic", "manual", "robot", "DSG")
ENGINE_TYPES = ("petrol", "diesel", "hybrid", "electric")
CATEGORY_TYPES = ("new", "used")
BODY_TYPES = ("coupe", "wagon", "sedan", "suv", "hatchback", "convertible")

# Known media type codes: 1 photo, 2 video, 3 panorama, 4 document, 5 brochure.
MEDIA_TYPE_CODES = (1, 2, 3, 4, 5)

# Text formats, anchored on the whole value (\A and \z also refuse a trailing newline).
VIN_PATTERN = r"\A[A-HJ-NPR-Z0-9]{17}\z"
PTS_PATTERN = r"\A[0-9]{15}\z"
PHONE_PATTERN = r"\A\+[1-9][0-9]{7,14}\z"
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


LONG, INT, STR, DATE, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()

PROFILE_VALUE_COLUMNS = ("model", "date_of_production", "category", "color", "bodywork", "price",
                         "transmission", "engine", "engine_volume")


@dataclass(frozen=True)
class Reference:
    """A foreign key: child columns must match a row of the parent's columns."""

    rule: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "cascade"  # or "restrict"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    patterns: dict[str, tuple[str, str]] = field(default_factory=dict)  # rule -> (column, regex)
    not_blank: dict[str, str] = field(default_factory=dict)  # rule -> column
    enums: dict[str, tuple[str, tuple[str, ...]]] = field(default_factory=dict)  # rule -> (column, labels)
    ranges: dict[str, tuple[str, str, object]] = field(default_factory=dict)  # rule -> (column, op, bound)
    unique: dict[str, tuple[str, ...]] = field(default_factory=dict)  # rule -> columns
    references: tuple[Reference, ...] = ()
    allowed_values: dict[str, tuple[str, tuple]] = field(default_factory=dict)  # rule -> (column, values)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def pk_rule(self) -> str:
        return f"pk_{self.name}"


CARS = TableSpec(
    "cars",
    T.StructType([_f("id", LONG), _f("vin", STR), _f("pts", STR)]),
    key=("id",),
    required=("id", "vin", "pts"),
    lengths={"vin": 17, "pts": 15},
    patterns={"chk_cars_vin": ("vin", VIN_PATTERN), "chk_cars_pts": ("pts", PTS_PATTERN)},
    unique={"unique_vin": ("vin",), "unique_pts": ("pts",)},
)

PROFILES = TableSpec(
    "profiles",
    T.StructType([
        _f("car_id", LONG), _f("model", STR), _f("date_of_production", DATE), _f("category", STR),
        _f("color", STR), _f("bodywork", STR), _f("price", MONEY), _f("transmission", STR),
        _f("engine", STR), _f("engine_volume", INT), _f("created_at", TS), _f("updated_at", TS),
    ]),
    key=("car_id",),
    required=("car_id", "price", "created_at", "updated_at"),
    lengths={"model": 100, "color": 100},
    not_blank={"chk_profiles_model": "model"},
    enums={
        "enum_transmission_type": ("transmission", TRANSMISSION_TYPES),
        "enum_engine_type": ("engine", ENGINE_TYPES),
        "enum_category_type": ("category", CATEGORY_TYPES),
        "enum_body_type": ("bodywork", BODY_TYPES),
    },
    ranges={
        "chk_profiles_price": ("price", ">=", 0),
        "chk_profiles_engine_volume": ("engine_volume", ">", 0),
    },
    references=(Reference("fk_profiles_car", ("car_id",), "cars", ("id",), "restrict"),),
)

DEALERS = TableSpec(
    "dealers",
    T.StructType([
        _f("dealer_id", LONG), _f("dealer_name", STR), _f("dealer_showroom_address", STR),
        _f("dealer_phone", STR), _f("dealer_email", STR),
    ]),
    key=("dealer_id",),
    required=("dealer_id", "dealer_name", "dealer_showroom_address", "dealer_phone", "dealer_email"),
    lengths={"dealer_name": 50, "dealer_showroom_address": 100, "dealer_phone": 16, "dealer_email": 100},
    patterns={"chk_dealers_phone": ("dealer_phone", PHONE_PATTERN),
              "chk_dealers_email": ("dealer_email", EMAIL_PATTERN)},
    not_blank={"chk_dealers_name": "dealer_name",
               "chk_dealers_showroom_address": "dealer_showroom_address"},
    unique={"unique_dealer_name": ("dealer_name",)},
)

LISTINGS = TableSpec(
    "listings",
    T.StructType([_f("car_id", LONG), _f("dealer_id", LONG)]),
    key=("car_id", "dealer_id"),
    required=("car_id", "dealer_id"),
    references=(
        Reference("fk_cars_dealers_car", ("car_id",), "cars", ("id",)),
        Reference("fk_cars_dealers_dealer", ("dealer_id",), "dealers", ("dealer_id",)),
    ),
)

SERVICES = TableSpec(
    "services",
    T.StructType([_f("id", LONG), _f("service_name", STR)]),
    key=("id",),
    required=("id", "service_name"),
    lengths={"service_name": 255},
    not_blank={"chk_services_service_name": "service_name"},
    unique={"unique_service_name": ("service_name",)},
)

CAR_SERVICES = TableSpec(
    "car_services",
    T.StructType([_f("car_id", LONG), _f("service_id", LONG), _f("created_at", TS)]),
    key=("car_id", "service_id"),
    required=("car_id", "service_id", "created_at"),
    references=(
        Reference("fk_cars_services_car", ("car_id",), "cars", ("id",)),
        Reference("fk_cars_services_service", ("service_id",), "services", ("id",)),
    ),
)

BUYERS = TableSpec(
    "buyers",
    T.StructType([
        _f("id", LONG), _f("firstname", STR), _f("lastname", STR), _f("email", STR), _f("phone", STR),
        _f("created_at", TS), _f("updated_at", TS),
    ]),
    key=("id",),
    required=("id", "firstname", "lastname", "phone", "created_at", "updated_at"),
    lengths={"firstname": 50, "lastname": 50, "email": 120, "phone": 16},
    patterns={"chk_clients_phone": ("phone", PHONE_PATTERN)},
    not_blank={"chk_clients_firstname": "firstname", "chk_clients_lastname": "lastname"},
)

CAR_SALES = TableSpec(
    "car_sales",
    T.StructType([
        _f("id", LONG), _f("car_id", LONG), _f("client_id", LONG), _f("dealer_id", LONG),
        _f("sale_price", MONEY), _f("sold_at", TS),
    ]),
    key=("id",),
    required=("id", "car_id", "client_id", "dealer_id", "sale_price", "sold_at"),
    ranges={"chk_sales_price": ("sale_price", ">=", 0)},
    unique={"uq_sales_car": ("car_id",)},
    references=(
        Reference("fk_sales_car", ("car_id",), "cars", ("id",), "restrict"),
        Reference("fk_sales_client", ("client_id",), "buyers", ("id",), "restrict"),
        Reference("fk_sales_dealer", ("dealer_id",), "dealers", ("dealer_id",), "restrict"),
    ),
)

MEDIA = TableSpec(
    "media",
    T.StructType([
        _f("id", LONG), _f("media_type_id", LONG), _f("car_id", LONG), _f("storage_key", STR),
        _f("filename", STR), _f("created_at", TS), _f("updated_at", TS),
    ]),
    key=("id",),
    required=("id", "media_type_id", "car_id", "storage_key", "created_at", "updated_at"),
    not_blank={"chk_media_storage_key": "storage_key"},
    references=(Reference("fk_media_car", ("car_id",), "cars", ("id",)),),
    allowed_values={"fk_media_type": ("media_type_id", MEDIA_TYPE_CODES)},
)

PHOTO_ALBUMS = TableSpec(
    "photo_albums",
    T.StructType([_f("id", LONG), _f("name", STR), _f("car_id", LONG)]),
    key=("id",),
    required=("id", "name", "car_id"),
    lengths={"name": 255},
    not_blank={"chk_photo_albums_name": "name"},
    references=(Reference("fk_photo_albums_car", ("car_id",), "cars", ("id",)),),
)

ALBUM_MEDIA = TableSpec(
    "album_media",
    T.StructType([_f("album_id", LONG), _f("car_id", LONG), _f("media_id", LONG)]),
    key=("album_id", "media_id"),
    required=("album_id", "car_id", "media_id"),
    references=(
        Reference("fk_album_media_album", ("album_id", "car_id"), "photo_albums", ("id", "car_id")),
        Reference("fk_album_media_media", ("media_id", "car_id"), "media", ("id", "car_id")),
    ),
)

PROFILE_FEED = TableSpec(
    "profile_feed",
    T.StructType([
        _f("feed_id", LONG), _f("car_id", LONG), _f("op", STR), _f("changed_at", TS), _f("received_at", TS),
        _f("set_columns", T.ArrayType(STR, True)),
    ] + [_f(c, STR) for c in PROFILE_VALUE_COLUMNS]),
    key=("feed_id",),
    required=("feed_id", "changed_at", "received_at", "set_columns"),
)

LISTING_TIMES = TableSpec(
    "listing_times",
    T.StructType([_f("car_id", LONG), _f("dealer_id", LONG), _f("listed_at", TS)]),
    key=("car_id", "dealer_id", "listed_at"),
    required=("car_id", "dealer_id"),
)

# Parents before children: the order for loading, validating and quarantining.
MODEL_TABLES = (CARS, DEALERS, SERVICES, BUYERS, PROFILES, LISTINGS, CAR_SERVICES, CAR_SALES, MEDIA,
                PHOTO_ALBUMS, ALBUM_MEDIA)
TABLES = {t.name: t for t in MODEL_TABLES + (PROFILE_FEED, LISTING_TIMES)}


def spec(name: str) -> TableSpec:
    return TABLES[name]


def children_of(parent: str) -> list[tuple[TableSpec, Reference]]:
    """Every (child table, reference) pair that points at ``parent``."""
    return [(t, r) for t in MODEL_TABLES for r in t.references if r.parent == parent]
