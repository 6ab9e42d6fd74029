"""A small hand-made raw data set that exercises the lifecycle rules.

All rows are made up for the tests.  People: c1 and c2 are one person (A);
E never orders; o7's customer is missing, yet it sets the as-of time; B sits
at exactly 90 days and C at 89; A is absent from February to May.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.raw import RawTables
from cohortlens.sources.schemas import RAW_SCHEMAS


def ts(s: str | None) -> datetime | None:
    return None if s is None else datetime.fromisoformat(s)


def d(s: str | None) -> Decimal | None:
    return None if s is None else Decimal(s)


LOADED = ts("2018-07-01 00:00:00")

CUSTOMERS = [
    ("c1", "A", "01001", " São Paulo ", " sp"),
    ("c2", "A", "01001", "são paulo", "SP"),
    ("c3", "B", "02002", "  ", "rj"),
    ("c4", "C", "02002", "rio", "RJ"),
    ("c5", "D", "03003", "recife", "PE"),
    ("c6", "D", "03003", "recife", "PE"),
    ("c7", "E", "03003", "recife", "PE"),
]

ORDERS = [
    ("o1", "c1", " Delivered ", "2018-01-31 23:59:00", "2018-02-01 00:00:00", "2018-02-01 00:01:00", "2018-02-05 10:00:00", "2018-02-10 00:00:00"),
    ("o2", "c2", "shipped", "2018-06-15 12:00:00", "2018-06-15 13:00:00", "2018-06-17 09:00:00", None, "2018-06-30 00:00:00"),
    ("o3", "c3", "delivered", "2018-04-01 23:59:00", "2018-04-02 08:00:00", "2018-04-04 09:00:00", "2018-04-20 10:00:00", "2018-04-15 00:00:00"),
    ("o4", "c4", "delivered", "2018-04-02 00:00:00", "2018-04-02 01:00:00", "2018-04-03 09:00:00", None, "2018-04-16 00:00:00"),
    ("o5", "c5", "canceled", "2018-01-10 08:00:00", None, None, None, "2018-01-25 00:00:00"),
    ("o6", "c6", "invoiced", "2018-01-20 07:00:00", "2018-01-20 08:00:00", None, None, "2018-02-04 00:00:00"),
    ("o7", "cX", "created", "2018-06-30 00:01:00", None, None, None, "2018-07-15 00:00:00"),
]

ITEMS = [
    ("o1", 1, "p1", "s1", "2018-02-03 00:00:00", "100.00", "10.00"),
    ("o1", 2, "p2", "s1", "2018-02-03 00:00:00", "50.00", "5.00"),
    ("o2", 1, "p1", "s1", "2018-06-18 00:00:00", "20.00", "2.00"),
    ("o3", 1, "p1", "s1", "2018-04-05 00:00:00", "200.00", "20.00"),
    ("o4", 1, "p2", "s1", "2018-04-05 00:00:00", "30.00", "3.00"),
    ("o6", 1, "p2", "s1", "2018-01-23 00:00:00", "40.00", "4.00"),
    ("o7", 1, "p1", "s1", "2018-07-03 00:00:00", "9.00", "1.00"),
]

PAYMENTS = [
    ("o1", 1, " Credit_Card ", 3, "100.00"),
    ("o1", 2, "voucher", 1, "65.00"),
    ("o2", 1, "boleto", 1, "23.00"),
    ("o3", 1, "credit_card", 10, "225.00"),
    ("o4", 1, "debit_card", 1, "33.00"),
    ("o5", 1, "voucher", 1, "15.00"),
    ("o7", 1, "boleto", 1, "10.00"),
]

REVIEWS = [
    ("r1", "o1", 5, " Ótimo ", 'Chegou cedo, "perfeito"\nrecomendo', "2018-02-06 00:00:00", "2018-02-07 10:00:00"),
    ("r1", "o2", None, "  ", None, "2018-06-20 00:00:00", None),
    ("r2", "o3", 6, None, "atrasou", "2018-04-21 00:00:00", "2018-04-22 10:00:00"),
]

PRODUCTS = [
    ("p1", " Brinquedos ", 40, 300, 2, 500, 20, 10, 15),
    ("p2", "  ", None, None, None, None, None, None, None),
]

SELLERS = [("s1", "01001", " Campinas ", " sp"), ("s2", "02002", "  ", "rj")]

GEOLOCATION = [
    ("01001", -23.0, -46.0, " São Paulo ", "sp"),
    ("01001", -24.0, -47.0, "são paulo", "SP"),
    ("01001", None, -48.0, "osasco", "SP"),
    ("02002", -22.0, -43.0, "  ", "RJ"),
    ("02002", -23.0, -44.0, "rio", "RJ"),
    ("03003", -8.0, -34.0, "recife", "AL"),
    ("03003", -9.0, -35.0, "olinda", "PE"),
    (None, 0.0, 0.0, "nowhere", "XX"),
]

TRANSLATION = [(" Brinquedos ", " Toys "), ("livros", "  ")]


def raw_rows() -> dict[str, list[tuple]]:
    return {
        "raw_customers": CUSTOMERS,
        "raw_orders": [(*r[:3], *map(ts, r[3:]), LOADED) for r in ORDERS],
        "raw_order_items": [(r[0], r[1], r[2], r[3], ts(r[4]), d(r[5]), d(r[6]), LOADED) for r in ITEMS],
        "raw_order_payments": [(r[0], r[1], r[2], r[3], d(r[4]), LOADED) for r in PAYMENTS],
        "raw_order_reviews": [(*r[:5], ts(r[5]), ts(r[6]), LOADED) for r in REVIEWS],
        "raw_products": PRODUCTS,
        "raw_sellers": SELLERS,
        "raw_geolocation": GEOLOCATION,
        "raw_category_translation": TRANSLATION,
    }


def raw_frames(spark: SparkSession, overrides: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    rows = raw_rows()
    rows.update(overrides or {})
    return {t: spark.createDataFrame(r, RAW_SCHEMAS[t]) for t, r in rows.items()}


def raw_tables(spark: SparkSession, overrides: dict[str, list[tuple]] | None = None) -> RawTables:
    return RawTables.from_frames(spark, raw_frames(spark, overrides))


def write_raw(spark: SparkSession, location: str, overrides: dict[str, list[tuple]] | None = None) -> str:
    for t, df in raw_frames(spark, overrides).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{location}/{t}.parquet")
    return location
