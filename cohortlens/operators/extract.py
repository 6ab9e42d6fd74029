"""Some people with everything that belongs to their orders."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_TABLES = ("raw_order_items", "raw_order_payments", "raw_order_reviews")


def _matching(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among ``keys`` (one column), unchanged."""
    keys = keys.toDF("_key").distinct()
    return rows.join(keys, F.col(column) == F.col("_key"), "left_semi")


def people_extract(raw: Mapping[str, DataFrame], chosen: Column,
                   keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The part of the nine raw tables that belongs to the people for whom
    ``chosen``, a condition on raw_customers, holds.

    Rows stay as landed, repeats included.  An order comes with all its landings,
    lines, payments and reviews, and with every customer row that it names, so
    each chosen person's facts are those of the whole tables.  ``keep(table, rows)``
    stores a table and returns it as stored; later tables are matched to it.
    """
    customers, orders = raw["raw_customers"], raw["raw_orders"]
    own = _matching(orders, "customer_id", customers.where(chosen).select("customer_id")).select("order_id")
    out = {"raw_orders": keep("raw_orders", _matching(orders, "order_id", own))}
    ids = customers.where(chosen).select("customer_id").union(out["raw_orders"].select("customer_id"))
    out["raw_customers"] = keep("raw_customers", _matching(customers, "customer_id", ids))
    for table in ORDER_TABLES:
        out[table] = keep(table, _matching(raw[table], "order_id", out["raw_orders"].select("order_id")))
    for table, key in (("raw_products", "product_id"), ("raw_sellers", "seller_id")):
        out[table] = keep(table, _matching(raw[table], key, out["raw_order_items"].select(key)))
    zips = (out["raw_customers"].select("customer_zip_code_prefix")
            .union(out["raw_sellers"].select("seller_zip_code_prefix")))
    out["raw_geolocation"] = keep("raw_geolocation",
                                  _matching(raw["raw_geolocation"], "geolocation_zip_code_prefix", zips))
    out["raw_category_translation"] = keep("raw_category_translation", raw["raw_category_translation"])
    return out
