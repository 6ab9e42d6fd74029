"""Typed schemas of the nine raw order-data exports.

Every field is nullable: keys are checked after loading, not enforced while
reading.  Ids and zip prefixes are text so that leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, TS, MONEY = StringType(), LongType(), DoubleType(), TimestampNTZType(), DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS), ("loaded_at", TS),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY), ("loaded_at", TS),
    ),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", MONEY), ("loaded_at", TS),
    ),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS), ("loaded_at", TS),
    ),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
    ),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "raw_category_translation": _schema(("C1", S), ("C2", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables a load cannot do without; the other two are skipped when absent.
REQUIRED_TABLES: tuple[str, ...] = (
    "raw_customers", "raw_orders", "raw_order_items", "raw_order_payments",
    "raw_order_reviews", "raw_products", "raw_sellers",
)
OPTIONAL_TABLES: tuple[str, ...] = ("raw_geolocation", "raw_category_translation")

# Natural key of each raw table, used by the duplicate-key report.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_order_reviews": ("review_id",),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
    "raw_category_translation": ("C1",),
}
