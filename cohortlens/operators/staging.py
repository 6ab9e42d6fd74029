"""Staging: type, rename and clean each raw table.

Every function maps one raw DataFrame to its staged form.  Only
``stage_geolocation`` changes the number of rows; everything else is a narrow
projection that stays inside one whole-stage-codegen span next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import clean_lower, clean_text, clean_upper, strip_spaces


def stage_customers(raw: DataFrame) -> DataFrame:
    """Keys and zip prefixes unchanged; city lower-cased and state upper-cased
    after stripping spaces.  A blank city or state stays '' here."""
    return raw.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("customer_unique_id").cast("string").alias("customer_unique_id"),
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        F.lower(strip_spaces("customer_city")).alias("customer_city"),
        F.upper(strip_spaces("customer_state")).alias("customer_state"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Status lower-cased and stripped (blank stays ''); the five times renamed."""
    return raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.lower(strip_spaces("order_status")).alias("order_status"),
        F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("order_purchase_ts"),
        F.col("order_approved_at").cast("timestamp_ntz").alias("order_approved_ts"),
        F.col("order_delivered_carrier_date").cast("timestamp_ntz").alias("order_delivered_carrier_ts"),
        F.col("order_delivered_customer_date").cast("timestamp_ntz").alias("order_delivered_customer_ts"),
        F.col("order_estimated_delivery_date").cast("timestamp_ntz").alias("order_estimated_delivery_ts"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("order_item_id").cast("long").alias("order_item_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("seller_id").cast("string").alias("seller_id"),
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_at"),
        F.col("price").cast("decimal(18,2)").alias("item_price"),
        F.col("freight_value").cast("decimal(18,2)").alias("item_freight_value"),
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("payment_sequential").cast("long").alias("payment_sequential"),
        clean_lower("payment_type").alias("payment_type"),
        F.col("payment_installments").cast("long").alias("payment_installments"),
        F.col("payment_value").cast("decimal(18,2)").alias("payment_value"),
    )


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """Comment text is cleaned but keeps its case, accents and inner white space."""
    return raw.select(
        F.col("review_id").cast("string").alias("review_id"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("review_score").cast("long").alias("review_score"),
        clean_text("review_comment_title").alias("review_comment_title"),
        clean_text("review_comment_message").alias("review_comment_message"),
        F.col("review_creation_date").cast("timestamp_ntz").alias("review_created_at"),
        F.col("review_answer_timestamp").cast("timestamp_ntz").alias("review_answered_at"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Category cleaned and lower-cased; the misspelt length columns renamed."""
    return raw.select(
        F.col("product_id").cast("string").alias("product_id"),
        clean_lower("product_category_name").alias("product_category_name"),
        F.col("product_name_lenght").cast("long").alias("product_name_length"),
        F.col("product_description_lenght").cast("long").alias("product_description_length"),
        F.col("product_photos_qty").cast("long").alias("product_photos_qty"),
        F.col("product_weight_g").cast("long").alias("product_weight_g"),
        F.col("product_length_cm").cast("long").alias("product_length_cm"),
        F.col("product_height_cm").cast("long").alias("product_height_cm"),
        F.col("product_width_cm").cast("long").alias("product_width_cm"),
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("seller_id").cast("string").alias("seller_id"),
        F.col("seller_zip_code_prefix").cast("string").alias("seller_zip_code_prefix"),
        clean_lower("seller_city").alias("seller_city"),
        clean_upper("seller_state").alias("seller_state"),
    )


def stage_category_translation(raw: DataFrame) -> DataFrame:
    """Names the two positional columns; nothing is filtered, so a header line
    that was loaded as data stays a row."""
    return raw.select(
        clean_lower("C1").alias("product_category_name"),
        clean_lower("C2").alias("product_category_name_english"),
    )


def stage_geolocation(raw: DataFrame) -> DataFrame:
    """One row per zip prefix: the most frequent cleaned (city, state) pair and
    the mean coordinates over all of the zip's rows.

    Popular zips hold thousands of samples, and a single zip may hold a large
    share of all rows, so the zip is never the first shuffle key.  The first
    aggregation groups by (zip, city, state) with map-side partial
    aggregation, which collapses a hot zip to one row per distinct pair before
    anything moves; it also carries coordinate sums and counts.  The second
    aggregation then works on that small pair table and picks the winning pair
    with a single ``min`` over an ordering struct: highest count, then city,
    then state, NULL after every value, strings compared by code point.
    """
    samples = raw.filter(F.col("geolocation_zip_code_prefix").isNotNull()).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        clean_lower("geolocation_city").alias("city"),
        clean_upper("geolocation_state").alias("state"),
        F.col("geolocation_lat").cast("double").alias("lat"),
        F.col("geolocation_lng").cast("double").alias("lng"),
    )
    pairs = samples.groupBy("zip_code_prefix", "city", "state").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lat").alias("lat_sum"),
        F.count("lat").alias("lat_n"),
        F.sum("lng").alias("lng_sum"),
        F.count("lng").alias("lng_n"),
    )
    ranked = pairs.groupBy("zip_code_prefix").agg(
        F.min(
            F.struct(
                (-F.col("n")).alias("neg_n"),
                F.col("city").isNull().alias("city_missing"),
                F.col("city").alias("city"),
                F.col("state").isNull().alias("state_missing"),
                F.col("state").alias("state"),
            )
        ).alias("best"),
        F.try_divide(F.sum("lat_sum"), F.sum("lat_n").cast("double")).alias("geolocation_latitude"),
        F.try_divide(F.sum("lng_sum"), F.sum("lng_n").cast("double")).alias("geolocation_longitude"),
        F.sum("n").cast("long").alias("geolocation_raw_row_count"),
    )
    return ranked.select(
        F.col("zip_code_prefix").cast("string").alias("zip_code_prefix"),
        F.col("best.city").alias("geolocation_city"),
        F.col("best.state").alias("geolocation_state"),
        F.col("geolocation_latitude").cast("double").alias("geolocation_latitude"),
        F.col("geolocation_longitude").cast("double").alias("geolocation_longitude"),
        F.col("geolocation_raw_row_count"),
    )


STAGERS = {
    "stg_customers": ("raw_customers", stage_customers),
    "stg_orders": ("raw_orders", stage_orders),
    "stg_order_items": ("raw_order_items", stage_order_items),
    "stg_order_payments": ("raw_order_payments", stage_order_payments),
    "stg_order_reviews": ("raw_order_reviews", stage_order_reviews),
    "stg_products": ("raw_products", stage_products),
    "stg_sellers": ("raw_sellers", stage_sellers),
    "stg_geolocation": ("raw_geolocation", stage_geolocation),
    "stg_category_translation": ("raw_category_translation", stage_category_translation),
}
