"""Zip-centroid enrichment and seller-to-customer distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, as a built-in expression."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Rounding can lift `a` above 1; `least` would turn an unknown distance into the longest one.
    return F.lit(2 * radius) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))


def customer_geo_enrichment(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every staged customer row with its zip's centroid and usual city and
    state; NULL when the zip (compared exactly) has no samples."""
    g = geolocation.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("geolocation_latitude").alias("latitude"), F.col("geolocation_longitude").alias("longitude"),
        F.col("geolocation_city").alias("geo_city"), F.col("geolocation_state").alias("geo_state"))
    return customers.join(g, on="customer_zip_code_prefix", how="left").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "latitude", "longitude", "geo_city", "geo_state")


def seller_customer_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                             geolocation: DataFrame) -> DataFrame:
    """Distance between seller and customer zip centroids for every distinct
    (order, seller) pair on lines of known orders.

    Pairs are deduplicated before any lookup, so a hot seller costs one row
    per order; each order's customer zips are resolved once per order."""
    known = orders.select("order_id").distinct()
    pairs = items.select("order_id", "seller_id").distinct().join(known, "order_id", "left_semi")
    order_zip = (orders.select("order_id", "customer_id").distinct()
                 .join(customers.select("customer_id", "customer_zip_code_prefix").distinct(), "customer_id", "left")
                 .select("order_id", "customer_zip_code_prefix").distinct())
    seller_zip = sellers.select("seller_id", "seller_zip_code_prefix")
    centroid = geolocation.select("zip_code_prefix", "geolocation_latitude", "geolocation_longitude")
    c = centroid.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                        F.col("geolocation_latitude").alias("c_lat"), F.col("geolocation_longitude").alias("c_lng"))
    s = centroid.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                        F.col("geolocation_latitude").alias("s_lat"), F.col("geolocation_longitude").alias("s_lng"))
    j = (pairs.join(order_zip, "order_id", "left").join(seller_zip, "seller_id", "left")
         .join(c, "customer_zip_code_prefix", "left").join(s, "seller_zip_code_prefix", "left"))
    return j.select("order_id", "seller_id", "customer_zip_code_prefix", "seller_zip_code_prefix",
                    haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"))
