"""The whole warehouse in the session's catalog, readable by schema and name.

The staged tables and the three facts become views, which store no rows and
show later changes of the raw tables at once.  The marts become tables over
their published files: each new build is written elsewhere first, then the
tables are pointed to it, so a build that stops leaves the old ones readable.

With a metastore (``enableHiveSupport()``) views and tables outlive the
session; without one they last as long as it does.  A stored view has to be
SQL text, so the views restate the staging and fact operators; tests hold the
two forms to equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.plans.build import MART_LAYER, build_marts
from cohortlens.plans.warehouse import MART_TABLES, Warehouse
from cohortlens.sources.publish import published_path
from cohortlens.sources.raw import table_path
from cohortlens.sources.schemas import RAW_TABLES

STAGING, INTERMEDIATE, MART = "staging", "intermediate", "mart"

STAGING_VIEWS: dict[str, str] = {
    "stg_customers": """
SELECT CAST(customer_id AS STRING) AS customer_id, CAST(customer_unique_id AS STRING) AS customer_unique_id,
       CAST(customer_zip_code_prefix AS STRING) AS customer_zip_code_prefix,
       lower(trim(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state
FROM {raw_customers}""",
    "stg_orders": """
SELECT CAST(order_id AS STRING) AS order_id, CAST(customer_id AS STRING) AS customer_id,
       lower(trim(order_status)) AS order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP_NTZ) AS order_purchase_ts,
       CAST(order_approved_at AS TIMESTAMP_NTZ) AS order_approved_ts,
       CAST(order_delivered_carrier_date AS TIMESTAMP_NTZ) AS order_delivered_carrier_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP_NTZ) AS order_delivered_customer_ts,
       CAST(order_estimated_delivery_date AS TIMESTAMP_NTZ) AS order_estimated_delivery_ts
FROM {raw_orders}""",
    "stg_order_items": """
SELECT CAST(order_id AS STRING) AS order_id, CAST(order_item_id AS BIGINT) AS order_item_id,
       CAST(product_id AS STRING) AS product_id, CAST(seller_id AS STRING) AS seller_id,
       CAST(shipping_limit_date AS TIMESTAMP_NTZ) AS shipping_limit_at,
       CAST(price AS DECIMAL(18,2)) AS item_price, CAST(freight_value AS DECIMAL(18,2)) AS item_freight_value
FROM {raw_order_items}""",
    "stg_order_payments": """
SELECT CAST(order_id AS STRING) AS order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential,
       lower(nullif(trim(payment_type), '')) AS payment_type,
       CAST(payment_installments AS BIGINT) AS payment_installments,
       CAST(payment_value AS DECIMAL(18,2)) AS payment_value
FROM {raw_order_payments}""",
    "stg_order_reviews": """
SELECT CAST(review_id AS STRING) AS review_id, CAST(order_id AS STRING) AS order_id,
       CAST(review_score AS BIGINT) AS review_score,
       nullif(trim(review_comment_title), '') AS review_comment_title,
       nullif(trim(review_comment_message), '') AS review_comment_message,
       CAST(review_creation_date AS TIMESTAMP_NTZ) AS review_created_at,
       CAST(review_answer_timestamp AS TIMESTAMP_NTZ) AS review_answered_at
FROM {raw_order_reviews}""",
    "stg_products": """
SELECT CAST(product_id AS STRING) AS product_id,
       lower(nullif(trim(product_category_name), '')) AS product_category_name,
       CAST(product_name_lenght AS BIGINT) AS product_name_length,
       CAST(product_description_lenght AS BIGINT) AS product_description_length,
       CAST(product_photos_qty AS BIGINT) AS product_photos_qty, CAST(product_weight_g AS BIGINT) AS product_weight_g,
       CAST(product_length_cm AS BIGINT) AS product_length_cm, CAST(product_height_cm AS BIGINT) AS product_height_cm,
       CAST(product_width_cm AS BIGINT) AS product_width_cm
FROM {raw_products}""",
    "stg_sellers": """
SELECT CAST(seller_id AS STRING) AS seller_id, CAST(seller_zip_code_prefix AS STRING) AS seller_zip_code_prefix,
       lower(nullif(trim(seller_city), '')) AS seller_city, upper(nullif(trim(seller_state), '')) AS seller_state
FROM {raw_sellers}""",
    "stg_geolocation": """
WITH pairs AS (
    SELECT geolocation_zip_code_prefix AS zip, lower(nullif(trim(geolocation_city), '')) AS city,
           upper(nullif(trim(geolocation_state), '')) AS state, count(*) AS n,
           sum(geolocation_lat) AS lat, count(geolocation_lat) AS lat_n,
           sum(geolocation_lng) AS lng, count(geolocation_lng) AS lng_n
    FROM {raw_geolocation} WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1, 2, 3
),
zips AS (
    SELECT zip, min(struct(-n AS rarity, city IS NULL AS no_city, city, state IS NULL AS no_state, state)) AS usual,
           try_divide(sum(lat), CAST(sum(lat_n) AS DOUBLE)) AS lat, try_divide(sum(lng), CAST(sum(lng_n) AS DOUBLE)) AS lng,
           sum(n) AS n
    FROM pairs GROUP BY zip
)
SELECT CAST(zip AS STRING) AS zip_code_prefix, usual.city AS geolocation_city, usual.state AS geolocation_state,
       lat AS geolocation_latitude, lng AS geolocation_longitude, n AS geolocation_raw_row_count
FROM zips""",
    "stg_category_translation": """
SELECT lower(nullif(trim(C1), '')) AS product_category_name,
       lower(nullif(trim(C2), '')) AS product_category_name_english
FROM {raw_category_translation}""",
}

INTERMEDIATE_VIEWS: dict[str, str] = {
    "int_orders": """
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
       o.order_purchase_ts AS order_purchased_at, o.order_approved_ts AS order_approved_at,
       o.order_delivered_carrier_ts AS order_delivered_to_carrier_at,
       o.order_delivered_customer_ts AS order_delivered_to_customer_at,
       o.order_estimated_delivery_ts AS order_estimated_delivery_at,
       o.order_delivered_customer_ts IS NOT NULL AS is_delivered,
       CAST(datediff(o.order_delivered_customer_ts, o.order_purchase_ts) AS BIGINT) AS days_purchase_to_delivery,
       CAST(datediff(o.order_delivered_carrier_ts, o.order_purchase_ts) AS BIGINT) AS days_purchase_to_carrier,
       CAST(datediff(o.order_delivered_customer_ts, o.order_estimated_delivery_ts) AS BIGINT)
           AS days_from_estimated_delivery
FROM {staging}.stg_orders o LEFT JOIN {staging}.stg_customers c ON c.customer_id = o.customer_id""",
    # Lines and payments are stacked and summed per order, so they never multiply each other.
    "int_order_revenue": """
WITH money AS (
    SELECT order_id, sum(price) AS price, sum(freight) AS freight, sum(line) AS lines, sum(paid) AS paid
    FROM (SELECT order_id, item_price AS price, item_freight_value AS freight, 1 AS line,
                 CAST(NULL AS DECIMAL(18,2)) AS paid FROM {staging}.stg_order_items
          UNION ALL
          SELECT order_id, NULL, NULL, 0, payment_value FROM {staging}.stg_order_payments)
    GROUP BY order_id
),
filled AS (
    SELECT o.order_id, CAST(coalesce(m.price, 0) AS DECIMAL(28,2)) AS price,
           CAST(coalesce(m.freight, 0) AS DECIMAL(28,2)) AS freight,
           CAST(coalesce(m.paid, 0) AS DECIMAL(28,2)) AS paid, CAST(coalesce(m.lines, 0) AS BIGINT) AS lines
    FROM {staging}.stg_orders o
    LEFT JOIN {staging}.stg_customers c ON c.customer_id = o.customer_id
    LEFT JOIN money m ON m.order_id = o.order_id
)
SELECT order_id, price AS items_subtotal, freight AS freight_total, CAST(price + freight AS DECIMAL(29,2)) AS order_gmv,
       paid AS payment_total, lines AS item_count, CAST(paid - price - freight AS DECIMAL(30,2)) AS payment_minus_gmv
FROM filled""",
    # An order landed k times has k rows here and k revenue rows: each counts with every other.
    "int_customer_orders": """
WITH money AS (
    SELECT order_id, count(*) AS landings, max(order_gmv) AS gmv, max(payment_total) AS paid
    FROM {intermediate}.int_order_revenue GROUP BY order_id
),
people AS (
    SELECT o.customer_unique_id, min(o.order_purchased_at) AS first_at, max(o.order_purchased_at) AS last_at,
           sum(m.landings) AS orders, sum(if(o.is_delivered, m.landings, 0)) AS delivered,
           sum(m.landings * m.gmv) AS gmv, sum(m.landings * m.paid) AS paid
    FROM {intermediate}.int_orders o JOIN money m ON m.order_id <=> o.order_id
    WHERE o.customer_unique_id IS NOT NULL GROUP BY o.customer_unique_id
)
SELECT customer_unique_id, first_at AS first_order_at, last_at AS last_order_at, CAST(orders AS BIGINT) AS order_count,
       CAST(delivered AS BIGINT) AS delivered_order_count, CAST(gmv AS DECIMAL(38,2)) AS lifetime_gmv,
       CAST(paid AS DECIMAL(38,2)) AS lifetime_payments,
       CAST(datediff(last_at, first_at) + 1 AS BIGINT) AS customer_active_days
FROM people""",
}

CATALOG_SCHEMA = StructType([
    StructField("schema_name", StringType(), False),
    StructField("model", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("row_count", LongType(), False),
])


def _quoted(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def create_views(spark: SparkSession, raw_dir: str) -> None:
    """Create or replace the twelve views over the raw tables of ``raw_dir``."""
    names = {t: f"parquet.{_quoted(table_path(raw_dir, t))}" for t in RAW_TABLES}
    names |= {"staging": STAGING, "intermediate": INTERMEDIATE}
    for schema, views in ((STAGING, STAGING_VIEWS), (INTERMEDIATE, INTERMEDIATE_VIEWS)):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        for name, text in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {text.format(**names)}")


def link_marts(spark: SparkSession, root: str) -> None:
    """Point the mart tables of the catalog to the latest published build.

    An existing table changes place in one step; its name is never missing.
    Only a table whose columns have changed is made anew.  Its files stay."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {MART}")
    paths = {name: published_path(spark, root, name, MART_LAYER) for name in MART_TABLES}
    for name, path in paths.items():
        table = f"{MART}.{name}"
        place = "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if spark.catalog.tableExists(table):
            if [(f.name, f.dataType) for f in spark.table(table).schema] == [
                    (f.name, f.dataType) for f in spark.read.parquet(path).schema]:
                spark.sql(f"ALTER TABLE {table} SET LOCATION {place}")
                spark.catalog.refreshTable(table)
                continue
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION {place}")


def catalog_contents(spark: SparkSession) -> DataFrame:
    """One row per model: its schema, name, kind and the rows found on reading it by name."""
    models = [(STAGING, m, "view") for m in STAGING_VIEWS] + [(INTERMEDIATE, m, "view") for m in INTERMEDIATE_VIEWS]
    models += [(MART, m, "table") for m in MART_TABLES]
    rows = [(schema, model, kind, spark.table(f"{schema}.{model}").count()) for schema, model, kind in models]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def publish_warehouse(wh: Warehouse, raw_dir: str, root: str) -> DataFrame:
    """Publish views and marts of ``raw_dir``, replacing those of earlier runs,
    and list them as :func:`catalog_contents` does."""
    create_views(wh.spark, raw_dir)
    build_marts(wh, root)
    link_marts(wh.spark, root)
    return catalog_contents(wh.spark)
