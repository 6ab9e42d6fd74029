"""Reference SQL for the warehouse, written for DuckDB over the raw tables
registered as views under their own names (raw_orders, raw_customers, ...).

Each constant computes the result of the job of the same name by the most
literal route: every lifecycle row is joined to every revenue row of its
order, geolocation pairs are ranked with ``row_number``, and so on.  Tests
run these statements against the same Parquet files and compare them with
the Spark jobs, so the Spark plans' shortcuts (weighted pair counts, a
``min`` over an ordering struct) are checked against the plain definitions.
"""

from __future__ import annotations

STAGING_CTES = """
stg_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           lower(trim(customer_city, ' ')) AS customer_city,
           upper(trim(customer_state, ' ')) AS customer_state
    FROM raw_customers
),
stg_orders AS (
    SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
           order_purchase_timestamp AS order_purchase_ts,
           order_approved_at AS order_approved_ts,
           order_delivered_carrier_date AS order_delivered_carrier_ts,
           order_delivered_customer_date AS order_delivered_customer_ts,
           order_estimated_delivery_date AS order_estimated_delivery_ts
    FROM raw_orders
),
stg_order_items AS (
    SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
           shipping_limit_date AS shipping_limit_at,
           CAST(price AS DECIMAL(18,2)) AS item_price,
           CAST(freight_value AS DECIMAL(18,2)) AS item_freight_value
    FROM raw_order_items
),
stg_order_payments AS (
    SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential,
           lower(nullif(trim(payment_type, ' '), '')) AS payment_type,
           CAST(payment_installments AS BIGINT) AS payment_installments,
           CAST(payment_value AS DECIMAL(18,2)) AS payment_value
    FROM raw_order_payments
),
stg_order_reviews AS (
    SELECT review_id, order_id, CAST(review_score AS BIGINT) AS review_score,
           nullif(trim(review_comment_title, ' '), '') AS review_comment_title,
           nullif(trim(review_comment_message, ' '), '') AS review_comment_message,
           review_creation_date AS review_created_at,
           review_answer_timestamp AS review_answered_at
    FROM raw_order_reviews
),
stg_products AS (
    SELECT product_id, lower(nullif(trim(product_category_name, ' '), '')) AS product_category_name,
           CAST(product_name_lenght AS BIGINT) AS product_name_length,
           CAST(product_description_lenght AS BIGINT) AS product_description_length,
           CAST(product_photos_qty AS BIGINT) AS product_photos_qty,
           CAST(product_weight_g AS BIGINT) AS product_weight_g,
           CAST(product_length_cm AS BIGINT) AS product_length_cm,
           CAST(product_height_cm AS BIGINT) AS product_height_cm,
           CAST(product_width_cm AS BIGINT) AS product_width_cm
    FROM raw_products
),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix,
           lower(nullif(trim(seller_city, ' '), '')) AS seller_city,
           upper(nullif(trim(seller_state, ' '), '')) AS seller_state
    FROM raw_sellers
),
stg_category_translation AS (
    SELECT lower(nullif(trim(C1, ' '), '')) AS product_category_name,
           lower(nullif(trim(C2, ' '), '')) AS product_category_name_english
    FROM raw_category_translation
),
geo_rows AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           lower(nullif(trim(geolocation_city, ' '), '')) AS city,
           upper(nullif(trim(geolocation_state, ' '), '')) AS state,
           geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
),
geo_pairs AS (
    SELECT zip_code_prefix, city, state, count(*) AS n,
           row_number() OVER (PARTITION BY zip_code_prefix
                              ORDER BY count(*) DESC, city ASC NULLS LAST,
                                       state ASC NULLS LAST) AS rn
    FROM geo_rows GROUP BY zip_code_prefix, city, state
),
geo_means AS (
    SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng, count(*) AS n
    FROM geo_rows GROUP BY zip_code_prefix
),
stg_geolocation AS (
    SELECT m.zip_code_prefix, p.city AS geolocation_city, p.state AS geolocation_state,
           CAST(m.lat AS DOUBLE) AS geolocation_latitude, CAST(m.lng AS DOUBLE) AS geolocation_longitude,
           CAST(m.n AS BIGINT) AS geolocation_raw_row_count
    FROM geo_means m JOIN geo_pairs p ON p.zip_code_prefix = m.zip_code_prefix AND p.rn = 1
)"""

FACT_CTES = """,
int_orders AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
           o.order_purchase_ts AS order_purchased_at,
           o.order_approved_ts AS order_approved_at,
           o.order_delivered_carrier_ts AS order_delivered_to_carrier_at,
           o.order_delivered_customer_ts AS order_delivered_to_customer_at,
           o.order_estimated_delivery_ts AS order_estimated_delivery_at,
           o.order_delivered_customer_ts IS NOT NULL AS is_delivered,
           CAST(CAST(o.order_delivered_customer_ts AS DATE) - CAST(o.order_purchase_ts AS DATE) AS BIGINT) AS days_purchase_to_delivery,
           CAST(CAST(o.order_delivered_carrier_ts AS DATE) - CAST(o.order_purchase_ts AS DATE) AS BIGINT) AS days_purchase_to_carrier,
           CAST(CAST(o.order_delivered_customer_ts AS DATE) - CAST(o.order_estimated_delivery_ts AS DATE) AS BIGINT) AS days_from_estimated_delivery
    FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
),
item_sums AS (
    SELECT order_id, sum(item_price) AS s, sum(item_freight_value) AS f, count(*) AS n
    FROM stg_order_items GROUP BY order_id
),
payment_sums AS (
    SELECT order_id, sum(payment_value) AS p FROM stg_order_payments GROUP BY order_id
),
int_order_revenue AS (
    SELECT o.order_id,
           CAST(coalesce(i.s, 0) AS DECIMAL(28,2)) AS items_subtotal,
           CAST(coalesce(i.f, 0) AS DECIMAL(28,2)) AS freight_total,
           CAST(coalesce(i.s, 0) + coalesce(i.f, 0) AS DECIMAL(29,2)) AS order_gmv,
           CAST(coalesce(p.p, 0) AS DECIMAL(28,2)) AS payment_total,
           CAST(coalesce(i.n, 0) AS BIGINT) AS item_count,
           CAST(coalesce(p.p, 0) - (coalesce(i.s, 0) + coalesce(i.f, 0)) AS DECIMAL(30,2)) AS payment_minus_gmv
    FROM int_orders o
    LEFT JOIN item_sums i ON i.order_id = o.order_id
    LEFT JOIN payment_sums p ON p.order_id = o.order_id
),
person_pairs AS (
    SELECT o.*, coalesce(r.order_gmv, 0) AS order_gmv, coalesce(r.payment_total, 0) AS payment_total,
           date_trunc('month', o.order_purchased_at) AS order_month
    FROM int_orders o LEFT JOIN int_order_revenue r ON r.order_id = o.order_id
    WHERE o.customer_unique_id IS NOT NULL
),
int_customer_orders AS (
    SELECT customer_unique_id,
           min(order_purchased_at) AS first_order_at,
           max(order_purchased_at) AS last_order_at,
           CAST(count(*) AS BIGINT) AS order_count,
           CAST(sum(CASE WHEN is_delivered THEN 1 ELSE 0 END) AS BIGINT) AS delivered_order_count,
           CAST(sum(order_gmv) AS DECIMAL(38,2)) AS lifetime_gmv,
           CAST(sum(payment_total) AS DECIMAL(38,2)) AS lifetime_payments,
           CAST(CAST(max(order_purchased_at) AS DATE) - CAST(min(order_purchased_at) AS DATE) + 1 AS BIGINT) AS customer_active_days
    FROM person_pairs GROUP BY customer_unique_id
)"""

MART_CTES = """,
mart_customer_cohorts AS (
    SELECT customer_unique_id, CAST(date_trunc('month', first_order_at) AS TIMESTAMP) AS cohort_month,
           first_order_at, last_order_at, order_count, delivered_order_count,
           lifetime_gmv, lifetime_payments, customer_active_days
    FROM int_customer_orders
),
activity AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchased_at) AS TIMESTAMP) AS activity_month
    FROM int_orders WHERE customer_unique_id IS NOT NULL
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM mart_customer_cohorts GROUP BY cohort_month
),
mart_customer_retention AS (
    SELECT c.cohort_month, a.activity_month,
           CAST((year(a.activity_month) * 12 + month(a.activity_month))
                - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS BIGINT) AS months_since_cohort,
           CAST(s.cohort_customers AS BIGINT) AS cohort_customers,
           CAST(count(DISTINCT a.customer_unique_id) AS BIGINT) AS active_customers,
           CAST(count(DISTINCT a.customer_unique_id) AS DOUBLE) / s.cohort_customers AS retention_rate
    FROM activity a
    JOIN mart_customer_cohorts c ON c.customer_unique_id = a.customer_unique_id AND a.activity_month >= c.cohort_month
    JOIN sizes s ON s.cohort_month = c.cohort_month
    GROUP BY c.cohort_month, a.activity_month, s.cohort_customers
),
as_of AS (SELECT max(order_purchased_at) AS as_of_date FROM int_orders),
mart_customer_churn AS (
    SELECT c.customer_unique_id, c.cohort_month, c.first_order_at, c.last_order_at, a.as_of_date,
           CAST(CAST(a.as_of_date AS DATE) - CAST(c.last_order_at AS DATE) AS BIGINT) AS days_since_last_order,
           c.last_order_at + INTERVAL 90 DAY AS churned_at,
           coalesce(CAST(a.as_of_date AS DATE) - CAST(c.last_order_at AS DATE) >= 90, false) AS is_churned_90d,
           c.order_count, c.delivered_order_count, c.lifetime_gmv, c.lifetime_payments, c.customer_active_days
    FROM mart_customer_cohorts c CROSS JOIN as_of a
),
mart_monthly_revenue AS (
    SELECT CAST(order_month AS TIMESTAMP) AS order_month,
           CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS active_customers,
           CAST(sum(order_gmv) AS DECIMAL(38,2)) AS total_gmv,
           CAST(sum(payment_total) AS DECIMAL(38,2)) AS total_payments,
           CAST(sum(payment_total) - sum(order_gmv) AS DECIMAL(38,2)) AS payment_minus_gmv
    FROM person_pairs GROUP BY order_month
),
mart_monthly_revenue_churn AS (
    SELECT CAST(p.order_month AS TIMESTAMP) AS order_month,
           CAST(sum(p.payment_total) AS DECIMAL(38,2)) AS total_payments,
           CAST(sum(CASE WHEN ch.is_churned_90d THEN p.payment_total ELSE 0 END) AS DECIMAL(38,2)) AS churned_customer_payments,
           CAST(sum(CASE WHEN NOT ch.is_churned_90d THEN p.payment_total ELSE 0 END) AS DECIMAL(38,2)) AS active_customer_payments
    FROM person_pairs p LEFT JOIN mart_customer_churn ch ON ch.customer_unique_id = p.customer_unique_id
    GROUP BY p.order_month
),
kpi_people AS (
    SELECT max(as_of_date) AS as_of_date, count(*) AS total_customers,
           count(*) FILTER (WHERE NOT is_churned_90d) AS active_customers,
           count(*) FILTER (WHERE is_churned_90d) AS churned_customers
    FROM mart_customer_churn
),
kpi_months AS (
    SELECT min(order_month) AS first_order_month, max(order_month) AS last_order_month
    FROM mart_monthly_revenue WHERE order_month IS NOT NULL
),
mart_kpi_summary AS (
    SELECT p.as_of_date, m.first_order_month, m.last_order_month,
           CAST(p.total_customers AS BIGINT) AS total_customers,
           CAST(p.active_customers AS BIGINT) AS active_customers,
           CAST(p.churned_customers AS BIGINT) AS churned_customers,
           CAST(p.churned_customers AS DOUBLE) / nullif(p.total_customers, 0) AS churn_rate_90d,
           r.order_month AS latest_order_month,
           r.order_count AS latest_month_order_count,
           r.active_customers AS active_customers_in_month,
           r.total_gmv AS latest_month_gmv,
           r.total_payments AS latest_month_payments,
           r.payment_minus_gmv AS latest_month_payment_minus_gmv,
           s.churned_customer_payments AS latest_month_churned_customer_payments,
           s.active_customer_payments AS latest_month_active_customer_payments
    FROM kpi_people p
    CROSS JOIN kpi_months m
    JOIN mart_monthly_revenue r ON r.order_month = m.last_order_month
    JOIN mart_monthly_revenue_churn s ON s.order_month = m.last_order_month
)"""

WAREHOUSE = "WITH" + STAGING_CTES + FACT_CTES + MART_CTES + "\n"


def _select_all(model: str) -> str:
    return WAREHOUSE + f"SELECT * FROM {model}"


STAGE_CUSTOMERS = _select_all("stg_customers")
STAGE_ORDERS = _select_all("stg_orders")
STAGE_ORDER_ITEMS = _select_all("stg_order_items")
STAGE_ORDER_PAYMENTS = _select_all("stg_order_payments")
STAGE_ORDER_REVIEWS = _select_all("stg_order_reviews")
STAGE_PRODUCTS = _select_all("stg_products")
STAGE_SELLERS = _select_all("stg_sellers")
STAGE_GEOLOCATION = _select_all("stg_geolocation")
STAGE_CATEGORY_TRANSLATION = _select_all("stg_category_translation")
ORDER_LIFECYCLE = _select_all("int_orders")
ORDER_REVENUE = _select_all("int_order_revenue")
CUSTOMER_ROLLUP = _select_all("int_customer_orders")
CUSTOMER_COHORTS = _select_all("mart_customer_cohorts")
COHORT_RETENTION = _select_all("mart_customer_retention")
CUSTOMER_CHURN = _select_all("mart_customer_churn")
MONTHLY_REVENUE = _select_all("mart_monthly_revenue")
MONTHLY_REVENUE_BY_CHURN = _select_all("mart_monthly_revenue_churn")
KPI_SUMMARY = _select_all("mart_kpi_summary")

CHECK_NOT_NULL = WAREHOUSE + """
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM stg_customers
UNION ALL SELECT 'stg_customers', 'customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM stg_customers
UNION ALL SELECT 'stg_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM stg_orders
UNION ALL SELECT 'stg_order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'stg_order_payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_order_payments
UNION ALL SELECT 'stg_order_payments', 'payment_sequential', count(*) FILTER (WHERE payment_sequential IS NULL) FROM stg_order_payments
UNION ALL SELECT 'stg_order_payments', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM stg_order_payments
UNION ALL SELECT 'stg_order_reviews', 'review_id', count(*) FILTER (WHERE review_id IS NULL) FROM stg_order_reviews
UNION ALL SELECT 'stg_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
UNION ALL SELECT 'stg_sellers', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM stg_sellers
UNION ALL SELECT 'stg_sellers', 'seller_zip_code_prefix', count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) FROM stg_sellers
UNION ALL SELECT 'stg_geolocation', 'zip_code_prefix', count(*) FILTER (WHERE zip_code_prefix IS NULL) FROM stg_geolocation
UNION ALL SELECT 'stg_category_translation', 'product_category_name', count(*) FILTER (WHERE product_category_name IS NULL) FROM stg_category_translation
"""

CHECK_UNIQUE = WAREHOUSE + """
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'stg_orders', 'order_id', order_id, count(*) FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'stg_products', 'product_id', product_id, count(*) FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id, count(*) FROM stg_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL SELECT 'stg_geolocation', 'zip_code_prefix', zip_code_prefix, count(*) FROM stg_geolocation WHERE zip_code_prefix IS NOT NULL GROUP BY zip_code_prefix HAVING count(*) > 1
UNION ALL SELECT 'stg_category_translation', 'product_category_name', product_category_name, count(*) FROM stg_category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
"""

CHECK_RELATIONSHIP = WAREHOUSE + """
SELECT 'stg_orders' AS model, 'customer_id' AS column_name, c.customer_id AS key_value, CAST(count(*) AS BIGINT) AS child_rows
FROM stg_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL SELECT 'stg_order_items', 'order_id', c.order_id, count(*) FROM stg_order_items c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL SELECT 'stg_order_items', 'product_id', c.product_id, count(*) FROM stg_order_items c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
UNION ALL SELECT 'stg_order_items', 'seller_id', c.seller_id, count(*) FROM stg_order_items c
WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_sellers p WHERE p.seller_id = c.seller_id) GROUP BY c.seller_id
UNION ALL SELECT 'stg_order_payments', 'order_id', c.order_id, count(*) FROM stg_order_payments c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
"""

CHECK_ACCEPTED_VALUES = WAREHOUSE + """
SELECT 'stg_orders' AS model, 'order_status' AS column_name, order_status AS value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
GROUP BY order_status
UNION ALL
SELECT 'stg_order_reviews', 'review_score', CAST(review_score AS VARCHAR), count(*)
FROM stg_order_reviews
WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5)
GROUP BY review_score
"""

CHECK_EXPRESSION = WAREHOUSE + """
SELECT 'mart_customer_cohorts' AS model, 'first_order_at <= last_order_at' AS rule, CAST(count(*) FILTER (WHERE NOT (first_order_at <= last_order_at)) AS BIGINT) AS failures FROM mart_customer_cohorts
UNION ALL SELECT 'mart_customer_cohorts', 'order_count >= 1', count(*) FILTER (WHERE NOT (order_count >= 1)) FROM mart_customer_cohorts
UNION ALL SELECT 'mart_customer_cohorts', 'delivered_order_count <= order_count', count(*) FILTER (WHERE NOT (delivered_order_count <= order_count)) FROM mart_customer_cohorts
UNION ALL SELECT 'mart_customer_cohorts', 'customer_active_days >= 1', count(*) FILTER (WHERE NOT (customer_active_days >= 1)) FROM mart_customer_cohorts
UNION ALL SELECT 'mart_customer_retention', 'months_since_cohort >= 0', count(*) FILTER (WHERE NOT (months_since_cohort >= 0)) FROM mart_customer_retention
UNION ALL SELECT 'mart_customer_retention', 'cohort_customers >= 1', count(*) FILTER (WHERE NOT (cohort_customers >= 1)) FROM mart_customer_retention
UNION ALL SELECT 'mart_customer_retention', 'active_customers >= 0', count(*) FILTER (WHERE NOT (active_customers >= 0)) FROM mart_customer_retention
UNION ALL SELECT 'mart_customer_retention', 'active_customers <= cohort_customers', count(*) FILTER (WHERE NOT (active_customers <= cohort_customers)) FROM mart_customer_retention
UNION ALL SELECT 'mart_customer_retention', 'retention_rate between 0 and 1', count(*) FILTER (WHERE NOT (retention_rate BETWEEN 0 AND 1)) FROM mart_customer_retention
UNION ALL SELECT 'mart_customer_churn', 'days_since_last_order >= 0', count(*) FILTER (WHERE NOT (days_since_last_order >= 0)) FROM mart_customer_churn
UNION ALL SELECT 'mart_customer_churn', 'churned_at = last_order_at + 90 days', count(*) FILTER (WHERE NOT (churned_at = last_order_at + INTERVAL 90 DAY)) FROM mart_customer_churn
UNION ALL SELECT 'mart_customer_churn', 'is_churned_90d = (days_since_last_order >= 90)', count(*) FILTER (WHERE NOT (is_churned_90d = (days_since_last_order >= 90))) FROM mart_customer_churn
UNION ALL SELECT 'mart_monthly_revenue', 'order_count >= 0', count(*) FILTER (WHERE NOT (order_count >= 0)) FROM mart_monthly_revenue
UNION ALL SELECT 'mart_monthly_revenue', 'active_customers >= 0', count(*) FILTER (WHERE NOT (active_customers >= 0)) FROM mart_monthly_revenue
UNION ALL SELECT 'mart_monthly_revenue', 'total_gmv >= 0', count(*) FILTER (WHERE NOT (total_gmv >= 0)) FROM mart_monthly_revenue
UNION ALL SELECT 'mart_monthly_revenue', 'total_payments >= 0', count(*) FILTER (WHERE NOT (total_payments >= 0)) FROM mart_monthly_revenue
UNION ALL SELECT 'mart_monthly_revenue_churn', 'total_payments >= 0', count(*) FILTER (WHERE NOT (total_payments >= 0)) FROM mart_monthly_revenue_churn
UNION ALL SELECT 'mart_monthly_revenue_churn', 'churned_customer_payments >= 0', count(*) FILTER (WHERE NOT (churned_customer_payments >= 0)) FROM mart_monthly_revenue_churn
UNION ALL SELECT 'mart_monthly_revenue_churn', 'active_customer_payments >= 0', count(*) FILTER (WHERE NOT (active_customer_payments >= 0)) FROM mart_monthly_revenue_churn
UNION ALL SELECT 'mart_monthly_revenue_churn', '|churned + active - total| < 0.0001', count(*) FILTER (WHERE NOT (abs(churned_customer_payments + active_customer_payments - total_payments) < 0.0001)) FROM mart_monthly_revenue_churn
UNION ALL SELECT 'mart_kpi_summary', 'total_customers >= 1', count(*) FILTER (WHERE NOT (total_customers >= 1)) FROM mart_kpi_summary
UNION ALL SELECT 'mart_kpi_summary', 'churn_rate_90d between 0 and 1', count(*) FILTER (WHERE NOT (churn_rate_90d BETWEEN 0 AND 1)) FROM mart_kpi_summary
"""

ORDER_CTES = """,
dist_orders AS (
    SELECT DISTINCT order_id, customer_unique_id, order_purchased_at
    FROM int_orders WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL
),
orders_money AS (
    SELECT d.*, CAST(date_trunc('month', d.order_purchased_at) AS TIMESTAMP) AS order_month,
           coalesce(r.order_gmv, 0) AS order_gmv, coalesce(r.payment_total, 0) AS payment_total
    FROM dist_orders d
    LEFT JOIN (SELECT DISTINCT order_id, order_gmv, payment_total FROM int_order_revenue) r ON r.order_id = d.order_id
),
order_month_of AS (
    SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_ts) AS TIMESTAMP) AS order_month
    FROM stg_orders WHERE order_purchase_ts IS NOT NULL
),
cohort_sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM mart_customer_cohorts
    WHERE cohort_month IS NOT NULL GROUP BY cohort_month
),
first_two AS (
    SELECT customer_unique_id,
           max(CASE WHEN rn = 1 THEN order_purchased_at END) AS first_at,
           max(CASE WHEN rn = 2 THEN order_purchased_at END) AS second_at,
           max(n) AS n
    FROM (SELECT customer_unique_id, order_purchased_at,
                 row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchased_at) AS rn,
                 count(*) OVER (PARTITION BY customer_unique_id) AS n
          FROM dist_orders) t
    GROUP BY customer_unique_id
)"""

ANALYTICS = WAREHOUSE[:-1] + ORDER_CTES + "\n"

MONTHS_BETWEEN = "((year({b}) * 12 + month({b})) - (year({a}) * 12 + month({a})))"

COHORT_REVENUE = ANALYTICS + """
SELECT c.cohort_month, o.order_month,
       CAST(""" + MONTHS_BETWEEN.format(a="c.cohort_month", b="o.order_month") + """ AS BIGINT) AS months_since_cohort,
       CAST(count(DISTINCT o.customer_unique_id) AS BIGINT) AS buyers,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(o.order_gmv) AS DECIMAL(38,2)) AS gmv,
       CAST(sum(o.payment_total) AS DECIMAL(38,2)) AS payments
FROM orders_money o JOIN mart_customer_cohorts c ON c.customer_unique_id = o.customer_unique_id
GROUP BY c.cohort_month, o.order_month
"""

RETENTION_HEATMAP = ANALYTICS + """,
last_month AS (SELECT max(activity_month) AS m FROM mart_customer_retention),
grid AS (
    SELECT s.cohort_month, s.cohort_customers,
           unnest(generate_series(0, """ + MONTHS_BETWEEN.format(a="s.cohort_month", b="l.m") + """)) AS k
    FROM cohort_sizes s CROSS JOIN last_month l
)
SELECT g.cohort_month, CAST(g.k AS BIGINT) AS months_since_cohort,
       CAST(g.cohort_customers AS BIGINT) AS cohort_customers,
       CAST(coalesce(r.active_customers, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(r.retention_rate, 0.0) AS DOUBLE) AS retention_rate
FROM grid g LEFT JOIN mart_customer_retention r
  ON r.cohort_month = g.cohort_month AND r.months_since_cohort = g.k
"""

COHORT_LTV_CURVE = ANALYTICS + """,
last_month AS (SELECT max(order_month) AS m FROM orders_money),
grid AS (
    SELECT s.cohort_month, s.cohort_customers,
           unnest(generate_series(0, """ + MONTHS_BETWEEN.format(a="s.cohort_month", b="l.m") + """)) AS k
    FROM cohort_sizes s CROSS JOIN last_month l
),
curve AS (
    SELECT g.cohort_month, g.k, g.cohort_customers,
           CAST(coalesce((SELECT sum(o.order_gmv) FROM orders_money o
                          JOIN mart_customer_cohorts c ON c.customer_unique_id = o.customer_unique_id
                          WHERE c.cohort_month = g.cohort_month
                            AND o.order_month <= g.cohort_month + to_months(CAST(g.k AS INTEGER))), 0) AS DECIMAL(38,2)) AS cumulative_gmv
    FROM grid g
)
SELECT cohort_month, CAST(k AS BIGINT) AS months_since_cohort, CAST(cohort_customers AS BIGINT) AS cohort_customers,
       cumulative_gmv, CAST(cumulative_gmv AS DOUBLE) / cohort_customers AS gmv_per_customer
FROM curve
"""

REPEAT_PURCHASE_RATE = ANALYTICS + """
SELECT CAST(date_trunc('month', first_at) AS TIMESTAMP) AS cohort_month,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2 AND CAST(second_at AS DATE) - CAST(first_at AS DATE) <= 90) AS BIGINT) AS repeat_90d_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate,
       CAST(count(*) FILTER (WHERE n >= 2 AND CAST(second_at AS DATE) - CAST(first_at AS DATE) <= 90) AS DOUBLE) / count(*) AS repeat_90d_rate
FROM first_two GROUP BY 1
"""

TIME_TO_SECOND_ORDER = ANALYTICS + """
SELECT customer_unique_id, first_at AS first_order_at, second_at AS second_order_at,
       CAST(CAST(second_at AS DATE) - CAST(first_at AS DATE) AS BIGINT) AS days_to_second
FROM first_two WHERE n >= 2
"""

NEW_VS_RETURNING_REVENUE = ANALYTICS + """,
tagged AS (
    SELECT o.*, o.order_month = c.cohort_month AS is_new
    FROM orders_money o JOIN mart_customer_cohorts c ON c.customer_unique_id = o.customer_unique_id
)
SELECT order_month,
       CAST(count(DISTINCT customer_unique_id) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT customer_unique_id) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_customers,
       CAST(coalesce(sum(payment_total) FILTER (WHERE is_new), 0) AS DECIMAL(38,2)) AS new_payments,
       CAST(coalesce(sum(payment_total) FILTER (WHERE NOT is_new), 0) AS DECIMAL(38,2)) AS returning_payments
FROM tagged GROUP BY order_month
"""

CHURN_WINDOW_COMPARISON = ANALYTICS + """
SELECT CAST(w.d AS BIGINT) AS inactive_days, CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE c.days_since_last_order >= w.d) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE c.days_since_last_order >= w.d) AS DOUBLE) / nullif(count(*), 0) AS churn_rate
FROM (VALUES (60), (90), (120)) w(d) CROSS JOIN mart_customer_churn c
GROUP BY w.d
"""

CHURN_BY_ACTIVITY_EVENT = ANALYTICS + """,
ev AS (
    SELECT 'purchased' AS e, customer_unique_id AS p, order_purchased_at AS t FROM int_orders
    UNION ALL SELECT 'approved', customer_unique_id, order_approved_at FROM int_orders
    UNION ALL SELECT 'delivered', customer_unique_id, order_delivered_to_customer_at FROM int_orders
),
ev_asof AS (SELECT e, max(t) AS a FROM ev GROUP BY e),
ev_last AS (SELECT e, p, max(t) AS l FROM ev WHERE p IS NOT NULL AND t IS NOT NULL GROUP BY e, p)
SELECT l.e AS activity_event, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE CAST(a.a AS DATE) - CAST(l.l AS DATE) >= 90) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE CAST(a.a AS DATE) - CAST(l.l AS DATE) >= 90) AS DOUBLE) / count(*) AS churn_rate
FROM ev_last l JOIN ev_asof a ON a.e = l.e GROUP BY l.e
"""

CHURN_RIGHT_CENSORED = ANALYTICS + """
SELECT cohort_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE CAST(as_of_date AS DATE) - CAST(first_order_at AS DATE) < 90) AS BIGINT) AS censored_customers,
       CAST(count(*) FILTER (WHERE NOT (CAST(as_of_date AS DATE) - CAST(first_order_at AS DATE) < 90) AND is_churned_90d) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE NOT (CAST(as_of_date AS DATE) - CAST(first_order_at AS DATE) < 90) AND is_churned_90d) AS DOUBLE)
         / nullif(count(*) - count(*) FILTER (WHERE CAST(as_of_date AS DATE) - CAST(first_order_at AS DATE) < 90), 0) AS churn_rate
FROM mart_customer_churn WHERE cohort_month IS NOT NULL GROUP BY cohort_month
"""

CHURN_BY_COHORT = ANALYTICS + """
SELECT cohort_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE is_churned_90d) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE is_churned_90d) AS DOUBLE) / count(*) AS churn_rate,
       CAST(coalesce(sum(lifetime_payments) FILTER (WHERE is_churned_90d), 0) AS DECIMAL(38,2)) AS churned_payments,
       CAST(coalesce(sum(lifetime_payments) FILTER (WHERE NOT is_churned_90d), 0) AS DECIMAL(38,2)) AS active_payments
FROM mart_customer_churn GROUP BY cohort_month
"""

CUSTOMER_REACTIVATION = ANALYTICS + """,
purchases AS (
    SELECT DISTINCT customer_unique_id, order_id, order_purchased_at FROM int_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL
),
lagged AS (
    SELECT customer_unique_id, order_purchased_at,
           lag(order_purchased_at) OVER (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id) AS prev
    FROM purchases
)
SELECT customer_unique_id, order_purchased_at AS reactivated_at, prev AS previous_order_at,
       CAST(CAST(order_purchased_at AS DATE) - CAST(prev AS DATE) AS BIGINT) AS gap_days
FROM lagged WHERE CAST(order_purchased_at AS DATE) - CAST(prev AS DATE) >= 90
"""

CHURN_RATE_HISTORY = ANALYTICS + """,
purchase_days AS (
    SELECT customer_unique_id, CAST(order_purchased_at AS DATE) AS d FROM int_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL
),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM purchase_days),
month_ends AS (
    SELECT CAST(last_day(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH))) AS DATE) AS e
    FROM bounds
),
last_by_end AS (
    SELECT m.e, p.customer_unique_id, max(p.d) AS ld
    FROM month_ends m JOIN purchase_days p ON p.d <= m.e GROUP BY m.e, p.customer_unique_id
)
SELECT e AS month_end, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE e - ld >= 90) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE e - ld >= 90) AS DOUBLE) / count(*) AS churn_rate
FROM last_by_end GROUP BY e
"""

CUSTOMER_SURVIVAL_CURVE = ANALYTICS + """,
durations AS (
    SELECT CASE WHEN is_churned_90d THEN CAST(churned_at AS DATE) - CAST(first_order_at AS DATE)
                ELSE CAST(as_of_date AS DATE) - CAST(first_order_at AS DATE) END AS t,
           is_churned_90d AS ev
    FROM mart_customer_churn WHERE first_order_at IS NOT NULL
),
events AS (SELECT t, count(*) FILTER (WHERE ev) AS d FROM durations GROUP BY t HAVING count(*) FILTER (WHERE ev) > 0),
risk AS (SELECT e.t, e.d, (SELECT count(*) FROM durations x WHERE x.t >= e.t) AS n FROM events e)
SELECT CAST(t AS BIGINT) AS days, CAST(n AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS churned,
       CAST(product(1.0 - CAST(d AS DOUBLE) / n) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS survival
FROM risk
"""

CUSTOMER_VALUE_SEGMENTS = ANALYTICS + """,
per_person AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n, sum(order_gmv) AS gmv, sum(payment_total) AS pay
    FROM orders_money GROUP BY customer_unique_id
),
segs AS (
    SELECT CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS segment,
           count(*) AS customers, sum(n) AS orders, sum(gmv) AS gmv, sum(pay) AS payments
    FROM per_person GROUP BY 1
)
SELECT segment, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
       CAST(gmv AS DECIMAL(38,2)) AS gmv, CAST(payments AS DECIMAL(38,2)) AS payments,
       CAST(gmv AS DOUBLE) / nullif(CAST(sum(gmv) OVER () AS DOUBLE), 0) AS gmv_share
FROM segs
"""

RFM_SCORES = ANALYTICS + """,
per_person AS (
    SELECT o.customer_unique_id,
           CAST(CAST(a.as_of_date AS DATE) - CAST(max(o.order_purchased_at) AS DATE) AS BIGINT) AS recency_days,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS frequency,
           CAST(sum(o.payment_total) AS DECIMAL(38,2)) AS monetary
    FROM orders_money o CROSS JOIN as_of a GROUP BY o.customer_unique_id, a.as_of_date
),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS w_r,
           rank() OVER (ORDER BY frequency ASC) - 1 AS w_f,
           rank() OVER (ORDER BY monetary ASC) - 1 AS w_m
    FROM per_person
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5.0 * w_r / n) AS BIGINT) AS r_score,
       CAST(1 + floor(5.0 * w_f / n) AS BIGINT) AS f_score,
       CAST(1 + floor(5.0 * w_m / n) AS BIGINT) AS m_score
FROM ranked
"""

ORDER_RECONCILIATION_EXCEPTIONS = ANALYTICS + """
SELECT DISTINCT order_id, order_gmv, payment_total, payment_minus_gmv,
       CASE WHEN payment_total = 0 THEN 'unpaid' WHEN order_gmv = 0 THEN 'no_items'
            WHEN payment_minus_gmv > 0 THEN 'overpaid' ELSE 'underpaid' END AS kind
FROM int_order_revenue WHERE abs(payment_minus_gmv) > 1.00
"""

REVENUE_GROWTH_MONTHLY = ANALYTICS + """,
m AS (SELECT order_month, total_payments FROM mart_monthly_revenue WHERE order_month IS NOT NULL)
SELECT m.order_month, m.total_payments, p1.total_payments AS previous_payments,
       CAST(m.total_payments AS DOUBLE) / nullif(CAST(p1.total_payments AS DOUBLE), 0) - 1 AS mom_growth,
       CAST(m.total_payments + coalesce(p1.total_payments, 0) + coalesce(p2.total_payments, 0) AS DECIMAL(38,2)) AS trailing_3m_payments
FROM m
LEFT JOIN m p1 ON p1.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN m p2 ON p2.order_month = m.order_month - INTERVAL 2 MONTH
"""

PAYMENT_MIX_MONTHLY = ANALYTICS + """,
mix AS (
    SELECT om.order_month, p.payment_type, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
           sum(p.payment_value) AS value
    FROM stg_order_payments p JOIN order_month_of om ON om.order_id = p.order_id
    GROUP BY om.order_month, p.payment_type
)
SELECT order_month, payment_type, CAST(payments AS BIGINT) AS payments, CAST(orders AS BIGINT) AS orders,
       CAST(value AS DECIMAL(38,2)) AS value,
       CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY order_month) AS DOUBLE), 0) AS value_share
FROM mix
"""

STATE_REVENUE_MONTHLY = ANALYTICS + """,
rows_ AS (
    SELECT DISTINCT order_id, customer_id, customer_unique_id, order_purchased_at
    FROM int_orders WHERE order_purchased_at IS NOT NULL
),
states AS (SELECT DISTINCT customer_id, customer_state FROM stg_customers),
paid AS (SELECT DISTINCT order_id, payment_total FROM int_order_revenue)
SELECT CAST(date_trunc('month', r.order_purchased_at) AS TIMESTAMP) AS order_month, s.customer_state,
       CAST(count(DISTINCT r.customer_unique_id) AS BIGINT) AS buyers,
       CAST(count(DISTINCT r.order_id) AS BIGINT) AS orders,
       CAST(sum(coalesce(p.payment_total, 0)) AS DECIMAL(38,2)) AS payments
FROM rows_ r LEFT JOIN states s ON s.customer_id = r.customer_id LEFT JOIN paid p ON p.order_id = r.order_id
GROUP BY 1, 2
"""

CATEGORY_REVENUE_MONTHLY = ANALYTICS + """,
english AS (
    SELECT product_category_name, min(product_category_name_english) AS english
    FROM stg_category_translation WHERE product_category_name IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT om.order_month, i.order_id, i.item_price, i.item_freight_value,
           coalesce(e.english, pr.product_category_name, 'unknown') AS category
    FROM stg_order_items i
    JOIN order_month_of om ON om.order_id = i.order_id
    LEFT JOIN stg_products pr ON pr.product_id = i.product_id
    LEFT JOIN english e ON e.product_category_name = pr.product_category_name
)
SELECT order_month, category, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(item_price), 0) AS DECIMAL(38,2)) AS items_value,
       CAST(coalesce(sum(item_freight_value), 0) AS DECIMAL(38,2)) AS freight_value
FROM lines GROUP BY 1, 2
"""

SELLER_PERFORMANCE = ANALYTICS + """,
late AS (SELECT DISTINCT order_id FROM int_orders WHERE days_from_estimated_delivery > 0)
SELECT i.seller_id, s.seller_state, CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(i.item_price), 0) AS DECIMAL(28,2)) AS items_value,
       CAST(coalesce(sum(i.item_freight_value), 0) AS DECIMAL(28,2)) AS freight_value,
       CAST(count(DISTINCT CASE WHEN l.order_id IS NOT NULL THEN i.order_id END) AS BIGINT) AS late_orders
FROM stg_order_items i LEFT JOIN late l ON l.order_id = i.order_id LEFT JOIN stg_sellers s ON s.seller_id = i.seller_id
GROUP BY i.seller_id, s.seller_state
"""

DELIVERY_PERFORMANCE_MONTHLY = ANALYTICS + """,
delivered AS (
    SELECT DISTINCT order_id, order_purchase_ts, order_delivered_customer_ts, order_estimated_delivery_ts
    FROM stg_orders WHERE order_purchase_ts IS NOT NULL AND order_delivered_customer_ts IS NOT NULL
)
SELECT CAST(date_trunc('month', order_purchase_ts) AS TIMESTAMP) AS order_month,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE CAST(order_delivered_customer_ts AS DATE) > CAST(order_estimated_delivery_ts AS DATE)) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE CAST(order_delivered_customer_ts AS DATE) > CAST(order_estimated_delivery_ts AS DATE)) AS DOUBLE) / count(*) AS late_share,
       avg(CAST(CAST(order_delivered_customer_ts AS DATE) - CAST(order_purchase_ts AS DATE) AS DOUBLE)) AS avg_days_to_delivery
FROM delivered GROUP BY 1
"""

ORDER_STATUS_MONTHLY = ANALYTICS + """
SELECT CAST(date_trunc('month', order_purchase_ts) AS TIMESTAMP) AS order_month, order_status,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS row_count
FROM stg_orders WHERE order_purchase_ts IS NOT NULL GROUP BY 1, 2
"""

REVIEW_DELAY_IMPACT = ANALYTICS + """,
scored AS (SELECT DISTINCT review_id, order_id, review_score FROM stg_order_reviews WHERE review_score BETWEEN 1 AND 5),
delays AS (SELECT DISTINCT order_id, days_from_estimated_delivery AS delay FROM int_orders WHERE order_delivered_to_customer_at IS NOT NULL),
bucketed AS (
    SELECT s.review_score,
           CASE WHEN d.delay <= 0 THEN 'on_time' WHEN d.delay BETWEEN 1 AND 3 THEN '1-3'
                WHEN d.delay BETWEEN 4 AND 7 THEN '4-7' WHEN d.delay BETWEEN 8 AND 14 THEN '8-14'
                WHEN d.delay >= 15 THEN '15+' END AS delay_bucket
    FROM scored s JOIN delays d ON d.order_id = s.order_id
)
SELECT delay_bucket, CAST(count(*) AS BIGINT) AS reviews, avg(CAST(review_score AS DOUBLE)) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_score_share
FROM bucketed WHERE delay_bucket IS NOT NULL GROUP BY delay_bucket
"""

CUSTOMER_GEO_ENRICHMENT = ANALYTICS + """
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
       g.geolocation_latitude AS latitude, g.geolocation_longitude AS longitude,
       g.geolocation_city AS geo_city, g.geolocation_state AS geo_state
FROM stg_customers c LEFT JOIN stg_geolocation g ON g.zip_code_prefix = c.customer_zip_code_prefix
"""

SELLER_CUSTOMER_DISTANCE = ANALYTICS + """,
pairs AS (SELECT DISTINCT order_id, seller_id FROM stg_order_items WHERE order_id IN (SELECT order_id FROM stg_orders)),
order_zip AS (
    SELECT DISTINCT o.order_id, c.customer_zip_code_prefix
    FROM (SELECT DISTINCT order_id, customer_id FROM stg_orders) o
    LEFT JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM stg_customers) c ON c.customer_id = o.customer_id
)
SELECT p.order_id, p.seller_id, z.customer_zip_code_prefix, s.seller_zip_code_prefix,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(gs.geolocation_latitude - gc.geolocation_latitude) / 2), 2)
           + cos(radians(gc.geolocation_latitude)) * cos(radians(gs.geolocation_latitude))
           * pow(sin(radians(gs.geolocation_longitude - gc.geolocation_longitude) / 2), 2))) AS distance_km
FROM pairs p
LEFT JOIN order_zip z ON z.order_id = p.order_id
LEFT JOIN stg_sellers s ON s.seller_id = p.seller_id
LEFT JOIN stg_geolocation gc ON gc.zip_code_prefix = z.customer_zip_code_prefix
LEFT JOIN stg_geolocation gs ON gs.zip_code_prefix = s.seller_zip_code_prefix
"""


PAYMENT_INSTALLMENT_MIX = ANALYTICS + """,
mix AS (
    SELECT om.order_month, p.payment_installments, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
           sum(p.payment_value) AS value
    FROM stg_order_payments p JOIN order_month_of om ON om.order_id = p.order_id
    WHERE p.payment_type IN ('credit_card', 'debit_card')
    GROUP BY om.order_month, p.payment_installments
)
SELECT order_month, payment_installments, payments, orders, CAST(value AS DECIMAL(38,2)) AS value,
       CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY order_month) AS DOUBLE), 0) AS value_share
FROM mix
"""

REVENUE_COMPLETENESS = """
WITH bought AS (
    SELECT DISTINCT ON (order_id) order_id, order_purchase_timestamp AS bought_at, loaded_at
    FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL ORDER BY order_id, loaded_at
),
paid AS (
    SELECT order_id, payment_sequential, min(payment_value) AS value, min(loaded_at) AS loaded_at
    FROM raw_order_payments GROUP BY ALL
),
known AS (
    SELECT CAST(date_trunc('month', b.bought_at) AS TIMESTAMP) AS order_month,
           CAST(date_trunc('month', greatest(b.loaded_at, p.loaded_at)) AS TIMESTAMP) AS known_month, p.value
    FROM paid p JOIN bought b ON b.order_id = p.order_id
),
cells AS (SELECT DISTINCT order_month, known_month FROM known)
SELECT c.order_month, c.known_month,
       CAST(sum(k.value) FILTER (k.known_month = c.known_month) AS DECIMAL(38,2)) AS added_payments,
       CAST(sum(k.value) FILTER (k.known_month <= c.known_month) AS DECIMAL(38,2)) AS known_payments,
       CAST(sum(k.value) FILTER (k.known_month <= c.known_month) AS DOUBLE) / nullif(CAST(sum(k.value) AS DOUBLE), 0)
           AS completeness
FROM cells c JOIN known k ON k.order_month = c.order_month
GROUP BY c.order_month, c.known_month
"""

REVENUE_BRIDGE_MONTHLY = ANALYTICS + """,
spent AS (
    SELECT customer_unique_id AS p, order_month AS m, sum(payment_total) AS v FROM orders_money GROUP BY 1, 2
),
firsts AS (SELECT p, min(m) AS first_m FROM spent GROUP BY p),
pairs AS (
    SELECT coalesce(n.m, o.m + INTERVAL 1 MONTH) AS order_month, n.v AS now, o.v AS before, f.first_m
    FROM spent n FULL JOIN spent o ON o.p = n.p AND o.m + INTERVAL 1 MONTH = n.m
    JOIN firsts f ON f.p = coalesce(n.p, o.p)
)
SELECT order_month,
       count(*) FILTER (now IS NOT NULL AND order_month = first_m) AS new_customers,
       count(*) FILTER (now IS NOT NULL AND before IS NOT NULL) AS retained_customers,
       count(*) FILTER (now IS NOT NULL AND before IS NULL AND order_month > first_m) AS returned_customers,
       count(*) FILTER (now IS NULL) AS lost_customers,
       CAST(coalesce(sum(before), 0) AS DECIMAL(38,2)) AS opening_payments,
       CAST(coalesce(sum(now) FILTER (order_month = first_m), 0) AS DECIMAL(38,2)) AS new_payments,
       CAST(coalesce(sum(now) FILTER (before IS NULL AND order_month > first_m), 0) AS DECIMAL(38,2)) AS returned_payments,
       CAST(coalesce(sum(now - before) FILTER (now > before), 0) AS DECIMAL(38,2)) AS expansion_payments,
       CAST(coalesce(sum(before - now) FILTER (now < before), 0) AS DECIMAL(38,2)) AS contraction_payments,
       CAST(coalesce(sum(before) FILTER (now IS NULL), 0) AS DECIMAL(38,2)) AS lost_payments,
       CAST(coalesce(sum(now), 0) AS DECIMAL(38,2)) AS closing_payments,
       CAST(coalesce(sum(now) FILTER (before IS NOT NULL), 0) AS DOUBLE) / nullif(CAST(sum(before) AS DOUBLE), 0)
           AS net_retention
FROM pairs WHERE order_month <= (SELECT max(m) FROM spent)
GROUP BY order_month
"""

HOME_STATES = """,
homes AS (
    SELECT DISTINCT ON (o.customer_unique_id) o.customer_unique_id, c.customer_state
    FROM int_orders o LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
    WHERE o.customer_unique_id IS NOT NULL
    ORDER BY o.customer_unique_id, o.order_purchased_at DESC NULLS LAST, c.customer_state ASC NULLS LAST
)"""

CUSTOMER_LIFETIME_BY_STATE = ANALYTICS + HOME_STATES + """
SELECT h.customer_state, count(*) AS customers, CAST(sum(c.order_count) AS BIGINT) AS orders,
       CAST(sum(c.lifetime_gmv) AS DECIMAL(38,2)) AS lifetime_gmv,
       CAST(sum(c.lifetime_gmv) AS DOUBLE) / count(*) AS gmv_per_customer,
       count(*) FILTER (c.is_churned_90d) AS churned_customers,
       CAST(count(*) FILTER (c.is_churned_90d) AS DOUBLE) / count(*) AS churn_rate
FROM mart_customer_churn c LEFT JOIN homes h ON h.customer_unique_id = c.customer_unique_id
GROUP BY h.customer_state
"""

CUSTOMER_PROFILES = ANALYTICS + HOME_STATES + """,
mine AS (SELECT DISTINCT customer_unique_id AS p, order_id FROM int_orders WHERE customer_unique_id IS NOT NULL),
english AS (
    SELECT product_category_name, min(product_category_name_english) AS english
    FROM stg_category_translation WHERE product_category_name IS NOT NULL GROUP BY 1
),
favourites AS (
    SELECT DISTINCT ON (p) p, category FROM (
        SELECT m.p, coalesce(e.english, pr.product_category_name, 'unknown') AS category, sum(i.item_price) AS v
        FROM mine m JOIN stg_order_items i ON i.order_id = m.order_id
        LEFT JOIN stg_products pr ON pr.product_id = i.product_id
        LEFT JOIN english e ON e.product_category_name = pr.product_category_name GROUP BY 1, 2)
    ORDER BY p, v DESC, category
),
means AS (
    SELECT DISTINCT ON (p) p, payment_type FROM (
        SELECT m.p, x.payment_type, sum(x.payment_value) AS v
        FROM mine m JOIN stg_order_payments x ON x.order_id = m.order_id WHERE x.payment_type IS NOT NULL GROUP BY 1, 2)
    ORDER BY p, v DESC, payment_type
),
scores AS (
    SELECT m.p, count(*) AS n, avg(r.review_score) AS mean
    FROM mine m JOIN (SELECT DISTINCT review_id, order_id, review_score FROM stg_order_reviews
                      WHERE review_score BETWEEN 1 AND 5) r ON r.order_id = m.order_id GROUP BY 1
),
lates AS (
    SELECT customer_unique_id AS p, count(DISTINCT order_id) AS n FROM int_orders
    WHERE days_from_estimated_delivery > 0 GROUP BY 1
)
SELECT c.customer_unique_id, c.cohort_month, c.is_churned_90d, h.customer_state, f.category AS favourite_category,
       w.payment_type AS main_payment_type, coalesce(s.n, 0) AS reviews, s.mean AS avg_review_score,
       coalesce(l.n, 0) AS late_orders
FROM mart_customer_churn c LEFT JOIN homes h ON h.customer_unique_id = c.customer_unique_id
LEFT JOIN favourites f ON f.p = c.customer_unique_id LEFT JOIN means w ON w.p = c.customer_unique_id
LEFT JOIN scores s ON s.p = c.customer_unique_id LEFT JOIN lates l ON l.p = c.customer_unique_id
"""

SELLER_RETENTION = ANALYTICS + """,
seller_activity AS (
    SELECT DISTINCT i.seller_id, om.order_month AS activity_month
    FROM stg_order_items i JOIN order_month_of om ON om.order_id = i.order_id
),
seller_cohort AS (SELECT seller_id, min(activity_month) AS cohort_month FROM seller_activity GROUP BY seller_id),
seller_sizes AS (SELECT cohort_month, count(*) AS n FROM seller_cohort GROUP BY cohort_month)
SELECT c.cohort_month, a.activity_month,
       CAST(""" + MONTHS_BETWEEN.format(a="c.cohort_month", b="a.activity_month") + """ AS BIGINT) AS months_since_cohort,
       CAST(s.n AS BIGINT) AS cohort_sellers, CAST(count(*) AS BIGINT) AS active_sellers,
       CAST(count(*) AS DOUBLE) / s.n AS retention_rate
FROM seller_activity a JOIN seller_cohort c ON c.seller_id = a.seller_id JOIN seller_sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.activity_month, s.n
"""

CHURN_BY_FIRST_EXPERIENCE = ANALYTICS + """,
first_order AS (
    SELECT customer_unique_id, order_id FROM (
        SELECT customer_unique_id, order_id,
               row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id) AS rn
        FROM dist_orders) t WHERE rn = 1
),
first_delivery AS (
    SELECT order_id, max(CASE WHEN is_delivered THEN 1 ELSE 0 END) AS delivered, max(days_from_estimated_delivery) AS delay
    FROM int_orders GROUP BY order_id
),
first_review AS (
    SELECT order_id, min(review_score) AS low_score FROM stg_order_reviews
    WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id
),
labelled AS (
    SELECT CASE WHEN coalesce(d.delivered, 0) = 0 THEN 'undelivered' WHEN d.delay > 0 THEN 'late' ELSE 'on_time' END AS first_delivery,
           CASE WHEN r.low_score IS NULL THEN 'none' WHEN r.low_score <= 2 THEN 'low'
                WHEN r.low_score = 3 THEN 'neutral' ELSE 'high' END AS first_review,
           c.is_churned_90d
    FROM first_order f
    LEFT JOIN first_delivery d ON d.order_id = f.order_id
    LEFT JOIN first_review r ON r.order_id = f.order_id
    JOIN mart_customer_churn c ON c.customer_unique_id = f.customer_unique_id
)
SELECT first_delivery, first_review, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE is_churned_90d) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE is_churned_90d) AS DOUBLE) / count(*) AS churn_rate
FROM labelled GROUP BY 1, 2
"""

BACKTEST_CHURN_DEFINITION = ANALYTICS + """,
purchase_days AS (
    SELECT DISTINCT customer_unique_id, CAST(order_purchased_at AS DATE) AS d FROM int_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL
),
month_ends AS (
    SELECT last_day(m) AS e FROM (
        SELECT CAST(unnest(generate_series(date_trunc('month', min(d)), CAST(max(d) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
        FROM purchase_days)
    WHERE last_day(m) + 90 <= (SELECT CAST(as_of_date AS DATE) FROM as_of)
),
people AS (
    SELECT e, customer_unique_id, max(d) FILTER (WHERE d <= e) AS last_day,
           count(*) FILTER (WHERE d > e AND d <= e + 90) > 0 AS bought
    FROM month_ends CROSS JOIN purchase_days GROUP BY e, customer_unique_id HAVING min(d) <= e
),
labels AS (
    SELECT e, n, bought, e - last_day >= n AS churned FROM people CROSS JOIN (VALUES (60), (90), (120)) w(n)
)
SELECT e AS month_end, CAST(n AS BIGINT) AS inactive_days,
       count(*) FILTER (WHERE churned) AS churned_customers,
       count(*) FILTER (WHERE churned AND bought) AS churned_returned,
       count(*) FILTER (WHERE NOT churned) AS active_customers,
       count(*) FILTER (WHERE NOT churned AND NOT bought) AS active_silent,
       CAST(count(*) FILTER (WHERE churned != bought) AS DOUBLE) / count(*) AS correct_share
FROM labels GROUP BY e, n
"""

DASHBOARD_CUBE = ANALYTICS + """,
current_orders AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.order_purchase_timestamp FROM raw_orders o
    WHERE o.loaded_at = (SELECT max(l.loaded_at) FROM raw_orders l WHERE l.order_id = o.order_id)
),
english AS (
    SELECT product_category_name, min(product_category_name_english) AS english
    FROM stg_category_translation WHERE product_category_name IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month,
           coalesce(nullif(c.customer_state, ''), 'unknown') AS customer_state,
           coalesce(e.english, p.product_category_name, 'unknown') AS category,
           ch.is_churned_90d, c.customer_unique_id, i.order_id, i.item_price
    FROM stg_order_items i
    JOIN current_orders o ON o.order_id = i.order_id AND o.order_purchase_timestamp IS NOT NULL
    JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM stg_customers) c
         ON c.customer_id = o.customer_id
    JOIN mart_customer_churn ch ON ch.customer_unique_id = c.customer_unique_id
    LEFT JOIN stg_products p ON p.product_id = i.product_id
    LEFT JOIN english e ON e.product_category_name = p.product_category_name
)
SELECT order_month, customer_state, category, is_churned_90d,
       count(DISTINCT customer_unique_id) AS buyers, count(DISTINCT order_id) AS orders,
       CAST(sum(item_price) AS DECIMAL(38,2)) AS items_value
FROM lines GROUP BY CUBE (order_month, customer_state, category, is_churned_90d)
"""

EXTRACT_DEVELOPMENT_DATA = """WITH
chosen AS (SELECT customer_id FROM raw_customers WHERE customer_unique_id LIKE '%0'),
own AS (SELECT order_id FROM raw_orders WHERE customer_id IN (FROM chosen)),
orders AS (SELECT * FROM raw_orders WHERE order_id IN (FROM own)),
customers AS (
    SELECT * FROM raw_customers WHERE customer_id IN (FROM chosen) OR customer_id IN (SELECT customer_id FROM orders)
),
items AS (SELECT * FROM raw_order_items WHERE order_id IN (FROM own)),
sellers AS (SELECT * FROM raw_sellers WHERE seller_id IN (SELECT seller_id FROM items)),
zips AS (
    SELECT customer_zip_code_prefix AS zip FROM customers UNION SELECT seller_zip_code_prefix FROM sellers
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, "
    f"(SELECT count(*) FROM {part}) AS extract_rows"
    for table, part in (
        ("raw_orders", "orders"), ("raw_customers", "customers"), ("raw_order_items", "items"),
        ("raw_order_payments", "raw_order_payments WHERE order_id IN (FROM own)"),
        ("raw_order_reviews", "raw_order_reviews WHERE order_id IN (FROM own)"),
        ("raw_products", "raw_products WHERE product_id IN (SELECT product_id FROM items)"),
        ("raw_sellers", "sellers"),
        ("raw_geolocation", "raw_geolocation WHERE geolocation_zip_code_prefix IN (FROM zips)"),
        ("raw_category_translation", "raw_category_translation")))

ANONYMIZE_FORMER_CUSTOMERS = ANALYTICS + """,
former AS (
    SELECT customer_unique_id FROM mart_customer_churn WHERE days_since_last_order >= 730
),
former_ids AS (SELECT customer_id FROM raw_customers WHERE customer_unique_id IN (FROM former)),
former_orders AS (SELECT order_id FROM raw_orders WHERE customer_id IN (FROM former_ids))
SELECT 'raw_customers' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_unique_id IN (FROM former)) AS changed_rows
FROM raw_customers
UNION ALL
SELECT 'raw_orders', count(*), count(*) FILTER (WHERE customer_id IN (FROM former_ids)) FROM raw_orders
UNION ALL
SELECT 'raw_order_reviews', count(*),
       count(*) FILTER (WHERE order_id IN (FROM former_orders)
                        AND coalesce(review_comment_title, review_comment_message) IS NOT NULL)
FROM raw_order_reviews
"""


def _duplicate_key_sql() -> str:
    from cohortlens.sources.schemas import NATURAL_KEYS

    parts = []
    for table, keys in NATURAL_KEYS.items():
        k = ", ".join(keys)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count, "
            f"CAST((SELECT count(*) FROM (SELECT {k} FROM {table} WHERE {nn} GROUP BY {k})) AS BIGINT) AS distinct_keys, "
            f"CAST((SELECT count(*) FROM (SELECT {k} FROM {table} WHERE {nn} GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS repeated_keys, "
            f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS exact_duplicate_rows"
        )
    return "\nUNION ALL\n".join(parts)


def _raw_profile_sql() -> str:
    from pyspark.sql.types import StringType

    from cohortlens.sources.schemas import RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            blank = (f"count(*) FILTER (WHERE trim({f.name}, ' ') = '')" if isinstance(f.dataType, StringType)
                     else "NULL")
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count, "
                f"CAST({blank} AS BIGINT) AS blank_count, CAST(count(DISTINCT {f.name}) AS BIGINT) AS distinct_count "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEY_REPORT = _duplicate_key_sql()
RAW_PROFILE = _raw_profile_sql()

LATE_LANDING_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, CAST(loaded_at AS DATE) AS landing_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {ev} IS NOT NULL AND loaded_at >= CAST(CAST({ev} AS DATE) + 3 AS TIMESTAMP)) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE {ev} IS NULL) AS BIGINT) AS no_event_rows,
       CAST(max(CASE WHEN {ev} IS NOT NULL THEN CAST(loaded_at AS DATE) - CAST({ev} AS DATE) END) AS BIGINT) AS max_delay_days
FROM {table} GROUP BY 2"""
    for table, ev in (("raw_orders", "order_purchase_timestamp"), ("raw_order_reviews", "review_creation_date"))
)


# Job name -> reference statement.
REFERENCE_SQL: dict[str, str] = {
    "stage_customers": STAGE_CUSTOMERS,
    "stage_orders": STAGE_ORDERS,
    "stage_order_items": STAGE_ORDER_ITEMS,
    "stage_order_payments": STAGE_ORDER_PAYMENTS,
    "stage_order_reviews": STAGE_ORDER_REVIEWS,
    "stage_products": STAGE_PRODUCTS,
    "stage_sellers": STAGE_SELLERS,
    "stage_geolocation": STAGE_GEOLOCATION,
    "stage_category_translation": STAGE_CATEGORY_TRANSLATION,
    "order_lifecycle": ORDER_LIFECYCLE,
    "order_revenue": ORDER_REVENUE,
    "customer_rollup": CUSTOMER_ROLLUP,
    "customer_cohorts": CUSTOMER_COHORTS,
    "cohort_retention": COHORT_RETENTION,
    "customer_churn": CUSTOMER_CHURN,
    "monthly_revenue": MONTHLY_REVENUE,
    "monthly_revenue_by_churn": MONTHLY_REVENUE_BY_CHURN,
    "kpi_summary": KPI_SUMMARY,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_relationship": CHECK_RELATIONSHIP,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_expression": CHECK_EXPRESSION,
    "payment_installment_mix": PAYMENT_INSTALLMENT_MIX,
    "revenue_bridge_monthly": REVENUE_BRIDGE_MONTHLY,
    "revenue_completeness": REVENUE_COMPLETENESS,
    "customer_lifetime_by_state": CUSTOMER_LIFETIME_BY_STATE,
    "customer_profiles": CUSTOMER_PROFILES,
    "cohort_revenue": COHORT_REVENUE,
    "retention_heatmap": RETENTION_HEATMAP,
    "cohort_ltv_curve": COHORT_LTV_CURVE,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE,
    "time_to_second_order": TIME_TO_SECOND_ORDER,
    "new_vs_returning_revenue": NEW_VS_RETURNING_REVENUE,
    "churn_window_comparison": CHURN_WINDOW_COMPARISON,
    "churn_by_activity_event": CHURN_BY_ACTIVITY_EVENT,
    "churn_right_censored": CHURN_RIGHT_CENSORED,
    "churn_by_cohort": CHURN_BY_COHORT,
    "customer_reactivation": CUSTOMER_REACTIVATION,
    "churn_rate_history": CHURN_RATE_HISTORY,
    "customer_survival_curve": CUSTOMER_SURVIVAL_CURVE,
    "customer_value_segments": CUSTOMER_VALUE_SEGMENTS,
    "rfm_scores": RFM_SCORES,
    "order_reconciliation_exceptions": ORDER_RECONCILIATION_EXCEPTIONS,
    "revenue_growth_monthly": REVENUE_GROWTH_MONTHLY,
    "payment_mix_monthly": PAYMENT_MIX_MONTHLY,
    "state_revenue_monthly": STATE_REVENUE_MONTHLY,
    "category_revenue_monthly": CATEGORY_REVENUE_MONTHLY,
    "seller_performance": SELLER_PERFORMANCE,
    "delivery_performance_monthly": DELIVERY_PERFORMANCE_MONTHLY,
    "order_status_monthly": ORDER_STATUS_MONTHLY,
    "review_delay_impact": REVIEW_DELAY_IMPACT,
    "customer_geo_enrichment": CUSTOMER_GEO_ENRICHMENT,
    "seller_customer_distance": SELLER_CUSTOMER_DISTANCE,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "raw_profile": RAW_PROFILE,
    "late_landing_report": LATE_LANDING_REPORT,
    "seller_retention": SELLER_RETENTION,
    "churn_by_first_experience": CHURN_BY_FIRST_EXPERIENCE,
    "backtest_churn_definition": BACKTEST_CHURN_DEFINITION,
    "dashboard_cube": DASHBOARD_CUBE,
    "extract_development_data": EXTRACT_DEVELOPMENT_DATA,
    "anonymize_former_customers": ANONYMIZE_FORMER_CUSTOMERS,
}
