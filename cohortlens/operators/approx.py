"""Approximate aggregates with stated error bounds.

Sketches keep per-group state small and mergeable, so they aggregate
map-side like any partial aggregate.  Where an exact answer costs no more
than a sketch (counting lines per product is a plain partial aggregation),
the exact answer is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import day_diff, month_start
from cohortlens.operators.revenue import delivered_orders

# percentile_approx accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def approx_monthly_buyers(lifecycle: DataFrame) -> DataFrame:
    """Distinct buyers per purchase month.  Two partial aggregations count them
    exactly, with no month in one task."""
    rows = lifecycle.filter(F.col("customer_unique_id").isNotNull() & F.col("order_purchased_at").isNotNull()) \
        .select(month_start("order_purchased_at").alias("order_month"), "customer_unique_id").distinct()
    return rows.groupBy("order_month").agg(F.count("*").alias("buyers_estimate"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    agg = orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_gmv", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("order_month", F.col("orders").cast("long"),
                      *[F.col("q")[i].cast("decimal(29,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    d = delivered_orders(orders).join(
        orders.select("order_id", "customer_id").distinct(), "order_id", "left")
    states = customers.select("customer_id", "customer_state").distinct()
    j = d.join(states, "customer_id", "left").select(
        "order_id", "order_purchase_ts", "order_delivered_customer_ts", "order_estimated_delivery_ts",
        "customer_state").distinct()
    days = day_diff("order_purchase_ts", "order_delivered_customer_ts")
    agg = j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"))
    return agg.select("customer_state", F.col("delivered_orders").cast("long"),
                      F.col("q")[0].cast("long").alias("p50_days"), F.col("q")[1].cast("long").alias("p90_days"))


def approx_top_products(items: DataFrame, k: int = 100) -> DataFrame:
    """The k products on the most lines.  Counting per product is one partial
    aggregation, so the counts are exact; the top k is a bounded
    take-ordered."""
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("estimated_lines"))
    return counts.orderBy(F.desc("estimated_lines"), F.asc("product_id")).limit(k).select(
        "product_id", F.col("estimated_lines").cast("long"))
