"""Order and customer facts: the intermediate layer between staging and marts.

``order_lifecycle`` is one row per staged order row paired with each staged
customer row of the same ``customer_id``.  Money is aggregated per order
before it meets any order row, so lines and payments never multiply each
other.

Repeated landings of an order give it k lifecycle rows, and the revenue facts
then give k revenue rows, so every pairing of the two counts that order k^2
times.  Rather than materialise that pairing with a second wide join, each
lifecycle row carries k and the consumers multiply its money by k: the
totals are identical, the join is one-to-one on the order key, and a badly
repeated order cannot blow up the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import day_diff, month_start, zero_money


def order_lifecycle(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach the person key to each staged order, flag delivery and count
    calendar days between lifecycle times (NULL when a time is missing)."""
    people = customers.select("customer_id", "customer_unique_id")
    o = orders.join(people, on="customer_id", how="left")
    return o.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.col("customer_unique_id"),
        F.col("order_status"),
        F.col("order_purchase_ts").alias("order_purchased_at"),
        F.col("order_approved_ts").alias("order_approved_at"),
        F.col("order_delivered_carrier_ts").alias("order_delivered_to_carrier_at"),
        F.col("order_delivered_customer_ts").alias("order_delivered_to_customer_at"),
        F.col("order_estimated_delivery_ts").alias("order_estimated_delivery_at"),
        F.col("order_delivered_customer_ts").isNotNull().alias("is_delivered"),
        day_diff("order_purchase_ts", "order_delivered_customer_ts").alias("days_purchase_to_delivery"),
        day_diff("order_purchase_ts", "order_delivered_carrier_ts").alias("days_purchase_to_carrier"),
        day_diff("order_estimated_delivery_ts", "order_delivered_customer_ts").alias("days_from_estimated_delivery"),
    )


MONEY_TYPES = (
    ("items_subtotal", "decimal(28,2)"), ("freight_total", "decimal(28,2)"), ("order_gmv", "decimal(29,2)"),
    ("payment_total", "decimal(28,2)"), ("item_count", "bigint"), ("payment_minus_gmv", "decimal(30,2)"),
)


def money_by_order(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order_id found on lines or payments: item subtotal, freight, GMV,
    payments, line count and payments minus GMV (a missing side counts 0).

    Lines and payments are stacked into one input and summed per order_id in
    a single aggregation: each side is reduced before anything meets the
    other (so they never multiply), both tables go through one shuffle, and
    the result stays partitioned by order_id for the join that follows."""
    null_money = F.lit(None).cast("decimal(18,2)")
    lines = items.select("order_id", F.col("item_price").alias("price"),
                         F.col("item_freight_value").alias("freight"), F.lit(1).alias("line"),
                         null_money.alias("paid"))
    paid_rows = payments.select("order_id", null_money.alias("price"), null_money.alias("freight"),
                                F.lit(0).alias("line"), F.col("payment_value").alias("paid"))
    m = lines.unionByName(paid_rows).groupBy("order_id").agg(
        F.sum("price").alias("items_subtotal"), F.sum("freight").alias("freight_total"),
        F.sum("line").alias("item_count"), F.sum("paid").alias("payment_total"))
    subtotal = F.coalesce(F.col("items_subtotal"), zero_money(28)).cast("decimal(28,2)")
    freight = F.coalesce(F.col("freight_total"), zero_money(28)).cast("decimal(28,2)")
    paid = F.coalesce(F.col("payment_total"), zero_money(28)).cast("decimal(28,2)")
    gmv = (subtotal + freight).cast("decimal(29,2)")
    return m.select(
        "order_id",
        subtotal.alias("items_subtotal"),
        freight.alias("freight_total"),
        gmv.alias("order_gmv"),
        paid.alias("payment_total"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
        (paid - gmv).cast("decimal(30,2)").alias("payment_minus_gmv"),
    )


def _with_money(order_ids: DataFrame, money: DataFrame) -> DataFrame:
    """Attach money to order ids; an order with no lines and no payments gets 0."""
    j = order_ids.join(money, on="order_id", how="left")
    return j.select("order_id", *[F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t).alias(c) for c, t in MONEY_TYPES])


def order_revenue(lifecycle: DataFrame, money: DataFrame) -> DataFrame:
    """One revenue row per lifecycle row: the money of its order.  Lines and
    payments of orders absent from the lifecycle drop out."""
    return _with_money(lifecycle.select("order_id"), money)


def order_money(lifecycle: DataFrame, money: DataFrame) -> DataFrame:
    """One row per distinct order_id of the lifecycle with its money."""
    return _with_money(lifecycle.select("order_id").distinct(), money)


def person_orders(lifecycle: DataFrame, money: DataFrame) -> DataFrame:
    """Lifecycle rows with a person, each carrying its order's money weighted
    by the number of revenue rows it pairs with (``pair_weight`` = k, the
    order's number of lifecycle rows).

    ``money`` is :func:`money_by_order`.  k is a count over a window by
    order_id, which shares the one shuffle of the lifecycle by order_id that
    the money join needs; the orders and customers are scanned and joined
    once.  Rows without a person are removed after k is counted (they still
    count towards k) and before anything is shuffled by person, so they
    cannot form one huge NULL partition.
    """
    k = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    lc = lifecycle.select(
        "order_id", "customer_unique_id", "order_purchased_at", "is_delivered",
        month_start("order_purchased_at").alias("order_month"),
    ).withColumn("pair_weight", k).filter(F.col("customer_unique_id").isNotNull())
    w = F.col("pair_weight")
    return lc.join(money, on="order_id", how="left").select(
        "order_id", "customer_unique_id", "order_purchased_at", "order_month", "is_delivered",
        w.cast("long").alias("pair_weight"),
        F.coalesce(F.col("order_gmv"), zero_money(29)).cast("decimal(29,2)").alias("order_gmv"),
        F.coalesce(F.col("payment_total"), zero_money(28)).cast("decimal(28,2)").alias("payment_total"),
        (w * F.coalesce(F.col("order_gmv"), zero_money(29))).alias("weighted_gmv"),
        (w * F.coalesce(F.col("payment_total"), zero_money(28))).alias("weighted_payments"),
    )


def customer_rollup(person_order_rows: DataFrame) -> DataFrame:
    """Per person: first and last purchase, order and delivered counts,
    lifetime GMV and payments, and the inclusive active span in days.

    One hot person (a wholesaler) is handled by map-side partial aggregation.
    """
    agg = person_order_rows.groupBy("customer_unique_id").agg(
        F.min("order_purchased_at").alias("first_order_at"),
        F.max("order_purchased_at").alias("last_order_at"),
        F.sum("pair_weight").alias("order_count"),
        F.sum(F.when(F.col("is_delivered"), F.col("pair_weight")).otherwise(F.lit(0))).alias("delivered_order_count"),
        F.sum("weighted_gmv").alias("lifetime_gmv"),
        F.sum("weighted_payments").alias("lifetime_payments"),
    )
    return agg.select(
        "customer_unique_id",
        "first_order_at",
        "last_order_at",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("delivered_order_count").cast("long").alias("delivered_order_count"),
        F.col("lifetime_gmv").cast("decimal(38,2)").alias("lifetime_gmv"),
        F.col("lifetime_payments").cast("decimal(38,2)").alias("lifetime_payments"),
        (day_diff("first_order_at", "last_order_at") + F.lit(1)).alias("customer_active_days"),
    )


def distinct_orders(person_order_rows: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_unique_id, order_purchased_at) of lifecycle
    rows with a person and a purchase time, each with its money once.

    Built from the person rows of :func:`person_orders`, so jobs that need
    both the distinct orders and the per-person facts share one computation
    of the order facts."""
    return (person_order_rows.filter(F.col("order_purchased_at").isNotNull())
            .select("order_id", "customer_unique_id", "order_purchased_at", "order_month",
                    "order_gmv", "payment_total")
            .distinct())
