"""Facts per person and purchase month: all that the six marts need of the past.

They can be corrected: the facts of some orders are taken out as they were and
put back as they are now, without looking at any other order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import day_diff, money

KEY = ("customer_unique_id", "order_month")
TOTALS = ("order_count", "delivered_order_count", "distinct_orders")
AMOUNTS = ("weighted_gmv", "weighted_payments")


def order_shares(person_order_rows: DataFrame, *also: str) -> DataFrame:
    """What each person row of an order adds to its person and month, beside the
    columns in ``also``.  One row of an order and month carries the order's count."""
    first = F.row_number().over(Window.partitionBy("order_id", "order_month").orderBy("customer_unique_id"))
    rows = person_order_rows.withColumn("distinct_orders", (first == 1).cast("long"))
    count = F.col("pair_weight")
    return rows.select(
        *also, *KEY, F.col("order_purchased_at").alias("first_order_at"), F.col("order_purchased_at").alias("last_order_at"),
        count.alias("order_count"),
        F.when(F.col("is_delivered"), count).otherwise(F.lit(0)).cast("long").alias("delivered_order_count"),
        "distinct_orders", *[money(F.col(c)).alias(c) for c in AMOUNTS])


def signed(shares: DataFrame, sign: str) -> DataFrame:
    """The shares as they are where column ``sign`` is 1, taken away where it is -1."""
    return shares.withColumns({c: (F.col(c) * F.col(sign)).cast("long") for c in TOTALS}
                              | {c: money(F.col(c) * F.col(sign)) for c in AMOUNTS}).drop(sign)


def person_month_facts(shares: DataFrame, *also: str) -> DataFrame:
    """Sum shares, or facts and shares, to one row per person and month (and ``also``).

    Landed rows are never withdrawn, so the first and last purchase of a month can
    only move outwards and shares taken away need not be undone there."""
    return shares.groupBy(*also, *KEY).agg(
        F.min("first_order_at").alias("first_order_at"), F.max("last_order_at").alias("last_order_at"),
        *[F.sum(c).alias(c) for c in TOTALS], *[money(F.sum(c)).alias(c) for c in AMOUNTS])


def rollup_from_months(facts: DataFrame) -> DataFrame:
    """The customer rollup: lifetime facts per person."""
    people = facts.groupBy("customer_unique_id").agg(
        F.min("first_order_at").alias("first_order_at"), F.max("last_order_at").alias("last_order_at"),
        F.sum("order_count").alias("order_count"), F.sum("delivered_order_count").alias("delivered_order_count"),
        money(F.sum("weighted_gmv")).alias("lifetime_gmv"),
        money(F.sum("weighted_payments")).alias("lifetime_payments"))
    return people.withColumn("customer_active_days", day_diff("first_order_at", "last_order_at") + F.lit(1))


def monthly_revenue_from_months(facts: DataFrame) -> DataFrame:
    """The monthly revenue mart: every fact is one buyer of its month."""
    months = facts.groupBy("order_month").agg(
        F.sum("distinct_orders").alias("order_count"), F.count(F.lit(1)).alias("active_customers"),
        money(F.sum("weighted_gmv")).alias("total_gmv"), money(F.sum("weighted_payments")).alias("total_payments"))
    return months.withColumn("payment_minus_gmv", money(F.col("total_payments") - F.col("total_gmv"))).orderBy(
        F.asc_nulls_last("order_month"))
