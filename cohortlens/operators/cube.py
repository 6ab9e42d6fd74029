"""Sales by any choice of month, state, category and churn segment."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import month_start, zero_money
from cohortlens.operators.revenue import english_categories

DIMENSIONS = ("order_month", "customer_state", "category")


def dashboard_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                   translation: DataFrame, labels: DataFrame) -> DataFrame:
    """Buyers, orders and item value per combination of values, NULL meaning 'all'.

    ``orders`` has one staged row per order, ``labels`` one churn label per person.
    Lines without an order, purchase time or person are left out; repeated lines count.

    Distinct counts need no distinct aggregation.  An order has one month, state
    and person, so it counts once under each of its categories and once, under
    the smallest of them, where categories don't matter.  People are reduced to
    one row per combination before they are counted; their label is fixed, so
    the churn segments of a combination simply add up.
    """
    buyers = customers.groupBy("customer_id").agg(F.min(F.struct("customer_unique_id", "customer_state")).alias("c"))
    known = orders.where("order_purchase_ts IS NOT NULL").join(buyers, "customer_id").select(
        "order_id", month_start("order_purchase_ts").alias("order_month"),
        F.col("c.customer_unique_id").alias("person"),
        F.coalesce(F.nullif("c.customer_state", F.lit("")), F.lit("unknown")).alias("customer_state"),
    ).where("person IS NOT NULL")
    categories = products.join(english_categories(translation), "product_category_name", "left").select(
        "product_id", F.coalesce("english", "product_category_name").alias("category"))
    per_product = items.groupBy("order_id", "product_id").agg(F.sum("item_price").alias("value"))
    per_category = (per_product.join(categories, "product_id", "left")
                    .groupBy("order_id", F.coalesce("category", F.lit("unknown")).alias("category"))
                    .agg(F.sum("value").alias("value")))
    main = F.min("category").over(Window.partitionBy("order_id"))
    lines = per_category.withColumn("is_main", (F.col("category") == main).cast("long")).join(known, "order_id")
    cells = lines.groupBy("person", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_main").alias("main_orders"), F.sum("value").alias("value"))

    # Labels first: that deals the cells by person, where all choices are then
    # summed, so a cell is shuffled once and not once per choice.
    choices = F.array(*[F.struct(*[F.when(F.lit(used), F.col(d)).alias(d) for d, used in zip(DIMENSIONS, chosen)])
                        for chosen in product((True, False), repeat=len(DIMENSIONS))])
    labelled = cells.join(labels.withColumnRenamed("customer_unique_id", "person"), "person").select(
        "person", "is_churned_90d", "orders", "main_orders", "value", F.explode(choices).alias("choice"))
    people = labelled.select("*", "choice.*").groupBy("person", "is_churned_90d", *DIMENSIONS).agg(
        F.when(F.col("category").isNull(), F.sum("main_orders")).otherwise(F.sum("orders")).alias("orders"),
        F.sum("value").alias("value"))
    segments = people.groupBy(*DIMENSIONS, "is_churned_90d").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("value").alias("value"))
    everyone = segments.groupBy(*DIMENSIONS).agg(
        F.lit(None).cast("boolean").alias("is_churned_90d"),
        *[F.sum(c).alias(c) for c in ("buyers", "orders", "value")])
    return segments.unionByName(everyone).select(
        *DIMENSIONS, "is_churned_90d", F.col("buyers").cast("long"), F.col("orders").cast("long"),
        F.coalesce("value", zero_money()).cast("decimal(38,2)").alias("items_value"))
