"""Customer profiles and the state, category and payment habits they rest on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import money, safe_ratio
from cohortlens.operators.revenue import english_categories


def home_states(lifecycle: DataFrame, customers: DataFrame) -> DataFrame:
    """One ``customer_state`` per person: that of their latest purchase.

    Purchases without a time rank last; of several states at the same time the
    smallest counts, NULL after all others.  Each person's orders first shrink
    to one row per state."""
    states = customers.select("customer_id", "customer_state").distinct()
    latest = (lifecycle.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id", "order_purchased_at")
              .join(states, "customer_id", "left")
              .groupBy("customer_unique_id", "customer_state").agg(F.max("order_purchased_at").alias("last_at")))
    order = Window.partitionBy("customer_unique_id").orderBy(
        F.col("last_at").desc_nulls_last(), F.col("customer_state").asc_nulls_last())
    return latest.withColumn("place", F.row_number().over(order)).where("place = 1").select(
        "customer_unique_id", "customer_state")


def customer_lifetime_by_state(churn: DataFrame, states: DataFrame) -> DataFrame:
    """People, orders, lifetime GMV and churn rate per home state."""
    found = churn.join(states, "customer_unique_id", "left").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("order_count").alias("orders"),
        money(F.sum("lifetime_gmv")).alias("lifetime_gmv"), F.count_if("is_churned_90d").alias("churned_customers"))
    return found.select("customer_state", "customers", "orders", "lifetime_gmv",
                        safe_ratio("lifetime_gmv", "customers").alias("gmv_per_customer"), "churned_customers",
                        safe_ratio("churned_customers", "customers").alias("churn_rate"))


def category_names(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id`` and its category: the English name, else the cleaned one, else 'unknown'."""
    return products.select("product_id", "product_category_name").dropDuplicates(["product_id"]).join(
        english_categories(translation), "product_category_name", "left").select(
        "product_id", F.coalesce("english", "product_category_name", F.lit("unknown")).alias("category"))


def order_habits(items: DataFrame, payments: DataFrame, reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """What each order says about its buyer, stacked: per ``order_id`` and
    ``kind`` (category, payment or review), a ``name``, an ``amount`` (item value,
    payments or the sum of scores) and a count ``n``."""
    none = F.lit(None).cast("string")
    bought = items.groupBy("order_id", "product_id").agg(F.sum("item_price").alias("amount")).join(
        categories, "product_id", "left").select(
        "order_id", F.lit("category").alias("kind"), F.coalesce("category", F.lit("unknown")).alias("name"),
        money("amount").alias("amount"), F.lit(0).alias("n"))
    paid = payments.where("payment_type IS NOT NULL").select(
        "order_id", F.lit("payment").alias("kind"), F.col("payment_type").alias("name"),
        money("payment_value").alias("amount"), F.lit(0).alias("n"))
    scored = reviews.where("review_score BETWEEN 1 AND 5").select("review_id", "order_id", "review_score").distinct()
    scored = scored.select("order_id", F.lit("review").alias("kind"), none.alias("name"),
                           money("review_score").alias("amount"), F.lit(1).alias("n"))
    return bought.unionByName(paid).unionByName(scored)


def customer_profiles(churn: DataFrame, states: DataFrame, lifecycle: DataFrame, habits: DataFrame) -> DataFrame:
    """One row per row of ``churn``, with the person's state, favourite category,
    main payment type, reviews and late orders.

    Habits are summed per person and name before the greatest is picked, ties
    going to the smaller name, so neither a person with many orders nor repeated
    landings of an order multiply rows."""
    orders = lifecycle.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id", "order_id").agg(
        F.coalesce(F.max(F.col("days_from_estimated_delivery") > 0), F.lit(False)).alias("late"))
    late = orders.where("late").groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("late_orders"))
    sums = orders.join(habits, "order_id").groupBy("customer_unique_id", "kind", "name").agg(
        F.sum("amount").alias("amount"), F.sum("n").alias("n"))

    def greatest(kind: str) -> Column:
        entry = F.struct((-F.col("amount")).alias("less"), "name")
        return F.min(F.when(F.col("kind") == kind, entry))["name"]

    review = F.col("kind") == "review"
    found = sums.groupBy("customer_unique_id").agg(
        greatest("category").alias("favourite_category"), greatest("payment").alias("main_payment_type"),
        F.sum("n").alias("reviews"), F.sum(F.when(review, F.col("amount"))).alias("score"))
    key = "customer_unique_id"
    return churn.select(key, "cohort_month", "is_churned_90d").join(states, key, "left").join(found, key, "left").join(
        late, key, "left").select(
        key, "cohort_month", "is_churned_90d", "customer_state", "favourite_category", "main_payment_type",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        safe_ratio("score", "reviews").alias("avg_review_score"),
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"))
