"""The six marts: cohorts, retention, churn, monthly revenue, revenue by
churn label, and a one-row summary.

Every cross join below has a one-row side (the as-of time, the latest month),
so it is a broadcast of a single row, not a product of two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    add_days,
    day_diff,
    month_start,
    months_between_starts,
    safe_ratio,
)

INACTIVE_DAYS = 90
COHORT_COLUMNS = ("customer_unique_id", "cohort_month", "first_order_at", "last_order_at", "order_count",
                  "delivered_order_count", "lifetime_gmv", "lifetime_payments", "customer_active_days")


def customer_cohorts(rollup: DataFrame) -> DataFrame:
    """Each person's acquisition month (month of first purchase) with their
    lifetime facts.  A person without a purchase time keeps a NULL cohort."""
    return rollup.withColumn("cohort_month", month_start("first_order_at")).select(*COHORT_COLUMNS)


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """People per cohort month: one row per calendar month, so it stays small
    however many people there are."""
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))


def activity_months(lifecycle: DataFrame) -> DataFrame:
    """Distinct (person, month of purchase) from lifecycle rows with a person."""
    return (
        lifecycle.filter(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", month_start("order_purchased_at").alias("activity_month"))
        .distinct()
    )


def cohort_retention(cohorts: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per (cohort month, activity month): months since cohort, cohort size,
    distinct buyers that month and their share of the cohort.

    Activity is deduplicated to (person, month) before it meets the cohorts,
    so a person who buys often costs one row per month, and the count per
    cell needs no distinct aggregation.  Cohort sizes have one row per month
    and join last.
    """
    act = activity_months(lifecycle)
    people = cohorts.select("customer_unique_id", "cohort_month")
    cells = (
        act.join(people, on="customer_unique_id", how="inner")
        .filter(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cohort_sizes(cohorts).filter(F.col("cohort_month").isNotNull())
    return cells.join(sizes, on="cohort_month", how="inner").select(
        "cohort_month",
        "activity_month",
        months_between_starts("cohort_month", "activity_month").alias("months_since_cohort"),
        F.col("cohort_customers").cast("long").alias("cohort_customers"),
        F.col("active_customers").cast("long").alias("active_customers"),
        safe_ratio("active_customers", "cohort_customers").alias("retention_rate"),
    )


def as_of_time(purchases: DataFrame, column: str = "order_purchased_at") -> DataFrame:
    """One row: the latest purchase time anywhere in the data (never the clock)."""
    return purchases.agg(F.max(column).alias("as_of_date"))


def customer_churn(cohorts: DataFrame, as_of: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Label each person churned when at least ``inactive_days`` calendar days
    separate their last purchase from the as-of time.

    ``as_of`` is the one-row frame of :func:`as_of_time`; it is taken from all
    orders, including those without a person.  ``churned_at`` keeps the time
    of day and is set for active people too.
    """
    days = day_diff("last_order_at", "as_of_date")
    return cohorts.crossJoin(F.broadcast(as_of)).select(
        "customer_unique_id", "cohort_month", "first_order_at", "last_order_at", "as_of_date",
        days.alias("days_since_last_order"),
        add_days("last_order_at", inactive_days).alias("churned_at"),
        F.coalesce(days >= F.lit(inactive_days), F.lit(False)).alias("is_churned_90d"),
        "order_count", "delivered_order_count", "lifetime_gmv", "lifetime_payments", "customer_active_days",
    )


def monthly_revenue(person_order_rows: DataFrame) -> DataFrame:
    """Per purchase month: distinct orders, distinct buyers, GMV, payments and
    payments minus GMV; ordered by month with the NULL month last."""
    agg = person_order_rows.groupBy("order_month").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("active_customers"),
        F.sum("weighted_gmv").alias("total_gmv"),
        F.sum("weighted_payments").alias("total_payments"),
    )
    return agg.select(
        "order_month",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("total_gmv").cast("decimal(38,2)").alias("total_gmv"),
        F.col("total_payments").cast("decimal(38,2)").alias("total_payments"),
        (F.col("total_payments") - F.col("total_gmv")).cast("decimal(38,2)").alias("payment_minus_gmv"),
    ).orderBy(F.asc_nulls_last("order_month"))


def monthly_revenue_by_churn(churn: DataFrame, person_order_rows: DataFrame) -> DataFrame:
    """Per purchase month: payments split by each person's churn label at the
    as-of time.

    Payments are first summed per (person, month), which bounds every person
    (the wholesaler included) to one row per month before the join with the
    one-row-per-person labels.
    """
    per_person = person_order_rows.groupBy("customer_unique_id", "order_month").agg(
        F.sum("weighted_payments").alias("payments")
    )
    labels = churn.select("customer_unique_id", "is_churned_90d")
    j = per_person.join(labels, on="customer_unique_id", how="left")
    zero = F.lit(0).cast("decimal(38,2)")
    agg = j.groupBy("order_month").agg(
        F.sum("payments").alias("total_payments"),
        F.sum(F.when(F.col("is_churned_90d"), F.col("payments")).otherwise(zero)).alias("churned"),
        F.sum(F.when(~F.col("is_churned_90d"), F.col("payments")).otherwise(zero)).alias("active"),
    )
    return agg.select(
        "order_month",
        F.col("total_payments").cast("decimal(38,2)").alias("total_payments"),
        F.col("churned").cast("decimal(38,2)").alias("churned_customer_payments"),
        F.col("active").cast("decimal(38,2)").alias("active_customer_payments"),
    ).orderBy(F.asc_nulls_last("order_month"))


def kpi_summary(churn: DataFrame, monthly: DataFrame, monthly_by_churn: DataFrame) -> DataFrame:
    """One row: as-of time, month range, customer and churn counts, churn rate,
    and the latest month's revenue and churn split.  No row at all when there
    is no non-NULL month."""
    people = churn.agg(
        F.max("as_of_date").alias("as_of_date"),
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(~F.col("is_churned_90d")).alias("active_customers"),
        F.count_if(F.col("is_churned_90d")).alias("churned_customers"),
    )
    months = monthly.filter(F.col("order_month").isNotNull()).agg(
        F.min("order_month").alias("first_order_month"),
        F.max("order_month").alias("last_order_month"),
    )
    latest = monthly.join(
        F.broadcast(months), F.col("order_month") == F.col("last_order_month"), "inner"
    ).select(
        "first_order_month", "last_order_month",
        F.col("order_month").alias("latest_order_month"),
        F.col("order_count").alias("latest_month_order_count"),
        F.col("active_customers").alias("active_customers_in_month"),
        F.col("total_gmv").alias("latest_month_gmv"),
        F.col("total_payments").alias("latest_month_payments"),
        F.col("payment_minus_gmv").alias("latest_month_payment_minus_gmv"),
    )
    split = monthly_by_churn.select(
        F.col("order_month").alias("latest_order_month"),
        F.col("churned_customer_payments").alias("latest_month_churned_customer_payments"),
        F.col("active_customer_payments").alias("latest_month_active_customer_payments"),
    )
    latest = latest.join(split, on="latest_order_month", how="inner")
    out = F.broadcast(people).crossJoin(latest)
    return out.select(
        "as_of_date", "first_order_month", "last_order_month",
        F.col("total_customers").cast("long").alias("total_customers"),
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("churned_customers").cast("long").alias("churned_customers"),
        safe_ratio("churned_customers", "total_customers").alias("churn_rate_90d"),
        "latest_order_month", "latest_month_order_count", "active_customers_in_month",
        "latest_month_gmv", "latest_month_payments", "latest_month_payment_minus_gmv",
        "latest_month_churned_customer_payments", "latest_month_active_customer_payments",
    )
