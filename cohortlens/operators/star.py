"""Star schema for dashboards: line and payment facts around five dimensions.

Every dimension has one row for unknown members, and a fact whose value is
missing, or is no member, points to it.  So each fact key matches exactly one
dimension row, and inner joins lose no fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import month_start

UNKNOWN = "unknown"
UNKNOWN_DATE = 0  # dates and months are numbered yyyymmdd and yyyymm

# The key that each fact shares with a dimension.
DIMENSION_KEYS = {"dim_date": "date_key", "dim_customer": "customer_key", "dim_cohort": "cohort_key",
                  "dim_product": "product_key", "dim_seller": "seller_key"}


def date_key(day: str | Column) -> Column:
    day = F.col(day) if isinstance(day, str) else day
    return F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN_DATE))


def cohort_key(month: str) -> Column:
    return F.coalesce(F.year(month) * 100 + F.month(month), F.lit(UNKNOWN_DATE))


def with_unknown(members: DataFrame, key: str, unknown: object) -> DataFrame:
    """``members`` and a last row that holds nothing but the unknown key."""
    row = members.sparkSession.range(1).select(*[
        F.lit(unknown if f.name == key else None).cast(f.dataType).alias(f.name) for f in members.schema])
    return members.unionByName(row)


def entity_dimension(entities: DataFrame, entity_id: str, key: str) -> DataFrame:
    """One row per id of ``entities`` with all its columns."""
    known = entities.where(F.col(entity_id).isNotNull() & (F.col(entity_id) != UNKNOWN))
    return with_unknown(known.dropDuplicates([entity_id]).select(F.col(entity_id).alias(key), "*"), key, UNKNOWN)


def cohort_dimension(churn: DataFrame) -> DataFrame:
    months = churn.where("cohort_month IS NOT NULL").select(cohort_key("cohort_month").alias("cohort_key"),
                                                            "cohort_month").distinct()
    return with_unknown(months, "cohort_key", UNKNOWN_DATE)


def date_dimension(orders: DataFrame, purchased_at: str = "order_purchase_timestamp") -> DataFrame:
    """Every date from the first to the last purchase."""
    day = F.col(purchased_at).cast("date")
    ends = orders.agg(F.min(day).alias("a"), F.max(day).alias("b")).where("a IS NOT NULL")
    d = F.col("date")
    days = ends.select(F.explode(F.sequence("a", "b")).alias("date")).select(
        date_key(d).alias("date_key"), "date", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), month_start(d).alias("month_start"), F.weekofyear(d).alias("iso_week"),
        (F.weekday(d) + 1).alias("iso_weekday"))
    return with_unknown(days, "date_key", UNKNOWN_DATE)


def order_members(orders: DataFrame, customers: DataFrame, churn: DataFrame) -> DataFrame:
    """Date, customer and cohort keys of each order's latest version."""
    people = customers.select("customer_id", "customer_unique_id").where("customer_id IS NOT NULL").dropDuplicates(
        ["customer_id"])
    cohorts = churn.select("customer_unique_id", cohort_key("cohort_month").alias("cohort_key")).where(
        F.col("customer_unique_id") != UNKNOWN)
    # A person without an entry in the churn mart is unknown.
    known = people.join(cohorts, "customer_unique_id").withColumnRenamed("customer_unique_id", "customer_key")
    return orders.select("order_id", "customer_id", date_key("order_purchase_timestamp").alias("date_key")).join(
        known, "customer_id", "left").select(
        "order_id", "date_key", F.coalesce("customer_key", F.lit(UNKNOWN)).alias("customer_key"),
        F.coalesce("cohort_key", F.lit(UNKNOWN_DATE)).alias("cohort_key"))


def with_order_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Fact rows with the keys of their order; unknown ones without an order."""
    unknown = {"date_key": UNKNOWN_DATE, "customer_key": UNKNOWN, "cohort_key": UNKNOWN_DATE}
    return rows.join(members, "order_id", "left").fillna(unknown)


def entity_key(rows: DataFrame, entity_id: str, strangers: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``key``: the id, or unknown where it is missing or among
    ``strangers``, the distinct ids that the dimension lacks (``key_value``)."""
    stranger = strangers.select(F.col("key_value").alias("_stranger"))
    return rows.join(stranger, F.col(entity_id) == F.col("_stranger"), "left").withColumn(
        key, F.when(F.col("_stranger").isNull() & F.col(entity_id).isNotNull(), F.col(entity_id)).otherwise(UNKNOWN)
    ).drop("_stranger")
