"""Current-state and history tables built from landed order rows.

``latest_versions`` keeps each order's latest landing; ``address_periods``
turns each person's dated zip prefixes into validity periods.  Both are pure
DataFrame functions, so the same code builds a table from scratch or
rebuilds the part of it that a new batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import month_start


def latest_versions(rows: DataFrame, key: str = "order_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest version.  Rows that tie on
    (key, version) are identical, so the choice among them does not matter."""
    cols = rows.columns
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def address_entries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, purchase time, zip) of staged orders with a purchase
    time, joined to their customer rows."""
    o = orders.filter(F.col("order_purchase_ts").isNotNull()).select("customer_id", "order_purchase_ts")
    c = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    return o.join(c, "customer_id", "inner").select(
        "customer_unique_id",
        F.col("order_purchase_ts").alias("entry_at"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
    ).distinct()


def _sort_keys():
    # Time, then zip with NULL after every value.
    return [F.col("entry_at"), F.col("zip_code_prefix").isNull(), F.col("zip_code_prefix")]


def address_periods(entries: DataFrame) -> DataFrame:
    """Each person's zip history as periods: consecutive entries (by time,
    then zip, NULL last) with the same zip (NULL equal to NULL) form one
    period; valid_to is the next period's valid_from.

    A person may own a large share of all orders, so no window runs over a
    whole person.  Entries are windowed per (person, month); each month's
    boundary is stitched to the previous active month through a per-person
    table of month summaries, which has at most one row per month.
    """
    e = entries.withColumn("month", month_start("entry_at"))
    in_month = Window.partitionBy("customer_unique_id", "month").orderBy(*_sort_keys())
    e = e.withColumn("prev_zip", F.lag("zip_code_prefix").over(in_month)).withColumn(
        "pos", F.row_number().over(in_month))
    # Last entry of each (person, month): the largest sort key.
    month_last = e.groupBy("customer_unique_id", "month").agg(
        F.max(F.struct(F.col("entry_at"), F.col("zip_code_prefix").isNull().alias("zip_missing"),
                       F.col("zip_code_prefix"))).alias("last"))
    by_month = Window.partitionBy("customer_unique_id").orderBy("month")
    month_last = month_last.select(
        "customer_unique_id", "month",
        F.lag(F.col("last.zip_code_prefix")).over(by_month).alias("prev_month_zip"),
        (F.row_number().over(by_month) == 1).alias("first_month"))
    e = e.join(month_last, ["customer_unique_id", "month"], "inner")
    prev = F.when(F.col("pos") == 1, F.col("prev_month_zip")).otherwise(F.col("prev_zip"))
    is_first = (F.col("pos") == 1) & F.col("first_month")
    starts = e.filter(is_first | ~prev.eqNullSafe(F.col("zip_code_prefix"))).select(
        "customer_unique_id", "month", "zip_code_prefix", F.col("entry_at").alias("valid_from"))
    # valid_to: the next start in the month, else the first start of the
    # person's next month that has one.
    start_in_month = Window.partitionBy("customer_unique_id", "month").orderBy(
        "valid_from", F.col("zip_code_prefix").isNull(), "zip_code_prefix")
    starts = starts.withColumn("next_in_month", F.lead("valid_from").over(start_in_month))
    first_start = starts.groupBy("customer_unique_id", "month").agg(F.min("valid_from").alias("first_start"))
    first_start = first_start.select(
        "customer_unique_id", "month",
        F.lead("first_start").over(Window.partitionBy("customer_unique_id").orderBy("month")).alias("next_month_start"))
    out = starts.join(first_start, ["customer_unique_id", "month"], "inner")
    return out.select(
        "customer_unique_id", "zip_code_prefix", "valid_from",
        F.coalesce("next_in_month", "next_month_start").alias("valid_to"))
