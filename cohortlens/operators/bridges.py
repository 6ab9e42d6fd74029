"""How monthly payments change: by kind of buyer, and as late rows land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import add_months_ntz, money, month_start, months_between_starts, safe_ratio


def revenue_bridge_monthly(orders: DataFrame) -> DataFrame:
    """Each month's payments from those of the month before: plus new and
    returned buyers and rises of retained ones, less their falls and lost buyers.

    ``orders`` are distinct orders with ``customer_unique_id``, ``order_month``
    and ``payment_total``.  A person has one row per month they bought in.  Such
    a row counts in its own month and, as opening revenue, in the next; so
    months are never joined, and a person who buys often weighs no more."""
    per_month = orders.groupBy("customer_unique_id", "order_month").agg(F.sum("payment_total").alias("paid"))
    history = Window.partitionBy("customer_unique_id").orderBy("order_month")
    last_month, next_month = F.lag("order_month").over(history), F.lead("order_month").over(history)
    c = F.col
    rows = per_month.select(
        "order_month", "paid", last_month.isNull().alias("is_new"),
        F.coalesce(months_between_starts(last_month, "order_month") == 1, F.lit(False)).alias("was_here"),
        F.coalesce(months_between_starts("order_month", next_month) == 1, F.lit(False)).alias("stays"),
        (c("paid") - F.lag("paid").over(history)).alias("change"))
    kind = F.when(c("is_new"), "new").when(c("was_here"), "retained").otherwise("returned")
    entries = rows.select(F.explode(F.array(
        F.struct("order_month", kind.alias("kind"), "paid", F.when(c("was_here"), c("change")).alias("change")),
        # The same revenue opens the month after; it is lost there if the person doesn't buy.
        F.struct(add_months_ntz("order_month", F.lit(1)).alias("order_month"),
                 F.when(c("stays"), "opening").otherwise("lost").alias("kind"), "paid",
                 F.lit(None).cast("decimal(38,2)").alias("change")))).alias("e")).select("e.*")

    def people(kind: str) -> Column:
        return F.count_if(c("kind") == kind).alias(f"{kind}_customers")

    def total(condition: Column, value: str | Column = "paid") -> Column:
        return F.coalesce(F.sum(F.when(condition, value if isinstance(value, Column) else c(value))), F.lit(0))

    here = c("kind").isin("new", "retained", "returned")
    months = entries.groupBy("order_month").agg(
        people("new"), people("retained"), people("returned"), people("lost"), F.count_if(here).alias("buyers"),
        total(c("kind").isin("opening", "lost")).alias("opening"), total(c("kind") == "new").alias("new"),
        total(c("kind") == "returned").alias("returned"), total(c("change") > 0, "change").alias("expansion"),
        total(c("change") < 0, -c("change")).alias("contraction"), total(c("kind") == "lost").alias("lost"),
        total(here).alias("closing"))
    # One row per month: a window over all of them is small.
    last = F.max(F.when(c("buyers") > 0, c("order_month"))).over(Window.partitionBy(F.lit(1)))
    months = months.withColumn("last", last).where("order_month <= last")
    kept = c("opening") + c("expansion") - c("contraction") - c("lost")
    return months.select(
        "order_month", "new_customers", "retained_customers", "returned_customers", "lost_customers",
        *[money(n).alias(f"{n}_payments") for n in ("opening", "new", "returned", "expansion", "contraction", "lost",
                                                    "closing")],
        safe_ratio(kept, "opening").alias("net_retention"))


def revenue_completeness(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month, how its payments grew month by month as rows landed.

    ``orders`` and ``payments`` are raw.  A payment counts once, under the
    purchase time of its order's first landing that has one, from the month in
    which both had landed.  Payments are dealt by order before copies are
    dropped, so that step and the join share one shuffle."""
    bought = orders.where("order_purchase_timestamp IS NOT NULL").groupBy("order_id").agg(
        F.min_by("order_purchase_timestamp", "loaded_at").alias("bought_at"), F.min("loaded_at").alias("order_landed"))
    paid = payments.repartition("order_id").groupBy("order_id", "payment_sequential").agg(
        F.min_by("payment_value", "loaded_at").alias("value"), F.min("loaded_at").alias("landed"))
    grown = paid.join(bought, "order_id").groupBy(
        month_start("bought_at").alias("order_month"),
        month_start(F.greatest("order_landed", "landed")).alias("known_month")).agg(F.sum("value").alias("added"))
    # A few rows per purchase month are left.
    month = Window.partitionBy("order_month")
    so_far = F.sum("added").over(month.orderBy("known_month"))
    return grown.select(
        "order_month", "known_month", money("added").alias("added_payments"), money(so_far).alias("known_payments"),
        safe_ratio(so_far, F.nullif(F.sum("added").over(month), F.lit(0))).alias("completeness"))
