"""Revenue, fulfilment and customer-value reports.

Dimension tables (sellers, products, translations, customers' states) are
joined *after* the facts are aggregated wherever the result allows it, so a
hot key (one seller holds a tenth of all lines) is collapsed by partial
aggregation before any join sees it.  Joins on large keys are left to the
planner; adaptive execution turns a side that proves small at run time into a
broadcast and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import day_diff, month_index, month_start, safe_ratio
from cohortlens.operators.ranking import count_below


def _zero():
    return F.lit(0).cast("decimal(38,2)")


def order_months(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, month of purchase) of staged orders with a purchase
    time.  Every staged order row reaches the lifecycle (the customer join is
    a left join), so this equals the lifecycle's distinct (order, month)."""
    return (orders.filter(F.col("order_purchase_ts").isNotNull())
            .select("order_id", month_start("order_purchase_ts").alias("order_month")).distinct())


def customer_value_segments(orders: DataFrame) -> DataFrame:
    """Revenue mix by the number of distinct orders a person placed."""
    per_person = orders.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n"), F.sum("order_gmv").alias("gmv"),
        F.sum("payment_total").alias("payments"))
    seg = (F.when(F.col("n") == 1, "1").when(F.col("n") == 2, "2")
           .when(F.col("n") <= 5, "3-5").otherwise("6+"))
    per_seg = per_person.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").alias("orders"),
        F.sum("gmv").alias("gmv"), F.sum("payments").alias("payments"))
    # At most four segment rows: a window over all of them is tiny.
    total = F.sum("gmv").over(Window.partitionBy(F.lit(1)))
    return per_seg.withColumn("all_gmv", total).select(
        "segment", F.col("customers").cast("long"), F.col("orders").cast("long"),
        F.col("gmv").cast("decimal(38,2)"), F.col("payments").cast("decimal(38,2)"),
        safe_ratio("gmv", "all_gmv").alias("gmv_share"))


def rfm_scores(orders: DataFrame, as_of: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person, each scored 1 to 5
    as 1 + floor(5 w / n), w = people with a strictly worse value.

    The w counts come from :func:`count_below`, a distributed prefix count,
    never from a window over all people in one task."""
    per_person = orders.groupBy("customer_unique_id").agg(
        F.max("order_purchased_at").alias("last_at"), F.count_distinct("order_id").alias("frequency"),
        F.sum("payment_total").alias("monetary"))
    base = per_person.crossJoin(F.broadcast(as_of)).select(
        "customer_unique_id", day_diff("last_at", "as_of_date").alias("recency_days"),
        F.col("frequency").cast("long"), F.col("monetary").cast("decimal(38,2)"))
    n = F.col("n_people")
    counts = base.agg(F.count(F.lit(1)).alias("n_people"))
    rec = count_below(base, "recency_days").select("recency_days", F.col("n_above").alias("w_r"))
    fre = count_below(base, "frequency").select("frequency", F.col("n_below").alias("w_f"))
    mon = count_below(base, "monetary").select("monetary", F.col("n_below").alias("w_m"))
    j = (base.join(rec, "recency_days", "left").join(fre, "frequency", "left").join(mon, "monetary", "left")
         .crossJoin(F.broadcast(counts)))

    def score(w):
        return (F.lit(1) + F.floor(F.lit(5) * F.coalesce(F.col(w), F.lit(0)) / n)).cast("long")

    return j.select("customer_unique_id", "recency_days", "frequency", "monetary",
                    score("w_r").alias("r_score"), score("w_f").alias("f_score"), score("w_m").alias("m_score"))


def order_reconciliation_exceptions(money: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Orders whose payments differ from their GMV by more than the tolerance."""
    diff = F.col("payment_minus_gmv")
    tol = F.lit(tolerance).cast("decimal(10,2)")
    kind = (F.when(F.col("payment_total") == 0, "unpaid").when(F.col("order_gmv") == 0, "no_items")
            .when(diff > 0, "overpaid").otherwise("underpaid"))
    return money.filter(F.abs(diff) > tol).select(
        "order_id", "order_gmv", "payment_total", "payment_minus_gmv", kind.alias("kind"))


def revenue_growth_monthly(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth and trailing three-month payments.  Missing
    calendar months count as 0 in the trailing sum and as no previous month.

    Range frames over the month index look up calendar neighbours directly;
    the input has one row per month, so a window over all of it is small."""
    m = monthly.filter(F.col("order_month").isNotNull()).select(
        "order_month", "total_payments", month_index("order_month").alias("mi"))
    by_month = Window.orderBy("mi")
    prev = F.sum("total_payments").over(by_month.rangeBetween(-1, -1))
    trailing = F.sum("total_payments").over(by_month.rangeBetween(-2, 0))
    j = m.select("order_month", "total_payments", prev.alias("p1"), trailing.alias("t3"))
    p1 = F.col("p1")
    return j.select(
        "order_month", F.col("total_payments").cast("decimal(38,2)"),
        p1.cast("decimal(38,2)").alias("previous_payments"),
        (F.try_divide(F.col("total_payments").cast("double"), F.when(p1 != 0, p1.cast("double"))) - 1
         ).alias("mom_growth"),
        F.col("t3").cast("decimal(38,2)").alias("trailing_3m_payments"),
    )


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (month, payment type): payment rows, orders, value and the share
    of the month's value."""
    p = payments.join(order_months(orders), on="order_id", how="inner")
    agg = p.groupBy("order_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"))
    month_total = F.sum("value").over(Window.partitionBy("order_month"))
    return agg.select(
        "order_month", "payment_type", F.col("payments").cast("long"), F.col("orders").cast("long"),
        F.col("value").cast("decimal(38,2)"),
        F.try_divide(F.col("value").cast("double"), F.when(month_total != 0, month_total.cast("double"))
                     ).alias("value_share"))


def payment_installment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (month, installments): card payments, orders, value and the share of
    the month's card value.  NULL and 0 installments are groups of their own."""
    cards = payments.where(F.col("payment_type").isin("credit_card", "debit_card")).join(order_months(orders), "order_id")
    agg = cards.groupBy("order_month", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(38,2)").alias("value"))
    month_total = F.sum("value").over(Window.partitionBy("order_month"))
    return agg.select("order_month", "payment_installments", "payments", "orders", "value",
                      safe_ratio("value", month_total).alias("value_share"))


def state_revenue_monthly(lifecycle: DataFrame, money: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (month, customer state): buyers, orders and payments."""
    rows = (lifecycle.filter(F.col("order_purchased_at").isNotNull())
            .select("order_id", "customer_id", "customer_unique_id", "order_purchased_at").distinct())
    states = customers.select("customer_id", "customer_state").distinct()
    j = (rows.join(states, on="customer_id", how="left")
         .join(money.select("order_id", "payment_total"), on="order_id", how="left"))
    agg = j.groupBy(month_start("order_purchased_at").alias("order_month"), "customer_state").agg(
        F.count_distinct("customer_unique_id").alias("buyers"), F.count_distinct("order_id").alias("orders"),
        F.sum(F.coalesce("payment_total", _zero())).alias("payments"))
    return agg.select("order_month", "customer_state", F.col("buyers").cast("long"),
                      F.col("orders").cast("long"), F.col("payments").cast("decimal(38,2)"))


def english_categories(translation: DataFrame) -> DataFrame:
    """One English name per cleaned category: the smallest non-NULL one."""
    return translation.filter(F.col("product_category_name").isNotNull()).groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("english"))


def category_revenue_monthly(items: DataFrame, products: DataFrame, translation: DataFrame,
                             orders: DataFrame) -> DataFrame:
    """Per (month, English category): orders, lines, item value and freight.

    Lines are first reduced to (month, product, order) groups, which keeps
    the distinct-order count exact while a hot product shrinks map-side; the
    product and translation tables then join the reduced rows."""
    lines = items.join(order_months(orders), on="order_id", how="inner")
    per_product = lines.groupBy("order_month", "product_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("item_price").alias("items_value"),
        F.sum("item_freight_value").alias("freight_value"))
    cat = products.select("product_id", "product_category_name")
    j = (per_product.join(cat, on="product_id", how="left")
         .join(english_categories(translation), on="product_category_name", how="left"))
    category = F.coalesce(F.col("english"), F.col("product_category_name"), F.lit("unknown"))
    agg = j.groupBy("order_month", category.alias("category")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("lines").alias("lines"),
        F.sum("items_value").alias("items_value"), F.sum("freight_value").alias("freight_value"))
    return agg.select(
        "order_month", "category", F.col("orders").cast("long"), F.col("lines").cast("long"),
        F.coalesce("items_value", _zero()).cast("decimal(38,2)").alias("items_value"),
        F.coalesce("freight_value", _zero()).cast("decimal(38,2)").alias("freight_value"))


def seller_performance(items: DataFrame, sellers: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per seller: orders, lines, item value, freight and late-delivered orders."""
    late = lifecycle.filter(F.col("days_from_estimated_delivery") > 0).select("order_id").distinct() \
        .withColumn("is_late", F.lit(True))
    lines = items.join(late, on="order_id", how="left")
    agg = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("item_price").alias("items_value"), F.sum("item_freight_value").alias("freight_value"),
        F.count_distinct(F.when(F.col("is_late"), F.col("order_id"))).alias("late_orders"))
    states = sellers.select("seller_id", "seller_state")
    return agg.join(states, on="seller_id", how="left").select(
        "seller_id", "seller_state", F.col("orders").cast("long"), F.col("lines").cast("long"),
        F.coalesce("items_value", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("items_value"),
        F.coalesce("freight_value", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("freight_value"),
        F.col("late_orders").cast("long"))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Distinct delivered orders of the staged orders (person or not)."""
    return (orders.filter(F.col("order_purchase_ts").isNotNull() & F.col("order_delivered_customer_ts").isNotNull())
            .select("order_id", "order_purchase_ts", "order_delivered_customer_ts", "order_estimated_delivery_ts")
            .distinct())


def delivery_performance_monthly(orders: DataFrame) -> DataFrame:
    d = delivered_orders(orders)
    late = F.col("order_delivered_customer_ts").cast("date") > F.col("order_estimated_delivery_ts").cast("date")
    agg = d.groupBy(month_start("order_purchase_ts").alias("order_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"),
        F.avg(day_diff("order_purchase_ts", "order_delivered_customer_ts").cast("double")).alias("avg_days"))
    return agg.select(
        "order_month", F.col("delivered_orders").cast("long"), F.col("late_orders").cast("long"),
        safe_ratio("late_orders", "delivered_orders").alias("late_share"),
        F.col("avg_days").cast("double").alias("avg_days_to_delivery"))


def order_status_monthly(orders: DataFrame) -> DataFrame:
    agg = orders.filter(F.col("order_purchase_ts").isNotNull()).groupBy(
        month_start("order_purchase_ts").alias("order_month"), "order_status").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("row_count"))
    return agg.select("order_month", "order_status", F.col("orders").cast("long"), F.col("row_count").cast("long"))


DELAY_BUCKETS = (("on_time", None, 0), ("1-3", 1, 3), ("4-7", 4, 7), ("8-14", 8, 14), ("15+", 15, None))


def delay_bucket(delay):
    out = None
    for name, lo, hi in DELAY_BUCKETS:
        cond = (delay <= hi) if lo is None else ((delay >= lo) if hi is None else delay.between(lo, hi))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def review_delay_impact(reviews: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Review scores by how late the order was delivered against its estimate."""
    r = reviews.filter(F.col("review_score").between(1, 5)).select("review_id", "order_id", "review_score").distinct()
    delays = lifecycle.filter(F.col("order_delivered_to_customer_at").isNotNull()).select(
        "order_id", F.col("days_from_estimated_delivery").alias("delay")).distinct()
    j = r.join(delays, on="order_id", how="inner").withColumn("delay_bucket", delay_bucket(F.col("delay")))
    agg = j.filter(F.col("delay_bucket").isNotNull()).groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_score_share"))
    return agg.select("delay_bucket", F.col("reviews").cast("long"), F.col("avg_score").cast("double"),
                      F.col("low_score_share").cast("double"))
