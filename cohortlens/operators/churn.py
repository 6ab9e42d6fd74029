"""Churn analytics around the 90-day inactivity rule.

Several of these need "the previous purchase" or "the last purchase up to a
date" per person.  A window partitioned by person would sort all of one
person's orders in a single task, and one wholesale buyer may own a large
share of all orders.  Instead, purchases are first reduced to one row per
(person, calendar month) with partial aggregation: a gap of 90 days or more
can never fall inside one month, so month-level rows carry all the
information, and per-person windows then see at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import day_diff, month_index, month_start, safe_ratio

INACTIVE_DAYS = 90
WINDOWS = (60, 90, 120)
ACTIVITY_EVENTS = (
    ("purchased", "order_purchased_at"),
    ("approved", "order_approved_at"),
    ("delivered", "order_delivered_to_customer_at"),
)


def _stack(frame: DataFrame, key: str, key_type: str, entries: list[tuple[str, list[str]]],
           names: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate: entries are (key literal, [column per name])."""
    parts = ", ".join(f"{k}, " + ", ".join(cols) for k, cols in entries)
    return frame.selectExpr(f"stack({len(entries)}, {parts}) AS ({key}, {', '.join(names)})").withColumn(
        key, F.col(key).cast(key_type))


def churn_window_comparison(churn: DataFrame, windows=WINDOWS) -> DataFrame:
    """Churn counts and rates for several inactivity windows from the same
    as-of time, in one pass over the churn mart."""
    days = F.col("days_since_last_order")
    agg = churn.agg(F.count(F.lit(1)).alias("total"),
                    *[F.count_if(days >= w).alias(f"c{w}") for w in windows])
    out = _stack(agg, "inactive_days", "long", [(str(w), ["total", f"c{w}"]) for w in windows],
                 ["total_customers", "churned_customers"])
    return out.select(
        "inactive_days", F.col("total_customers").cast("long"), F.col("churned_customers").cast("long"),
        safe_ratio("churned_customers", "total_customers").alias("churn_rate"),
    )


def churn_by_activity_event(lifecycle: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """90-day churn rate when activity means purchase, approval or delivery.

    One aggregation per person takes all three last-event times at once; the
    three as-of times come from one global aggregate (a single row)."""
    as_of = lifecycle.agg(*[F.max(c).alias(f"asof_{e}") for e, c in ACTIVITY_EVENTS])
    people = lifecycle.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        *[F.max(c).alias(f"last_{e}") for e, c in ACTIVITY_EVENTS])
    j = people.crossJoin(F.broadcast(as_of))
    aggs = []
    for e, _ in ACTIVITY_EVENTS:
        last = F.col(f"last_{e}")
        aggs += [F.count(last).alias(f"n_{e}"),
                 F.count_if(last.isNotNull() & (day_diff(last, f"asof_{e}") >= inactive_days)).alias(f"c_{e}")]
    agg = j.agg(*aggs)
    out = _stack(agg, "activity_event", "string", [(f"'{e}'", [f"n_{e}", f"c_{e}"]) for e, _ in ACTIVITY_EVENTS],
                 ["customers", "churned_customers"])
    return out.select(
        "activity_event", F.col("customers").cast("long"), F.col("churned_customers").cast("long"),
        safe_ratio("churned_customers", "customers").alias("churn_rate"),
    )


def churn_right_censored(churn: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Per cohort, the churn rate among people observed for at least 90 days."""
    censored = day_diff("first_order_at", "as_of_date") < inactive_days
    agg = churn.filter(F.col("cohort_month").isNotNull()).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(censored).alias("censored_customers"),
        F.count_if(~F.coalesce(censored, F.lit(False)) & F.col("is_churned_90d")).alias("churned_customers"),
    )
    return agg.select(
        "cohort_month", F.col("customers").cast("long"), F.col("censored_customers").cast("long"),
        F.col("churned_customers").cast("long"),
        safe_ratio("churned_customers", F.col("customers") - F.col("censored_customers")).alias("churn_rate"),
    )


def churn_by_cohort(churn: DataFrame) -> DataFrame:
    """Per cohort (NULL its own row): people, churned, rate, and lifetime
    payments of churned versus active people."""
    zero = F.lit(0).cast("decimal(38,2)")
    flag = F.col("is_churned_90d")
    agg = churn.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(flag).alias("churned_customers"),
        F.sum(F.when(flag, F.col("lifetime_payments")).otherwise(zero)).alias("churned_payments"),
        F.sum(F.when(~flag, F.col("lifetime_payments")).otherwise(zero)).alias("active_payments"),
    )
    return agg.select(
        "cohort_month", F.col("customers").cast("long"), F.col("churned_customers").cast("long"),
        safe_ratio("churned_customers", "customers").alias("churn_rate"),
        F.coalesce("churned_payments", zero).cast("decimal(38,2)").alias("churned_payments"),
        F.coalesce("active_payments", zero).cast("decimal(38,2)").alias("active_payments"),
    )


def person_months(purchases: DataFrame) -> DataFrame:
    """One row per (person, month with a purchase): first and last purchase
    in that month.  ``purchases`` has customer_unique_id and
    order_purchased_at, both non-NULL."""
    return purchases.groupBy("customer_unique_id", month_start("order_purchased_at").alias("month")).agg(
        F.min("order_purchased_at").alias("month_first"), F.max("order_purchased_at").alias("month_last"))


def customer_reactivation(lifecycle: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Each return of a person after at least ``inactive_days`` without a purchase.

    With a window of 31 days or more, a qualifying gap always ends at the first
    purchase of a month and starts at the last purchase of the person's
    previous active month, so the per-person window runs over month rows only.
    """
    purchases = lifecycle.filter(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchased_at").isNotNull()
    ).select("customer_unique_id", "order_id", "order_purchased_at").distinct()
    if inactive_days < 31:
        w = Window.partitionBy("customer_unique_id").orderBy("order_purchased_at", "order_id")
        prev = purchases.withColumn("previous_order_at", F.lag("order_purchased_at").over(w))
        cur = "order_purchased_at"
    else:
        w = Window.partitionBy("customer_unique_id").orderBy("month")
        prev = person_months(purchases).withColumn("previous_order_at", F.lag("month_last").over(w))
        cur = "month_first"
    gap = day_diff("previous_order_at", cur)
    return prev.filter(gap >= inactive_days).select(
        "customer_unique_id", F.col(cur).alias("reactivated_at"), "previous_order_at", gap.alias("gap_days"))


def churn_rate_history(lifecycle: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """The 90-day churn rate as it stood at the end of every month.

    For each (person, active month) with last purchase date L, the person is
    churned at the month ends from the month of L + 90 days up to (not
    including) their next active month.  These spans become +1/-1 events per
    month, and running sums over the (few) months give the counts, so no
    person is paired with every month.
    """
    purchases = lifecycle.filter(
        F.col("customer_unique_id").isNotNull() & F.col("order_purchased_at").isNotNull()
    ).select("customer_unique_id", "order_purchased_at")
    pm = person_months(purchases).select("customer_unique_id", month_index("month").alias("mi"),
                                         F.col("month_last").cast("date").alias("last_date"))
    w = Window.partitionBy("customer_unique_id").orderBy("mi")
    pm = pm.withColumn("next_mi", F.lead("mi").over(w)).withColumn("first_mi", F.min("mi").over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    churn_mi = month_index(F.date_add("last_date", inactive_days))
    events = pm.select(
        F.explode(F.array(
            F.struct(F.when(F.col("mi") == F.col("first_mi"), F.col("mi")).alias("mi"),
                     F.lit(1).alias("d_customers"), F.lit(0).alias("d_churned")),
            F.struct(F.when((F.col("next_mi").isNull()) | (churn_mi < F.col("next_mi")), churn_mi).alias("mi"),
                     F.lit(0).alias("d_customers"), F.lit(1).alias("d_churned")),
            F.struct(F.when(churn_mi < F.col("next_mi"), F.col("next_mi")).alias("mi"),
                     F.lit(0).alias("d_customers"), F.lit(-1).alias("d_churned")),
        )).alias("e")
    ).select("e.*").filter(F.col("mi").isNotNull())
    deltas = events.groupBy("mi").agg(F.sum("d_customers").alias("dc"), F.sum("d_churned").alias("dh"))
    bounds = purchases.agg(month_index(F.min("order_purchased_at")).alias("lo"),
                           month_index(F.max("order_purchased_at")).alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi")).alias("mi"))
    # One row per calendar month of the data: a bounded table.
    running = Window.orderBy("mi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = months.join(deltas, on="mi", how="left").select(
        "mi",
        F.sum(F.coalesce("dc", F.lit(0))).over(running).alias("customers"),
        F.sum(F.coalesce("dh", F.lit(0))).over(running).alias("churned_customers"),
    )
    month_first_day = F.make_date(F.floor((F.col("mi") - 1) / 12).cast("int"), ((F.col("mi") - 1) % 12 + 1).cast("int"), F.lit(1))
    return j.select(
        F.last_day(month_first_day.cast("date")).alias("month_end"),
        F.col("customers").cast("long"), F.col("churned_customers").cast("long"),
        safe_ratio("churned_customers", "customers").alias("churn_rate"),
    )


def customer_survival_curve(churn: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Kaplan-Meier curve of days from first purchase to churn; people still
    active are censored at the as-of time.

    Durations are whole days, so the per-duration table is bounded by the
    time span of the data; the at-risk counts and the survival product are
    running aggregates over that table."""
    people = churn.filter(F.col("first_order_at").isNotNull()).select(
        F.when(F.col("is_churned_90d"), day_diff("first_order_at", "churned_at"))
        .otherwise(day_diff("first_order_at", "as_of_date")).alias("t"),
        F.col("is_churned_90d").alias("event"),
    )
    per_t = people.groupBy("t").agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("d"))
    at_risk = F.sum("n").over(Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = per_t.withColumn("at_risk", at_risk).filter(F.col("d") > 0)
    surv = F.product(F.lit(1.0) - F.col("d") / F.col("at_risk")).over(
        Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.select(
        F.col("t").cast("long").alias("days"), F.col("at_risk").cast("long"),
        F.col("d").cast("long").alias("churned"), surv.cast("double").alias("survival"),
    )


def churn_by_first_experience(orders: DataFrame, lifecycle: DataFrame, reviews: DataFrame,
                              churn: DataFrame) -> DataFrame:
    """90-day churn rate by how a person's first order went: its delivery
    ('on_time', 'late' against the estimate, or 'undelivered') and the lowest
    1-5 review score it received ('low' up to 2, 'neutral' 3, 'high' 4 or 5,
    'none').

    The first order is the earliest distinct order (ties by order id), taken
    with one partial aggregation per person; lifecycle and review rows are
    reduced to the first orders before they are aggregated per order.
    """
    first = orders.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchased_at", "order_id")).alias("f")).select(
        "customer_unique_id", F.col("f.order_id").alias("order_id"))
    firsts = first.select("order_id").distinct()
    delivery = lifecycle.join(firsts, "order_id", "left_semi").groupBy("order_id").agg(
        F.max(F.col("is_delivered").cast("int")).alias("delivered"),
        F.max("days_from_estimated_delivery").alias("delay"))
    scores = (reviews.filter(F.col("review_score").between(1, 5)).join(firsts, "order_id", "left_semi")
              .groupBy("order_id").agg(F.min("review_score").alias("low_score")))
    status = (F.when(F.coalesce(F.col("delivered"), F.lit(0)) == 0, "undelivered")
              .when(F.col("delay") > 0, "late").otherwise("on_time"))
    review = (F.when(F.col("low_score").isNull(), "none").when(F.col("low_score") <= 2, "low")
              .when(F.col("low_score") == 3, "neutral").otherwise("high"))
    j = (first.join(delivery, "order_id", "left").join(scores, "order_id", "left")
         .join(churn.select("customer_unique_id", "is_churned_90d"), "customer_unique_id", "inner"))
    agg = j.groupBy(status.alias("first_delivery"), review.alias("first_review")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("is_churned_90d").alias("churned_customers"))
    return agg.select("first_delivery", "first_review", F.col("customers").cast("long"),
                      F.col("churned_customers").cast("long"),
                      safe_ratio("churned_customers", "customers").alias("churn_rate"))


def churn_labels(lifecycle: DataFrame, as_of: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Each person's churn label at the as-of time, from orders and customers alone."""
    last = lifecycle.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.max("order_purchased_at").alias("last_order_at"))
    churned = F.coalesce(day_diff("last_order_at", "as_of_date") >= inactive_days, F.lit(False))
    return last.crossJoin(F.broadcast(as_of)).select("customer_unique_id", churned.alias("is_churned_90d"))


def backtest_churn_definition(purchases: DataFrame, as_of: DataFrame, windows=WINDOWS,
                              follow_up_days: int = INACTIVE_DAYS) -> DataFrame:
    """How often churn labels of the past proved right: per month end and
    inactivity window, the people labelled churned and active, and those of them
    who did and didn't buy in the ``follow_up_days`` after it.

    Month ends run from the month of the first purchase as long as the whole
    follow-up is known.  ``purchases`` has customer_unique_id and
    order_purchased_at, both non-NULL.

    From one active month of a person to the next, the label flips once to
    churned and the answer once to returned.  People are first counted by these
    four months; only the counts, whose number depends on the calendar alone,
    are spread over the month ends.
    """
    w = Window.partitionBy("customer_unique_id").orderBy("month")
    spans = person_months(purchases).select(
        month_index("month").alias("from_mi"),
        month_index(F.lead("month").over(w)).alias("next_mi"),
        month_index(F.date_sub(F.lead("month_first").over(w).cast("date"), follow_up_days)).alias("returned_mi"),
        *[month_index(F.date_add(F.col("month_last").cast("date"), d)).alias(f"churned_{d}") for d in windows])
    counts = spans.groupBy(*spans.columns).agg(F.count(F.lit(1)).alias("people"))
    until = F.least(F.col("next_mi") - 1, month_index("as_of_date"))
    first_day = F.make_date(F.floor((F.col("mi") - 1) / 12).cast("int"), ((F.col("mi") - 1) % 12 + 1).cast("int"), F.lit(1))
    ends = (counts.crossJoin(F.broadcast(as_of)).withColumn("mi", F.explode(F.sequence("from_mi", until)))
            .withColumn("month_end", F.last_day(first_day))
            .where(F.date_add("month_end", follow_up_days) <= F.col("as_of_date").cast("date")))
    labels = F.explode(F.array(*[F.struct(F.lit(d).cast("long").alias("inactive_days"),
                                          (F.col("mi") >= F.col(f"churned_{d}")).alias("churned")) for d in windows]))
    labelled = ends.select("month_end", "people", labels.alias("label"),
                           F.coalesce(F.col("mi") >= F.col("returned_mi"), F.lit(False)).alias("returned"))
    churned, returned = F.col("label.churned"), F.col("returned")

    def people(condition):
        return F.sum(F.when(condition, F.col("people")).otherwise(0)).cast("long")

    agg = labelled.groupBy("month_end", F.col("label.inactive_days").alias("inactive_days")).agg(
        people(churned).alias("churned_customers"), people(churned & returned).alias("churned_returned"),
        people(~churned).alias("active_customers"), people(~churned & ~returned).alias("active_silent"))
    right = (F.col("churned_customers") - F.col("churned_returned") + F.col("active_customers") - F.col("active_silent"))
    return agg.withColumn("correct_share", safe_ratio(right, F.col("churned_customers") + F.col("active_customers")))
