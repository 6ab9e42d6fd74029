"""Validation of published marts: PASS, FAIL or WARN per check.

Every validator returns a one-row DataFrame ``(check_name, status, details)``.
The predicates run in Spark as one aggregate over the mart; only that row and
a sample of at most ten offending keys (taken with an ordered ``limit``, so a
bounded top-k, never a full collect) make up the result.  WARN always means
an expected column is missing; column names are matched ignoring case.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.operators.checks import union_all

RESULT_SCHEMA = StructType([
    StructField("check_name", StringType(), False),
    StructField("status", StringType(), False),
    StructField("details", StringType(), True),
])

SAMPLE_SIZE = 10


def find_column(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def _result(spark: SparkSession, name: str, status: str, details: str) -> DataFrame:
    return spark.createDataFrame([(name, status, details)], RESULT_SCHEMA)


def _finish(frame: DataFrame, name: str, status: Column, details: Column) -> DataFrame:
    return frame.select(
        F.lit(name).alias("check_name"), status.alias("status"), details.cast("string").alias("details")
    )


def _sample(df: DataFrame, bad: Column, label: Column, keys: Sequence[Column]) -> DataFrame:
    """One row: the labels of at most SAMPLE_SIZE offending rows, ascending by
    ``keys`` (a bounded top-k, then a sort of those few rows)."""
    picked = df.filter(bad).select(
        F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], label.cast("string").alias("label")).alias("s")
    ).orderBy("s").limit(SAMPLE_SIZE)
    return picked.agg(
        F.concat_ws(", ", F.transform(F.array_sort(F.collect_list("s")), lambda s: s["label"])).alias("sample")
    )


def nulls_last(c: Column) -> list[Column]:
    """Ascending sort keys that put NULL after every value."""
    return [c.isNull(), c]


def _bad_rows_check(df: DataFrame, name: str, bad: Column, label: Column, keys: Sequence[Column],
                    what: str) -> DataFrame:
    bad = F.coalesce(bad, F.lit(False))
    stats = df.agg(F.count_if(bad).alias("n_bad"))
    sample = _sample(df, bad, label, keys)
    j = stats.crossJoin(sample)
    status = F.when(F.col("n_bad") > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))
    details = F.when(
        F.col("n_bad") > 0,
        F.format_string(f"%d {what}; sample: %s", F.col("n_bad"), F.col("sample")),
    ).otherwise(F.lit(f"No {what}."))
    return _finish(j, name, status, details)


# Which rows of a mart fail: the rules that the verdicts count and `failing_rows` returns.


def negative_totals() -> Column:
    return (F.col("total_payments") < 0) | (F.col("total_gmv") < 0)


def unreconciled(diff: Column, abs_tol: float) -> Column:
    return F.abs(diff) > F.lit(abs_tol)


def broken_split(total: Column, churned: Column, active: Column, abs_tol: float) -> Column:
    return (F.abs(churned + active - total) > F.lit(abs_tol)) | (total < 0) | (churned < 0) | (active < 0)


def wrong_flag(flag: Column, days: Column, inactive_days: int) -> Column:
    return (flag & (days < inactive_days)) | (~flag & (days >= inactive_days))


def rate_out_of_bounds(rate: Column) -> Column:
    return (rate < 0) | (rate > 1)


REVENUE_CHECK = "mart_monthly_revenue non-negative totals"
RECONCILIATION_CHECK = "mart_monthly_revenue reconciliation diff"
SPLIT_CHECK = "mart_monthly_revenue_churn split reconciliation"
FLAG_CHECK = "mart_customer_churn churn flag logic"
RETENTION_CHECK = "mart_customer_retention retention_rate bounds"


def failing_rows(readers: Mapping[str, Callable[[], DataFrame]], abs_tol: float = 1.0,
                 diff_col: str = "payment_minus_gmv", inactive_days: int = 90) -> DataFrame:
    """Every mart row that fails a content check, whole, once per check."""
    c = F.col

    def month(name: str) -> Column:
        return F.coalesce(F.col(name).cast("date").cast("string"), F.lit("NULL"))

    rules = [
        (REVENUE_CHECK, "mart_monthly_revenue", negative_totals(), month("order_month")),
        (RECONCILIATION_CHECK, "mart_monthly_revenue", unreconciled(c(diff_col), abs_tol), month("order_month")),
        (SPLIT_CHECK, "mart_monthly_revenue_churn",
         broken_split(c("total_payments"), c("churned_customer_payments"), c("active_customer_payments"), abs_tol),
         month("order_month")),
        (FLAG_CHECK, "mart_customer_churn",
         wrong_flag(c("is_churned_90d"), c("days_since_last_order"), inactive_days), c("customer_unique_id")),
        (RETENTION_CHECK, "mart_customer_retention", rate_out_of_bounds(c("retention_rate")),
         F.concat_ws("/", month("cohort_month"), month("activity_month"))),
    ]
    parts = [readers[mart]().where(bad).select(
        F.lit(name).alias("check_name"), F.lit(mart).alias("mart"), key.alias("row_key"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("mart_row")) for name, mart, bad, key in rules]
    return union_all(parts)


def validate_queryable(spark: SparkSession, table: str, reader: Callable[[], DataFrame]) -> DataFrame:
    """PASS when the table can be read and its rows counted (also when empty)."""
    name = f"{table} exists"
    try:
        reader().count()
    except Exception as exc:
        msg = str(exc).strip() or type(exc).__name__
        return _result(spark, name, "FAIL", f"Cannot query table: {msg}")
    return _result(spark, name, "PASS", "Table is queryable.")


def validate_single_row(summary: DataFrame) -> DataFrame:
    n = summary.agg(F.count(F.lit(1)).alias("n"))
    ok = F.col("n") == 1
    details = F.concat(F.lit("Row count = "), F.col("n").cast("string"),
                       F.when(ok, F.lit("")).otherwise(F.lit(" (expected 1)")))
    return _finish(n, "mart_kpi_summary has 1 row", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")), details)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def validate_kpi_consistency(summary: DataFrame, churn_tol: float = 0.005) -> DataFrame:
    """In order: FAIL unless one row; WARN when a count or rate column is
    missing; FAIL when the counts do not add up or the rate is further than
    ``churn_tol`` from churned / total.  Comparisons with NULL or NaN are
    skipped."""
    name = "mart_kpi_summary KPI consistency"
    needed = ["total_customers", "active_customers", "churned_customers", "churn_rate_90d"]
    cols = {n: find_column(summary, n) for n in needed}
    missing = [n for n, c in cols.items() if c is None]
    if missing:
        n = summary.agg(F.count(F.lit(1)).alias("n"))
        status = F.when(F.col("n") != 1, F.lit("FAIL")).otherwise(F.lit("WARN"))
        details = F.when(F.col("n") != 1, F.format_string("Expected exactly 1 row, found %d", F.col("n"))).otherwise(
            F.lit("Missing columns: " + ", ".join(missing)))
        return _finish(n, name, status, details)
    agg = summary.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(F.col(cols[k]).cast("double")).alias(k) for k in needed],
    )
    total, active, churned, rate = (F.col(k) for k in needed)
    issues = F.concat_ws(
        " | ",
        F.when(_finite(active) & _finite(total) & (active > total),
               F.format_string("active_customers (%.0f) > total_customers (%.0f)", active, total)),
        F.when(_finite(active) & _finite(churned) & _finite(total) & (active + churned != total),
               F.format_string("active_customers + churned_customers (%.0f) != total_customers (%.0f)",
                               active + churned, total)),
        F.when(_finite(total) & (total > 0) & _finite(churned) & _finite(rate)
               & (F.abs(churned / F.when(total > 0, total) - rate) > F.lit(churn_tol)),
               F.format_string("churn_rate_90d (%.6f) differs from churned/total (%.6f) by more than %s",
                               rate, churned / F.when(total > 0, total), F.lit(str(churn_tol)))),
    )
    status = (F.when(F.col("n") != 1, F.lit("FAIL"))
              .when(issues != "", F.lit("FAIL")).otherwise(F.lit("PASS")))
    details = (F.when(F.col("n") != 1, F.format_string("Expected exactly 1 row, found %d", F.col("n")))
               .when(issues != "", issues).otherwise(F.lit("Counts add up and churn rate matches.")))
    return _finish(agg, name, status, details)


def validate_revenue_non_negative(monthly: DataFrame) -> DataFrame:
    """FAIL when a month has negative payments or GMV.  Without those columns
    the check raises, as it has no missing-column guard."""
    month = F.col("order_month")
    return _bad_rows_check(
        monthly, REVENUE_CHECK, negative_totals(),
        month.cast("string"), nulls_last(month), "months with negative totals",
    )


def validate_revenue_reconciliation(monthly: DataFrame, abs_tol: float = 1.0, diff_col: str | None = None) -> DataFrame:
    """FAIL when |difference| > ``abs_tol`` in some month.  The difference
    column is ``diff_col`` or else the first column whose upper-cased name
    contains DIFF or RECON; WARN when there is none."""
    name = RECONCILIATION_CHECK
    col = find_column(monthly, diff_col) if diff_col else next(
        (c for c in monthly.columns if "DIFF" in c.upper() or "RECON" in c.upper()), None)
    if col is None:
        wanted = diff_col or "a column containing DIFF or RECON"
        return _finish(monthly.agg(F.count(F.lit(1)).alias("n")), name, F.lit("WARN"),
                       F.lit(f"No reconciliation column found ({wanted})."))
    d = F.col(col)
    month_col = find_column(monthly, "order_month")
    month = F.col(month_col) if month_col else F.lit(None)
    bad = unreconciled(d, abs_tol)
    label = F.format_string("%s (%s)", month.cast("string"), d.cast("string"))
    return _bad_rows_check(monthly, name, bad, label,
                           [d.isNull(), -F.abs(d), *nulls_last(month)],
                           f"months with |{col}| > {abs_tol}")


def validate_churn_split(split: DataFrame, abs_tol: float = 1.0) -> DataFrame:
    name = SPLIT_CHECK
    needed = ["total_payments", "churned_customer_payments", "active_customer_payments"]
    cols = {n: find_column(split, n) for n in needed}
    missing = [n for n, c in cols.items() if c is None]
    if missing:
        return _finish(split.agg(F.count(F.lit(1)).alias("n")), name, F.lit("WARN"),
                       F.lit("Missing columns: " + ", ".join(missing)))
    total, churned, active = (F.col(cols[n]) for n in needed)
    bad = broken_split(total, churned, active, abs_tol)
    month_col = find_column(split, "order_month")
    month = F.col(month_col) if month_col else F.lit(None)
    return _bad_rows_check(split, name, bad, month.cast("string"), nulls_last(month),
                           "months where churned + active does not match total or a part is negative")


def validate_churn_flag(churn: DataFrame, inactive_days: int = 90) -> DataFrame:
    name = FLAG_CHECK
    flag_c, days_c = find_column(churn, "is_churned_90d"), find_column(churn, "days_since_last_order")
    if flag_c is None or days_c is None:
        missing = [n for n, c in (("is_churned_90d", flag_c), ("days_since_last_order", days_c)) if c is None]
        return _finish(churn.agg(F.count(F.lit(1)).alias("n")), name, F.lit("WARN"),
                       F.lit("Missing columns: " + ", ".join(missing)))
    flag, days = F.col(flag_c), F.col(days_c)
    bad = wrong_flag(flag, days, inactive_days)
    key_c = find_column(churn, "customer_unique_id")
    key = F.col(key_c) if key_c else F.lit(None)
    return _bad_rows_check(churn, name, bad, key.cast("string"), nulls_last(key),
                           "customers with a churn flag that disagrees with days since last order")


def validate_retention_bounds(retention: DataFrame) -> DataFrame:
    name = RETENTION_CHECK
    rate_c = find_column(retention, "retention_rate")
    if rate_c is None:
        return _finish(retention.agg(F.count(F.lit(1)).alias("n")), name, F.lit("WARN"),
                       F.lit("Missing columns: retention_rate"))
    rate = F.col(rate_c)
    cm, am = find_column(retention, "cohort_month"), find_column(retention, "activity_month")
    cohort = F.col(cm) if cm else F.lit(None)
    activity = F.col(am) if am else F.lit(None)
    label = F.format_string("%s/%s (%s)", cohort.cast("string"), activity.cast("string"), rate.cast("string"))
    return _bad_rows_check(retention, name, rate_out_of_bounds(rate), label,
                           [*nulls_last(cohort), *nulls_last(activity)],
                           "cells with retention_rate outside [0, 1]")


QUERYABLE_ORDER = (
    "mart_kpi_summary", "mart_monthly_revenue", "mart_monthly_revenue_churn",
    "mart_customer_churn", "mart_customer_retention",
)


def validate_marts(spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]],
                   abs_tol: float = 1.0, churn_tol: float = 0.005) -> DataFrame:
    """Probe the five marts, then run the seven content checks on those that
    could be read: at most twelve result rows."""
    results = [validate_queryable(spark, t, readers[t]) for t in QUERYABLE_ORDER]
    ok = {t for t, r in zip(QUERYABLE_ORDER, results) if r.first()["status"] == "PASS"}
    if "mart_kpi_summary" in ok:
        s = readers["mart_kpi_summary"]()
        results += [validate_single_row(s), validate_kpi_consistency(s, churn_tol)]
    if "mart_monthly_revenue" in ok:
        m = readers["mart_monthly_revenue"]()
        results += [validate_revenue_non_negative(m), validate_revenue_reconciliation(m, abs_tol)]
    if "mart_monthly_revenue_churn" in ok:
        results.append(validate_churn_split(readers["mart_monthly_revenue_churn"](), abs_tol))
    if "mart_customer_churn" in ok:
        results.append(validate_churn_flag(readers["mart_customer_churn"]()))
    if "mart_customer_retention" in ok:
        results.append(validate_retention_bounds(readers["mart_customer_retention"]()))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def status_counts(results: DataFrame) -> dict[str, int]:
    return {r["status"]: r["n"] for r in results.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
