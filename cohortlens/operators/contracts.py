"""The 88 declared data checks of the staged models and the marts.

Declarations are plain data; ``check_contracts`` turns them into one
DataFrame with a failure count and status per check.  Failure counts are the
rows a check returns: offending rows for not-null, relationship and
expression checks, distinct offending values for unique and accepted-value
checks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import add_days
from cohortlens.operators import checks

ORDER_STATUSES = ("created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable")
REVIEW_SCORES = (1, 2, 3, 4, 5)

STAGING_NOT_NULL: dict[str, tuple[str, ...]] = {
    "stg_customers": ("customer_id", "customer_unique_id"),
    "stg_orders": ("order_id", "customer_id", "order_status"),
    "stg_order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "stg_order_payments": ("order_id", "payment_sequential", "payment_type"),
    "stg_order_reviews": ("review_id",),
    "stg_products": ("product_id",),
    "stg_sellers": ("seller_id", "seller_zip_code_prefix"),
    "stg_geolocation": ("zip_code_prefix",),
    "stg_category_translation": ("product_category_name",),
}

STAGING_UNIQUE: dict[str, tuple[str, ...]] = {
    "stg_customers": ("customer_id",),
    "stg_orders": ("order_id",),
    "stg_products": ("product_id",),
    "stg_sellers": ("seller_id",),
    "stg_geolocation": ("zip_code_prefix",),
    "stg_category_translation": ("product_category_name",),
}

# (child model, child column, parent model, parent column)
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
    ("stg_order_payments", "order_id", "stg_orders", "order_id"),
)

ACCEPTED_VALUES: tuple[tuple[str, str, tuple], ...] = (
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("stg_order_reviews", "review_score", REVIEW_SCORES),
)

MART_NOT_NULL: dict[str, tuple[str, ...]] = {
    "mart_customer_cohorts": ("customer_unique_id", "cohort_month", "first_order_at", "last_order_at",
                              "order_count", "delivered_order_count", "customer_active_days"),
    "mart_customer_retention": ("cohort_month", "activity_month", "months_since_cohort",
                                "cohort_customers", "active_customers", "retention_rate"),
    "mart_customer_churn": ("customer_unique_id", "as_of_date", "last_order_at", "days_since_last_order",
                            "churned_at", "is_churned_90d"),
    "mart_monthly_revenue": ("order_month", "order_count", "active_customers", "total_gmv", "total_payments"),
    "mart_monthly_revenue_churn": ("order_month", "total_payments", "churned_customer_payments",
                                   "active_customer_payments"),
    "mart_kpi_summary": ("as_of_date", "total_customers", "churn_rate_90d"),
}

MART_UNIQUE: dict[str, tuple[str, ...]] = {
    "mart_customer_cohorts": ("customer_unique_id",),
    "mart_customer_churn": ("customer_unique_id",),
    "mart_monthly_revenue": ("order_month",),
    "mart_monthly_revenue_churn": ("order_month",),
}


def mart_rules() -> dict[str, dict[str, Column]]:
    """Row-level business rules of the marts, keyed by their written names."""
    c = F.col
    return {
        "mart_customer_cohorts": {
            "first_order_at <= last_order_at": c("first_order_at") <= c("last_order_at"),
            "order_count >= 1": c("order_count") >= 1,
            "delivered_order_count <= order_count": c("delivered_order_count") <= c("order_count"),
            "customer_active_days >= 1": c("customer_active_days") >= 1,
        },
        "mart_customer_retention": {
            "months_since_cohort >= 0": c("months_since_cohort") >= 0,
            "cohort_customers >= 1": c("cohort_customers") >= 1,
            "active_customers >= 0": c("active_customers") >= 0,
            "active_customers <= cohort_customers": c("active_customers") <= c("cohort_customers"),
            "retention_rate between 0 and 1": c("retention_rate").between(0, 1),
        },
        "mart_customer_churn": {
            "days_since_last_order >= 0": c("days_since_last_order") >= 0,
            "churned_at = last_order_at + 90 days": c("churned_at") == add_days("last_order_at", 90),
            "is_churned_90d = (days_since_last_order >= 90)": c("is_churned_90d") == (c("days_since_last_order") >= 90),
        },
        "mart_monthly_revenue": {
            "order_count >= 0": c("order_count") >= 0,
            "active_customers >= 0": c("active_customers") >= 0,
            "total_gmv >= 0": c("total_gmv") >= 0,
            "total_payments >= 0": c("total_payments") >= 0,
        },
        "mart_monthly_revenue_churn": {
            "total_payments >= 0": c("total_payments") >= 0,
            "churned_customer_payments >= 0": c("churned_customer_payments") >= 0,
            "active_customer_payments >= 0": c("active_customer_payments") >= 0,
            # Compared as double: a decimal(38,2) against 0.0001 would widen
            # to a common decimal type that drops the fourth decimal place.
            "|churned + active - total| < 0.0001": F.abs(
                c("churned_customer_payments") + c("active_customer_payments") - c("total_payments")
            ).cast("double") < F.lit(0.0001),
        },
        "mart_kpi_summary": {
            "total_customers >= 1": c("total_customers") >= 1,
            "churn_rate_90d between 0 and 1": c("churn_rate_90d").between(0, 1),
        },
    }


@dataclass(frozen=True)
class CheckSpec:
    model: str
    kind: str  # not_null, unique, relationship, accepted_values, expression
    target: str  # column or rule
    parent: tuple[str, str] | None = None
    values: tuple | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.target}"

    @property
    def models_needed(self) -> tuple[str, ...]:
        return (self.model,) + ((self.parent[0],) if self.parent else ())


def declared_checks() -> list[CheckSpec]:
    specs: list[CheckSpec] = []
    for m, cols in STAGING_NOT_NULL.items():
        specs += [CheckSpec(m, "not_null", c) for c in cols]
    for m, cols in STAGING_UNIQUE.items():
        specs += [CheckSpec(m, "unique", c) for c in cols]
    for child, col, parent, field in RELATIONSHIPS:
        specs.append(CheckSpec(child, "relationship", col, parent=(parent, field)))
    for m, col, vals in ACCEPTED_VALUES:
        specs.append(CheckSpec(m, "accepted_values", col, values=vals))
    for m, rules in mart_rules().items():
        specs += [CheckSpec(m, "expression", r) for r in rules]
    for m, cols in MART_NOT_NULL.items():
        specs += [CheckSpec(m, "not_null", c) for c in cols]
    for m, cols in MART_UNIQUE.items():
        specs += [CheckSpec(m, "unique", c) for c in cols]
    return specs


def run_checks(specs: list[CheckSpec], frames: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count and status for each spec.

    Not-null and expression checks of one model share one aggregate; unique,
    relationship and accepted-value checks each reduce to one count.
    """
    rules = mart_rules()
    parts: list[DataFrame] = []
    by_model: dict[str, list[CheckSpec]] = {}
    for s in specs:
        by_model.setdefault(s.model, []).append(s)
    for model, group in by_model.items():
        df = frames[model]
        row_checks = {s.name: (F.col(s.target).isNotNull() if s.kind == "not_null" else rules[model][s.target])
                      for s in group if s.kind in ("not_null", "expression")}
        if row_checks:
            parts.append(checks.rule_counts(df, model, row_checks).select(
                "model", F.col("rule").alias("check"), "failures"))
        for s in group:
            if s.kind == "unique":
                counted = checks.check_unique(df, s.target).agg(F.count(F.lit(1)).alias("failures"))
            elif s.kind == "relationship":
                parent, field = s.parent
                counted = checks.check_relationship(df, s.target, frames[parent], field).agg(
                    F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
            elif s.kind == "accepted_values":
                counted = checks.check_accepted_values(df, s.target, s.values).agg(
                    F.count(F.lit(1)).alias("failures"))
            else:
                continue
            parts.append(counted.select(F.lit(model).alias("model"), F.lit(s.name).alias("check"),
                                        F.col("failures").cast("long").alias("failures")))
    out = checks.union_all(parts)
    return out.select(
        "model", "check", "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def check_contracts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """All 88 declared checks over the staged models and the marts."""
    return run_checks(declared_checks(), frames)


def not_null_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    return checks.not_null_report(frames, STAGING_NOT_NULL)


def unique_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    return checks.unique_report(frames, STAGING_UNIQUE)


def relationship_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    return checks.relationship_report(frames, RELATIONSHIPS)


def accepted_values_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    return checks.accepted_values_report(frames, ACCEPTED_VALUES)


def expression_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    return checks.expression_report(frames, mart_rules())
