"""Clean core tables with their quarantine, the star schema, and the rows behind a failed validation.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import contracts, validation
from cohortlens.operators.cleaning import CORE_TABLES, REASONS
from cohortlens.operators.staging import STAGERS
from cohortlens.plans import cleaning, jobs, star
from cohortlens.sources.publish import read_published
from cohortlens.sources.raw import RawTables
from tests.edge_rows import LOADED, d, raw_rows, ts, write_raw

LATER = LOADED + timedelta(days=1)


def more_rows():
    """The edge rows with repeated landings, unknown keys and missing values."""
    rows = raw_rows()
    o1, o2 = rows["raw_orders"][0], rows["raw_orders"][1]
    rows["raw_orders"] += [(*o1[:2], "returned", *o1[3:-1], LATER), (*o2[:-1], LATER)]
    rows["raw_order_items"] += [("oX", 1, "pX", "sX", ts("2018-02-03 00:00:00"), d("7.00"), d("1.00"), LOADED)]
    rows["raw_order_payments"] += [("o2", 2, "  ", 1, d("5.00"), LOADED)]
    rows["raw_products"] += rows["raw_products"][:1]
    return rows


def test_cleaning_made_up_rows(spark, scratch_dir):
    raw = write_raw(spark, f"{scratch_dir}/raw", more_rows())
    root = jobs.warehouse_root(spark, raw)
    got = {r[0]: tuple(r[1:]) for r in jobs.clean_core_tables(spark, raw).collect()}
    assert got == {  # rows, clean, superseded, rejected
        "raw_customers": (7, 7, 0, 0), "raw_products": (3, 2, 1, 0), "raw_sellers": (2, 2, 0, 0),
        "raw_orders": (9, 6, 1, 2), "raw_order_items": (8, 6, 0, 2), "raw_order_payments": (8, 6, 0, 2),
        "raw_order_reviews": (3, 2, 0, 1)}
    out = {t: read_published(spark, root, t, cleaning.QUARANTINE_LAYER) for t in CORE_TABLES}
    assert {(r.order_id, *r[REASONS]) for r in out["raw_orders"].collect()} == {
        ("o7", "relationship:customer_id"), ("o1", "accepted_values:order_status")}
    assert {(r.order_id, *r[REASONS]) for r in out["raw_order_items"].collect()} == {
        ("o7", "relationship:order_id"),
        ("oX", "relationship:order_id", "relationship:product_id", "relationship:seller_id")}
    assert {(r.order_id, *r[REASONS]) for r in out["raw_order_payments"].collect()} == {
        ("o7", "relationship:order_id"), ("o2", "not_null:payment_type")}
    orders = {r.order_id: r for r in read_published(spark, root, "raw_orders", cleaning.CLEAN_LAYER).collect()}
    # The rejected landing of o1 doesn't replace the earlier one; values stay as landed.
    assert orders["o1"].order_status == " Delivered " and orders["o2"].loaded_at == LATER


def test_clean_tables_pass_the_staging_checks_and_stay_as_they_are(spark, data_root, scratch_dir):
    raw = RawTables.from_location(spark, f"{data_root}/odd")
    first = cleaning.clean_core_tables(spark, raw, f"{scratch_dir}/a").collect()
    assert all(r.row_count == r.clean_rows + r.superseded_rows + r.rejected_rows for r in first)
    assert sum(r.rejected_rows for r in first) > 0 and sum(r.superseded_rows for r in first) > 0
    clean = {t: read_published(spark, f"{scratch_dir}/a", t, cleaning.CLEAN_LAYER) for t in CORE_TABLES}
    assert all(clean[t].schema == raw[t].schema for t in CORE_TABLES)
    models = {m: stage(clean[t]) for m, (t, stage) in STAGERS.items() if t in clean}
    checks = [c for c in contracts.declared_checks() if c.model in models]
    assert {r.status for r in contracts.run_checks(checks, models).collect()} == {"pass"} and len(checks) > 20
    again = cleaning.clean_core_tables(spark, clean, f"{scratch_dir}/b").collect()
    assert all(r.row_count == r.clean_rows for r in again)


def test_star_schema_of_made_up_rows(spark, scratch_dir):
    raw = write_raw(spark, f"{scratch_dir}/raw", more_rows())
    got = {tuple(r) for r in jobs.build_star_schema(spark, raw).collect()}
    assert got == {  # o7 has no customer; the line of oX has no order, product or seller
        ("fact_order_lines", "dim_date", 8, 173, 1), ("fact_order_lines", "dim_customer", 8, 5, 2),
        ("fact_order_lines", "dim_cohort", 8, 3, 2), ("fact_order_lines", "dim_product", 8, 3, 1),
        ("fact_order_lines", "dim_seller", 8, 3, 1), ("fact_payments", "dim_date", 8, 173, 0),
        ("fact_payments", "dim_customer", 8, 5, 1), ("fact_payments", "dim_cohort", 8, 3, 1)}


@pytest.mark.parametrize("folder", ["odd"])
def test_each_fact_matches_one_row_of_each_dimension(spark, data_root, folder):
    raw = f"{data_root}/{folder}"
    report = jobs.build_star_schema(spark, raw).collect()
    root = jobs.warehouse_root(spark, raw)
    tables = {t: read_published(spark, root, t, star.STAR_LAYER) for r in report for t in r[:2]}
    for r in report:
        key = star.star.DIMENSION_KEYS[r.dimension_table]
        dimension = tables[r.dimension_table]
        assert dimension.select(key).distinct().count() == r.dimension_rows
        assert tables[r.fact_table].join(dimension, key).count() == r.fact_rows
    staged = jobs.stage_order_items(spark, raw).agg(F.count(F.lit(1)), F.sum("item_price")).first()
    assert tables["fact_order_lines"].agg(F.count(F.lit(1)), F.sum("item_price")).first() == staged


def test_rows_behind_each_failed_check(spark):
    month = "timestamp_ntz'2024-01-01 00:00:00'"
    marts = {
        "mart_monthly_revenue": spark.sql(f"""
            SELECT {month} AS order_month, 10.0 AS total_gmv, -3.0 AS total_payments, -13.0 AS payment_minus_gmv
            UNION ALL SELECT NULL, 5.0, 6.5, 1.5 UNION ALL SELECT {month} + INTERVAL 31 DAY, 5.0, 6.0, 1.0"""),
        "mart_monthly_revenue_churn": spark.sql(f"""
            SELECT {month} AS order_month, 9.0 AS total_payments, 4.0 AS churned_customer_payments,
                   4.0 AS active_customer_payments"""),
        "mart_customer_churn": spark.sql("""
            SELECT 'a' AS customer_unique_id, true AS is_churned_90d, 89L AS days_since_last_order
            UNION ALL SELECT 'b', true, 90L UNION ALL SELECT 'c', false, NULL"""),
        "mart_customer_retention": spark.sql(f"""
            SELECT {month} AS cohort_month, {month} AS activity_month, 1.25D AS retention_rate"""),
    }
    readers = {name: (lambda df=df: df) for name, df in marts.items()}
    got = validation.failing_rows(readers).collect()
    assert {(r.check_name, r.row_key) for r in got} == {
        (validation.REVENUE_CHECK, "2024-01-01"), (validation.RECONCILIATION_CHECK, "2024-01-01"),
        (validation.RECONCILIATION_CHECK, "NULL"), (validation.FLAG_CHECK, "a"),
        (validation.RETENTION_CHECK, "2024-01-01/2024-01-01")}
    assert len(got) == 5 and '"order_month":null' in next(r.mart_row for r in got if r.row_key == "NULL")
    verdicts = [validation.validate_revenue_non_negative(marts["mart_monthly_revenue"]),
                validation.validate_revenue_reconciliation(marts["mart_monthly_revenue"], 1.0, "payment_minus_gmv"),
                validation.validate_churn_split(marts["mart_monthly_revenue_churn"]),
                validation.validate_churn_flag(marts["mart_customer_churn"]),
                validation.validate_retention_bounds(marts["mart_customer_retention"])]
    assert {v.check_name for df in verdicts for v in df.collect() if v.status == "FAIL"} == {r.check_name for r in got}
