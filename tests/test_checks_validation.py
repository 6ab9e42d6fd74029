from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import checks, contracts, validation
from cohortlens.plans import build
from cohortlens.plans.warehouse import Warehouse
from tests.edge_rows import raw_tables


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_tables(spark))


@pytest.fixture(scope="module")
def frames(wh):
    return build.model_frames(wh)


def test_88_contract_checks_find_the_two_planted_defects(frames):
    rows = contracts.check_contracts(frames).collect()
    assert len(rows) == 88
    assert len({(r.model, r.check) for r in rows}) == 88
    failing = sorted((r.model, r.check, r.failures) for r in rows if r.status == "fail")
    assert failing == [
        ("stg_order_reviews", "accepted_values:review_score", 1),
        ("stg_orders", "relationship:customer_id", 1),
    ]


def test_reports(frames):
    nn = contracts.not_null_report(frames).collect()
    assert len(nn) == 18 and all(r.failures == 0 for r in nn)
    assert contracts.unique_report(frames).count() == 0
    rel = [tuple(r) for r in contracts.relationship_report(frames).collect()]
    assert rel == [("stg_orders", "customer_id", "cX", 1)]
    acc = [tuple(r) for r in contracts.accepted_values_report(frames).collect()]
    assert acc == [("stg_order_reviews", "review_score", "6", 1)]
    expr = contracts.expression_report(frames).collect()
    assert len(expr) == 22 and all(r.failures == 0 for r in expr)


def test_check_primitives(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", None)], "k string, v int")
    assert checks.check_not_null(df, "k").count() == 2
    assert [tuple(r) for r in checks.check_unique(df, "k").collect()] == [("a", 2)]
    parent = spark.createDataFrame([("a",)], "k string")
    assert [tuple(r) for r in checks.check_relationship(df, "k", parent, "k").collect()] == [("b", 1)]
    assert sorted(tuple(r) for r in checks.check_accepted_values(df, "v", [1, 2]).collect()) == [(3, 1), (4, 1)]
    assert checks.check_expression(df, F.col("v") > 1).count() == 1  # NULL passes


def _status(df):
    r = df.collect()
    assert len(r) == 1
    return r[0].status, r[0].details


def test_validators_on_clean_marts(wh):
    assert _status(validation.validate_single_row(wh.kpi_summary)) == ("PASS", "Row count = 1")
    assert _status(validation.validate_kpi_consistency(wh.kpi_summary))[0] == "PASS"
    assert _status(validation.validate_revenue_non_negative(wh.monthly_revenue))[0] == "PASS"
    assert _status(validation.validate_revenue_reconciliation(wh.monthly_revenue))[0] == "WARN"
    status, details = _status(validation.validate_revenue_reconciliation(wh.monthly_revenue, diff_col="payment_minus_gmv"))
    assert status == "FAIL"
    # January (-29) is further off than April (5); June's 1.00 equals the tolerance.
    assert details.index("2018-01-01") < details.index("2018-04-01") and "2018-06-01" not in details
    assert _status(validation.validate_churn_split(wh.monthly_revenue_by_churn))[0] == "PASS"
    assert _status(validation.validate_churn_flag(wh.customer_churn))[0] == "PASS"
    assert _status(validation.validate_retention_bounds(wh.cohort_retention))[0] == "PASS"


def test_validators_fail_and_warn_branches(spark, wh):
    kpi = wh.kpi_summary
    assert _status(validation.validate_single_row(kpi.limit(0))) == ("FAIL", "Row count = 0 (expected 1)")
    assert _status(validation.validate_single_row(kpi.unionByName(kpi)))[0] == "FAIL"
    assert _status(validation.validate_kpi_consistency(kpi.unionByName(kpi)))[0] == "FAIL"
    assert _status(validation.validate_kpi_consistency(kpi.drop("churn_rate_90d")))[0] == "WARN"
    bad = kpi.withColumn("active_customers", F.lit(9).cast("long"))
    status, details = _status(validation.validate_kpi_consistency(bad))
    assert status == "FAIL" and " | " in details
    off = kpi.withColumn("churn_rate_90d", F.lit(0.51))
    assert _status(validation.validate_kpi_consistency(off))[0] == "FAIL"
    near = kpi.withColumn("churn_rate_90d", F.lit(0.504))
    assert _status(validation.validate_kpi_consistency(near))[0] == "PASS"
    nan = kpi.withColumn("churn_rate_90d", F.lit(float("nan")))
    assert _status(validation.validate_kpi_consistency(nan))[0] == "PASS"

    neg = wh.monthly_revenue.withColumn("total_gmv", F.col("total_gmv") - F.lit(Decimal("300")))
    assert _status(validation.validate_revenue_non_negative(neg))[0] == "FAIL"
    with pytest.raises(Exception):
        validation.validate_revenue_non_negative(wh.monthly_revenue.drop("total_gmv")).collect()

    split = wh.monthly_revenue_by_churn
    assert _status(validation.validate_churn_split(split.drop("active_customer_payments")))[0] == "WARN"
    moved = split.withColumn("active_customer_payments", F.col("active_customer_payments") + F.lit(Decimal("1.01")))
    assert _status(validation.validate_churn_split(moved))[0] == "FAIL"
    ok = split.withColumn("active_customer_payments", F.col("active_customer_payments") + F.lit(Decimal("1.00")))
    assert _status(validation.validate_churn_split(ok))[0] == "PASS"

    churn = wh.customer_churn
    assert _status(validation.validate_churn_flag(churn.drop("is_churned_90d")))[0] == "WARN"
    flipped = churn.withColumn("is_churned_90d", ~F.col("is_churned_90d"))
    status, details = _status(validation.validate_churn_flag(flipped))
    assert status == "FAIL" and details.startswith("4 ")

    ret = wh.cohort_retention
    assert _status(validation.validate_retention_bounds(ret.drop("retention_rate")))[0] == "WARN"
    assert _status(validation.validate_retention_bounds(ret.withColumn("retention_rate", F.lit(1.5))))[0] == "FAIL"
    assert _status(validation.validate_retention_bounds(ret.withColumn("retention_rate", F.lit(1.0))))[0] == "PASS"


def test_publish_validate_and_rerun(spark, scratch_dir):
    wh = Warehouse(raw_tables(spark))
    built = {r.mart: r.row_count for r in build.build_marts(wh, scratch_dir).collect()}
    assert built == {
        "mart_customer_cohorts": 4, "mart_customer_retention": 3, "mart_customer_churn": 4,
        "mart_monthly_revenue": 3, "mart_monthly_revenue_churn": 3, "mart_kpi_summary": 1,
    }
    results = build.validate_published_marts(spark, scratch_dir)
    counts = validation.status_counts(results)
    assert counts == {"PASS": 11, "WARN": 1}
    assert not build.run_failed(results)
    # A rerun replaces the published contents rather than appending.
    build.build_marts(Warehouse(raw_tables(spark)), scratch_dir)
    readers = build.mart_readers(spark, scratch_dir)
    assert readers["mart_customer_churn"]().count() == 4
    # A missing table fails only its own probe.
    readers["mart_kpi_summary"] = lambda: spark.read.parquet(scratch_dir + "/nowhere")
    res = validation.validate_marts(spark, readers)
    rows = {r.check_name: r.status for r in res.collect()}
    assert rows["mart_kpi_summary exists"] == "FAIL" and len(rows) == 10


def test_build_and_test_skips_downstream(spark, scratch_dir):
    status, check_rows = build.build_and_test_marts(Warehouse(raw_tables(spark)), scratch_dir)
    got = {r.model: (r.status, r.checks_run, r.checks_failed) for r in status.collect()}
    assert got["stg_orders"] == ("fail", 6, 1)
    assert got["stg_order_reviews"] == ("fail", 2, 1)
    assert got["stg_customers"] == ("pass", 3, 0)
    assert got["int_orders"][0] == "skipped"
    assert all(got[m][0] == "skipped" for m in ("int_order_revenue", "mart_kpi_summary", "mart_customer_cohorts"))
    assert check_rows.count() == sum(v[1] for v in got.values())
