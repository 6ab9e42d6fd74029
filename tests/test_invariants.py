from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import churn
from cohortlens.operators.geo import haversine_km
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.publish import publish_view
from tests.oracle import normalise


@pytest.fixture(scope="module")
def raw_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_payment_totals_agree_across_models(spark, raw_dir):
    wh = Warehouse.from_location(spark, raw_dir)
    rollup = wh.customer_rollup.agg(F.sum("lifetime_payments")).first()[0]
    monthly = wh.monthly_revenue.agg(F.sum("total_payments")).first()[0]
    split = wh.monthly_revenue_by_churn.agg(
        F.sum("total_payments"), F.sum(F.col("churned_customer_payments") + F.col("active_customer_payments"))).first()
    assert rollup == monthly == split[0] == split[1]


def test_cohort_sizes_sum_to_total_customers(spark, raw_dir):
    wh = Warehouse.from_location(spark, raw_dir)
    kpi = wh.kpi_summary.first()
    sizes = wh.customer_cohorts.groupBy("cohort_month").count().agg(F.sum("count")).first()[0]
    assert sizes == kpi.total_customers == kpi.active_customers + kpi.churned_customers
    windows = {r.inactive_days: r for r in churn.churn_window_comparison(wh.customer_churn).collect()}
    assert windows[90].churned_customers == kpi.churned_customers
    assert windows[60].churned_customers >= windows[90].churned_customers >= windows[120].churned_customers


@pytest.mark.parametrize("mart", ["stg_geolocation", "cohort_retention", "customer_churn", "monthly_revenue", "kpi_summary"])
def test_results_ignore_time_zone_and_partitioning(spark, raw_dir, mart):
    base = normalise(tuple(r) for r in getattr(Warehouse.from_location(spark, raw_dir), mart).collect())
    tz = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = normalise(tuple(r) for r in getattr(Warehouse.from_location(spark, raw_dir), mart).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert other == base


def test_publish_view_uses_layer_as_prefix(spark):
    df = spark.range(3)
    assert publish_view(df, "numbers", "staging") == "staging_numbers"
    assert spark.table("staging_numbers").count() == 3
    assert publish_view(df, "numbers") == "numbers"


def test_distance_needs_both_centroids(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (10.0, 20.0, 10.0, 20.0), (None, 0.0, 0.0, 180.0),
                                  (0.0, 0.0, 0.0, None)], "a double, b double, c double, d double")
    got = [r[0] for r in rows.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(20015.086796) and got[1:] == [0.0, None, None]
