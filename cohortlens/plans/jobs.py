"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``<raw_dir>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that write tables put them under the session's shared
folder (see :func:`cohortlens.sources.publish.shared_root`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import add_days
from cohortlens.operators import (approx, bridges, churn, cohorts, contracts, cube, geo, models, profiles, quality,
                                  recommend, revenue, validation)
from cohortlens.operators.history import latest_versions
from cohortlens.operators.staging import stage_orders as staged_orders
from cohortlens.plans import build, catalog, cleaning, comparison, copies, incremental, refresh, star
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.publish import new_build_id, publish_table, read_published, shared_root

MODEL_LAYER = "model"
PROFILE_LAYER = "profile"


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_location(spark, raw_dir)


def _run_root(spark: SparkSession, job: str) -> str:
    return f"{shared_root(spark)}/cohortlens/{job}/{new_build_id()}"


def warehouse_root(spark: SparkSession, raw_dir: str) -> str:
    """Where the marts built from ``raw_dir`` are published: the same folder in every run."""
    return f"{shared_root(spark)}/cohortlens/warehouse/{hashlib.sha256(raw_dir.rstrip('/').encode()).hexdigest()[:16]}"


# staging
def stage_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_customers


def stage_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_orders


def stage_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_order_items


def stage_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_order_payments


def stage_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_order_reviews


def stage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_products


def stage_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_sellers


def stage_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_geolocation


def stage_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_category_translation


# facts
def order_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).order_lifecycle


def order_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).order_revenue


def customer_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).customer_rollup


# marts
def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).customer_cohorts


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).cohort_retention


def customer_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).customer_churn


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).monthly_revenue


def _shared(spark: SparkSession, raw_dir: str, *names: str) -> Warehouse:
    """A warehouse whose per-person order facts (and any other named facts)
    are computed once, for jobs that read them through several branches."""
    return _wh(spark, raw_dir).checkpoint_shared_facts(("person_orders",) + names)


def monthly_revenue_by_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _shared(spark, raw_dir).monthly_revenue_by_churn


def kpi_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _shared(spark, raw_dir).kpi_summary


# checks
def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contracts.not_null_report(build.model_frames(_wh(spark, raw_dir)))


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contracts.unique_report(build.model_frames(_wh(spark, raw_dir)))


def check_relationship(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contracts.relationship_report(build.model_frames(_wh(spark, raw_dir)))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contracts.accepted_values_report(build.model_frames(_wh(spark, raw_dir)))


def check_expression(spark: SparkSession, raw_dir: str) -> DataFrame:
    # The rules read all six marts, which share the person rows.
    return contracts.expression_report(build.model_frames(_shared(spark, raw_dir)))


def check_contracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All 88 checks; the results table is stored and read back."""
    wh = _wh(spark, raw_dir).persist_shared_facts()
    path = f"{_run_root(spark, 'check_contracts')}/check_results"
    try:
        contracts.check_contracts(build.model_frames(wh)).coalesce(1).write.parquet(path)
    finally:
        wh.release()
    return spark.read.parquet(path)


# builds and validation
def build_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build.build_marts(_wh(spark, raw_dir), warehouse_root(spark, raw_dir))


def publish_warehouse_schemas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.publish_warehouse(_wh(spark, raw_dir), raw_dir, warehouse_root(spark, raw_dir))


def clean_core_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.clean_core_tables(spark, _wh(spark, raw_dir).raw, warehouse_root(spark, raw_dir))


def build_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star.build_star_schema(_wh(spark, raw_dir), warehouse_root(spark, raw_dir))


def build_and_test_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = warehouse_root(spark, raw_dir)
    status, checks = build.build_and_test_marts(_wh(spark, raw_dir), root)
    publish_table(checks, root, "check_results", build.MART_LAYER)
    return status


def _published(spark: SparkSession, raw_dir: str) -> str:
    """Folder of the published marts; they are built if some were never published."""
    root = warehouse_root(spark, raw_dir)
    if not build.is_published(spark, root):
        build.build_marts(_wh(spark, raw_dir), root)
    return root


def _mart(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_published(spark, _published(spark, raw_dir), table, build.MART_LAYER)


def validate_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build.validate_published_marts(spark, _published(spark, raw_dir))


def validate_queryable(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = _published(spark, raw_dir)
    readers = build.mart_readers(spark, root)
    parts = [validation.validate_queryable(spark, t, readers[t]) for t in validation.QUERYABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_single_row(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validate_single_row(_mart(spark, raw_dir, "mart_kpi_summary"))


def validate_kpi_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validate_kpi_consistency(_mart(spark, raw_dir, "mart_kpi_summary"))


def validate_revenue_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validate_revenue_non_negative(_mart(spark, raw_dir, "mart_monthly_revenue"))


def validate_revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validate_revenue_reconciliation(_mart(spark, raw_dir, "mart_monthly_revenue"), abs_tol=1.0,
                                                      diff_col="payment_minus_gmv")


def validate_churn_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validate_churn_split(_mart(spark, raw_dir, "mart_monthly_revenue_churn"))


def validate_churn_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validate_churn_flag(_mart(spark, raw_dir, "mart_customer_churn"))


def validate_retention_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.validate_retention_bounds(_mart(spark, raw_dir, "mart_customer_retention"))


def validation_failing_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.failing_rows(build.mart_readers(spark, _published(spark, raw_dir)))


# cohort analytics
def cohort_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _shared(spark, raw_dir)
    return cohorts.cohort_revenue(wh.orders, wh.customer_cohorts)


def retention_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return cohorts.retention_heatmap(wh.cohort_retention, wh.customer_cohorts)


def cohort_ltv_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _shared(spark, raw_dir)
    return cohorts.cohort_ltv_curve(wh.orders, wh.customer_cohorts)


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.repeat_purchase_rate(_wh(spark, raw_dir).purchases)


def time_to_second_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.time_to_second_order(_wh(spark, raw_dir).purchases)


def new_vs_returning_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _shared(spark, raw_dir)
    return cohorts.new_vs_returning_revenue(wh.orders, wh.customer_cohorts)


# churn analytics
def churn_window_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_window_comparison(_wh(spark, raw_dir).customer_churn)


def churn_by_activity_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_by_activity_event(_wh(spark, raw_dir).order_lifecycle)


def churn_right_censored(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_right_censored(_wh(spark, raw_dir).customer_churn)


def churn_by_cohort(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_by_cohort(_wh(spark, raw_dir).customer_churn)


def customer_reactivation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.customer_reactivation(_wh(spark, raw_dir).order_lifecycle)


def churn_rate_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_rate_history(_wh(spark, raw_dir).order_lifecycle)


def customer_survival_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.customer_survival_curve(_wh(spark, raw_dir).customer_churn)


# revenue and operations
def customer_value_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.customer_value_segments(_wh(spark, raw_dir).orders)


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.rfm_scores(wh.orders, wh.as_of)


def order_reconciliation_exceptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.order_reconciliation_exceptions(_wh(spark, raw_dir).order_money)


def revenue_growth_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.revenue_growth_monthly(_wh(spark, raw_dir).monthly_revenue)


def payment_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.payment_mix_monthly(wh.stg_order_payments, wh.stg_orders)


def payment_installment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.payment_installment_mix(wh.stg_order_payments, wh.stg_orders)


def revenue_bridge_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bridges.revenue_bridge_monthly(_wh(spark, raw_dir).orders)


def revenue_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _wh(spark, raw_dir).raw
    return bridges.revenue_completeness(raw["raw_orders"], raw["raw_order_payments"])


def state_revenue_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.state_revenue_monthly(wh.order_lifecycle, wh.money_by_order, wh.stg_customers)


def category_revenue_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.category_revenue_monthly(wh.stg_order_items, wh.stg_products, wh.stg_category_translation,
                                            wh.stg_orders)


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.seller_performance(wh.stg_order_items, wh.stg_sellers, wh.order_lifecycle)


def delivery_performance_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.delivery_performance_monthly(_wh(spark, raw_dir).stg_orders)


def order_status_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.order_status_monthly(_wh(spark, raw_dir).stg_orders)


def review_delay_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return revenue.review_delay_impact(wh.stg_order_reviews, wh.order_lifecycle)


# people
def customer_lifetime_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return profiles.customer_lifetime_by_state(wh.customer_churn,
                                               profiles.home_states(wh.order_lifecycle, wh.stg_customers))


def customer_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Published as table ``customer_profiles`` of layer ``profile``."""
    wh = _wh(spark, raw_dir)
    habits = profiles.order_habits(wh.stg_order_items, wh.stg_order_payments, wh.stg_order_reviews,
                                   profiles.category_names(wh.stg_products, wh.stg_category_translation))
    found = profiles.customer_profiles(wh.customer_churn, profiles.home_states(wh.order_lifecycle, wh.stg_customers),
                                       wh.order_lifecycle, habits)
    path, _ = publish_table(found, warehouse_root(spark, raw_dir), "customer_profiles", PROFILE_LAYER)
    return spark.read.parquet(path)


# data quality
def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return quality.duplicate_key_report({t: wh.raw[t] for t in quality.NATURAL_KEYS})


def raw_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return quality.raw_profile({t: wh.raw[t] for t in wh.raw.names()})


def late_landing_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return quality.late_landing_report(wh.raw["raw_orders"], wh.raw["raw_order_reviews"])


# geography
def customer_geo_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return geo.customer_geo_enrichment(wh.stg_customers, wh.stg_geolocation)


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    # The zip centroids serve both ends of every pair: compute them once.
    wh = _wh(spark, raw_dir).checkpoint_shared_facts(("stg_geolocation",))
    return geo.seller_customer_distance(wh.stg_order_items, wh.stg_orders, wh.stg_customers, wh.stg_sellers,
                                        wh.stg_geolocation)


# approximate aggregates
def approx_monthly_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_monthly_buyers(_wh(spark, raw_dir).order_lifecycle)


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_wh(spark, raw_dir).orders)


def approx_delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return approx.approx_delivery_days_quantiles(wh.stg_orders, wh.stg_customers)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_top_products(_wh(spark, raw_dir).stg_order_items)


# incremental merges: a later call merges only rows landed since the last one.
# They are merged a calendar year at a time; the result does not depend on the batch size.
def upsert_order_snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = f"{warehouse_root(spark, raw_dir)}/order_snapshots"
    return incremental.upsert_order_snapshots(spark, raw_dir, root, period="year")


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = f"{warehouse_root(spark, raw_dir)}/address_history"
    return incremental.customer_address_history(spark, raw_dir, root, period="year")


# models
def _store(spark: SparkSession, raw_dir: str, job: str, run: models.ModelRun) -> DataFrame:
    """Publish the scores and test metrics as ``<job>_scores`` and
    ``<job>_metrics`` of the model layer, next to the fitted model."""
    root, build_id = warehouse_root(spark, raw_dir), new_build_id()
    run.model.write().save(f"{root}/{MODEL_LAYER}/{job}/build-{build_id}")
    metrics = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in run.metrics.items()],
                                    "metric string, value double")
    publish_table(metrics.coalesce(1), root, f"{job}_metrics", MODEL_LAYER, build_id)
    path, _ = publish_table(run.scores, root, f"{job}_scores", MODEL_LAYER, build_id)
    run.release()
    return spark.read.parquet(path)


def kmeans_customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return models.kmeans_segments(revenue.rfm_scores(wh.orders, wh.as_of))


def _history(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return models.history_features(wh.orders, wh.order_lifecycle, wh.stg_order_reviews, wh.as_of)


def churn_propensity_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "churn_propensity_model", models.churn_propensity(_history(spark, raw_dir)))


def next_quarter_value_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "next_quarter_value_model", models.next_quarter_value(_history(spark, raw_dir)))


def review_sentiment_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "review_sentiment_model", models.review_sentiment(_wh(spark, raw_dir).stg_order_reviews))


def recommend_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recommendations by what was bought up to the cutoff.  The model layer gets
    them with the model (popular products and neighbours) and ``..._metrics``: the
    hit rate afterwards, and that of offering everyone the most-bought products."""
    wh, root = _wh(spark, raw_dir), warehouse_root(spark, raw_dir)

    def store(df: DataFrame, what: str) -> DataFrame:
        return spark.read.parquet(publish_table(df, root, f"recommend_products_{what}", MODEL_LAYER)[0])

    cutoff = wh.as_of.select(add_days("as_of_date", -models.HORIZON_DAYS).alias("cutoff"))
    bought = recommend.purchases(wh.stg_order_items, wh.order_lifecycle).crossJoin(F.broadcast(cutoff))
    bought = store(bought.withColumn("known", F.col("order_purchased_at") <= F.col("cutoff")), "purchases")
    firsts = store(recommend.first_purchases(bought.where("known")), "history")
    popular = store(recommend.popular_products(firsts), "popular")
    near = store(recommend.neighbours(firsts, popular), "neighbours")
    doubt = recommend.best_doubt(bought.where("known"), add_days("cutoff", -models.HORIZON_DAYS))
    offers = store(recommend.recommend(firsts, popular, near, doubt), "offers")
    new = recommend.newly_bought(firsts, bought.where("NOT known")).checkpoint()
    most_bought = recommend.recommend(recommend.of_people(firsts, new), popular)
    rates = [("doubt", doubt), ("hit_rate", recommend.share_found(offers, new)),
             ("most_bought_hit_rate", recommend.share_found(most_bought, new))]
    store(spark.createDataFrame(rates, "metric string, value double").coalesce(1), "metrics")
    return offers


# further reports
def seller_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return cohorts.seller_retention(wh.stg_order_items, wh.stg_orders)


def churn_by_first_experience(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _shared(spark, raw_dir)
    return churn.churn_by_first_experience(wh.orders, wh.order_lifecycle, wh.stg_order_reviews, wh.customer_churn)


def backtest_churn_definition(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return churn.backtest_churn_definition(wh.purchases, wh.as_of)


def dashboard_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cube, published as table ``sales_cube`` of the dashboard layer."""
    wh = _wh(spark, raw_dir)
    orders = staged_orders(latest_versions(wh.raw["raw_orders"]))
    cells = cube.dashboard_cube(wh.stg_order_items, orders, wh.stg_customers, wh.stg_products,
                                wh.stg_category_translation, churn.churn_labels(wh.order_lifecycle, wh.as_of))
    path, _ = publish_table(cells, warehouse_root(spark, raw_dir), "sales_cube", "dashboard")
    return spark.read.parquet(path)


# copies of the raw tables, and a look at a build before it goes live
def extract_development_data(spark: SparkSession, raw_dir: str) -> DataFrame:
    return copies.extract_development_data(_wh(spark, raw_dir).raw, warehouse_root(spark, raw_dir))


def anonymize_former_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return copies.anonymize_former_customers(_wh(spark, raw_dir), warehouse_root(spark, raw_dir))


def compare_mart_builds(spark: SparkSession, raw_dir: str) -> DataFrame:
    return comparison.compare_mart_builds(_wh(spark, raw_dir).raw, warehouse_root(spark, raw_dir))


def refresh_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A later call takes in only rows landed since the last one."""
    return refresh.refresh_marts(_wh(spark, raw_dir).raw, f"{warehouse_root(spark, raw_dir)}/refreshed")
