"""Full builds: publish the marts, build-and-test model by model, validate.

These are the entry points a scheduled job calls.  Each takes the raw tables
and a root folder for written tables, and returns a small DataFrame that
reports what happened.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.operators import contracts, validation
from cohortlens.plans.warehouse import MART_TABLES, Warehouse
from cohortlens.sources.publish import new_build_id, publish_table, publish_tables, published_path, read_published

MART_LAYER = "mart"

BUILD_SCHEMA = StructType([StructField("mart", StringType(), False), StructField("row_count", LongType(), False)])
TEST_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("status", StringType(), False),
    StructField("checks_run", LongType(), False),
    StructField("checks_failed", LongType(), False),
])

# Each model and the models it is built from, in build order.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "stg_customers": (), "stg_orders": (), "stg_order_items": (), "stg_order_payments": (),
    "stg_order_reviews": (), "stg_products": (), "stg_sellers": (), "stg_geolocation": (),
    "stg_category_translation": (),
    "int_orders": ("stg_orders", "stg_customers"),
    "int_order_revenue": ("int_orders", "stg_order_items", "stg_order_payments"),
    "int_customer_orders": ("int_orders", "int_order_revenue"),
    "mart_customer_cohorts": ("int_customer_orders",),
    "mart_customer_retention": ("mart_customer_cohorts", "int_orders"),
    "mart_customer_churn": ("mart_customer_cohorts", "int_orders"),
    "mart_monthly_revenue": ("int_orders", "int_order_revenue"),
    "mart_monthly_revenue_churn": ("mart_customer_churn", "int_orders", "int_order_revenue"),
    "mart_kpi_summary": ("mart_customer_churn", "mart_monthly_revenue", "mart_monthly_revenue_churn"),
}


def model_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """Every model by name: the staged tables, the three facts and the marts."""
    frames = {m: wh.staged(m) for m in MODEL_INPUTS if m.startswith("stg_")}
    frames.update({
        "int_orders": wh.order_lifecycle,
        "int_order_revenue": wh.order_revenue,
        "int_customer_orders": wh.customer_rollup,
    })
    frames.update(wh.marts())
    return frames


def build_marts(wh: Warehouse, root: str, layer: str = MART_LAYER) -> DataFrame:
    """Build and publish the six marts together, replacing earlier contents,
    without gating on checks.  Returns one row per mart with the rows written."""
    wh.persist_mart_facts()
    try:
        written = publish_tables(wh.marts(), root, layer)
    finally:
        wh.release()
    return wh.spark.createDataFrame([(t, rows) for t, (_, rows) in written.items()], BUILD_SCHEMA)


def mart_readers(spark: SparkSession, root: str, layer: str = MART_LAYER):
    return {t: (lambda t=t: read_published(spark, root, t, layer)) for t in MART_TABLES}


def is_published(spark: SparkSession, root: str, layer: str = MART_LAYER) -> bool:
    """Whether every mart has been published under ``root``.  A published mart
    that can't be read still counts: validation has to report it."""
    try:
        for t in MART_TABLES:
            published_path(spark, root, t, layer)
    except FileNotFoundError:
        return False
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
    return True


def build_and_test_marts(wh: Warehouse, root: str, layer: str = MART_LAYER) -> tuple[DataFrame, DataFrame]:
    """Build model by model, running each model's declared checks after it is
    built and skipping everything downstream of a failed check.

    Returns (model status rows, per-check failure rows).  Marts that are built
    and pass are published.  The run failed when any status is 'fail'.
    """
    spark = wh.spark
    wh.persist_shared_facts()
    frames = model_frames(wh)
    specs = contracts.declared_checks()
    outcome: dict[str, str] = {}
    status_rows, check_rows = [], []
    build_id = new_build_id()
    for model, inputs in MODEL_INPUTS.items():
        if any(outcome.get(i) in ("fail", "skipped") for i in inputs):
            outcome[model] = "skipped"
            status_rows.append((model, "skipped", 0, 0))
            continue
        mine = [s for s in specs if s.model == model]
        results = contracts.run_checks(mine, frames).collect() if mine else []
        failed = sum(1 for r in results if r["failures"] > 0)
        check_rows += [(r["model"], r["check"], r["failures"], r["status"]) for r in results]
        outcome[model] = "fail" if failed else "pass"
        status_rows.append((model, outcome[model], len(results), failed))
        if model in MART_TABLES and not failed:
            publish_table(frames[model], root, model, layer, build_id)
    wh.release()
    status = spark.createDataFrame(status_rows, TEST_SCHEMA)
    check_schema = "model string, check string, failures bigint, status string"
    return status, spark.createDataFrame(check_rows, check_schema)


def validate_published_marts(spark: SparkSession, root: str, layer: str = MART_LAYER,
                             abs_tol: float = 1.0, churn_tol: float = 0.005) -> DataFrame:
    """Validate the latest published marts and store the results table next
    to them.  Returns the stored results; the run failed when any status is
    FAIL."""
    results = validation.validate_marts(spark, mart_readers(spark, root, layer), abs_tol, churn_tol)
    path, _ = publish_table(results.coalesce(1), root, "mart_validation_results", layer)
    return spark.read.parquet(path)


def run_failed(results: DataFrame, column: str = "status", failing: str = "FAIL") -> bool:
    return results.filter(F.col(column) == failing).limit(1).count() > 0
