"""Build and publish the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import star
from cohortlens.operators.history import latest_versions
from cohortlens.plans.orphans import stored_orphans
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.publish import layer_root, new_build_id, publish_tables

STAR_LAYER = "star"
FACT_DIMENSIONS = {
    "fact_order_lines": ("dim_date", "dim_customer", "dim_cohort", "dim_product", "dim_seller"),
    "fact_payments": ("dim_date", "dim_customer", "dim_cohort"),
}
REPORT_SCHEMA = ("fact_table string, dimension_table string, fact_rows bigint, dimension_rows bigint, "
                 "unknown_fact_rows bigint")


def build_star_schema(wh: Warehouse, root: str) -> DataFrame:
    """Publish two fact and five dimension tables under ``root``, together, and
    return per fact and dimension their rows and the facts of unknown members.

    Order keys are found once per order, before lines and payments meet them."""
    spark = wh.spark
    orders = latest_versions(wh.raw["raw_orders"])
    churn = wh.checkpoint_shared_facts(("customer_churn",)).customer_churn
    tables = {
        "dim_date": star.date_dimension(orders),
        "dim_customer": star.entity_dimension(churn, "customer_unique_id", "customer_key"),
        "dim_cohort": star.cohort_dimension(churn),
        "dim_product": star.entity_dimension(wh.stg_products, "product_id", "product_key"),
        "dim_seller": star.entity_dimension(wh.stg_sellers, "seller_id", "seller_key"),
    }
    members = star.order_members(orders, wh.stg_customers, churn)
    lines, keys_at = wh.stg_order_items, f"{layer_root(root, STAR_LAYER)}/_keys/{new_build_id()}"
    for entity in ("product", "seller"):
        strangers = stored_orphans(wh.stg_order_items, f"{entity}_id", tables[f"dim_{entity}"], f"{entity}_key",
                                   f"{keys_at}-{entity}")
        lines = star.entity_key(lines, f"{entity}_id", strangers, f"{entity}_key")
    tables["fact_order_lines"] = star.with_order_members(lines, members)
    tables["fact_payments"] = star.with_order_members(wh.stg_order_payments, members)
    written = publish_tables(tables, root, STAR_LAYER)

    report = []
    for fact, dimensions in FACT_DIMENSIONS.items():
        path, fact_rows = written[fact]
        keys = [star.DIMENSION_KEYS[d] for d in dimensions]
        unknown = {k: star.UNKNOWN_DATE if k in ("date_key", "cohort_key") else star.UNKNOWN for k in keys}
        found = spark.read.parquet(path).agg(*[F.count_if(F.col(k) == v).alias(k) for k, v in unknown.items()]).first()
        report += [(fact, d, fact_rows, written[d][1], found[star.DIMENSION_KEYS[d]]) for d in dimensions]
    return spark.createDataFrame(report, REPORT_SCHEMA)
