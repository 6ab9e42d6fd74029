"""Compare a new build of the marts with the build of the month before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import month_start
from cohortlens.operators.compare import changes_by_column, paired_rows
from cohortlens.plans.build import build_marts
from cohortlens.plans.warehouse import MART_TABLES, Warehouse
from cohortlens.sources.publish import publish_table, read_published
from cohortlens.sources.raw import RawTables

OLD_LAYER, NEW_LAYER, CHANGES_LAYER = "mart_before", "mart_candidate", "mart_changes"
LANDED_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments")
MART_KEYS: dict[str, tuple[str, ...]] = {
    "mart_customer_cohorts": ("customer_unique_id",),
    "mart_customer_retention": ("cohort_month", "activity_month"),
    "mart_customer_churn": ("customer_unique_id",),
    "mart_monthly_revenue": ("order_month",),
    "mart_monthly_revenue_churn": ("order_month",),
    "mart_kpi_summary": (),
}


def month_before(raw: RawTables) -> RawTables:
    """The raw tables as they stood when the month of the latest purchase began."""
    cutoff = raw["raw_orders"].agg(month_start(F.max("order_purchase_timestamp"))).first()[0]
    landed = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return RawTables.from_frames(raw.spark, {"raw_customers": raw["raw_customers"]}
                                 | {t: raw[t].where(landed) for t in LANDED_TABLES})


def compare_mart_builds(raw: RawTables, root: str) -> DataFrame:
    """Build the marts from all rows and from those of the month before, each in a
    layer of its own, so the marts in use stay as they are.  Every added, removed
    and changed row is published with its old and new values, under the mart's name
    in ``mart_changes``.  Returns the number of them per mart and column."""
    spark = raw.spark
    build_marts(Warehouse(month_before(raw)), root, OLD_LAYER)
    build_marts(Warehouse(raw), root, NEW_LAYER)
    counts = []
    for mart in MART_TABLES:
        pairs = paired_rows(read_published(spark, root, mart, OLD_LAYER), read_published(spark, root, mart, NEW_LAYER),
                            MART_KEYS[mart])
        publish_table(pairs.where("change != 'same'"), root, mart, CHANGES_LAYER)
        counts.append(changes_by_column(pairs).select(F.lit(mart).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, counts)
