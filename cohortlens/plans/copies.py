"""Write changed copies of the raw tables: a development extract, and versions
without the personal data of former customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.extract import people_extract
from cohortlens.operators.privacy import FORMER_DAYS, anonymize, changed_rows, former_customers, personal_rows
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.publish import (new_build_id, publish_tables, read_published, record_published, shared_root,
                                        write_table)
from cohortlens.sources.raw import RawTables

EXTRACT_LAYER, ANONYMOUS_LAYER = "development", "anonymous"


def published_raw_tables(spark: SparkSession, root: str, layer: str, others: RawTables | None = None) -> RawTables:
    """Raw tables published in ``layer``; those it lacks come from ``others``."""
    found = {}
    for table in RawTables(spark).names():
        try:
            found[table] = read_published(spark, root, table, layer)
        except FileNotFoundError:
            if others is None:
                raise
            found[table] = others[table]
    return RawTables.from_frames(spark, found)


def extract_development_data(raw: RawTables, root: str, chosen: Column | None = None) -> DataFrame:
    """Publish the raw tables of some people under ``root``, all nine at once, and
    return the rows of each whole table and of its extract.  By default, people
    whose key ends in 0 are chosen: about a sixteenth, the same on every run."""
    spark, build_id, written = raw.spark, new_build_id(), {}
    if chosen is None:
        chosen = F.col("customer_unique_id").endswith("0")

    def keep(table: str, rows: DataFrame) -> DataFrame:
        written[table] = write_table(rows, root, table, EXTRACT_LAYER, build_id)
        return spark.read.parquet(written[table][0])

    people_extract({t: raw[t] for t in raw.names()}, chosen, keep)
    record_published(spark, written, root, EXTRACT_LAYER, build_id)
    return spark.createDataFrame([(t, raw[t].count(), rows) for t, (_, rows) in written.items()],
                                 "table_name string, row_count bigint, extract_rows bigint")


def anonymize_former_customers(wh: Warehouse, root: str, former_days: int = FORMER_DAYS) -> DataFrame:
    """Publish customers, orders and reviews without the personal data of people who
    last bought ``former_days`` or more days ago, and return the rows of each table
    and how many changed.  Every revenue, retention and churn figure stays the same."""
    shared_root(wh.spark)
    former = former_customers(wh.order_lifecycle, wh.as_of, former_days).checkpoint()
    tables = ("raw_customers", "raw_orders", "raw_order_reviews")
    marked = personal_rows({t: wh.raw[t] for t in tables}, former)
    changed = changed_rows(marked)
    written = publish_tables(anonymize(marked, {t: wh.raw[t].columns for t in tables}), root, ANONYMOUS_LAYER)
    return wh.spark.createDataFrame([(t, rows, changed[t]) for t, (_, rows) in written.items()],
                                    "table_name string, row_count bigint, changed_rows bigint")
