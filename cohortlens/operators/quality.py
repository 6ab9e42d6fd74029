"""Raw-data quality reports: duplicate keys, column profiles, late landings.

Each report reads every row of its tables; per table the work is one or two
aggregations, so it scales with the data like any other scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlens.functions.columns import day_diff
from cohortlens.operators.checks import union_all
from cohortlens.sources.schemas import NATURAL_KEYS

LATE_AFTER_DAYS = 3


def duplicate_keys(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows, distinct and repeated natural keys, and exact repeated rows."""
    key_counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    key_stats = key_counts.agg(F.count(F.lit(1)).alias("distinct_keys"),
                               F.count_if(F.col("n") > 1).alias("repeated_keys"))
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return rows.crossJoin(key_stats).crossJoin(distinct_rows).select(
        F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.col("row_count").cast("long"), F.col("distinct_keys").cast("long"),
        F.col("repeated_keys").cast("long"),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("exact_duplicate_rows"))


def duplicate_key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, ...]] = NATURAL_KEYS) -> DataFrame:
    return union_all([duplicate_keys(tables[t], t, k) for t, k in keys.items()])


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, NULLs, blanks (text only) and exact distinct
    values, computed in one aggregation over the table."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"b{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"b{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
    agg = df.agg(*aggs)
    entries = ", ".join(
        f"'{f.name}', n{i}, CAST(b{i} AS BIGINT), d{i}" for i, f in enumerate(df.schema.fields))
    return agg.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(df.schema.fields)}, {entries}) AS (column_name, null_count, blank_count, distinct_count)",
        "row_count",
    ).select("table_name", "column_name", F.col("row_count").cast("long"), F.col("null_count").cast("long"),
             F.col("blank_count").cast("long"), F.col("distinct_count").cast("long"))


def raw_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([column_profile(df, t) for t, df in tables.items()])


def late_landings(df: DataFrame, table: str, event: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing day: rows, rows landed at or after event date + N days,
    rows without an event time, and the largest landing delay in days."""
    ev = F.col(event)
    deadline = F.date_add(ev.cast("date"), late_after_days).cast("timestamp_ntz")
    late = ev.isNotNull() & (F.col("loaded_at") >= deadline)
    agg = df.groupBy(F.col("loaded_at").cast("date").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"),
        F.count_if(ev.isNull()).alias("no_event_rows"),
        F.max(F.when(ev.isNotNull(), day_diff(ev, "loaded_at"))).alias("max_delay_days"))
    return agg.select(F.lit(table).alias("table_name"), "landing_date", F.col("row_count").cast("long"),
                      F.col("late_rows").cast("long"), F.col("no_event_rows").cast("long"),
                      F.col("max_delay_days").cast("long"))


def late_landing_report(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return late_landings(orders, "raw_orders", "order_purchase_timestamp").unionByName(
        late_landings(reviews, "raw_order_reviews", "review_creation_date"))
