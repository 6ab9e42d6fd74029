"""Streaming 90-day churn alerts that late rows can retract.

Per person, the state is the person's purchases compressed into clusters:
maximal runs of purchases whose consecutive gaps are under 90 calendar days,
kept as (first, last) pairs.  A late purchase can only merge clusters or
extend one, never separate them, so the interior purchases of a cluster can
never become alerts and need not be stored; the state stays small even for
a buyer with a very large number of orders.

The state is a table.  Each micro-batch merges its purchases with the clusters
of the people it touches and writes their new cluster lists, idempotently by
batch id, plus the largest purchase time seen.  Purchases of one day always
share a cluster, so a person's day is one row before anything is sorted.  The
alerts follow from the latest clusters: the last purchase of each cluster is
an alert that ended at the next cluster's first purchase, and the last
cluster's last purchase is an open alert when it lies 90 days or more before
the latest purchase of the whole stream.  An alert that a late row disproves
disappears with the cluster it belonged to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.functions.columns import epoch_seconds
from cohortlens.operators.staging import stage_customers
from cohortlens.sources.schemas import RAW_SCHEMAS
from cohortlens.streaming.common import landed_files, read_or_empty, run_to_end, write_batch

INACTIVE_DAYS = 90
DAY = 86400

CLUSTER_SCHEMA = StructType([
    StructField("customer_unique_id", StringType()), StructField("first_s", LongType()),
    StructField("last_s", LongType()),
])


def from_epoch(col):
    secs = F.col(col)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        (secs / DAY).cast("int"), F.lit(0), F.lit(0), (secs % DAY).cast("decimal(18,6)"))


def merge_clusters(runs: DataFrame, gap_days: int = INACTIVE_DAYS) -> DataFrame:
    """Join runs of purchases (``first_s`` to ``last_s`` of a person) that overlap
    or lie less than ``gap_days`` calendar days apart."""
    in_order = Window.partitionBy("customer_unique_id").orderBy("first_s", "last_s")
    reached = F.max("last_s").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("first_s") > F.col("reached")) & (
        F.floor(F.col("first_s") / DAY) - F.floor(F.col("reached") / DAY) >= gap_days)
    starts = F.coalesce(apart, F.lit(True)).cast("long")
    number = F.sum(starts).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return runs.withColumn("reached", reached).withColumn("cluster", number).groupBy("customer_unique_id", "cluster").agg(
        F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s")).drop("cluster")


def _latest_clusters(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Each person's clusters as last written (by batches ``before`` one)."""
    c = read_or_empty(spark, f"{out_dir}/clusters", StructType(CLUSTER_SCHEMA.fields + [StructField("batch_id", LongType())]))
    if before is not None:
        c = c.filter(F.col("batch_id") < before)
    latest = F.max("batch_id").over(Window.partitionBy("customer_unique_id"))
    return c.withColumn("latest", latest).filter(F.col("batch_id") == F.col("latest")).drop("batch_id", "latest")


def churn_alerts_stream(spark: SparkSession, orders_dir: str, customers: DataFrame, out_dir: str,
                        files_per_batch: int | None = None, inactive_days: int = INACTIVE_DAYS):
    """Start the alert stream.  ``customers`` is the raw customer table; each
    landed order is matched to its person by customer_id (orders without one
    only move the time on)."""
    people = stage_customers(customers).select("customer_id", "customer_unique_id").distinct()
    orders = (landed_files(spark, orders_dir, RAW_SCHEMAS["raw_orders"], files_per_batch)
              .filter(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_id", epoch_seconds(F.col("order_purchase_timestamp")).alias("epoch")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = batch.join(people, "customer_id", "left").groupBy(
            "customer_unique_id", F.floor(F.col("epoch") / DAY).alias("day")).agg(
            F.min("epoch").alias("first_s"), F.max("epoch").alias("last_s")).drop("day").persist()
        write_batch(days.agg(F.max("last_s").alias("max_epoch")), f"{out_dir}/clock", batch_id)
        new = days.filter(F.col("customer_unique_id").isNotNull())
        known = _latest_clusters(spark, out_dir, batch_id).join(new.select("customer_unique_id"), "customer_unique_id", "left_semi")
        write_batch(merge_clusters(new.unionByName(known), inactive_days), f"{out_dir}/clusters", batch_id)
        days.unpersist()

    return (orders.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .outputMode("append").trigger(availableNow=True).start())


def current_alerts(spark: SparkSession, out_dir: str, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Alerts that hold given everything processed so far."""
    c = _latest_clusters(spark, out_dir)
    clock = read_or_empty(spark, f"{out_dir}/clock", StructType([StructField("max_epoch", LongType()),
                                                                 StructField("batch_id", LongType())]))
    now = clock.agg(F.max("max_epoch").alias("now"))
    # One row per cluster of one person: a short list per person.
    nxt = F.lead("first_s").over(Window.partitionBy("customer_unique_id").orderBy("first_s"))
    c = c.withColumn("next_first", nxt).crossJoin(F.broadcast(now))
    open_gap = (F.col("now") / DAY).cast("long") - (F.col("last_s") / DAY).cast("long")
    alerts = c.filter(F.col("next_first").isNotNull() | (open_gap >= inactive_days))
    return alerts.select(
        "customer_unique_id",
        from_epoch("last_s").alias("last_order_at"),
        (from_epoch("last_s") + F.make_dt_interval(F.lit(inactive_days))).alias("churned_at"),
        F.when(F.col("next_first").isNotNull(), from_epoch("next_first")).alias("returned_at"),
    )


def stream_churn_alerts(spark: SparkSession, orders_dir: str, customers: DataFrame, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    run_to_end(churn_alerts_stream(spark, orders_dir, customers, out_dir, files_per_batch))
    return current_alerts(spark, out_dir)
