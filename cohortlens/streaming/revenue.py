"""Streaming monthly payments from two landing streams joined on order_id.

Order and payment landings are kept as they arrive, in ``landed``, by batch.  Each
micro-batch joins its new orders to all payments so far and its new payments to the
earlier orders, so a payment waits for its order (and an order for its payments)
however late the partner lands.  A small batch so meets the history in one scan, and a
large one in one shuffle, without a stored state per order.

Matched pairs are added to ``matched`` by month, and the totals of just the months the
batch touched are summed again, each pair once, and overwritten in ``totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType, TimestampNTZType

from cohortlens.functions.columns import month_start
from cohortlens.sources.schemas import RAW_SCHEMAS
from cohortlens.streaming.common import landed_files, read_or_empty, run_to_end, write_batch

TOTALS_SCHEMA = StructType([
    StructField("order_month", TimestampNTZType()), StructField("orders", LongType()),
    StructField("payment_value", DecimalType(38, 2)),
])


def monthly_revenue_stream(spark: SparkSession, orders_dir: str, payments_dir: str, out_dir: str,
                           files_per_batch: int | None = None):
    paid = ["payment_sequential", "payment_value"]
    orders = (landed_files(spark, orders_dir, RAW_SCHEMAS["raw_orders"], files_per_batch)
              .filter(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", month_start("order_purchase_timestamp").alias("order_month")))
    payments = landed_files(spark, payments_dir, RAW_SCHEMAS["raw_order_payments"], files_per_batch).select("order_id", *paid)
    rows = orders.unionByName(payments, allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/landed", batch_id)
        landed = read_or_empty(spark, f"{out_dir}/landed", StructType([*rows.schema.fields, StructField("batch_id", LongType())]))
        new, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        ordered = landed.filter(F.col("order_month").isNotNull()).select("order_id", "order_month", "batch_id")
        payment = landed.filter(F.col("order_month").isNull()).select("order_id", *paid, "batch_id")
        pairs = [ordered.filter(o).drop("batch_id").join(payment.filter(p).drop("batch_id"), "order_id")
                 for o, p in ((new, new | earlier), (earlier, new))]
        matched = pairs[0].unionByName(pairs[1]).withColumn("month_key", F.date_format("order_month", "yyyy-MM"))
        write_batch(matched, f"{out_dir}/matched", batch_id, partition_by=("month_key",))
        stored = read_or_empty(spark, f"{out_dir}/matched", StructType([*matched.schema.fields, StructField("batch_id", LongType())]))
        # One key per calendar month: a bounded list.
        touched = [r["month_key"] for r in stored.filter(new).select("month_key").distinct().collect()]
        if touched:
            # Landings may repeat; an order's pairs are counted where they meet.
            pair = stored.filter(F.col("month_key").isin(touched)).drop("batch_id").repartition("order_id").distinct()
            per_order = pair.groupBy("month_key", "order_month", "order_id").agg(F.sum("payment_value").alias("paid"))
            totals = per_order.groupBy("month_key", "order_month").agg(
                F.count("*").alias("orders"), F.sum("paid").cast("decimal(38,2)").alias("payment_value"))
            (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month_key").parquet(f"{out_dir}/totals"))

    return (rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .outputMode("append").trigger(availableNow=True).start())


def monthly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    t = read_or_empty(spark, f"{out_dir}/totals", TOTALS_SCHEMA)
    return t.select("order_month", F.col("orders").cast("long"), F.col("payment_value").cast("decimal(38,2)"))


def stream_monthly_revenue(spark: SparkSession, orders_dir: str, payments_dir: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    run_to_end(monthly_revenue_stream(spark, orders_dir, payments_dir, out_dir, files_per_batch))
    return monthly_totals(spark, out_dir)
