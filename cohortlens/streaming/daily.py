"""Daily streaming counts with late-row handling.

Whether a row is late follows from its own columns (landing time against its
event date), so a late row is diverted to a side table and never changes a
count.  On-time rows are stored by event date without dropping any: a row
dated far ahead closes no other day, and repeated landings are counted once
when a day is summed.  Results so don't depend on how files fall into
micro-batches.  Batches are written idempotently by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from cohortlens.sources.schemas import RAW_SCHEMAS
from cohortlens.streaming.common import landed_files, read_or_empty, run_to_end, write_batch

ORDER_LATE_DAYS = 3
REVIEW_LATE_DAYS = 7

ON_TIME_SCHEMA = StructType([StructField("order_id", StringType()), StructField("purchase_date", DateType()),
                             StructField("batch_id", LongType())])
LATE_SCHEMA = StructType([*RAW_SCHEMAS["raw_orders"].fields, StructField("batch_id", LongType())])
PROGRESS_SCHEMA = StructType([StructField("loaded_through", TimestampNTZType()), StructField("batch_id", LongType())])


def _deadline(event_date, days: int):
    return F.date_add(event_date, days).cast("timestamp_ntz")


def _count_orders(on_time: DataFrame) -> DataFrame:
    return on_time.select("purchase_date", "order_id").distinct().groupBy("purchase_date").agg(
        F.count("*").alias("orders"))


def daily_orders_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None,
                        late_after_days: int = ORDER_LATE_DAYS):
    """Start the daily-orders stream (available-now) and return the query.

    Writes ``on_time`` (order ids by purchase date), ``late_rows`` (the diverted
    rows), ``final_days`` (each day once landing time has passed its deadline)
    and ``_progress``."""
    purchase_date = F.col("order_purchase_timestamp").cast("date")
    on_time = F.col("loaded_at") < _deadline(purchase_date, late_after_days)
    rows = landed_files(spark, landing_dir, RAW_SCHEMAS["raw_orders"], files_per_batch).filter(
        F.col("order_purchase_timestamp").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter(on_time).select("order_id", purchase_date.alias("purchase_date")).distinct(),
                    f"{out_dir}/on_time", batch_id, ("purchase_date",))
        write_batch(batch.filter(~on_time), f"{out_dir}/late_rows", batch_id)
        through = batch.agg(F.max("loaded_at")).first()[0]
        batch.unpersist()
        if through is None:
            return
        before = read_or_empty(spark, f"{out_dir}/_progress", PROGRESS_SCHEMA).filter(
            F.col("batch_id") < batch_id).agg(F.max("loaded_through")).first()[0]
        deadline = _deadline(F.col("purchase_date"), late_after_days)
        closed = deadline <= F.lit(through)
        if before is not None:
            closed = closed & (deadline > F.lit(before))
        stored = read_or_empty(spark, f"{out_dir}/on_time", ON_TIME_SCHEMA)
        write_batch(_count_orders(stored.filter(closed)), f"{out_dir}/final_days", batch_id)
        write_batch(spark.createDataFrame([(through,)], "loaded_through timestamp_ntz"), f"{out_dir}/_progress", batch_id)

    return (rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .outputMode("append").trigger(availableNow=True).start())


def daily_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct on-time orders and late rows of each purchase date so far."""
    orders = _count_orders(read_or_empty(spark, f"{out_dir}/on_time", ON_TIME_SCHEMA))
    late = read_or_empty(spark, f"{out_dir}/late_rows", LATE_SCHEMA).groupBy(
        F.col("order_purchase_timestamp").cast("date").alias("purchase_date")).agg(F.count("*").alias("late_rows"))
    return orders.join(late, "purchase_date", "full").select(
        "purchase_date", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))


def stream_daily_orders(spark: SparkSession, landing_dir: str, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    run_to_end(daily_orders_stream(spark, landing_dir, out_dir, files_per_batch))
    return daily_orders(spark, out_dir)


REVIEW_SCHEMA = StructType([*RAW_SCHEMAS["raw_order_reviews"].fields, StructField("batch_id", LongType())])


def review_scores_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None,
                         late_after_days: int = REVIEW_LATE_DAYS):
    """Start the review stream: rows landing 7 days or more after the review's
    creation go to ``late_rows``, the others to ``on_time``."""
    deadline = F.col("review_creation_date") + F.make_dt_interval(F.lit(late_after_days))
    late = F.col("loaded_at") >= deadline
    rows = landed_files(spark, landing_dir, RAW_SCHEMAS["raw_order_reviews"], files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter(~late), f"{out_dir}/on_time", batch_id)
        write_batch(batch.filter(late), f"{out_dir}/late_rows", batch_id)
        batch.unpersist()

    return (rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .outputMode("append").trigger(availableNow=True).start())


def review_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scores per creation date; repeated landings of a review count once."""
    reviews = read_or_empty(spark, f"{out_dir}/on_time", REVIEW_SCHEMA).dropDuplicates(["review_id", "order_id"])
    score = F.when(F.col("review_score").between(1, 5), F.col("review_score"))
    agg = reviews.groupBy(F.col("review_creation_date").cast("date").alias("review_date")).agg(
        F.count("*").alias("reviews"), F.count(score).alias("scored"), F.sum(score).alias("score_sum"),
        F.count_if(score <= 2).alias("low"))
    return agg.select(
        "review_date", "reviews", "scored",
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double")).alias("avg_score"),
        F.try_divide(F.col("low").cast("double"), F.col("scored").cast("double")).alias("low_score_share"))


def stream_review_scores(spark: SparkSession, landing_dir: str, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    run_to_end(review_scores_stream(spark, landing_dir, out_dir, files_per_batch))
    return review_scores(spark, out_dir)
