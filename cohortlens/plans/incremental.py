"""Incremental merges of landed batches into stored tables.

A stored table is split into buckets by a hash of its key.  Merging a batch
reads only the buckets the batch touches and writes them anew, into a folder of
that batch; nothing is overwritten.  One marker then records the batch: how far
``loaded_at`` has been merged and which buckets now live in its folder.  Readers
take each bucket from the last recorded batch that wrote it.

So a merge that stops anywhere leaves the table of the last finished batch, and
the next run resumes after it.  As a merge is a pure function of old rows and
batch rows, merging a batch again changes nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from cohortlens.operators.history import address_entries, address_periods, latest_versions
from cohortlens.operators.staging import stage_customers, stage_orders
from cohortlens.sources.publish import new_build_id
from cohortlens.sources.raw import scan_source

DEFAULT_BUCKETS = 64
BATCH_SCHEMA = StructType([
    StructField("batch_id", StringType(), False),
    StructField("loaded_through", TimestampNTZType(), True),
    StructField("table_name", StringType(), True),
    StructField("bucket", IntegerType(), True),
])


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


@dataclass
class MergedTables:
    """The bucketed tables under ``root``, as of the last recorded batch."""

    spark: SparkSession
    root: str
    buckets: int = DEFAULT_BUCKETS

    def _batches(self) -> DataFrame:
        try:
            return self.spark.read.schema(BATCH_SCHEMA).parquet(f"{self.root}/_batches")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], BATCH_SCHEMA)
            raise

    def loaded_through(self) -> datetime | None:
        return self._batches().agg(F.max("loaded_through")).first()[0]

    def read(self, table: str, only: list[int] | None = None) -> DataFrame | None:
        """The table, or some of its buckets; None before its first batch."""
        latest = self._batches().where(F.col("table_name") == table).groupBy("bucket").agg(
            F.max("batch_id").alias("batch_id"))
        places = defaultdict(list)
        for r in latest.collect():  # one row per bucket
            if only is None or r["bucket"] in only:
                places[r["batch_id"]].append(r["bucket"])
        parts = [self.spark.read.parquet(f"{self.root}/{table}/{batch}").where(F.col("bucket").isin(own)).drop("bucket")
                 for batch, own in sorted(places.items())]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def write(self, table: str, batch_id: str, rows: DataFrame, key: str) -> list[tuple[str, int]]:
        """Write whole buckets of ``table`` into the folder of a batch; they
        count once the batch is recorded.

        Rows of a bucket are spread by their key over as many tasks as the
        shuffle has partitions for it, so write tasks grow with the data."""
        spread = math.ceil(int(self.spark.conf.get("spark.sql.shuffle.partitions")) / self.buckets)
        path = f"{self.root}/{table}/{batch_id}"
        part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(spread))
        (rows.withColumn("bucket", bucket_of(key, self.buckets)).repartition("bucket", part)
         .write.partitionBy("bucket").parquet(path))
        written = self.spark.read.parquet(path).select("bucket").distinct().collect()
        return [(table, r["bucket"]) for r in written]

    def record(self, batch_id: str, through: datetime | None, written: list[tuple[str, int]]) -> None:
        """Make a batch count, with all tables it wrote, in one step."""
        rows = [(batch_id, through, table, bucket) for table, bucket in written] or [(batch_id, through, None, None)]
        self.spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_batches")

    def merge(self, table: str, batch_id: str, batch: DataFrame, key: str,
              rebuild: Callable[[DataFrame], DataFrame]) -> list[tuple[str, int]]:
        """Write the buckets that ``batch`` touches as ``rebuild(old rows + batch rows)``."""
        touched = [r[0] for r in batch.select(bucket_of(key, self.buckets)).distinct().collect()]
        if not touched:
            return []
        old = self.read(table, touched)
        return self.write(table, batch_id, rebuild(batch if old is None else old.unionByName(batch)), key)


def _periods(spark: SparkSession, raw_dir: str, period: str) -> list[datetime]:
    """Upper bounds of the landing batches: the last loaded_at of each
    calendar ``period`` (one row per period, a bounded list)."""
    orders = scan_source(spark, raw_dir, "raw_orders")
    ends = orders.groupBy(F.date_trunc(period, "loaded_at").alias("p")).agg(F.max("loaded_at").alias("end"))
    return [r["end"] for r in ends.orderBy("end").collect()]


def _landed(tables: MergedTables, raw_dir: str, period: str) -> Iterator[tuple[str, datetime, Column]]:
    """Batches not merged yet: a new id, their last loaded_at and the condition for their rows."""
    low = tables.loaded_through()
    for high in _periods(tables.spark, raw_dir, period):
        if low is not None and high <= low:
            continue
        rows = F.col("loaded_at") <= F.lit(high)
        yield new_build_id(), high, rows if low is None else rows & (F.col("loaded_at") > F.lit(low))
        low = high


def upsert_order_snapshots(spark: SparkSession, raw_dir: str, root: str, period: str = "quarter",
                           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge raw order landings, batch by batch in loaded_at order, into the
    current-orders table under ``root``; returns that table."""
    tables = MergedTables(spark, root, buckets)
    raw = scan_source(spark, raw_dir, "raw_orders")
    for batch_id, high, condition in _landed(tables, raw_dir, period):
        written = tables.merge("current_orders", batch_id, raw.where(condition), "order_id", latest_versions)
        tables.record(batch_id, high, written)
    found = tables.read("current_orders")
    return raw.limit(0) if found is None else found


def customer_address_history(spark: SparkSession, raw_dir: str, root: str, period: str = "quarter",
                             buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge order landings, batch by batch, into each person's zip history.

    Table ``address_entries`` keeps (person, time, zip); ``address_periods`` is
    rebuilt for the buckets of people that a batch touches, so a late batch that
    splits a period rewrites it.  One record publishes both.  Orders are matched
    to the customer table as it stands."""
    tables = MergedTables(spark, root, buckets)
    raw = scan_source(spark, raw_dir, "raw_orders")
    customers = stage_customers(scan_source(spark, raw_dir, "raw_customers"))
    key = "customer_unique_id"
    for batch_id, high, condition in _landed(tables, raw_dir, period):
        entries = address_entries(stage_orders(raw.where(condition)), customers)
        written = tables.merge("address_entries", batch_id, entries, key, DataFrame.distinct)
        if written:
            # The batch's folder holds every entry of the people in these buckets.
            merged = spark.read.parquet(f"{root}/address_entries/{batch_id}").drop("bucket")
            written += tables.write("address_periods", batch_id, address_periods(merged), key)
        tables.record(batch_id, high, written)
    found = tables.read("address_periods")
    return address_periods(address_entries(stage_orders(raw.limit(0)), customers)) if found is None else found
