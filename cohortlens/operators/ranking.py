"""Global ranks without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
``count_below`` computes, for every distinct value, how many rows hold a
smaller value, as a distributed prefix sum:

1. collapse rows to a histogram of distinct values (partial aggregation);
2. cut the value range into buckets at approximate quantiles, so each bucket
   holds a similar share of distinct values (the cut list has a fixed length,
   so it is safe to ship to every task);
3. total each bucket (one row per bucket) and turn the totals into bucket
   offsets with a window over those few rows;
4. inside each bucket, a window partitioned by bucket gives the running
   count, and adding the bucket offset gives the global count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``value`` with ``n_at`` (rows holding it),
    ``n_below`` (rows with a smaller value) and ``n_above``."""
    spark = df.sparkSession
    hist = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n_at"))
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    cuts = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(v for v in hist.select(F.col(value).cast("double").alias("v"))
                          .approxQuantile("v", probs, 0.001) if v is not None))
    cut_arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    v = F.col(value).cast("double")
    hist = hist.withColumn("bucket", F.size(F.filter(cut_arr, lambda c: c < v)))
    totals = hist.groupBy("bucket").agg(F.sum("n_at").alias("bucket_rows"))
    # One row per bucket: a bounded table, so a global window over it is cheap.
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bucket_rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.sum("bucket_rows").over(Window.partitionBy(F.lit(1))).alias("n_total"),
    )
    local = Window.partitionBy("bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("local_below", F.coalesce(F.sum("n_at").over(local), F.lit(0)))
    out = ranked.join(F.broadcast(offsets), on="bucket", how="inner")
    return out.select(
        value,
        F.col("n_at").cast("long").alias("n_at"),
        (F.col("offset") + F.col("local_below")).cast("long").alias("n_below"),
        (F.col("n_total") - F.col("offset") - F.col("local_below") - F.col("n_at")).cast("long").alias("n_above"),
    )


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``df`` with each row's place from 1 in ``order``, which should leave no ties.

    Rows are range-partitioned and counted within partitions; one small row per
    partition says how many come before it.  The checkpoint keeps partitions as
    they were counted."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("_part", (before - F.col("_first") + 1).alias("_shift"))
    return placed.join(F.broadcast(sizes), part == F.col("_part")).select(
        *df.columns, (F.col("_at") + F.col("_shift")).alias(name))
