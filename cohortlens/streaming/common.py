"""Shared pieces of the streaming jobs.

Sources are folders where landing files arrive; each file is read once with
the declared schema.  Sinks that are not plain appends go through
``foreachBatch`` and write each micro-batch's output into its own
``batch_id=N`` partition with dynamic overwrite: when a restart replays a
batch that was written but not yet recorded in the checkpoint, the replay
rewrites the same partition instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def landed_files(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of files landing under ``landing_dir``, oldest
    first: all that wait in one micro-batch, or ``files_per_batch`` at a time."""
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows idempotently under ``batch_id=N``.  Rows of one
    folder are brought together first, so that not every task writes to every folder."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
