"""Bronze landing: copy newly landed files into an append-only table once.

The file source remembers which files it has read in the checkpoint, and the
Parquet file sink commits each micro-batch in its own log, so the bronze
table holds every landed row exactly once across stops and restarts; files
that land while the stream is stopped are read on the next start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import RAW_SCHEMAS
from cohortlens.streaming.common import landed_files, run_to_end


def start_landing(spark: SparkSession, landing_dir: str, table: str, bronze_dir: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    rows = landed_files(spark, landing_dir, RAW_SCHEMAS[table], files_per_batch)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_dir)


def land_table(spark: SparkSession, landing_dir: str, table: str, bronze_dir: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Land every file available now and return the bronze table."""
    run_to_end(start_landing(spark, landing_dir, table, bronze_dir, checkpoint, files_per_batch))
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(bronze_dir)
