"""Publishing models as views or stored tables.

A stored table is written as Parquet under ``<root>/<layer>/<name>/`` into a
fresh build folder, and only then recorded as published in
``<root>/<layer>/_published/``.  Readers take the latest published build, so
a build that stops midway never leaves a half-written table visible: earlier
published contents stay readable, and a rerun replaces them in full.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PUBLISHED_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("build_id", StringType(), False),
    StructField("path", StringType(), False),
    StructField("row_count", LongType(), True),
])


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir``, or the context's
    checkpoint folder).  Only when neither is set, as in a local session, a
    folder is made here and set as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            # Named for the session but not yet given to the context, which
            # DataFrame.checkpoint() needs.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="cohortlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_build_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def layer_root(root: str, layer: str | None) -> str:
    return f"{root.rstrip('/')}/{layer}" if layer else f"{root.rstrip('/')}/default"


def publish_view(df: DataFrame, name: str, layer: str | None = None) -> str:
    """Expose a model to SQL without storing it; the layer prefixes the name."""
    view = f"{layer}_{name}" if layer else name
    df.createOrReplaceTempView(view)
    return view


def write_table(df: DataFrame, root: str, name: str, layer: str | None, build_id: str) -> tuple[str, int]:
    """Write ``df`` as a build of table ``name`` that readers don't see yet; returns
    its path and row count, which is answered from the Parquet footers."""
    path = f"{layer_root(root, layer)}/{name}/build-{build_id}"
    df.write.mode("errorifexists").parquet(path)
    return path, df.sparkSession.read.parquet(path).count()


def record_published(spark: SparkSession, written: Mapping[str, tuple[str, int]], root: str, layer: str | None,
                     build_id: str) -> None:
    """Make written tables the ones that readers see, all in one step."""
    marker = spark.createDataFrame([(name, build_id, path, rows) for name, (path, rows) in written.items()],
                                   PUBLISHED_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(
        f"{layer_root(root, layer)}/_published/{next(iter(written))}-{build_id}")


def publish_tables(frames: Mapping[str, DataFrame], root: str, layer: str | None = None,
                   build_id: str | None = None) -> dict[str, tuple[str, int]]:
    """Store each frame as the new contents of the table it is named for;
    returns their paths and row counts.  All are written first and then
    published by one marker, so readers never see tables of two builds."""
    if not frames:
        return {}
    build_id = build_id or new_build_id()
    written = {name: write_table(df, root, name, layer, build_id) for name, df in frames.items()}
    record_published(next(iter(frames.values())).sparkSession, written, root, layer, build_id)
    return written


def publish_table(df: DataFrame, root: str, name: str, layer: str | None = None,
                  build_id: str | None = None) -> tuple[str, int]:
    """Store ``df`` as the new contents of table ``name``; returns its path and row count."""
    return publish_tables({name: df}, root, layer, build_id)[name]


def published_path(spark: SparkSession, root: str, name: str, layer: str | None = None) -> str:
    """Path of the latest published build of ``name``."""
    base = layer_root(root, layer)
    latest = (
        spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{base}/_published/*")
        .filter(F.col("table_name") == name)
        .orderBy(F.col("build_id").desc())
        .select("path")
        .limit(1)
        .collect()
    )
    if not latest:
        raise FileNotFoundError(f"table {name!r} has not been published under {base}")
    return latest[0]["path"]


def read_published(spark: SparkSession, root: str, name: str, layer: str | None = None) -> DataFrame:
    return spark.read.parquet(published_path(spark, root, name, layer))
