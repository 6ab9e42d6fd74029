"""Reading source tables and storing intermediate results."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.publish import new_build_id, shared_root

#: Text handed to numpy at once; bounds the memory of a Python worker.
SLICE_BYTES = 1 << 20
#: Rows that a Python worker gets at once; Spark's default suits short rows, not whole texts.
BATCH_ROWS = "1000"


_shipped: set[str] = set()
_kept: dict[str, dict] = {}


def worker_tables(kind: str) -> dict:
    """What a Python worker keeps from task to task for one kind of work.  It
    drops the tables of other kinds: a worker outlives its job, and would hold
    those of every job that it ever served."""
    if kind not in _kept:
        _kept.clear()
        _kept[kind] = {}
    return _kept[kind]


def ship_package(spark: SparkSession) -> None:
    """Give Python workers this package, once per application: they may start
    where it can't be imported."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "cohortlens"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir``.  From then on, the session hands rows to
    Python workers in batches of BATCH_ROWS, which bounds their memory."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own under the cluster's shared folder."""
    return f"{shared_root(spark)}/llm/{name}-{new_build_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start
    from the files, also after an executor is lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Runs of rows holding about SLICE_BYTES of text; a longer text comes alone."""
    start = size = 0
    lengths = [0 if x is None else x for x in pc.binary_length(batch.column(column)).to_pylist()]
    for i, n in enumerate(lengths):
        if i > start and size + n > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
