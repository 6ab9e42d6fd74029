"""Prepare a training corpus: filter, deduplicate, mix and pack documents.

Each stage takes the documents that the stage before it kept, stored as
Parquet, and returns those that go on.  The last one returns the packed pieces.
No stage needs ids that are unique or present, and none fails on an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, jaccard_join, mixing, packing, tokens, toxicity
from cohortlens.llm.common import new_folder, read_table, stored


def _keep(docs: DataFrame, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` picks by ``doc_id`` and ``text``.

    Rows without an id, and rows with different texts under one id, stand for
    themselves: a hash of id and text names them here.  Equal rows are one."""
    odd = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    odd = stored(odd.select(F.col("doc_id").alias("_odd_id"), F.lit(True).alias("_odd")), "odd_ids")
    name = F.when(F.col("_odd"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    named = docs.join(odd, docs["doc_id"].eqNullSafe(odd["_odd_id"]), "left").withColumn("_name", name)
    kept = chosen(named.select(F.col("_name").alias("doc_id"), "text")).select(F.col("doc_id").alias("_name"))
    return named.join(kept, "_name", "left_semi").dropDuplicates(["_name"]).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier holds for toxic."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _keep(docs, lambda texts: exact_dedup.exact_duplicates(texts).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar texts."""
    return _keep(docs, lambda texts: jaccard_join.near_duplicates(texts).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come to their weights."""
    mixed = mixing.mix_sources(docs).where("size > 0 and taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = mixed.where(times > 0).select("doc_id", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
    return docs.alias("d").join(copies.alias("c"), F.col("d.doc_id") == F.col("c.doc_id")).select("d.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack_documents(docs, tokens.default_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
