"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer are sums, so a change need not read
the corpus: an insert adds a document's tokens, a delete takes them off, a
revised count adds the difference.  A batch of changes is summed, written, and
then committed by a marker that names it.  Only the first commit of a batch
counts, so a batch may be sent again after any failure.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import new_folder, read_table, stored, text_slices
from cohortlens.llm.tokens import default_path, tokenizer
from cohortlens.sources.publish import new_build_id

KEYS = ("source", "lang", "tokenizer")
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"
COMMIT = "batch string, attempt string"
#: For estimates of a text's tokens.
BYTES_PER_TOKEN = 4


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``tokens``, the number of token ids of the whole text (null: 0), in place of ``text``."""
    keep = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch):
                counts = encoder.counts([x or "" for x in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(counts, pa.int64())],
                                                 [*keep, "tokens"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.mapInArrow(run, ", ".join([*fields, "tokens long"]))


class TokenRollup:
    """Totals stored in ``folder``, which starts empty or holds earlier commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        # An empty commit, so that the list of commits can always be read.
        spark.createDataFrame([], COMMIT).write.mode("append").parquet(f"{self.folder}/commits")

    def _commits(self) -> DataFrame:
        """The first attempt of each batch to be committed."""
        return self.spark.read.schema(COMMIT).parquet(f"{self.folder}/commits").groupBy("batch").agg(
            F.min("attempt").alias("attempt"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes once; false if it was committed before.

        ``changes`` has the columns in KEYS, ``change`` (insert, delete or
        revise), ``tokens`` and, for a revised count, ``old_tokens``.  A null
        key is a group of its own, a null count is 0.  A document that moves to
        another source is a delete and an insert.
        """
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        kind, count = F.col("change"), F.coalesce("tokens", F.lit(0))
        old = F.coalesce("old_tokens", F.lit(0)) if "old_tokens" in changes.columns else F.lit(0)
        unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
        signed = changes.select(
            *KEYS,
            F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0)
            .otherwise(unknown.cast("int")).alias("documents"),
            F.when(kind == "insert", count).when(kind == "delete", -count).otherwise(count - old).alias("tokens"))
        attempt = new_build_id()
        signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(
            f"{self.folder}/deltas/attempt={attempt}")
        self.spark.createDataFrame([(batch, attempt)], COMMIT).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer; groups without documents are left out."""
        attempts = self._commits().select("attempt")
        if attempts.isEmpty():
            return self.spark.createDataFrame([], DELTA)
        deltas = self.spark.read.schema(f"{DELTA}, attempt string").parquet(f"{self.folder}/deltas")
        return (deltas.join(attempts, "attempt", "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents, exact copies included.

    The first batch inserts every document with an estimate of its tokens, the
    second revises the estimates to the counts.  The third deletes documents
    whose text a document with a smaller id has as well, the last puts them back.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        F.ceil(F.octet_length("text") / BYTES_PER_TOKEN).alias("estimate"), "text")
    counted = stored(count_tokens(docs, default_path()), "token_counts").withColumn("tokenizer", F.lit("word_bpe_49k"))
    rollup = TokenRollup(spark, new_folder(spark, "token_rollup"))
    rollup.apply("load", counted.withColumns({"change": F.lit("insert"), "tokens": F.col("estimate")}))
    rollup.apply("count", counted.withColumns({"change": F.lit("revise"), "old_tokens": F.col("estimate")}))
    first = counted.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = stored(counted.join(first, "digest").where("doc_id > first_id").select(*KEYS, "tokens"), "copies")
    rollup.apply("remove copies", copies.withColumn("change", F.lit("delete")))
    rollup.apply("restore copies", copies.withColumn("change", F.lit("insert")))
    return rollup.totals()
