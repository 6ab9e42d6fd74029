"""Exact duplicates by polynomial fingerprints of whole texts.

A text is hashed in chunks.  The hash of two chunks in a row follows from
theirs alone: ``h(ab) = h(a) * BASE ** len(b) + h(b)`` modulo a prime.  Chunks
of one huge text can so be hashed in any order and combined.  Texts with equal
fingerprints are then compared chunk by chunk, so a collision never merges
different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, stored, text_slices

#: Two primes below 2**31, each with its base, give a fingerprint of 62 bits.
MODULI = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))
#: A chunk's sum of bytes times powers stays below 2**53, exact in a double.
CHUNK_BYTES = 4096
#: Characters of a text compared at a time.
COMPARED_CHARS = 16_384


class Fingerprint:
    """Hashes byte strings modulo ``prime``."""

    def __init__(self, prime: int, base: int):
        self.prime, self.base = prime, base
        powers = [1]
        for _ in range(CHUNK_BYTES):
            powers.append(powers[-1] * base % prime)
        self.powers = np.array(powers, np.uint64)
        self.falling = self.powers[CHUNK_BYTES - 1::-1].astype(np.float64)

    def chunks(self, rows: np.ndarray) -> np.ndarray:
        """Hashes of right-aligned rows of CHUNK_BYTES bytes; leading zeros add nothing."""
        return np.concatenate([(rows[i:i + 64].astype(np.float64) @ self.falling).astype(np.uint64)
                               for i in range(0, len(rows), 64)]) % np.uint64(self.prime)

    def combine(self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of ``left`` followed by ``right``, which is ``length`` bytes long."""
        p = np.uint64(self.prime)
        return (left * self.powers[length] % p + right) % p


def _fingerprints(texts: list[bytes], kinds: list[Fingerprint]) -> list[np.ndarray]:
    """Per kind, the hashes of all texts."""
    lengths = np.array([len(t) for t in texts])
    chunks = -(-lengths // CHUNK_BYTES)
    # Texts are right-aligned to chunks: only their first chunk may be short.
    data = b"".join(bytes(n * CHUNK_BYTES - len(t)) + t for t, n in zip(texts, chunks.tolist()))
    rows = np.frombuffer(data, np.uint8).reshape(-1, CHUNK_BYTES)
    first = np.cumsum(chunks) - chunks
    out = []
    for kind in kinds:
        total = np.zeros(len(texts), np.uint64)
        if len(rows):
            hashes = kind.chunks(rows)
            for k in range(int(chunks.max())):
                at = np.flatnonzero(chunks > k)
                total[at] = kind.combine(total[at], hashes[first[at] + k], CHUNK_BYTES)
        out.append(total)
    return out


def normalised(text) -> F.Column:
    """White space runs become one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, moduli: tuple = MODULI) -> DataFrame:
    """Group documents whose texts are equal up to the kind and length of white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null,
    empty texts are equal to each other; a text of white space is one space.
    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    doc_id of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Repeated rows each count as a document.  Rows without an id
    stay only where no row of their group has one.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [Fingerprint(p, b) for p, b in moduli]
        for batch in batches:
            for part in text_slices(batch):
                data = part.column("text").cast(pa.binary()).to_pylist()
                one, two = _fingerprints(data, kinds)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_sha256"), pa.array([len(t) for t in data], pa.int64()),
                     pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                    ["doc_id", "text_sha256", "bytes", "one", "two"])

    key = ["bytes", "one", "two"]
    marked = stored(texts.withColumn("text_sha256", F.sha2("text", 256)).mapInArrow(
        prints, "doc_id long, text_sha256 string, bytes long, one long, two long"), "fingerprints")
    groups = marked.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    suspects = stored(marked.join(groups, key, "left_semi").select("doc_id", *key), "suspects")

    # Copies collapse in the partial aggregation, so a group of any size is
    # compared by its distinct chunks alone.  The suspects grow with the texts,
    # so they are never broadcast.
    chunks = (
        texts.join(suspects.dropDuplicates(["doc_id"]).hint("merge"), "doc_id")
        .select(*key, F.posexplode(F.expr(
            f"transform(sequence(0, length(text) div {COMPARED_CHARS}), "
            f"i -> substr(text, i * {COMPARED_CHARS} + 1, {COMPARED_CHARS}))")).alias("i", "chunk"))
        .groupBy(*key, "i", "chunk").agg(F.lit(1).alias("one_of")))
    mixed = (chunks.groupBy(*key, "i").count().where("count > 1").select(*key).distinct()
             .withColumn("mixed", F.lit(True)))
    # Where fingerprints collide, the longer hash tells the texts apart.
    marked = marked.join(mixed, key, "left").withColumn("other", F.when(F.col("mixed"), F.col("text_sha256")))
    same = [*key, F.coalesce("other", F.lit("")).alias("other")]
    marked = marked.select("doc_id", "text_sha256", *same)
    kept = marked.groupBy(*key, "other").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return marked.join(kept, [*key, "other"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
