"""Packing tokenized documents into sequences of a fixed length.

A document's tokens are followed by an end token and cut only where they are
longer than a sequence.  The pieces are packed by best-two-fit: a sequence is
filled greedily with the largest pieces that still fit; then its smallest
piece is taken out again if two unpacked pieces fill the larger gap better.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, stored, text_slices
from cohortlens.llm.tokens import default_path, tokenizer

SEQUENCE = 2048
END_TOKEN = 0
#: Pieces packed together. Every group leaves at most a few sequences unfilled.
GROUP_PIECES = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``
    and ``ids``, the token ids as little-endian unsigned 32-bit numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.encode([x or "" for x in part.column("text").to_pylist()])
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, END_TOKEN).astype("<u4")
                rows, first = [], 0
                for doc, n in zip(part.column("doc_id").to_pylist(), (counts + 1).tolist()):
                    for k, start in enumerate(range(0, n, length)):
                        size = min(length, n - start)
                        rows.append((doc, k, start, size, ids[first + start:first + start + size].tobytes()))
                    first += n
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    waiting = [[] for _ in range(capacity + 1)]
    for i, n in enumerate(lengths.tolist()):
        waiting[n].append(i)
    sizes = [n for n in range(capacity + 1) if waiting[n]]  # those that still wait, ascending
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> int:
        i = waiting[n].pop()
        if not waiting[n]:
            del sizes[bisect_right(sizes, n) - 1]
        return i

    def best_pair(gap: int, more_than: int) -> tuple[int, int] | None:
        """Two waiting sizes whose sum is the largest up to ``gap`` and over ``more_than``."""
        best, low, high = None, 0, bisect_right(sizes, gap) - 1
        while low <= high:
            total = sizes[low] + sizes[high]
            if total > gap:
                high -= 1
                continue
            if total > more_than and (low < high or len(waiting[sizes[low]]) > 1):
                best, more_than = (sizes[low], sizes[high]), total
                if total == gap:
                    break
            low += 1
        return best

    number = 0
    while sizes:
        members, gap = [], capacity
        while (k := bisect_right(sizes, gap)):
            n = sizes[k - 1]
            members.append((n, take(n)))
            gap -= n
        if gap and len(members) > 1:
            least, i = members[-1]  # taken from large to small
            if pair := best_pair(gap + least, least):
                members[-1:] = [(n, take(n)) for n in pair]
                if not waiting[least]:
                    sizes.insert(bisect_right(sizes, least), least)
                waiting[least].append(i)
        at = 0
        for n, i in members:
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is the
    end token alone; a repeated row is packed again; other columns are ignored.
    An empty table gives an empty result.  Sequence ids are unique, not dense.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column("ids")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sums], [*batch.schema.names[:4], "ids_crc32"])

    pieces = stored(token_pieces(docs, tokenizer_path, length).mapInArrow(
        checked, "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    return place_pieces(pieces, length)


def place_pieces(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of up to ``length`` tokens.
    Pieces are dealt at random into groups of about GROUP_PIECES, each packed
    in one task; groups grow in number, not in size."""
    short = pieces.where(F.col("length") < length)
    groups = short.count() // GROUP_PIECES + 1

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], kind="stable").drop(columns="group")
        sequence, offset = best_two_fit(frame["length"].to_numpy(), length)
        return frame.assign(sequence_id=sequence * groups + int(key[0]), offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece", F.lit("group")), F.lit(groups))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    packed = short.withColumn("group", group).groupBy("group").applyInPandas(
        pack, f"{columns}, sequence_id long, offset long")
    # A piece as long as a sequence is one by itself; its number is negative.
    full = pieces.where(F.col("length") == length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_path())
