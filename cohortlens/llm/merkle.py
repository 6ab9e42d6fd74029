"""A Merkle manifest of a dataset, as a content-addressed graph in tables.

The leaves of each group form a tree: every FANOUT consecutive nodes become one
parent, whose digest is the hash of their digests, until one node is left.
These group roots form a last tree in the same way.  Each parent is stored as a
record from its digest to its children.

A leaf's proof is found by descent: from the root, the digits of its rank pick a
child in each record, and the children left aside are its siblings there.
Leaves that agree in their first digits descend as one row, so no record is
looked up once per leaf, and the last step meets each leaf at its parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, stored

FANOUT = 8
SEGMENT = "struct<before string, after string>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """Hash of a row's values: each with its length in bytes, `-` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def with_ranks(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows``, stored, with their ``rank`` from 0 by ``order`` and the ``size``
    of their ``group`` (nulls first, null a group of its own).

    Rows are range-partitioned and numbered within partitions; a small table of
    rows per partition and group shifts these numbers.  So a group that holds
    most rows is spread over many tasks."""
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "at", F.monotonically_increasing_id())
    placed = stored(placed, name).withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("part", group).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    everywhere = Window.partitionBy(group)
    earlier = F.coalesce(F.sum("n").over(everywhere.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", F.col(group).alias("_group"), (earlier - F.col("first")).alias("shift"),
                         F.sum("n").over(everywhere).alias("size"))
    same = (placed["part"] == parts["part"]) & placed[group].eqNullSafe(parts["_group"])
    return placed.join(parts, same).select(*rows.columns, (F.col("at") + F.col("shift")).alias("rank"), "size")


def _height(size: Column) -> Column:
    """Steps from the leaves of a tree to its top."""
    powers = F.array(*[F.lit(FANOUT**k).cast("long") for k in range(21)])
    return F.size(F.filter(powers, lambda p: p < size))


@dataclass
class Forest:
    """``tops`` (group, size, digest) of all groups, ``records`` (digest,
    children) of all parents, and the ``height`` of the highest tree."""

    tops: DataFrame
    records: DataFrame
    height: int


def _grow(leaves: DataFrame, group: str) -> Forest:
    """Build the trees of all groups, level by level.  ``leaves`` have a group, ``rank``, ``size`` and ``digest``."""
    height = leaves.agg(F.max(_height(F.col("size")))).first()[0] or 0
    level = leaves.select(group, "rank", "size", "digest")
    tops = level.where("size = 1").select(group, "size", "digest")
    records = None
    for k in range(height):
        level = level.where(F.col("size") > FANOUT**k).groupBy(
            group, "size", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda x: x["digest"]).alias("children"))
        level = stored(level.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"merkle_level_{k + 1}")
        found = level.select("digest", "children")
        records = found if records is None else records.unionAll(found)
        tops = tops.unionAll(level.where(_height(F.col("size")) == k + 1).select(group, "size", "digest"))
    if records is None:
        records = leaves.select("digest", F.array("digest").alias("children")).limit(0)
    # Equal nodes, made of equal rows, share one record.
    return Forest(tops, records.groupBy("digest").agg(F.first("children").alias("children")), height)


def _step(children: Column, digit: Column) -> Column:
    """The siblings before and after the child that ``digit`` picks."""
    return F.struct(F.array_join(F.slice(children, 1, digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, FANOUT), "").alias("after"))


def _descend(starts: DataFrame, records: DataFrame, height: int, until: int) -> DataFrame:
    """Follow all paths from ``starts`` (``digest``, ``level``, ``rank``, ``path``
    and more columns) down to level ``until``, adding siblings to ``path``."""
    for level in range(height, until, -1):
        # Lower trees wait until their level has come.
        here = F.when(F.col("level") == level, F.col("digest"))
        found = starts.join(records.withColumnRenamed("digest", "record"), here == F.col("record"), "left")
        child = F.col("child")
        down = F.transform("children", lambda digest, digit: F.struct(
            digest.alias("digest"), (F.col("level") - 1).alias("level"), (F.col("rank") * FANOUT + digit).alias("rank"),
            F.concat(F.array(_step(F.col("children"), digit)), F.col("path")).alias("path")))
        stay = F.array(F.struct("digest", "level", "rank", "path"))
        rest = [c for c in starts.columns if c not in ("digest", "level", "rank", "path")]
        starts = found.select(*rest, F.explode(F.when(F.col("record").isNull(), stay).otherwise(down)).alias("child")).select(
            *rest, child["digest"].alias("digest"), child["level"].alias("level"), child["rank"].alias("rank"),
            child["path"].alias("path"))
    return starts


def prove(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``leaves`` (with a ``digest``) and their ``subroot``, ``root`` and ``path``:
    from the leaf up, the joined digests of the siblings before and after it.

    Leaves are ordered by ``order`` within their ``group``, groups by value, null
    first.  Equal rows have equal leaves in neighbouring places.  An empty table
    has no root and gives no rows."""
    ranked = with_ranks(leaves, group, order, "merkle_leaves")
    trees = _grow(ranked, group)
    subroots = with_ranks(trees.tops.withColumnRenamed("size", "leaves").withColumn("all", F.lit(0)), "all", [group],
                          "merkle_subroots")
    top = _grow(subroots, "all")
    start = top.tops.select("digest", _height(F.col("size")).alias("level"), F.lit(0).cast("long").alias("rank"),
                            F.array().cast(f"array<{SEGMENT}>").alias("path"), F.col("digest").alias("root"))
    to_groups = _descend(start, top.records, top.height, 0).select("rank", "path", "root")
    starts = subroots.join(to_groups, "rank").select(
        F.col(group).alias("_group"), "root", F.col("digest").alias("subroot"), "digest",
        _height(F.col("leaves")).alias("level"), F.lit(0).cast("long").alias("rank"), "path")
    parents = _descend(starts, trees.records, trees.height, 1).join(
        trees.records.withColumnRenamed("digest", "record"), (F.col("level") == 1) & (F.col("digest") == F.col("record")), "left")
    parents = parents.select("_group", F.col("rank").alias("_parent"), "path", "children", "subroot", "root")
    at = ranked[group].eqNullSafe(parents["_group"]) & (F.floor(ranked["rank"] / FANOUT) == parents["_parent"])
    digit = (F.col("rank") % FANOUT).cast("int")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.concat(F.array(_step(F.col("children"), digit)), F.col("path")))
    return ranked.join(parents, at).select(*leaves.columns, "subroot", "root", path.alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, held against texts of which a
    third were changed by lower-casing A-Z."""
    docs = read_table(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", row_digest(*rest, F.col("text")).alias("digest"),
                         row_digest(*rest, changed).alias("found"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return prove(leaves, "lang", ["doc_id", "digest"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
