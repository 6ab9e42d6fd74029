"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact.  Two sets that are similar enough share a token among the
first few of each ("prefix"), whatever total order the tokens are put in.
Three orders are used: rarest first, by ascending hash and by descending hash.
The first finds candidates, the others must agree before sets are compared.

Rare tokens first leaves most documents without candidates: their prefix holds
tokens that occur nowhere else.  Members of a large group of near copies are
not paired with each other: each list of documents that share a prefix token
picks a few leaders, the members are compared with them, and only members that
are still in different components meet further leaders.  A pair is left out
only if both are connected already or a filter proves it too different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.llm.common import read_table, stored, text_slices
from cohortlens.llm.components import connected_components
from cohortlens.llm.word_hash import mix, shingle_sets

#: Tokens that this share of the documents hold come last in the order.
COMMON_SHARE = 0.002
#: The frequency that stands for all of those tokens.
COMMON = 2**31 - 1
#: Tokens that a map task gathers before it deals them out.
FLUSH_TOKENS = 500_000
#: Up to this many document ids are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

POSTINGS = "kind string, doc_id long, token long, df int, size int, rest int, sum1 long, sum2 long"


def _texts(part: pa.RecordBatch) -> list[bytes]:
    return [x or b"" for x in part.column("text").cast(pa.binary()).to_pylist()]


def _ranges(tokens: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each token, and the key that names the token: its range and lower half."""
    part = (tokens >> np.uint64(32)) % np.uint64(ranges)
    return part, (part << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))


def _common_tokens(docs: DataFrame, width: int, ranges: int) -> np.ndarray:
    """Keys of the tokens that many documents hold, counted over all documents.
    Their number is at most 1 / COMMON_SHARE times the mean set size."""
    least = max(8, int(COMMON_SHARE * docs.count()))

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(_ranges(np.concatenate(held), ranges)[1])
        ends = np.searchsorted(keys, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
        own = np.flatnonzero(np.diff(ends)).tolist()
        low = keys.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(own, pa.int32()), pa.array([low[ends[r]:ends[r + 1]].tobytes() for r in own], pa.binary())],
            ["part", "tokens"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_slices(batch):
                held += shingle_sets(_texts(part), width)
                size += sum(map(len, held[-part.num_rows:]))
                if size >= FLUSH_TOKENS:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    def count(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        tokens = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in frame["tokens"]]))
        # Sorted, a token held by so many documents is also found that many places on.
        first = tokens[:max(len(tokens) - least + 1, 0)]
        often = np.unique(first[first == tokens[least - 1:]])
        return pd.DataFrame({"token": often.astype(np.int64) | (int(key[0]) << 32)})

    rows = docs.mapInArrow(deal, "part int, tokens binary").groupBy("part").applyInPandas(count, "token long").toPandas()
    return np.sort(rows["token"].to_numpy(np.int64).view(np.uint64))


def _prefix(size, percent: int):
    """Tokens of a set of which a similar set must hold at least one."""
    return size - (percent * size + 99) // 100 + 1


def _deal_tokens(width: int, percent: int, ranges: int, common: np.ndarray):
    """A function that packs the tokens of documents by token range."""

    def flush(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        part, key = _ranges(tokens, ranges)
        is_common = np.isin(key, common)
        owner = np.repeat(np.arange(len(sets)), sizes)
        rest = np.bincount(owner[~is_common], minlength=len(sets))
        sums = [np.array([s.sum(dtype=np.uint64) for s in v], np.uint64)
                for v in (sets, np.split(mix(tokens), np.cumsum(sizes)[:-1]))]
        # What is left of a prefix when a document has too few other tokens.
        short = np.maximum(_prefix(sizes, percent) - rest, 0)
        at = np.flatnonzero(is_common & (short[owner] > 0))
        at = at[np.lexsort((key[at], owner[at]))]
        place = np.arange(len(at)) - np.searchsorted(owner[at], owner[at])
        at = at[place < short[owner[at]]]
        number = np.array(ids, np.int64)
        rows = [(int(number[0] % ranges), number.tobytes(), sizes.astype(np.int32).tobytes(),
                 rest.astype(np.int32).tobytes(), sums[0].tobytes(), sums[1].tobytes(),
                 number[owner[at]].tobytes(), key[at].tobytes())]
        at = np.flatnonzero(~is_common)
        at = at[np.argsort(part[at], kind="stable")]
        ends = np.searchsorted(part[at], np.arange(ranges + 1, dtype=np.uint64))
        low = tokens.astype(np.uint32)
        for r in np.flatnonzero(np.diff(ends)).tolist():
            own = at[ends[r]:ends[r + 1]]
            first = np.flatnonzero(np.diff(owner[own], prepend=-1))
            rows.append((r, number[owner[own[first]]].tobytes(), np.diff(first, append=len(own)).astype(np.int32).tobytes(),
                         None, None, None, None, low[own].tobytes()))
        names = ["part", "ids", "sizes", "rest", "sum1", "sum2", "common_ids", "tokens"]
        types = [pa.int32()] + [pa.binary()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held = [], [], 0
        for batch in batches:
            for part in text_slices(batch):
                for i, s in zip(part.column("doc_id").to_pylist(), shingle_sets(_texts(part), width)):
                    ids.append(i)
                    sets.append(s)
                    held += len(s)
                if held >= FLUSH_TOKENS:
                    yield flush(ids, sets)
                    ids, sets, held = [], [], 0
        if ids:
            yield flush(ids, sets)

    return deal


def _count_tokens(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Within a token range: the tokens that several documents hold, with their
    number; passes on what is known of each document."""
    out = []
    told = frame["rest"].notna()
    for r in frame[told].itertuples():
        out.append(pd.DataFrame({
            "kind": "size", "doc_id": np.frombuffer(r.ids, np.int64), "size": np.frombuffer(r.sizes, np.int32),
            "rest": np.frombuffer(r.rest, np.int32), "sum1": np.frombuffer(r.sum1, np.int64),
            "sum2": np.frombuffer(r.sum2, np.int64)}))
        out.append(pd.DataFrame({"kind": "token", "doc_id": np.frombuffer(r.common_ids, np.int64),
                                 "token": np.frombuffer(r.tokens, np.int64), "df": COMMON}))
    if not told.all():
        blocks = frame[~told]
        tokens = np.concatenate([np.frombuffer(x, np.uint32) for x in blocks["tokens"]])
        owner = np.concatenate([np.repeat(np.frombuffer(i, np.int64), np.frombuffer(n, np.int32))
                                for i, n in zip(blocks["ids"], blocks["sizes"])])
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        first = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]) != 0)
        times = np.diff(first, append=len(tokens))
        df = np.repeat(times, times)
        many = df > 1
        out.append(pd.DataFrame({"kind": "token", "doc_id": owner[many],
                                 "token": tokens[many].astype(np.int64) | (int(key[0]) << 32),
                                 "df": df[many].astype(np.int32)}))
    frame = pd.concat(out)
    for name in ("token", "df", "size", "rest", "sum1", "sum2"):
        frame[name] = frame[name].astype("Int64") if name in frame else pd.array([None] * len(frame), "Int64")
    return frame[["kind", "doc_id", "token", "df", "size", "rest", "sum1", "sum2"]]


def _sets_of(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [np.sort(s.view(np.int64)) for s in shingle_sets(_texts(part), width)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["doc_id", "shingles"])

    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs, those that share a prefix token in both hash orders
    and then prove similar."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    prefix = "cast(size({0}) - (%d * size({0}) + 99) div 100 + 1 as int)" % percent
    both = pairs.join(x, "a").join(y, "b")
    ascending = F.expr(f"arrays_overlap(slice(x, 1, {prefix.format('x')}), slice(y, 1, {prefix.format('y')}))")
    descending = F.expr(f"arrays_overlap(slice(x, -{prefix.format('x')}, {prefix.format('x')}), "
                        f"slice(y, -{prefix.format('y')}, {prefix.format('y')}))")
    shared = F.expr("size(array_intersect(x, y))")
    return (both.where(ascending & descending)
            .where(100 * shared >= percent * (F.expr("size(x) + size(y)") - shared)).select("a", "b"))


def _groups(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Components (``node``, ``component``) of the similar documents in the
    lists; None if no list has two documents.

    ``postings``: token, doc_id, size, place (tokens before it in the
    document's order), own (tokens that only this document holds).
    """
    # At a place, a partner can have at most this many tokens.
    most = F.expr(f"((100 + {percent}) * (size - place) - {percent} * size) div {percent}")
    postings = postings.withColumn("most", most)
    least = postings.groupBy("token").agg(F.min("size").alias("least"))
    postings = stored(postings.join(least, "token").where("most >= least").drop("least"), "postings")
    found: DataFrame | None = None
    component = None
    done, leaders = 0, 1
    while True:
        now = postings
        if component is not None:
            now = (now.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .withColumn("component", F.coalesce("component", "doc_id")))
        else:
            now = now.withColumn("component", F.col("doc_id"))
        open_lists = (now.groupBy("token").agg(F.min("component").alias("c"), F.max("component").alias("d"),
                                               F.count("*").alias("members"))
                      .where((F.col("c") < F.col("d")) & (F.col("members") > done)).select("token"))
        now = stored(now.join(open_lists, "token", "left_semi"), "open_lists")
        if now.isEmpty():
            return component
        # Least changed first: the text that the others were copied from.
        order = Window.partitionBy("token").orderBy(F.col("own") / F.col("size"), "doc_id")
        heads = (now.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= leaders)
                 .where(F.col("rank") > done)
                 .select("token", *(F.col(c).alias(f"l_{c}") for c in ("doc_id", "size", "most", "component"))))
        pairs = (now.join(heads, "token")
                 .where("component <> l_component and size <= l_most and l_size <= most")
                 .select(F.least("doc_id", "l_doc_id").alias("a"), F.greatest("doc_id", "l_doc_id").alias("b"))
                 .distinct())
        new = stored(_similar(pairs, sets, percent), "similar")
        found = new if found is None else found.unionByName(new)
        component = connected_components(found)
        done, leaders = leaders, min(leaders * 16, leaders + 900)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    A document's set is its distinct shingles of ``width`` words; fewer words
    count as one shingle; a null, empty or blank text has none and no links.
    Two documents link when their sets' intersection is at least ``percent``
    hundredths of their union.  Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by
    links.  Repeated rows count once; an empty table gives an empty result.
    Rows without an id link with nothing and have no component.
    """
    spark = docs.sparkSession
    unnamed = docs.select("doc_id", "text").where("doc_id is null").mapInArrow(
        _sets_of(width), "doc_id long, shingles array<long>").select(
        "doc_id", F.size("shingles").cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    ranges = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    common = _common_tokens(docs, width, ranges)
    packed = docs.mapInArrow(
        _deal_tokens(width, percent, ranges, common),
        "part int, ids binary, sizes binary, rest binary, sum1 binary, sum2 binary, common_ids binary, tokens binary")
    rows = stored(packed.groupBy("part").applyInPandas(_count_tokens, POSTINGS), "token_counts")

    sizes = rows.where("kind = 'size'").select("doc_id", "size", "rest", "sum1", "sum2").dropDuplicates(["doc_id"])
    listed = (rows.where("kind = 'token'").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set(F.struct("df", "token"))).alias("listed")))
    left = F.expr(f"cast(greatest(size - ({percent} * size + 99) div 100 + 1 - own, 0) as int)")
    with_prefix = (
        sizes.join(listed, "doc_id")
        .withColumn("own", F.expr(f"rest - size(filter(listed, x -> x.df < {COMMON}))"))
        .withColumn("listed", F.slice("listed", F.lit(1), left))
        .where("size(listed) > 0"))
    with_prefix = stored(with_prefix, "prefixes")

    # Documents with equal sets are one class, which its smallest id stands for.
    same = ["size", "sum1", "sum2"]
    classes = with_prefix.groupBy(*same).agg(F.min("doc_id").alias("head"))
    member = with_prefix.select("doc_id", *same).join(classes, same).select("doc_id", "head")
    heads = with_prefix.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    postings = heads.select("doc_id", "size", "own", F.posexplode("listed").alias("i", "t")).select(
        F.col("t.token").alias("token"), "doc_id", "size", "own", (F.col("own") + F.col("i")).alias("place"))
    shared = postings.groupBy("token").count().where("count > 1").select("token")
    postings = stored(postings.join(shared, "token", "left_semi"), "postings")

    wanted = stored(postings.select("doc_id").distinct(), "candidates")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = stored(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _sets_of(width), "doc_id long, shingles array<long>"), "shingles")
    groups = _groups(postings, sets, percent)
    if groups is not None:
        member = (member.join(groups.withColumnRenamed("node", "head"), "head", "left")
                  .select("doc_id", F.coalesce("component", "head").alias("component")))
    else:
        member = member.withColumnRenamed("head", "component")
    return sizes.join(member, "doc_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id")).unionAll(unnamed)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 percent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4, percent=85)
