"""Approximate nearest neighbours by navigable small-world graphs.

Vectors are dealt into shards of bounded size.  Each shard gets a hierarchy of
graphs: all nodes are in the lowest layer, few in the upper ones, and a node
links to near but mutually distant ones.  A search walks down from the top and
keeps the best nodes met so far.  Nodes are numbered from the top layer down,
so a layer is a flat array of neighbour numbers for its first nodes.  Searches
and insertions run for many vectors at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.llm.common import read_table, stored

SHARD_VECTORS = 16_384
#: Links of a node; the lowest layer has twice as many.
LINKS = 20
#: Nodes kept in view while inserting and while searching.
INSERT_VIEW = 64
SEARCH_VIEW = 200
#: Vectors inserted or searched at once.
BATCH = 512
#: Queries that meet a shard at once.
QUERY_BLOCK = 2_048


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, view: int) -> np.ndarray:
    """Per query the ``view`` nearest nodes met, nearest first, -1 for none."""
    n, rows = len(links), np.arange(len(queries))
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # -1, an unused link
    nodes = np.full((len(queries), view), -1)
    near = np.full((len(queries), view), -np.inf, np.float32)
    k = min(start.shape[1], view)
    nodes[:, :k] = start[:, :k]
    near[:, :k] = np.where(start[:, :k] >= 0, np.einsum("qd,qkd->qk", queries, vectors[start[:, :k]]), -np.inf)
    seen[rows[:, None], start] = True
    fresh = np.isfinite(near)
    while True:
        best = np.where(fresh, near, -np.inf).argmax(axis=1)
        on = rows[fresh[rows, best]]
        if not len(on):
            break
        best = best[on]
        fresh[on, best] = False
        reached = links[nodes[on, best]]
        old = seen[on[:, None], reached]
        seen[on[:, None], reached] = True
        value = np.einsum("qd,qkd->qk", queries[on], vectors[reached])
        value[old] = -np.inf
        every = np.concatenate([near[on], value], axis=1)
        keep = np.argpartition(-every, view - 1, axis=1)[:, :view]
        near[on] = np.take_along_axis(every, keep, 1)
        nodes[on] = np.take_along_axis(np.concatenate([nodes[on], reached], axis=1), keep, 1)
        fresh[on] = np.take_along_axis(np.concatenate([fresh[on], ~old], axis=1), keep, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.where(np.isfinite(np.take_along_axis(near, order, 1)), np.take_along_axis(nodes, order, 1), -1)


def _choose(vectors: np.ndarray, own: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
    """Of the nodes ``found`` for each row's node ``own``, those to link to:
    first nodes nearer to it than to any chosen one, then the nearest others."""
    found = np.sort(found, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    found[found == own[:, None]] = -1
    near = np.where(found >= 0, np.einsum("qd,qkd->qk", vectors[own], vectors[found]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")[:, :3 * count]
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[found]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(found.shape, bool)
    for k in range(found.shape[1]):
        hidden = (chosen & (between[:, k] > near[:, k, None])).any(axis=1)
        chosen[:, k] = (found[:, k] >= 0) & ~hidden
    order = np.argsort(np.where(found < 0, 2, ~chosen), axis=1, kind="stable")[:, :count]
    out = np.full((len(own), count), -1)
    out[:, :order.shape[1]] = np.take_along_axis(found, order, 1)
    return out


def _descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where to start in the layer below the ``upper`` ones."""
    start = np.zeros((len(queries), 1), np.int64)
    for links in upper:
        start = _walk(vectors, links, queries, start, 8)
        start = np.where(start < 0, start[:, :1], start)[:, :1]
    return start


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays from the top layer to the lowest, for unit vectors in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        width = 2 * LINKS if size == len(vectors) else LINKS
        links = np.full((size, width), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(BATCH, max(done, 64))))
            found = vectors[new] @ vectors[new].T
            mates = new[np.argsort(-found, axis=1, kind="stable")[:, :INSERT_VIEW]]
            if done:
                start = _descend(vectors, layers, vectors[new])
                start = np.where(start < done, start, 0)
                mates = np.concatenate([mates, _walk(vectors, links[:done], vectors[new], start, INSERT_VIEW)], axis=1)
            links[new] = _choose(vectors, new, mates, width)
            # Link back, and let nodes with too many links choose again.
            source, target = np.repeat(new, width), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            near = np.einsum("nd,nd->n", vectors[source], vectors[target])
            order = np.lexsort((-near, target))
            source, target = source[order], target[order]
            place = np.arange(len(target)) - np.searchsorted(target, target)
            source, target, place = (x[place < width] for x in (source, target, place))
            nodes, row = np.unique(target, return_inverse=True)
            offered = np.full((len(nodes), width), -1)
            offered[row, place] = source
            for i in range(0, len(nodes), BATCH):
                at = nodes[i:i + BATCH]
                links[at] = _choose(vectors, at, np.concatenate([links[at], offered[i:i + BATCH]], axis=1), width)
            done = int(new[-1]) + 1
        layers.append(links)
    return layers


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))).astype(np.float32)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=-1) / (np.sqrt((a * a).sum(axis=-1)) * np.sqrt((b * b).sum(axis=-1)))


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard of ``vectors`` (``head``, ``embedding``; all differ):
    ``heads``, ``data`` and the ``layers`` as flat arrays."""
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("head").sample(frac=1, random_state=0)
        data = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
        layers = [x.astype(np.int32).tobytes() for x in build_layers(_unit(data))]
        return pd.DataFrame({"shard": [key[0]], "dims": [key[1]], "heads": [frame["head"].to_numpy(np.int64).tobytes()],
                             "data": [data.tobytes()], "layers": [layers]})

    return stored(
        vectors.withColumn("shard", F.pmod(F.xxhash64("head"), F.lit(shards)).cast("int"))
        .withColumn("dims", F.size("embedding")).groupBy("shard", "dims")
        .applyInPandas(build, "shard int, dims int, heads binary, data binary, layers array<binary>"), "vector_index")


def _search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest nodes of each query by exact cosine."""
    unit, aim = _unit(vectors), _unit(queries)
    out = []
    for i in range(0, len(queries), BATCH):
        part = aim[i:i + BATCH]
        found = _walk(unit, layers[-1], part, _descend(unit, layers[:-1], part), SEARCH_VIEW)[:, :4 * count]
        score = np.where(found >= 0, _cosine(vectors[found], queries[i:i + BATCH, None]), -np.inf)
        order = np.argsort(-score, axis=1, kind="stable")[:, :count]
        out.append(np.take_along_axis(found, order, 1))
    return np.concatenate(out)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other vectors found for each query, by cosine.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, zero or hold a null or non-finite number take no
    part, and only vectors of equal length are compared.  Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``;
    fewer rows if there are fewer candidates.  Repeated rows count once.

    Equal vectors are one node of the index.  Of their ids, the smallest
    ``count + 1`` are enough for any answer.
    """
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and "
                    "abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    # Adding 0 makes equal numbers equal bits.
    plain = F.expr("transform(embedding, x -> cast(x as double) + 0D)").alias("embedding")
    every, asked = (t.where(usable).select("vec_id", plain).distinct() for t in (vectors, queries))
    smallest = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = stored(every.withColumn("copy", smallest).where(F.col("copy") <= count + 1)
                    .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                    .select(F.col("ids")[0].alias("head"), "ids", "embedding"), "distinct_vectors")
    index = build_index(copies.select("head", "embedding"))

    heads = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    asked = stored(asked.join(heads, "embedding").select("vec_id", "query", "embedding"), "queries")
    block = F.floor(F.xxhash64("query") / F.lit(2.0**64 / max(1, -(-asked.count() // QUERY_BLOCK))))
    blocks = (asked.where("vec_id = query").groupBy(F.size("embedding").alias("dims"), block.alias("block"))
              .agg(F.collect_list(F.struct("query", "embedding")).alias("queries")))
    shards = index.select("dims", "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, nodes = [q["query"] for q in r["queries"]], np.frombuffer(r["heads"], np.int64)
                aim = np.array([q["embedding"] for q in r["queries"]])
                data = np.frombuffer(r["data"]).reshape(len(nodes), -1)
                layers = [np.frombuffer(x, np.int32).reshape(-1, w) for x, w in zip(
                    r["layers"], [LINKS] * (len(r["layers"]) - 1) + [2 * LINKS])]
                found = _search(data, layers, aim, count + 1)
                score = _cosine(data[found], aim[:, None])
                row, place = np.nonzero(found >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(ids, np.int64)[row]), pa.array(nodes[found[row, place]]), pa.array(score[row, place])],
                    ["query", "head", "score"])

    # Every block of queries meets every shard of its length once.
    found = (blocks.join(shards, "dims").join(index, ["dims", "shard"]).select("queries", "heads", "data", "layers")
             .mapInArrow(search, "query long, head long, score double"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "head"))
    found = found.withColumn("place", best).where(F.col("place") <= count + 1).drop("place")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.join(copies.select("head", "ids"), "head")
            .join(asked.select(F.col("vec_id").alias("query_id"), "query"), "query")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
            .withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
