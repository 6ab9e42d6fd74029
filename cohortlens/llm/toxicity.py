"""Toxicity scores by a linear classifier over character n-grams.

A text is the set of its n-grams.  Each n-gram's feature is its naive Bayes
log-count ratio, how much more often toxic texts hold it than others; a
logistic regression over the scaled features then weighs them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, stored, text_slices
from cohortlens.llm.language import held_out
from cohortlens.llm.letters import letter_grams

WIDTH = 6
TABLE_BITS = 20
#: Labelled texts of each class that training reads; a larger class is sampled by id.
TRAINING_TEXTS = 6_000
#: N-grams that the regression weighs: the surest signs of toxic texts, if
#: their share in those is so many standard errors above that in others.
FEATURES = 3_000
LEAST_ERRORS = 4
SMOOTHING = 1.0
PENALTY = 1e-4
STEPS = 1_000
TOXIC_FROM = 0.7


@dataclass
class ToxicityModel:
    """The n-gram ``buckets`` that count, and their ``values``: log-count ratio times regression weight."""

    buckets: np.ndarray
    values: np.ndarray
    intercept: float

    @cached_property
    def weights(self) -> np.ndarray:
        table = np.zeros(1 << TABLE_BITS)
        table[self.buckets] = self.values
        return table

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        buckets, counts = _buckets(texts)
        owner = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(self.weights[buckets])
        each = np.unique((owner[at].astype(np.uint64) << np.uint64(TABLE_BITS)) | buckets[at])
        value = self.weights[each & np.uint64((1 << TABLE_BITS) - 1)]
        total = np.bincount((each >> np.uint64(TABLE_BITS)).astype(np.int64), value, len(counts))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))


def _buckets(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts, _ = letter_grams(texts, WIDTH)
    return grams >> np.uint64(64 - TABLE_BITS), counts


def _strings(part: pa.RecordBatch) -> list[str]:
    return [x or "" for x in part.column("text").to_pylist()]


def _regress(sets: list[np.ndarray], ratio: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by accelerated gradient steps.
    ``sets`` are feature numbers; both classes count equally."""
    sizes = np.array([len(s) for s in sets], np.int64)
    row, column = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0)]).astype(np.int64)
    value = ratio[column]
    balance = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    # The largest curvature, by power iteration over features and intercept.
    way, way_bias = np.ones(len(ratio)), 1.0
    for _ in range(20):
        length = np.sqrt(way @ way + way_bias**2)
        seen = (np.bincount(row, value * way[column], len(sets)) + way_bias) * balance / length
        way, way_bias = np.bincount(column, value * seen[row], len(ratio)), seen.sum()
    step = 1 / (0.3 * np.sqrt(way @ way + way_bias**2) + PENALTY)
    weight, bias = np.zeros(len(ratio)), 0.0
    ahead, ahead_bias = weight.copy(), bias
    for k in range(STEPS):
        margin = np.bincount(row, value * ahead[column], len(sets)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) * balance
        new = ahead - step * (np.bincount(column, value * error[row], len(ratio)) + PENALTY * ahead)
        new_bias = ahead_bias - step * error.sum()
        speed = k / (k + 3)
        ahead, ahead_bias = new + speed * (new - weight), new_bias + speed * (new_bias - bias)
        weight, bias = new, new_bias
    return weight * ratio, bias


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``,
    ``toxic`` 0 or 1).  Rows without a label or text do not count, repeated rows
    each do; with labels of one class alone, or none, every score is that class's
    share.  Without any labelled text, no text is held for toxic."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 500.0 if 1 in sizes else -500.0)
    part = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(10**9))
    share = F.when(F.col("toxic") == 1, min(1.0, TRAINING_TEXTS / sizes[1])).otherwise(
        min(1.0, TRAINING_TEXTS / sizes[0]))
    picked = labels.where(part < share * 10**9)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                buckets, counts = _buckets(_strings(rows))
                each = [np.unique(x).astype("<u4").tobytes() for x in np.split(buckets, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(each, pa.binary())], ["toxic", "buckets"])

    # At most 2 * TRAINING_TEXTS ids are broadcast.
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
    rows = stored(texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        sets, "toxic int, buckets binary"), "toxicity_training").coalesce(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, texts = np.zeros((2, 1 << TABLE_BITS), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            for toxic, buckets in zip(batch.column("toxic").to_pylist(), batch.column("buckets").to_pylist()):
                holders[toxic, np.frombuffer(buckets, "<u4")] += 1
                texts[toxic] += 1
        yield pa.RecordBatch.from_arrays([pa.array([texts.tobytes()]), pa.array([zlib.compress(holders.tobytes(), 1)])], ["texts", "holders"])

    holders, texts = np.zeros((2, 1 << TABLE_BITS), np.float32), np.zeros(2, np.float32)
    for r in rows.mapInArrow(count, "texts binary, holders binary").toLocalIterator():
        texts += np.frombuffer(r["texts"], np.int64)
        holders += np.frombuffer(zlib.decompress(r["holders"]), np.int32).reshape(2, -1)
    share = (holders + SMOOTHING) / (texts[:, None] + 2 * SMOOTHING)
    ratio = np.log(share[1] / share[0])
    every = holders.sum(axis=0) / max(texts.sum(), 1)
    error = np.sqrt(np.maximum(every * (1 - every), 1e-12) * (1 / np.maximum(texts, 1)).sum())
    surety = (holders[1] / max(texts[1], 1) - holders[0] / max(texts[0], 1)) / error
    chosen = np.argsort(-surety, kind="stable")[:FEATURES]
    chosen = np.sort(chosen[surety[chosen] >= LEAST_ERRORS])
    number = np.full(1 << TABLE_BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [number[np.frombuffer(b, "<u4")] for b in batch.column("buckets").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(
                [f[f >= 0].astype("<u2").tobytes() for f in found], pa.binary())], ["toxic", "features"])

    training = rows.mapInArrow(select, "toxic int, features binary").toPandas()
    if training.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -500.0)
    weight, bias = _regress([np.frombuffer(x, "<u2") for x in training["features"]], ratio[chosen],
                            training["toxic"].to_numpy() == 1)
    return ToxicityModel(chosen, weight, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and
    ``predicted`` (1 from TOXIC_FROM on) of every whole text.  A null or empty
    text has the score of a text without known n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = shared.value.scores(_strings(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of the rows of ``docs`` whose ``text`` is not predicted toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(shared.value.scores(_strings(part)) < TOXIC_FROM))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
