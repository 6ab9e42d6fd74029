"""Language identification by n-gram filters that hold a bit per language.

Training collects the character n-grams that are usual in each language.  They
go into Bloom filters that lie side by side: an entry of the table is a bit
mask with one bit per language, and the masks at an n-gram's positions, ANDed,
name all languages whose filter holds it.  Each 64 languages have a table.  A text's language is the one whose
bit is set for most of its n-grams, after taking off those that the fill of
that language's filter sets by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, stored, text_slices
from cohortlens.llm.letters import letter_grams

WIDTH = 3
#: An n-gram belongs to a language that has it in this share of its n-grams,
#: so a filter holds at most 1 / MIN_SHARE of them ...
MIN_SHARE = 2e-5
#: ... and at no less than this part of the language that has it most, so that
#: quotes and wrong labels don't count.
MIN_RELATIVE = 0.05
TABLE_BITS = 20
HASHES = 3
#: Languages that a mask has room for.
MASK_BITS = 64
#: Stands for a text without letters.
UNDETERMINED = "und"


@dataclass
class LanguageFilters:
    """``tables[l // 64, p]`` has bit ``l % 64`` set if language ``l`` uses position ``p``."""

    languages: list[str]
    tables: np.ndarray
    chance: np.ndarray  # of an n-gram to seem to be in each language's filter

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> "LanguageFilters":
        languages = sorted(grams)
        tables = np.zeros((-(-len(languages) // MASK_BITS), 1 << TABLE_BITS), np.uint64)
        fill = np.zeros(len(languages))
        for i, name in enumerate(languages):
            table, bit = tables[i // MASK_BITS], i % MASK_BITS
            for at in cls._positions(grams[name]):
                table[at] |= np.uint64(1 << bit)
            fill[i] = np.mean((table >> np.uint64(bit)) & np.uint64(1))
        return cls(languages, tables, fill ** HASHES)

    @staticmethod
    def _positions(grams: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(HASHES):
            yield (grams >> np.uint64(k * TABLE_BITS)) & np.uint64((1 << TABLE_BITS) - 1)

    def masks(self, table: np.ndarray, grams: np.ndarray) -> np.ndarray:
        found = None
        for at in self._positions(grams):
            found = table[at] if found is None else found & table[at]
        return found

    def shares(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams in the filter, corrected for chance."""
        ends = np.cumsum(counts)
        out = np.zeros((len(counts), len(self.languages)))
        for i, chance in enumerate(self.chance):
            if i % MASK_BITS == 0:
                masks = self.masks(self.tables[i // MASK_BITS], grams)
            sums = np.concatenate([[0], np.cumsum((masks >> np.uint64(i % MASK_BITS)) & np.uint64(1))]).astype(np.int64)
            share = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)
            out[:, i] = np.clip((share - chance) / max(1 - chance, 1e-9), 0, 1)
        return out


def _strings(part: pa.RecordBatch) -> list[str]:
    return [x or "" for x in part.column("text").to_pylist()]


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Build the filters from all rows of ``text`` and ``lang``; rows with a null do not count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for part in text_slices(batch):
                grams, counts, _ = letter_grams(_strings(part), WIDTH)
                langs = pd.factorize(np.array(part.column("lang").to_pylist(), object))
                owner = np.repeat(langs[0], counts)
                for i, lang in enumerate(langs[1]):
                    found, times = np.unique(grams[owner == i], return_counts=True)
                    old = held.get(lang)
                    if old is not None:
                        every = np.concatenate([old[0], found])
                        found, place = np.unique(every, return_inverse=True)
                        times = np.bincount(place, np.concatenate([old[1], times])).astype(np.int64)
                    held[lang] = [found, times]
        for lang, (found, times) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                              pa.array(times, pa.int64())], ["lang", "gram", "n"])

    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = stored(rows.mapInArrow(count, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language_grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")).where(
        F.col("share") >= MIN_SHARE)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    usual = shares.join(most, "gram").where(F.col("share") >= MIN_RELATIVE * F.col("most")).select("lang", "gram").toPandas()
    known = [r["lang"] for r in totals.select("lang").collect()]
    grams = {name: found.to_numpy(np.int64).view(np.uint64) for name, found in usual.groupby("lang")["gram"]}
    return LanguageFilters.build({name: grams.get(name, np.empty(0, np.uint64)) for name in known})


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ()) -> DataFrame:
    """Add the language of every whole text.

    ``docs`` has ``text`` and the columns in ``keep``, which are returned with
    ``lang_pred`` (``und`` for a null text or one without letters, or if
    nothing was learned) and ``score``, the corrected share of its n-grams in
    that language's filter, from 0 to 1.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        names = np.array([*filters.languages, UNDETERMINED], object)
        for batch in batches:
            for part in text_slices(batch):
                grams, counts, letters = letter_grams(_strings(part), WIDTH)
                shares = filters.shares(grams, counts)
                known = letters & bool(filters.languages)
                best = np.where(known, shares.argmax(axis=1) if filters.languages else 0, len(names) - 1)
                score = np.where(known, shares.max(axis=1, initial=0), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score)],
                    [*keep, "lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return docs.select("text", *keep).mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double"]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, by a checksum of the id, that training leaves alone."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    filters = learn_languages(docs.where(~held_out()).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), filters, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
