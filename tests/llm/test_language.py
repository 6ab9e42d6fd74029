from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm.language import document_languages, identify_languages, learn_languages


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_more_languages_than_a_mask_has_bits(spark):
    rng = random.Random(1)
    # Invented languages of a few random words each.
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for i in range(150)}
    labelled = spark.createDataFrame([(" ".join(w * 3), lang) for lang, w in words.items()], "text string, lang string")
    docs = spark.createDataFrame([(" ".join(reversed(w)), lang) for lang, w in words.items()], "text string, lang string")
    found = identify_languages(docs, learn_languages(labelled), ["lang"]).collect()
    assert len(found) == 150 and all(r["lang"] == r["lang_pred"] for r in found)


def test_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat sat on the mat " * 9, "en"), ("der hund und die katze " * 9, "de"),
                                      (None, "fr"), ("text", None)], "text string, lang string")
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "THE CAT"), (5, "der hund " * 300_000), (6, "😀 und die"), (4, "THE CAT")]
    docs = spark.createDataFrame([(i, t and t.encode("utf-16", "surrogatepass").decode("utf-16")) for i, t in rows],
                                 "doc_id long, text string").withColumn("score", F.lit("x"))
    filters = learn_languages(labelled)
    got = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(docs, filters, ["doc_id"]).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de"), (6, "de")]
    nothing = learn_languages(labelled.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}
