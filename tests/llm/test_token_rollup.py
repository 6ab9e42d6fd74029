from __future__ import annotations

import pytest

from cohortlens.llm.token_rollup import TokenRollup, document_token_totals
from cohortlens.llm.tokens import default_path, tokenizer

CHANGES = "source string, lang string, tokenizer string, change string, tokens long, old_tokens long"


def totals(rollup):
    return sorted((tuple(r) for r in rollup.totals().collect()), key=str)


def test_signed_batches_commit_once(spark, scratch_dir):
    rollup = TokenRollup(spark, f"{scratch_dir}/rollup")
    assert totals(rollup) == []
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None),
                                   (None, None, "v1", "insert", None, None), ("b", "en", "v1", "insert", 7, None)], CHANGES)
    second = spark.createDataFrame([("a", "en", "v1", "revise", 12, 10), ("b", "en", "v1", "delete", 7, None),
                                    ("a", "en", "v2", "insert", 9, None)], CHANGES)
    assert rollup.apply("one", first) and not rollup.apply("one", first)
    again = TokenRollup(spark, f"{scratch_dir}/rollup")
    assert again.apply("two", second) and not again.apply("one", second)
    want = [("a", "en", "v1", 2, 17), ("a", "en", "v2", 1, 9), (None, None, "v1", 1, 0)]
    assert totals(rollup) == totals(again) == want


def test_a_stopped_batch_leaves_no_trace(spark, scratch_dir):
    rollup = TokenRollup(spark, f"{scratch_dir}/rollup")
    good = spark.createDataFrame([("a", "en", "v1", "insert", 10, None)], CHANGES)
    wrong = good.unionByName(spark.createDataFrame([("a", "en", "v1", "upsert", 1, None)], CHANGES))
    with pytest.raises(Exception, match="unknown change"):
        rollup.apply("one", wrong)
    assert rollup.apply("one", good)
    assert totals(rollup) == [("a", "en", "v1", 1, 10)]


def test_document_totals_cover_every_document(spark, data_root, scratch_dir):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "source", "lang", "text")
    # Made-up rows: copies in the same and in another source, and nulls.
    more = spark.createDataFrame([(-1, "a", "en", "one two"), (-2, "a", "en", "one two"), (-3, "b", "de", "one two"),
                                  (-4, None, None, None), (None, "a", "en", "one two")], docs.schema)
    docs = docs.union(more)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows, encoder = docs.collect(), tokenizer(default_path())
    want = {}
    for row, tokens in zip(rows, encoder.counts([r["text"] or "" for r in rows])):
        documents, total = want.get((row["source"], row["lang"]), (0, 0))
        want[row["source"], row["lang"]] = documents + 1, total + tokens
    found = document_token_totals(spark, scratch_dir).collect()
    assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in found} == want
