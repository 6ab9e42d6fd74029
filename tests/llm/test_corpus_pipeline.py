from __future__ import annotations

import corpus_pipeline
from cohortlens.llm.common import stored


def test_stages_on_odd_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= 2 * before, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_missing_and_repeated_ids(spark, scratch_dir):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "Alone without an id."), (None, "Another one."), (5, "First text of five."), (5, "Second text of five."),
            (6, "First text of five."), (7, words), (7, words), (None, words + " end"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    stages = [stage for _, stage in corpus_pipeline.STAGES[:3]]
    texts = {"Alone without an id.", "Another one.", "First text of five.", "Second text of five.", None}
    for stage, n in zip(stages, (9, 7, 6)):
        docs = stored(stage(spark, docs, scratch_dir), "stage")
        assert docs.count() == n and texts <= {r["text"] for r in docs.collect()}


def test_empty_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, f"{data_root}/odd"), "stage")
        assert docs.count() == 0
