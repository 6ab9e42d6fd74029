from __future__ import annotations

from cohortlens.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity, without_toxic


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    found = document_toxicity(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_odd_rows(spark):
    # Invented texts; "zzgrr" stands for abuse.
    docs = spark.createDataFrame(
        [(i, f"plain words number {i}" + (" zzgrr zzgrr" if i % 3 == 0 else "")) for i in range(90)]
        + [(100, None), (101, ""), (102, "zzgrr " * 400_000), (103, "plain words"), (103, "plain words")],
        "doc_id long, text string").selectExpr("*", "1 as toxic", "2 as score")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)] + [(81, None), (1, 0), (999, 1)],
                                   "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    got = [(r["doc_id"], r["predicted"]) for r in score_toxicity(docs, model).collect()]
    assert len(got) == 95
    assert all(p == int(i == 102 or (i < 90 and i % 3 == 0)) for i, p in got)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 95 - 31
    for labels in (labels.limit(0), labels.where("toxic = 0")):
        assert {r["predicted"] for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()} == {0}
    assert score_toxicity(docs.limit(0), model).collect() == []
    # Labels of both classes, but no document that bears one.
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    for none in (docs.limit(0), docs.where("doc_id > 50")):
        assert {r["predicted"] for r in score_toxicity(docs, learn_toxicity(none, labels)).collect()} == {0}
