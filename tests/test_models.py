from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import models, revenue
from cohortlens.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse.from_location(spark, os.path.join(data_root, "sf0.01"))


def test_kmeans_is_a_fixed_point(wh):
    out = models.kmeans_segments(revenue.rfm_scores(wh.orders, wh.as_of)).toPandas()
    assert len(out) == wh.orders.select("customer_unique_id").distinct().count()
    feats = out[list(models.FEATURES)].to_numpy()
    labels = out["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.stack([feats[labels == j].mean(axis=0) for j in range(4)])
    d = ((feats[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)  # argmin takes the smaller index on ties
    assert (nearest == labels).all()
    # Features are standardised: mean 0 and population deviation 1.
    assert np.allclose(feats.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(feats.std(axis=0), 1, atol=1e-9)


def test_churn_and_value_models(wh):
    feats = models.history_features(wh.orders, wh.order_lifecycle, wh.stg_order_reviews, wh.as_of)
    churn = models.churn_propensity(feats)
    s = churn.scores.toPandas()
    assert s["churn_probability"].between(0, 1).all()
    assert s["customer_unique_id"].is_unique
    assert (s["in_test"] == s["customer_unique_id"].str[-1].isin(["0", "1"])).all()
    assert churn.metrics["test_roc_auc"] is None or 0 <= churn.metrics["test_roc_auc"] <= 1
    value = models.next_quarter_value(feats)
    v = value.scores.toPandas()
    assert (v["predicted_value"] >= 0).all() and len(v) == len(s)
    assert value.metrics["test_mae"] >= 0 and value.metrics["baseline_mae"] >= 0
    # The population is everyone with an order at or before the cutoff.
    cutoff = wh.as_of.select(F.col("as_of_date") - F.expr("INTERVAL 90 DAYS")).first()[0]
    expected = wh.orders.filter(F.col("order_purchased_at") <= F.lit(cutoff)).select("customer_unique_id").distinct()
    assert expected.count() == len(s)
    churn.release()
    value.release()


def test_sentiment_ignores_case_accents_and_spaces(spark, wh):
    run = models.review_sentiment(wh.stg_order_reviews)
    assert run.metrics["test_roc_auc"] >= 0.8
    # Made-up review texts for the test, written two ways.
    rows = [("a", "o", 1, "Péssimo", "Produto chegou QUEBRADO e atrasou"),
            ("b", "o", 1, "  pessimo ", "produto chegou quebrado e atrasou   "),
            ("c", "o", 5, "Ótimo", "Recomendo, chegou antes do prazo"),
            ("d", "o", 5, "otimo", "  recomendo, chegou ANTES do prazo")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score long, "
                                     "review_comment_title string, review_comment_message string")
    p = {r.review_id: r.low_score_probability
         for r in run.model.transform(models.sentiment_examples(df).withColumn("y", F.lit(0.0))).select(
             "review_id", models.vector_to_array("probability")[1].alias("low_score_probability")).collect()}
    assert abs(p["a"] - p["b"]) <= 0.05 and abs(p["c"] - p["d"]) <= 0.05
    assert p["a"] > p["c"]
    run.release()


def test_training_carries_no_lineage(spark):
    people = spark.range(40).select(
        F.col("id").cast("string").alias("customer_unique_id"), (F.col("id") % 10 < 2).alias("in_test"),
        F.col("id").cast("decimal(38,2)").alias("actual_value"),
        *[F.col("id").cast("double").alias(c) for c in [*models.HISTORY_FEATURES, "mean_payment"]])
    scores = models.next_quarter_value(people).scores
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert scores.count() == 40 and "Range" not in plan and "InMemory" not in plan
