"""Customer models trained with Spark ML: RFM segments, churn propensity,
next-quarter value, and review sentiment.

Features are built with DataFrame expressions and training runs on Spark ML
estimators, so both scale with the cluster.  Every model trains only on
people or reviews outside the held-out test split (ids ending in 0 or 1) and
only on history up to a cutoff where the task predicts the future.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import add_days, day_diff
from cohortlens.sources.publish import shared_root

HORIZON_DAYS = 90
K_SEGMENTS = 4
SEED = 7

# Letters with diacritics and the plain letters they fold to, in pairs.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿ"
PLAIN = "aaaaaaeeeeiiiiooooouuuucnyy"


def in_test(key: str | Column) -> Column:
    """Held-out people or reviews: ids ending in 0 or 1."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(k, -1, 1).isin("0", "1")


def auc(scored: DataFrame, label: str = "label", prob: str = "p") -> float | None:
    """Area under the ROC curve on the given rows (None when one class is absent)."""
    counts = scored.agg(F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol="y", metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(prob).cast("double").alias(prob), F.col(label).cast("double").alias("y")))


# -- k-means on RFM ----------------------------------------------------------------------


def rfm_features(rfm: DataFrame) -> DataFrame:
    """ln(1 + value) of recency, frequency and monetary, standardised over all
    people (population deviation; 0 when the deviation is 0)."""
    logs = rfm.select(
        "customer_unique_id",
        F.log1p(F.col("recency_days").cast("double")).alias("lr"),
        F.log1p(F.col("frequency").cast("double")).alias("lf"),
        F.log1p(F.col("monetary").cast("double")).alias("lm"))
    stats = logs.agg(*[f(c).alias(f"{n}_{c}") for c in ("lr", "lf", "lm")
                       for n, f in (("mu", F.avg), ("sd", F.stddev_pop))])

    def z(c):
        sd = F.col(f"sd_{c}")
        return F.when(sd > 0, (F.col(c) - F.col(f"mu_{c}")) / sd).otherwise(F.lit(0.0))

    return logs.crossJoin(F.broadcast(stats)).select(
        "customer_unique_id", z("lr").alias("f_recency"), z("lf").alias("f_frequency"), z("lm").alias("f_monetary"))


FEATURES = ("f_recency", "f_frequency", "f_monetary")


def _assign(points: DataFrame, centers: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre, ties to the smaller index (k is fixed and
    small, so the centres travel inside the expression)."""
    dists = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES)) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        better = dists[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dists[j]).otherwise(best_d)
    return best.cast("long")


def kmeans_segments(rfm: DataFrame, k: int = K_SEGMENTS, max_rounds: int = 1000) -> DataFrame:
    """Four RFM clusters that form a fixed point of k-means.

    Spark ML's k-means (k-means|| start, distributed Lloyd rounds) gives the
    first centres; then plain Lloyd rounds run until the assignment no longer
    changes, so every person ends nearest to the mean of their own cluster.
    Each round moves k centres (a fixed, tiny list) through the driver.
    """
    from pyspark.ml.clustering import KMeans

    shared_root(rfm.sparkSession)
    feats = rfm_features(rfm).persist(StorageLevel.MEMORY_AND_DISK)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="v").transform(feats)
    distinct_points = feats.select(*FEATURES).distinct().limit(k).count()
    model = KMeans(k=min(k, max(distinct_points, 1)), seed=SEED, featuresCol="v", maxIter=50, tol=0.0).fit(vec)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    assigned = feats.withColumn("cluster", _assign(feats, centers))
    for _ in range(max_rounds):
        means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        by_id = {r["cluster"]: tuple(r[f] for f in FEATURES) for r in means}
        new_centers = [by_id.get(j, centers[j]) for j in range(len(centers))]
        if len(by_id) < len(centers) and distinct_points >= len(centers):
            # Re-seed an empty cluster with the point farthest from its centre.
            own = None
            for j, c in by_id.items():
                dj = sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES))
                own = F.when(F.col("cluster") == j, dj) if own is None else own.when(F.col("cluster") == j, dj)
            far = assigned.withColumn("d", own)
            far_row = far.orderBy(F.desc("d"), "customer_unique_id").first()
            for j in range(len(centers)):
                if j not in by_id:
                    new_centers[j] = tuple(far_row[f] for f in FEATURES)
        nxt = feats.withColumn("cluster", _assign(feats, new_centers)).persist(StorageLevel.MEMORY_AND_DISK)
        changed = nxt.join(assigned.select("customer_unique_id", F.col("cluster").alias("prev")),
                           "customer_unique_id").filter(F.col("cluster") != F.col("prev")).limit(1).count()
        assigned.unpersist()
        assigned, centers = nxt, new_centers
        if changed == 0 and len(by_id) == len(centers):
            break
    else:
        raise RuntimeError(f"the clusters still changed after {max_rounds} rounds")
    # Cut the lineage of the final assignment so the round caches can go.
    result = assigned.select("customer_unique_id", *FEATURES, "cluster").checkpoint(eager=True)
    assigned.unpersist()
    feats.unpersist()
    return result


# -- churn propensity and next-quarter value ----------------------------------------------


@dataclass
class ModelRun:
    scores: DataFrame
    metrics: dict
    model: PipelineModel
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop the cached training data once the scores have been written."""
        for df in self.cached:
            df.unpersist()


def history_features(orders: DataFrame, lifecycle: DataFrame, reviews: DataFrame, as_of: DataFrame,
                     horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per person with an order at or before cutoff = as_of - horizon: features
    from events up to the cutoff only, and the outcomes after it.

    ``orders`` are the distinct orders with money; ``lifecycle`` gives
    delivery times; ``reviews`` are staged reviews."""
    cut = as_of.select(add_days("as_of_date", -horizon_days).alias("cutoff"), "as_of_date")
    o = orders.crossJoin(F.broadcast(cut))
    before = F.col("order_purchased_at") <= F.col("cutoff")
    after = (F.col("order_purchased_at") > F.col("cutoff")) & (F.col("order_purchased_at") <= F.col("as_of_date"))
    zero = F.lit(0).cast("decimal(38,2)")
    people = o.groupBy("customer_unique_id").agg(
        F.max(F.when(before, F.col("order_purchased_at"))).alias("last_before"),
        F.min(F.when(before, F.col("order_purchased_at"))).alias("first_before"),
        F.count_distinct(F.when(before, F.col("order_id"))).alias("orders_before"),
        F.sum(F.when(before, F.col("payment_total")).otherwise(zero)).alias("paid_before"),
        F.sum(F.when(before, F.col("order_gmv")).otherwise(zero)).alias("gmv_before"),
        F.count_if(after).alias("orders_after"),
        F.sum(F.when(after, F.col("payment_total")).otherwise(zero)).alias("paid_after"),
        F.first("cutoff").alias("cutoff"),
    ).filter(F.col("last_before").isNotNull())
    # Deliveries and reviews known by the cutoff, per person.
    lc = lifecycle.filter(F.col("customer_unique_id").isNotNull()).crossJoin(F.broadcast(cut))
    deliveries = lc.filter(F.col("order_purchased_at") <= F.col("cutoff")).groupBy("customer_unique_id").agg(
        F.count_if(F.col("order_delivered_to_customer_at") <= F.col("cutoff")).alias("delivered"),
        F.count_if((F.col("order_delivered_to_customer_at") <= F.col("cutoff"))
                   & (F.col("days_from_estimated_delivery") > 0)).alias("late"))
    rv = reviews.join(lifecycle.select("order_id", "customer_unique_id").distinct(), "order_id").crossJoin(
        F.broadcast(cut)).filter((F.col("review_created_at") <= F.col("cutoff")) & F.col("review_score").between(1, 5))
    review_feats = rv.groupBy("customer_unique_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_score"), F.count(F.lit(1)).alias("reviews"))
    f = people.join(deliveries, "customer_unique_id", "left").join(review_feats, "customer_unique_id", "left")
    return f.select(
        "customer_unique_id",
        day_diff("last_before", "cutoff").cast("double").alias("recency"),
        day_diff("first_before", "cutoff").cast("double").alias("tenure"),
        F.col("orders_before").cast("double").alias("frequency"),
        F.log1p(F.col("paid_before").cast("double")).alias("log_paid"),
        F.log1p(F.col("gmv_before").cast("double")).alias("log_gmv"),
        (F.col("paid_before").cast("double") / F.col("orders_before")).alias("mean_payment"),
        F.coalesce(F.col("delivered").cast("double"), F.lit(0.0)).alias("delivered"),
        F.coalesce(F.col("late").cast("double"), F.lit(0.0)).alias("late"),
        F.coalesce(F.col("avg_score"), F.lit(0.0)).alias("avg_score"),
        F.col("avg_score").isNull().cast("double").alias("no_review"),
        in_test("customer_unique_id").alias("in_test"),
        (F.col("orders_after") == 0).alias("label"),
        F.col("paid_after").cast("decimal(38,2)").alias("actual_value"),
    )


HISTORY_FEATURES = ["recency", "tenure", "frequency", "log_paid", "log_gmv", "delivered", "late",
                    "avg_score", "no_review"]


def _stored(features: DataFrame) -> DataFrame:
    """The features computed once and cut from their lineage.  Training runs
    hundreds of small stages, and each task reports on the whole plan it carries."""
    shared_root(features.sparkSession)
    return features.checkpoint()


def churn_propensity(features: DataFrame) -> ModelRun:
    """Logistic regression of 'no order in the next 90 days' on history features."""
    data = _stored(features)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="x", labelCol="y", maxIter=100, regParam=0.001),
    ])
    model = pipe.fit(data.filter(~F.col("in_test")).withColumn("y", F.col("label").cast("double")))
    scored = model.transform(data).select(
        "customer_unique_id", "in_test", "label",
        vector_to_array("probability")[1].alias("churn_probability"))
    test_auc = auc(scored.filter("in_test").withColumnRenamed("churn_probability", "p"))
    return ModelRun(scored, {"test_roc_auc": test_auc}, model)


def next_quarter_value(features: DataFrame) -> ModelRun:
    """Gradient-boosted trees for payments in the 90 days after the cutoff;
    reports test MAE against predicting each person's mean past payment."""
    data = _stored(features.withColumn("y", F.col("actual_value").cast("double")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES + ["mean_payment"], outputCol="x"),
        GBTRegressor(featuresCol="x", labelCol="y", maxIter=40, maxDepth=4, seed=SEED),
    ])
    model = pipe.fit(data.filter(~F.col("in_test")))
    scored = model.transform(data).select(
        "customer_unique_id", "in_test", "actual_value",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_value"), "mean_payment", "y")
    m = scored.filter("in_test").agg(
        F.avg(F.abs(F.col("predicted_value") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.col("mean_payment") - F.col("y"))).alias("baseline_mae")).first()
    out = scored.select("customer_unique_id", "in_test", "actual_value", "predicted_value")
    return ModelRun(out, {"test_mae": m["mae"], "baseline_mae": m["baseline_mae"]}, model)


# -- review sentiment ---------------------------------------------------------------------


def normalised_text(*cols: str) -> Column:
    """Title and message joined, lower-cased, accents folded, spaces trimmed,
    so that case, accents and surrounding spaces cannot change a score."""
    joined = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return F.trim(F.translate(F.lower(joined), ACCENTED, PLAIN))


def sentiment_examples(reviews: DataFrame) -> DataFrame:
    r = reviews.filter(F.col("review_comment_message").isNotNull() & F.col("review_score").between(1, 5)).select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message").distinct()
    return r.select(
        "review_id", "order_id", in_test("review_id").alias("in_test"),
        (F.col("review_score") <= 2).alias("label"),
        normalised_text("review_comment_title", "review_comment_message").alias("text"))


def review_sentiment(reviews: DataFrame) -> ModelRun:
    """Hashed word and word-pair counts, IDF weights and logistic regression,
    learned from comment text alone (never the score)."""
    data = sentiment_examples(reviews).persist(StorageLevel.MEMORY_AND_DISK)
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9]+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 16),
        HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="x"),
        LogisticRegression(featuresCol="x", labelCol="y", maxIter=100, regParam=0.01),
    ])
    model = pipe.fit(data.filter(~F.col("in_test")).withColumn("y", F.col("label").cast("double")))
    scored = model.transform(data).select(
        "review_id", "order_id", "in_test", "label",
        vector_to_array("probability")[1].alias("low_score_probability"))
    test_auc = auc(scored.filter("in_test").withColumnRenamed("low_score_probability", "p"))
    return ModelRun(scored, {"test_roc_auc": test_auc}, model, (data,))
