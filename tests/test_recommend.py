from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from cohortlens.operators import recommend
from cohortlens.plans import jobs
from cohortlens.sources.publish import read_published


def test_made_up_purchases(spark):
    """Buyers of x also buy y; a bought everything popular; z sells best."""
    rows = [(f"p{i}", p, i) for i in range(6) for p in ("x", "y")] + [(f"q{i}", "z", i) for i in range(9)]
    rows += [("new", "x", 1), ("a", "x", 1), ("a", "y", 2), ("a", "z", 3)]
    firsts = spark.createDataFrame(rows, "customer_unique_id string, product_id string, first_at int")
    popular = recommend.popular_products(firsts)
    assert [tuple(r) for r in popular.orderBy("position").select("position", "product_id", "buyers").collect()] == [
        (1, "z", 10), (2, "x", 8), (3, "y", 7)]
    near = recommend.neighbours(firsts, popular)
    assert {(r.product_id, r.neighbour_id, r.links, r.of) for r in near.collect()} == {
        ("x", "y", 7, 8), ("y", "x", 7, 8), ("x", "z", 1, 8), ("z", "x", 1, 2), ("y", "z", 1, 8), ("z", "y", 1, 2)}
    offers = defaultdict(list)
    for r in recommend.recommend(firsts, popular, near, 3.0).orderBy("rank").collect():
        offers[r.customer_unique_id].append(r.product_id)
    assert offers["new"] == ["y", "z"] and offers["p1"] == ["z"] and offers["q1"] == ["x", "y"] and "a" not in offers
    later = spark.createDataFrame([("new", "y"), ("q1", "y"), ("q2", "w"), ("p1", "x"), ("?", "y")],
                                  "customer_unique_id string, product_id string")
    assert recommend.hit_rate(recommend.recommend(firsts, popular, near, 3.0), firsts, later) == 2 / 3


def test_offers_move_rows_by_person_once(spark):
    firsts = spark.createDataFrame([("p", "x", 1), ("p", "y", 2), ("q", "y", 1)],
                                   "customer_unique_id string, product_id string, first_at int")
    popular = recommend.popular_products(firsts)
    offers = recommend.recommend(firsts, popular, recommend.neighbours(firsts, popular))
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(customer_unique_id", plan)) <= 2  # links, and offers


def test_job(spark, data_root):
    raw = f"{data_root}/sf0.001"
    offers = jobs.recommend_products(spark, raw)
    root = jobs.warehouse_root(spark, raw)
    history, metrics = (read_published(spark, root, f"recommend_products_{what}", jobs.MODEL_LAYER)
                        for what in ("history", "metrics"))
    key = ["customer_unique_id", "product_id"]
    products = history.select("product_id").distinct().count()
    per_person = history.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    got = offers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("k"), F.max("rank").alias("last"),
                                                   F.count_distinct("product_id").alias("d"))
    joined = per_person.join(got, "customer_unique_id", "left").collect()
    assert all(r.k == r.last == r.d == min(10, products - r.n) for r in joined)
    assert offers.join(history, key).count() == 0
    assert {r.metric for r in metrics.collect()} == {"doubt", "hit_rate", "most_bought_hit_rate"}
