from __future__ import annotations

import numpy as np

from cohortlens.llm import neighbours


def exact(rows, queries, count):
    good = {i: np.array(v, np.float64) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = set()
    for q in queries & good.keys():
        others = sorted((-float((good[q] * v).sum() / (np.sqrt((good[q]**2).sum()) * np.sqrt((v * v).sum()))), i)
                        for i, v in good.items() if i != q and len(v) == len(good[q]))
        out |= {(q, k + 1, i, round(-s, 9)) for k, (s, i) in enumerate(others[:count])}
    return out


def test_recall_over_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=24).astype(np.float32).tolist()) for i in range(2000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = {i for i in range(0, 2000, 50)}
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    want = exact(rows, asked, 5)
    assert len(got) == len(want)
    assert len({(r[0], r[2]) for r in got} & {(w[0], w[2]) for w in want}) >= 0.95 * len(want)


def test_odd_vectors(spark):
    same = [1.0, 2.0]
    rows = [(i, same) for i in range(40)]
    rows += [(50, [2.0, 4.0]), (51, [-1.0, 0.0]), (52, [0.0, 0.0]), (53, None), (54, [1.0, None]), (55, [1.0, float("nan")]),
             (56, [float("inf"), 1.0]), (57, []), (58, [1.0, 0.0, 0.0]), (59, [1e-30, 1e-30]), (60, [3.0, 1.0]), (60, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as head", "2 as query")
    got = {(r[0], r[1], r[2], round(r[3], 9)) for r in neighbours.nearest_neighbours(df, df).collect()}
    assert got == exact(rows, {i for i, _ in rows}, 5)
    assert neighbours.nearest_neighbours(df.limit(0), df).collect() == []
