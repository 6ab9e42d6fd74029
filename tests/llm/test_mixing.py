from __future__ import annotations

import random
import re

from cohortlens.llm import mixing


def levels(sizes, weights, share, epochs):
    """Deal out the words again and again until no source is over its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), set()
    while True:
        rate = left - sum(epochs * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rate * weight[s] / rest > epochs * sizes[s]} if rest else set()
        if not over:
            return {s: epochs * sizes[s] if s in full else rate * weight[s] / rest for s in names}
        full |= over


def test_targets_and_shares(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_ROWS", 50)
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 30, 700])), rng.choice(["a"] * 9 + ["b", "é", "Z", "", None])) for i in range(600)]
    rows += [(600, None, "nul"), (601, "\x0b a\tb\r\n", "one"), (602, "same", "a"), (602, "same", "a"), (603, "w " * 60_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as run")
    words = [(i, len(re.findall(r"[^\x20\x09-\x0D]+", t or "")), s) for i, t, s in rows]
    sizes = {}
    for _, n, s in words:
        sizes[s] = sizes.get(s, 0) + n
    target = levels(sizes, mixing.WEIGHTS, 1.5, 2)
    got = mixing.mix_sources(docs).collect()
    source = {i: s for i, _, s in words}
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, n) for i, n, _ in words)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and abs(r["target"] - target[s]) < 1e-6 * (1 + target[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_every_stretch_follows_the_weights(spark):
    targets = mixing.source_targets(spark.createDataFrame([("a", 400_000), ("b", 400_000), ("c", 400_000)],
                                                          "source string, source_size long"), share=0.5)
    slots = [r["source_no"] for r in mixing.schedule(targets, 100).orderBy("slot").collect()]
    assert len(slots) in range(6000, 6004)
    for start in range(0, 5800, 100):
        part = slots[start:start + 100]
        assert all(abs(part.count(s) - w) <= 4 for s, w in enumerate((62.5, 25, 12.5)))
