from __future__ import annotations

import random

from cohortlens.llm.components import connected_components


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, n) for n in range(200, 260)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links += [(5, 5), (None, 3), (140, 100)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    best = {n: n for p in links if None not in p and p[0] != p[1] for n in p}
    for _ in best:
        for a, b in links:
            if a in best and b in best:
                best[a] = best[b] = min(best[a], best[b])
    assert found == best


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
