from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cohortlens.llm.jaccard_join import _common_tokens, near_duplicates


def word_sets(text: str | None, width: int) -> set:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = {i: word_sets(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {(i, len(sets[i]), top(i)) for i in ids}


def edited(words, changes, rng):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return " ".join(out)


def sample_rows():
    """Invented texts: groups of near copies, shared passages, odd rows."""
    rng = random.Random(5)
    texts = []
    passage = [f"p{i}" for i in range(60)]
    for _ in range(6):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 120, 300]))]
        texts += [edited(base, rng.randrange(0, 7), rng) for _ in range(25)]
        texts += [" ".join(base + [f"x{k}" for k in range(n)]) for n in range(0, 40, 5)]
    for _ in range(40):
        own = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 90))]
        texts.append(" ".join(own[:9] + passage + own[9:]))
    texts += ["one two", "One\ttwo", "one two three", "", None, "  \n ", "\x1fa b c d", "a b c d", "É b c d", "é b c d"]
    texts += ["same words again and again"] * 12
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int").repartition(5)
    for width, percent in ((4, 85), (5, 80)):
        got = near_duplicates(docs, width, percent).collect()
        assert {tuple(r) for r in got} == brute_force(rows, width, percent)
        assert len(got) == len(rows)


def test_common_tokens_last_in_the_order(spark, monkeypatch):
    # With a low share nearly all repeated tokens count as common.
    monkeypatch.setattr("cohortlens.llm.jaccard_join.COMMON_SHARE", 0.0)
    rows = sample_rows()
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 4, 85)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (3, None), (None, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs, 4, 85).collect()} == {
        (1, 2, 1), (2, 2, 1), (3, 0, 3), (None, 2, None)}
    assert near_duplicates(docs.limit(0), 4, 85).collect() == []


def test_common_tokens_are_counted_over_all_documents(spark):
    # Of 25,000 documents, 50 make a token common: twenty phrases stand in 50, twenty others in 49.
    phrase = F.expr("CASE WHEN id < 1000 THEN concat('often ', id div 50) "
                    "WHEN id < 1980 THEN concat('seldom ', (id - 1000) div 49) ELSE concat('once ', id) END")
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), phrase.alias("text"))
    assert len(_common_tokens(docs, 2, 8)) == 20
