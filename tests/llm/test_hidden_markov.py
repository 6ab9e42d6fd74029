from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cohortlens.llm import hidden_markov as hm


def test_likelihood_and_counts_by_all_paths():
    """Against sums over every path of states."""
    rng = np.random.default_rng(1)
    model = hm.HiddenMarkovModel(rng.dirichlet([1, 1], 2), rng.dirichlet([1, 1], 2), rng.random((hm.SYMBOLS, 2)) + 0.1)
    texts = [[3], [5, 5, 9, 2], [1, 2, 3, 4, 5, 6, 7]]
    symbols, counts = np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts])
    likelihood, moves = [], np.zeros((2, 2))
    for text in texts:
        paths = {}
        for path in product(range(2), repeat=len(text)):
            p = model.start[0][path[0]] * model.ratio[text[0], path[0]]
            for a, b, s in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.ratio[s, b]
            paths[path] = p
        likelihood.append(math.log10(sum(paths.values())))
        for path, p in paths.items():
            for step in zip(path, path[1:]):
                moves[step] += p / sum(paths.values())
    assert np.allclose(model.log_ratio(symbols, counts), likelihood)
    starts, found, emitted = model.expected(symbols, counts)
    assert np.allclose(found, moves) and np.isclose(emitted.sum(), len(symbols)) and np.isclose(starts.sum(), 3)


def test_long_texts_equal_the_plain_recursion():
    model = hm.HiddenMarkovModel.first(3)
    counts = np.array([0, 1, hm.PIECE, hm.PIECE + 1, 5 * hm.PIECE + 7, 0])
    symbols = np.random.default_rng(2).integers(0, hm.SYMBOLS, counts.sum())
    expected, at = [], 0
    for n in counts:
        total, state = 0.0, None
        for s in symbols[at:at + n]:
            state = (model.start[0] if state is None else state @ model.move) * model.ratio[s]
            total += math.log10(state.sum())
            state = state / state.sum()
        expected.append(total)
        at += n
    assert np.allclose(model.log_ratio(symbols, counts), expected)


@pytest.mark.parametrize("known_words", [1 << 18, 50])
def test_scores_of_documents(spark, data_root, monkeypatch, known_words):
    monkeypatch.setattr(hm, "KNOWN_WORDS", known_words)
    folder = f"{data_root}/sf0.001"
    got = {r["doc_id"]: r for r in hm.document_scores(spark, folder).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    n, v = sum(counts.values()), len(counts)
    assert got.keys() == texts.keys()
    for i, r in got.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[i], len(tokens[i]), sum(w in counts for w in tokens[i]), n)
        assert r["base_score"] == pytest.approx(base)
    if known_words > 50:  # the states say something about texts that training left out
        unseen = [r for r in got.values() if r["held_out"]]
        assert sum(r["score"] for r in unseen) > 0.99 * sum(r["base_score"] for r in unseen)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, "a b a"), (None, "a b a"), (2, None), (3, ""), (4, "new " * 100_000)],
                                 "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS word", "2 AS score")
    training = docs.where("doc_id < 4 OR doc_id IS NULL")
    words = hm.count_words(training)
    assert words.agg({"n": "sum"}).first()[0] == 3 * 4 + 2
    got = hm.score_texts(docs, words, hm.train_language_model(training, words)).collect()
    assert len(got) == 6 and len({r["score"] for r in got if r["n_tokens"] == 4}) == 1
    assert {r["n_tokens"]: r["n_known"] for r in got} == {4: 4, 1: 1, 100_001: 1}
    none = hm.count_words(docs.limit(0))
    got = hm.score_texts(docs, none, hm.train_language_model(docs.limit(0), none)).collect()
    assert len(got) == 6 and all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in got)
    assert hm.score_texts(docs.limit(0), words, hm.HiddenMarkovModel.first()).collect() == []
