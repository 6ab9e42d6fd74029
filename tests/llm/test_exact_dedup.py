from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.llm.exact_dedup import CHUNK_BYTES, MODULI, Fingerprint, _fingerprints, exact_duplicates


def test_fingerprint_is_a_polynomial_and_composes():
    (p, b), kind = MODULI[0], Fingerprint(*MODULI[0])
    texts = [b"", b"a", bytes(range(256)) * 40, b"z" * CHUNK_BYTES, b"ab" * CHUNK_BYTES]
    for text, got in zip(texts, _fingerprints(texts, [kind])[0].tolist()):
        want = 0
        for byte in text:
            want = (want * b + byte) % p
        assert got == want
    left, right, both = _fingerprints([b"left ", b"right", b"left right"], [kind])[0]
    assert kind.combine(np.array([left]), np.array([right]), 5)[0] == both


@pytest.mark.parametrize("moduli", [MODULI, ((3, 2), (1, 1))])  # the second makes most texts collide
def test_groups(spark, moduli):
    long = "long text " * 20_000
    rows = [(9, "a  b"), (2, "a\n\tb"), (3, " a b"), (4, None), (5, ""), (6, " "), (7, "\r\n"), (8, long), (1, long + "x"),
            (10, long), (11, "b a"), (12, "a b"), (13, "a b"), (13, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as bytes", "2 as keep_id")
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    ids = defaultdict(list)
    for i, t in plain:
        ids[t].append(i)
    want = sorted((i, min(ids[t]), len(ids[t]), i == min(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain)
    assert sorted(tuple(r) for r in exact_duplicates(docs, moduli).collect()) == want
    assert exact_duplicates(docs.limit(0)).collect() == []
