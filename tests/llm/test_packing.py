from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm import packing, tokens


def texts():
    rng = random.Random(6)
    words = ["The", "Straße", "don't", "x1y2", "ΟΔΟΣ", "<|endoftext|>", "é", "́a", "...", " ", " z", "\x0b", "\x85", "\x1f", "日本"]
    out = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "", "\r\n"]) for _ in range(rng.randrange(60)))
           for _ in range(300)]
    return out + ["", "word " * 50_000, "a" * 3000]


def test_word_tokenizer_matches_whole_texts(monkeypatch):
    plain = Tokenizer.from_file(tokens.default_path())
    monkeypatch.setattr(tokens, "KEPT_WORDS", 2_000)
    encoder = tokens.WordTokenizer(tokens.default_path())
    some = texts()
    for part in (some[:100], some[100:], some[:5]):
        ids, counts = encoder.encode(part)
        want = [plain.encode(t, add_special_tokens=False).ids for t in part]
        assert counts.tolist() == [len(w) for w in want] == encoder.counts(part).tolist()
        assert ids.tolist() == [i for w in want for i in w]


def test_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 120)
    plain = Tokenizer.from_file(tokens.default_path())
    rows = list(enumerate(texts())) + [(1000, None), (1001, "twice"), (1001, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as ids")
    got = packing.pack_documents(docs, tokens.default_path()).collect()
    want = []
    for i, t in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids + [0]
        want += [(i, k, s, len(ids[s:s + 2048]), zlib.crc32(np.array(ids[s:s + 2048], "<u4").tobytes()))
                 for k, s in enumerate(range(0, len(ids), 2048))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    bins = defaultdict(list)
    for r in got:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for members in bins.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(bins) <= sum(w[3] for w in want) / 2048 + 5
    assert packing.pack_documents(docs.limit(0), tokens.default_path()).collect() == []


def test_two_pieces_replace_the_smallest():
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]
    assert sorted(offset[[0, 2, 3]].tolist()) == [0, 6, 8]
