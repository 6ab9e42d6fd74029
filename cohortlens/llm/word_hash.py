"""Hashing the words and word shingles of whole texts with numpy.

Words are runs of bytes other than the space and 0x09-0x0D, with A-Z
lower-cased.  A word's 64-bit hash is a polynomial over its bytes, taken for
all words at once from running sums, then mixed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

from cohortlens.llm.common import SLICE_BYTES, worker_tables

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
GAP = re.compile(rb"[\x20\x09-\x0D]")

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n, kept up to slice size."""
    tables = worker_tables("word hashes")
    if "up" in tables and len(tables["up"]) >= n:
        return tables["up"], tables["down"]
    size = max(n, SLICE_BYTES + 1024)
    up, down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
    if n <= 2 * SLICE_BYTES:
        tables.update(up=up, down=down)
    return up, down


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and the place where it starts."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[raw], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE[raw] * up[:len(raw)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * down[starts]
    return mix(value + (ends - starts).astype(np.uint64)), starts


def _cut(text: bytes) -> Iterator[bytes]:
    """Pieces of about SLICE_BYTES that end between words."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        gap = GAP.search(text, start + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the number of words of each text."""
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts), np.int64)

    def add(pieces: list[bytes], owners: list[int]) -> None:
        found, starts = _hash_words(b"\n".join(pieces).translate(LOWER))
        hashes.append(found)
        ends = np.cumsum([len(p) + 1 for p in pieces])
        np.add.at(counts, owners, np.diff(np.searchsorted(starts, ends), prepend=0))

    pieces, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in _cut(text):
            if pieces and size + len(piece) > SLICE_BYTES:
                add(pieces, owners)
                pieces, owners, size = [], [], 0
            pieces.append(piece)
            owners.append(i)
            size += len(piece)
    if pieces:
        add(pieces, owners)
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts


def _join_words(hashes: np.ndarray, width: int) -> np.ndarray:
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(BASE) + hashes[i:len(hashes) - width + 1 + i])
    return total


def shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct runs of ``width`` words; a
    text with fewer words has its whole sequence as the one shingle, a text
    without words has none."""
    hashes, counts = word_hashes(texts)
    grams = _join_words(hashes, width) if len(hashes) >= width else np.zeros(0, np.uint64)
    start = 0
    for n in counts.tolist():
        if n >= width:
            yield np.unique(grams[start:start + n - width + 1])
        elif n:
            yield _join_words(hashes[start:start + n], n)
        else:
            yield np.zeros(0, np.uint64)
        start += n
