"""Character n-grams of whole texts as numbers, with numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cohortlens.llm.word_hash import mix

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def letter_grams(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` characters that hold a letter, in lower
    case with a space for each run of other characters; the number of n-grams
    of each text; and whether it has a letter."""
    lowered = [f" {t.lower()} " for t in texts]
    sizes = np.array([len(t) for t in lowered], np.int64)
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner_ends = np.cumsum(sizes)
    letter = _is_letter()[codes]
    # A character stays if it is a letter or the first of a run of others.
    keep = letter | np.concatenate([[True], letter[:-1]])
    keep[owner_ends - sizes] = True
    codes = np.where(letter, codes, np.uint32(32))[keep]
    letter = letter[keep]
    kept = np.concatenate([[0], np.cumsum(keep)])
    ends = kept[owner_ends]
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64), np.zeros(len(texts), bool)
    value = np.zeros(n, np.uint64)
    for i in range(width):
        value = value * np.uint64(0x100000001B3) + codes[i:i + n]
    # Each text starts and ends with a space, so runs over a border hold two in a row.
    border = np.zeros(len(codes) + 1, bool)
    border[ends] = True
    crossing = np.cumsum(border)
    inside = crossing[:n] == crossing[width - 1:width - 1 + n]
    sums = np.concatenate([[0], np.cumsum(inside)])
    starts = np.concatenate([[0], ends[:-1]])
    counts = sums[np.minimum(ends, n)] - sums[np.minimum(starts, n)]
    letters = np.concatenate([[0], np.cumsum(letter)])
    return mix(value[inside]), counts, letters[ends] > letters[starts]
