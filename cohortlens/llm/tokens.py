"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm.common import worker_tables

#: Distinct words whose ids a worker keeps, besides those of one slice of text.
KEPT_WORDS = 300_000
#: New words encoded in one call.
TOGETHER = 4_000
#: Marks that may end a word; the tokenizer takes a run of them as a piece of its own.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Numbers(dict):
    """Words by number; a word asked for the first time gets the next one."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of frequent words.

    Only for tokenizers that lower-case, drop white space and treat the text
    between it on its own, as ``word_bpe_49k.json`` does: there the ids of a text are
    those of its words, one after the other.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = self._tokenizer.model
        # Bytes as the letters that stand for them in the vocabulary: printable ones for
        # themselves, the others, in order, for the letters from 256 on.
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(256, 512))
        self._letters = [chr(b if b in shown else next(others)) for b in range(256)]
        self._marks: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self._number = _Numbers()
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _keep_frequent(self) -> None:
        """Forget all but the most used two thirds of KEPT_WORDS."""
        words, uses, ends, ids = list(self._number), self._uses, self._ends.tolist(), self._ids.tolist()
        best = np.sort(np.argsort(-uses, kind="stable")[:KEPT_WORDS * 2 // 3])
        self._forget()
        kept = best.tolist()
        self._store(0, [ids[ends[i - 1] if i else 0:ends[i]] for i in kept])
        self._number.update(zip([words[i] for i in kept], range(len(kept))))
        self._uses = uses[best]

    def _store(self, known: int, found: Sequence[Sequence[int]]) -> None:
        """Keep the ids of the words numbered from ``known`` on."""
        used = int(self._ends[known - 1]) if known else 0
        ends = used + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        if not len(ends):
            return
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._ends) < known + len(found):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[used:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]) - used)
        self._ends[known:known + len(found)] = ends

    def _plain(self, word: str) -> list[int] | None:
        """Ids of a word of Latin letters that marks may follow.  It needs none of
        the tokenizer's rules for normal forms and splitting, which take longer
        than finding the ids."""
        if max(word, default="?") >= "\u0250":
            return None
        letters = word.rstrip(MARKS)
        marks = word[len(letters):]
        if letters and not letters.isalpha():
            return None
        ids = []
        if letters:
            letters = letters.lower()
            if not letters.isascii():
                letters = "".join(map(self._letters.__getitem__, letters.encode()))
            ids = [t.id for t in self._pieces.tokenize(letters)]
        if marks:
            if marks not in self._marks:
                if len(self._marks) == TOGETHER:
                    self._marks.clear()
                self._marks[marks] = [t.id for t in self._pieces.tokenize(marks)]
            ids += self._marks[marks]
        return ids

    def _learn(self, words: list[str]) -> None:
        found = list(map(self._plain, words))
        hard = [i for i, ids in enumerate(found) if ids is None]
        for start in range(0, len(hard), TOGETHER):
            some = hard[start:start + TOGETHER]
            coded = self._tokenizer.encode([words[i] for i in some], is_pretokenized=True, add_special_tokens=False)
            ends = np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(some))).tolist()
            ids = coded.ids
            for i, a, b in zip(some, [0, *ends], ends):
                found[i] = ids[a:b]
        self._store(len(self._number) - len(words), found)

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Case makes no difference to the ids; plain letters are lowered here, so fewer words differ.
        texts = [t.lower() if t.isascii() else t for t in texts]
        words = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        if len(self._number) > KEPT_WORDS:
            self._keep_frequent()
        n = np.array([len(w) for w in words], np.int64)
        flat = np.fromiter(map(self._number.__getitem__, chain.from_iterable(words)), np.int64, int(n.sum()))
        if self._number.new:
            self._learn(self._number.new)
            self._number.new = []
        uses = np.bincount(flat, minlength=len(self._number))
        uses[:len(self._uses)] += self._uses
        self._uses = uses
        return flat, n

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        words, n = self._numbers(texts)
        sums = np.concatenate([[0], np.cumsum(self._lengths(words))])
        ends = np.cumsum(n)
        return sums[ends] - sums[ends - n]

    def _lengths(self, words: np.ndarray) -> np.ndarray:
        return self._ends[words] - np.where(words > 0, self._ends[words - 1], 0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each."""
        words, n = self._numbers(texts)
        lengths = self._lengths(words)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(sums[-1]) + np.repeat(self._ends[words] - sums[1:], lengths)
        ends = np.cumsum(n)
        return self._ids[place], sums[ends] - sums[ends - n]


def tokenizer(path: str) -> WordTokenizer:
    """The worker's own copy, loaded once."""
    loaded = worker_tables("tokenizers")
    if path not in loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        loaded[path] = WordTokenizer(path)
    return loaded[path]
