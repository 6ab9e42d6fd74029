"""A hidden Markov language model over the words of whole texts.

Words fall into SYMBOLS classes by hash; the latent states emit classes, and a
word has its share of its class's training count.  Emissions are kept as ratios
to the class's share of all tokens.  A text's probability is then its base
probability, from word counts alone, times the likelihood of these ratios under
the chain of states.

Baum-Welch steps run over all training texts at once: every task sums the
expected counts of its texts, Spark adds them up, and the new model, whose size
is fixed, goes out to the tasks.  Word counts grow with the corpus and stay in a
table; only the KNOWN_WORDS most frequent ones are sent to tasks, and the other
words of the texts are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, stored, text_slices
from cohortlens.llm.word_hash import word_hashes

STATES = 8
SYMBOL_BITS = 16
SYMBOLS = 1 << SYMBOL_BITS
#: Frequent words whose counts every task holds: 12 bytes each.
KNOWN_WORDS = 1 << 18
#: Training reads texts in pieces of so many words; later pieces of a text have a start distribution of their own.
PIECE = 64
#: First steps on about so many texts, then steps on all training texts.
WARM_TEXTS, WARM_STEPS, STEPS = 4_000, 12, 2
#: Added to a state's counts, spread as the classes are over all tokens.
PRIOR = 20_000.0
#: The end of a text, counted as a word.
END = np.uint64(0x5D1E0FE4D0F7EC57)


def held_out() -> Column:
    """Documents that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, END after each text, and tokens per text."""
    words, counts = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(counts), END) if len(texts) else words
    return tokens, counts + 1


def _symbols(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SYMBOL_BITS)).astype(np.int64)


@dataclass
class HiddenMarkovModel:
    """``start`` (2 x states): first word of a text, and of a later training
    piece; ``move`` (states x states); ``ratio`` (classes x states): how much
    likelier a state emits a class than a token is of that class."""

    start: np.ndarray
    move: np.ndarray
    ratio: np.ndarray

    @classmethod
    def first(cls, states: int = STATES) -> "HiddenMarkovModel":
        """States that tend to stay, with slightly different emissions."""
        stay = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        ratio = np.exp(0.5 * np.random.default_rng(11).standard_normal((SYMBOLS, states)))
        return cls(np.full((2, states), 1 / states), stay, ratio)

    def log_ratio(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the ratios' likelihood per text, by the scaled forward recursion.

        All pieces of all texts advance together.  As the state before a piece
        isn't known yet, each piece is carried forward from every state; chaining
        the results gives the exact likelihood of texts of any length."""
        k = len(self.move)
        of, length, begin, first = _pieces(counts)
        order = np.argsort(-length, kind="stable")
        active = _active(length)
        at, opens = begin[order], first[order]
        ways = np.broadcast_to(np.eye(k), (len(of), k, k)).copy()
        scale = np.zeros(len(of))
        for t, n in enumerate(active):
            seen = self.ratio[symbols[at[:n] + t]]
            step = (ways[:n].reshape(-1, k) @ self.move).reshape(n, k, k)
            if t == 0:
                step[opens[:n]] = self.start[0]
            np.multiply(step, seen[:, None, :], out=ways[:n])
            if t % 8 == 7 or t == len(active) - 1:
                top = ways.max(axis=(1, 2))
                ways /= top[:, None, None]
                scale += np.log10(top)
        back = np.empty(len(of), np.int64)
        back[order] = np.arange(len(of))
        # Chain the pieces of each text, the j-th ones of all texts at once.
        pieces = np.bincount(of, minlength=len(counts))
        longest = np.argsort(-pieces, kind="stable")
        head = np.concatenate([[0], np.cumsum(pieces)[:-1]]) if len(pieces) else pieces
        state, total = np.full((len(counts), k), 1 / k), np.bincount(of, scale[back], len(counts))
        for j, n in enumerate(_active(pieces)):
            some = longest[:n]
            state[some] = np.einsum("ns,nst->nt", state[some], ways[back[head[some] + j]])
            size = state[some].sum(axis=1)
            state[some] /= size[:, None]
            total[some] += np.log10(size)
        return total

    def expected(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of starts, moves and emissions in the given texts
        (the forward-backward pass of Baum-Welch)."""
        k = len(self.move)
        _, length, begin, first = _pieces(counts)
        order = np.argsort(-length, kind="stable")
        at, later, active = begin[order], 1 - first[order].astype(np.int64), _active(length)
        starts, moves, emitted = np.zeros((2, k)), np.zeros((k, k)), np.zeros((SYMBOLS, k))
        forward, seen, size = [], [], []
        for t, n in enumerate(active):
            seen.append(self.ratio[symbols[at[:n] + t]])
            now = seen[t] * (self.start[later] if t == 0 else forward[-1][:n] @ self.move)
            size.append(now.sum(axis=1, keepdims=True))
            forward.append(now / size[t])
        share = [None] * len(active)
        backward = np.ones((0, k))
        for t in range(len(active) - 1, -1, -1):
            here = np.ones((active[t], k))
            if len(backward):
                ahead = backward * seen[t + 1] / size[t + 1]
                moves += forward[t][:len(ahead)].T @ ahead
                here[:len(ahead)] = ahead @ self.move.T
            backward = here
            share[t] = forward[t] * here
        if active:
            for kind in (0, 1):
                starts[kind] = share[0][later == kind].sum(axis=0)
            flat = np.concatenate([symbols[at[:n] + t] for t, n in enumerate(active)])
            weights = np.concatenate(share)
            for s in range(k):
                emitted[:, s] = np.bincount(flat, weights[:, s], SYMBOLS)
        return starts, moves * self.move, emitted

    def improved(self, starts: np.ndarray, moves: np.ndarray, emitted: np.ndarray, common: np.ndarray) -> "HiddenMarkovModel":
        """The model that the expected counts give; ``common`` is each class's share of all tokens."""
        def rows(x: np.ndarray) -> np.ndarray:
            return (x + 1) / (x + 1).sum(axis=1, keepdims=True)

        emission = (emitted + PRIOR * common[:, None]) / (emitted.sum(axis=0) + PRIOR)
        return HiddenMarkovModel(rows(starts), rows(moves), emission / common[:, None])


def _active(lengths: np.ndarray) -> list[int]:
    """How many of the lengths exceed 0, 1, 2, ..."""
    if not len(lengths):
        return []
    return (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()


def _pieces(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts in pieces of at most PIECE tokens: text, length and first token of
    each piece, and whether it opens its text."""
    n = -(-counts // PIECE)
    of = np.repeat(np.arange(len(counts)), n)
    place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    begin = np.repeat(np.cumsum(counts) - counts, n) + place * PIECE
    return of, np.minimum(counts[of] - place * PIECE, PIECE), begin, place == 0


def _bytes(part: pa.RecordBatch) -> list[bytes]:
    return [b"" if x is None else x for x in part.column("text").cast(pa.binary()).to_pylist()]


def _columns(symbol: int, counts: np.ndarray) -> pa.RecordBatch:
    """Expected counts as rows: one per class, or per start and move numbered from ``symbol``."""
    some = np.flatnonzero(counts.any(axis=1))
    return pa.RecordBatch.from_arrays(
        [pa.array(some + symbol), *[pa.array(c) for c in counts[some].T]],
        ["symbol", *[f"s{i}" for i in range(counts.shape[1])]])


def count_words(docs: DataFrame) -> DataFrame:
    """Stored counts of all tokens of ``docs``: ``word`` (a hash) and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, n = np.unique(token_hashes(_bytes(part))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return stored(docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word_counts")


def _class_shares(words: DataFrame) -> np.ndarray:
    """Each class's share of all tokens, of which half a token stands for unseen words in any class."""
    symbol = F.shiftrightunsigned("word", 64 - SYMBOL_BITS).alias("symbol")
    found = words.groupBy(symbol).agg((F.sum("n") + F.lit(0.5) * F.count(F.lit(1))).alias("n")).toArrow()  # SYMBOLS rows
    share = np.full(SYMBOLS, 0.5 / SYMBOLS)
    share[found["symbol"].to_numpy()] += found["n"].to_numpy().astype(float)
    return share / share.sum()


def _improve(model: HiddenMarkovModel, sequences: DataFrame, common: np.ndarray) -> HiddenMarkovModel:
    """One Baum-Welch step over ``sequences``."""
    k = len(model.move)
    shared = sequences.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((2, k)), np.zeros((k, k)), np.zeros((SYMBOLS, k))]
        for batch in batches:
            for part in text_slices(batch, "symbols"):
                texts = [np.frombuffer(x, "<u2") for x in part.column("symbols").to_pylist()]
                found = shared.value.expected(np.concatenate(texts).astype(np.int64), np.array([len(x) for x in texts]))
                for t, f in zip(total, found):
                    t += f
        for symbol, counts in zip((SYMBOLS, SYMBOLS + 2, 0), total):
            yield _columns(symbol, counts)

    names = [f"s{i}" for i in range(k)]
    rows = sequences.select("symbols").mapInArrow(run, "symbol long, " + ", ".join(f"{n} double" for n in names))
    # At most SYMBOLS + 2 + k rows reach the driver.
    found = rows.groupBy("symbol").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    counts, symbols = np.zeros((SYMBOLS + 2 + k, k)), found["symbol"].to_numpy()
    for i, name in enumerate(names):
        counts[symbols, i] = found[name].to_numpy()
    shared.unpersist()
    return model.improved(counts[SYMBOLS:SYMBOLS + 2], counts[SYMBOLS + 2:], counts[:SYMBOLS], common)


def train_language_model(docs: DataFrame, words: DataFrame) -> HiddenMarkovModel:
    """Baum-Welch over all texts of ``docs``, whose counts are ``words``.  The
    first steps read WARM_TEXTS of them, to start from sensible states; the last
    STEPS read all.  Without texts, no state prefers any word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                tokens, counts = token_hashes(_bytes(part))
                texts = np.split(_symbols(tokens).astype("<u2"), np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t.tobytes() for t in texts], pa.binary()), part.column("part")], ["symbols", "part"])

    part = F.rand(5).alias("part")
    sequences = stored(docs.select("text", part).mapInArrow(run, "symbols binary, part double"), "word_classes")
    common, texts = _class_shares(words), max(sequences.count(), 1)
    warm = stored(sequences.where(F.col("part") < WARM_TEXTS / texts), "first_word_classes").coalesce(8)
    model = HiddenMarkovModel.first()
    for _ in range(WARM_STEPS):
        model = _improve(model, warm, common)
    for _ in range(STEPS):
        model = _improve(model, sequences, common)
    return model


def score_texts(docs: DataFrame, words: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """All rows of ``docs`` (``doc_id``, ``text``) with ``n_tokens``, ``n_known``
    (tokens found in ``words``), ``train_tokens``, ``base_score`` from word counts
    alone, and ``score``, both log10 probabilities of the whole text.

    A null text counts as empty; repeated rows and rows without an id are scored
    like others; without training words every word is equally unlikely."""
    spark = docs.sparkSession
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, distinct = size["n"], size["v"]
    known = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    word, n = (known[c].to_numpy() for c in ("word", "n"))
    order = np.argsort(word.view(np.uint64))
    frequent = word.view(np.uint64)[order], n[order]
    shared = spark.sparkContext.broadcast((model, *frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, word, n = shared.value
        for batch in batches:
            for part in text_slices(batch):
                tokens, counts = token_hashes(_bytes(part))
                owner = np.repeat(np.arange(len(counts)), counts)
                at = np.minimum(np.searchsorted(word, tokens), max(len(word) - 1, 0))
                found = word[at] == tokens if len(word) else np.zeros(len(tokens), bool)
                log_counts = np.bincount(owner[found], np.log10(n[at[found]] + 0.5), len(counts))
                rest = tokens[~found].view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=len(counts)))])
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("doc_id"), pa.array(counts),
                    pa.array(np.bincount(owner[found], minlength=len(counts))), pa.array(log_counts.astype(float)),
                    pa.array(model.log_ratio(_symbols(tokens), counts)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(rest))],
                    ["row", "doc_id", "n_tokens", "n_known", "log_counts", "gain", "rest"])

    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, log_counts double, gain double, rest array<long>"),
        "text_scores")
    # The rarer words: first once per text, then joined with their counts.
    rare = texts.select("row", F.explode("rest").alias("word")).groupBy("word", "row").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_counts"))
    base = (F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
            - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1))))
    return texts.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    training = docs.where(~held_out())
    words = count_words(training)
    scored = score_texts(docs, words, train_language_model(training, words))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
