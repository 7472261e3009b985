"""Hidden Markov language model: how likely is a text?

Each word is emitted by one of a few hidden states, which follow each other as a
Markov chain; a text ends with an end token. Baum-Welch trains the states: every
pass, the tasks compute expected counts for their texts, Spark adds them up, and
the sums are the next model. A scaled forward recursion then gives the exact
log-likelihood of a whole text, whatever its length.

The states emit the most frequent words one by one and all others as one class.
Within that class a word has its smoothed share of the training counts, and one
unseen word has the share of a count of 0, so the probabilities of all texts sum
to 1. Word counts cover the whole training corpus and stay in Spark: the bounded
set of frequent words is sent to the executors, all rarer words are joined.

Words are runs of non-white-space, A-Z in lower case. A null or empty text is
the end token alone. Repeated rows are scored alike and count each in training;
without training texts every word is unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.llm.text import END, slices, words_of
from fiscal_lens.session import materialize

STATES = 16
# Words that the states emit one by one, and words whose counts every task holds.
MODEL_WORDS, FREQUENT_WORDS = 8192, 131_072
# Training reads texts in stretches of this many words.
STRETCH = 256
# Passes over the corpus; before them, passes over a few texts that only set the starting point.
PASSES, START_PASSES, START_TEXTS, START_BYTES = 2, 20, 1500, 8_000
# Weight of the overall word shares in each state, in words.
PRIOR = 50.0
# Class 0 are all rare words.
RARE_CLASS, END_CLASS = 0, 1


@dataclass
class HiddenMarkov:
    start: np.ndarray  # states at the beginning of a text
    usual: np.ndarray  # states anywhere
    move: np.ndarray  # from state (row) to state
    emit: np.ndarray  # one row per word class, one column per state

    @classmethod
    def first_guess(cls, shares: np.ndarray, states: int) -> HiddenMarkov:
        """Every state emits all classes by their overall shares, a little apart."""
        noise = np.random.default_rng(3)
        emit = shares[:, None] * noise.uniform(0.5, 1.5, (len(shares), states))
        move = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
        even = np.full(states, 1 / states)
        return cls(even, even, move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, shares: np.ndarray, states: int) -> HiddenMarkov:
        """The model that makes the expected counts (in the layout of ``expected``) likeliest."""
        start, move, emit = np.split(np.maximum(counts, 0), [states, states + states * states])
        start, move, emit = start + 1e-3, move.reshape(states, states) + 1e-3, emit.reshape(-1, states)
        usual = emit.sum(axis=0) + 1e-3
        emit = emit + PRIOR * shares[:, None]
        return cls(start / start.sum(), usual / usual.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def forward(self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: np.ndarray, keep: bool = False):
        """Scaled forward recursion over many sequences at once, longest first.

        Returns the natural log-likelihoods and, if asked, per step the state
        weights and scales.
        """
        move, emit = self.move.astype(np.float32), self.emit.astype(np.float32)
        logs, steps = np.zeros(len(sizes)), []
        state = np.where(first[:, None], self.start, self.usual).astype(np.float32)
        open_at = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
        for t, n in enumerate(open_at.tolist()):
            state = (state[:n] @ move if t else state[:n]) * emit[classes[starts[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:n] += np.log(scale)
            if keep:
                steps.append((state, scale))
        return logs, steps

    def expected(self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Baum-Welch: expected counts of starts, moves and emissions, in one vector."""
        n_classes, states = self.emit.shape
        move, emit = self.move.astype(np.float32), self.emit.astype(np.float32)
        _, steps = self.forward(classes, starts, sizes, first, keep=True)
        moves, seen, weights = np.zeros((states, states)), [], []
        later = np.ones((0, states), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            state, scale = steps[t]
            n = len(state)
            later = np.concatenate([later, np.ones((n - len(later), states), np.float32)])
            at = classes[starts[:n] + t]
            seen.append(at)
            weights.append(state * later)
            if t:
                here = emit[at] * later / scale[:, None]
                moves += steps[t - 1][0][:n].T @ here
                later = here @ move.T
        starting = weights[-1][first].sum(axis=0) if weights else np.zeros(states)
        seen = np.concatenate(seen) if seen else np.zeros(0, np.int64)
        weights = np.concatenate(weights) if weights else np.zeros((0, states))
        emitted = np.stack([np.bincount(seen, weights[:, s], n_classes) for s in range(states)], axis=1)
        return np.concatenate([starting, (moves * self.move).ravel(), emitted.ravel()])


def longest_first(sizes: np.ndarray) -> np.ndarray:
    return np.argsort(-sizes, kind="stable")


def stretches(sizes: np.ndarray, length: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid end to end, cut into stretches: where each starts, its size, and
    whether it begins a text; longest first."""
    n = -(-sizes // length)
    text = np.repeat(np.arange(len(sizes)), n)
    part = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    starts = (np.cumsum(sizes) - sizes)[text] + part * length
    sizes = np.minimum(sizes[text] - part * length, length)
    order = longest_first(sizes)
    return starts[order], sizes[order], part[order] == 0


def numbers_of(words: pa.Array, listed: pa.Array) -> np.ndarray:
    """The place of each word in a list, from 1; 0 if it is not listed."""
    return pc.fill_null(pc.index_in(words, value_set=listed), -1).to_numpy(zero_copy_only=False) + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n over all texts; the end token counts as the empty word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, n = pc.value_counts(words_of(batch.column(0))[0]).flatten()
            yield pa.RecordBatch.from_arrays([words, n], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(most + 1).collect()
    total, least = 0, by_count[0].n + 1 if by_count else 1
    for row in by_count:
        total += row.words
        if total > most:
            break
        least = row.n
    return least


@dataclass
class LanguageModel:
    chain: HiddenMarkov
    words: pa.Array  # frequent words, numbered from 1
    counts: np.ndarray  # training count by number
    classes: np.ndarray  # model class by number
    train_tokens: int
    train_words: int
    rare_tokens: int
    rare_words: int


def fit_language_model(docs: DataFrame, counts: DataFrame, states: int = STATES, passes: int = PASSES) -> LanguageModel:
    """Train on all docs; ``counts`` are their stored word_counts."""
    spark = docs.sparkSession
    n_tokens, n_words = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    frequent = counts.where(F.col("n") >= _least_count(counts, FREQUENT_WORDS)).collect()
    frequent = sorted(((r.n, r.word) for r in frequent), key=lambda r: (-r[0], r[1]))
    own_class = [w for _, w in frequent if w != END][:MODEL_WORDS]
    class_of = {END: END_CLASS} | {w: k for k, w in enumerate(own_class, 2)}
    listed = pa.array([w for _, w in frequent], pa.string())
    by_number = np.array([0] + [n for n, _ in frequent], np.int64)
    classes = np.array([RARE_CLASS] + [class_of.get(w, RARE_CLASS) for _, w in frequent], np.int16)

    shares = np.bincount(classes, by_number, len(own_class) + 2)
    single = int((classes != RARE_CLASS).sum())
    rare_tokens, rare_words = int(n_tokens - shares[1:].sum()), n_words - single
    shares[RARE_CLASS] = rare_tokens
    shares = (shares + 1) / (shares + 1).sum()
    model = LanguageModel(
        HiddenMarkov.first_guess(shares, states), listed, by_number, classes, n_tokens, n_words, rare_tokens, rare_words
    )

    # Every text as the classes of its words, computed once for all passes.
    known = spark.sparkContext.broadcast((listed, classes))

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, classes = known.value
        for batch in slices(batches):
            words, sizes = words_of(batch.column(0))
            ends = np.concatenate(([0], np.cumsum(sizes))) * classes.itemsize
            data = pa.py_buffer(classes[numbers_of(words, listed)].tobytes())
            rows = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), data])
            yield pa.RecordBatch.from_arrays([rows], ["classes"])

    texts = materialize(docs.select("text").mapInArrow(classified, "classes binary"))

    # The starting point: a few texts, which also tell the states apart.
    few = texts.where(F.length("classes") <= START_BYTES).orderBy(F.xxhash64("classes")).limit(START_TEXTS).toArrow()
    for _ in range(START_PASSES if few.num_rows else 0):
        found, sizes = _sequences(few["classes"].combine_chunks())
        model.chain = HiddenMarkov.from_counts(model.chain.expected(found, *stretches(sizes)), shares, states)

    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model.chain)

        def expected(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(0)
            for batch in slices(batches, 2 << 20):
                found, sizes = _sequences(batch.column(0))
                counts = shared.value.expected(found, *stretches(sizes))
                total = total + counts if len(total) else counts
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(total[cells])], ["cell", "n"])

        table = texts.mapInArrow(expected, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(states + states * states + len(shares) * states)
        total[table["cell"].to_numpy()] = table["n"].to_numpy()
        model.chain = HiddenMarkov.from_counts(total, shares, states)
        shared.unpersist()
    return model


def _sequences(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stored word classes end to end, and their number per text."""
    sizes = pc.binary_length(rows).to_numpy(zero_copy_only=False).astype(np.int64) // 2
    return np.frombuffer(b"".join(rows.to_pylist()), np.int16), sizes


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """docs without their text, plus n_tokens, n_known, train_tokens, base_score and score (log10 of
    the probability under smoothed word counts and under the model)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    docs = docs.drop(*added, "_row", "_rare").withColumn("_row", F.monotonically_increasing_id())
    at = docs.columns.index("text")
    others = [k for k in range(len(docs.columns)) if k != at]
    base_total = model.train_tokens + model.train_words + 1
    rare_total = model.rare_tokens + model.rare_words + 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        seen_log = np.log10(m.counts + 1.0)
        # Words without a class of their own also have their share of the rare class.
        base_part = seen_log - np.log10(base_total)
        rare_part = np.where(m.classes == RARE_CLASS, seen_log - np.log10(rare_total), 0.0)
        for batch in slices(batches):
            words, sizes = words_of(batch.column(at))
            found = numbers_of(words, m.words)
            starts = np.cumsum(sizes) - sizes
            order = longest_first(sizes)
            logs = np.zeros(len(sizes))
            logs[order] = m.chain.forward(m.classes[found], starts[order], sizes[order], np.ones(len(sizes), bool))[0]
            unlisted = np.flatnonzero(found == 0)
            offsets = np.concatenate((np.searchsorted(unlisted, starts), [len(unlisted)]))
            rare = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.take(pa.array(unlisted)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in others]
                + [
                    pa.array(sizes, pa.int64()),
                    pa.array(sizes - np.diff(offsets), pa.int64()),
                    pa.array(np.add.reduceat(base_part[found], starts)),
                    pa.array(logs / np.log(10) + np.add.reduceat(rare_part[found], starts)),
                    rare,
                ],
                names=[batch.schema.names[k] for k in others] + ["n_tokens", "n_known", "base_score", "score", "_rare"],
            )

    schema = docs.drop("text").schema
    kept = schema.names[:]
    schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    partly = materialize(docs.mapInArrow(scored, schema.add("_rare", T.ArrayType(T.StringType()))))
    # What all unlisted words add, counted from 0 above, for those that training has seen.
    seen = (
        partly.select("_row", F.explode("_rare").alias("word"))
        .join(counts, "word")
        .groupBy("_row")
        .agg(F.count(F.lit(1)).alias("_seen"), F.sum(F.log10(F.col("n") + 1.0)).alias("_more"))
    )
    more = F.coalesce("_more", F.lit(0.0))
    return partly.drop("_rare").join(seen, "_row", "left").select(
        *[f"`{c}`" for c in kept if c != "_row"],
        "n_tokens",
        (F.col("n_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether training leaves a document out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_likelihoods(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and score every one."""
    docs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    train = docs.where(~F.col("held_out"))
    counts = materialize(word_counts(train))
    return score_texts(docs, fit_language_model(train, counts), counts)
