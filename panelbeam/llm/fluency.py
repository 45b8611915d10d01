"""Fluency of documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side, without
seeing the word itself; the sum of the log-probabilities of all words scores the
document. Words have numbers by frequency, and a number is predicted in two
halves, first its class and then its place in the class, which keeps the
probabilities exact and the work small. Words too rare for a number of their own
share one, and a model of spelling, which predicts each byte from the two before
it, tells them apart: a text of garbled words is unlikely by its letters. The
network is trained in numpy inside
Spark tasks: each task improves a copy on its part of the corpus, and the copies
are averaged, weighted by the words they saw.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.session import materialize

#: The vocabulary has SIDE squared numbers; 0 stands for words that are spelled out, 1 for the outside of a text.
SIDE, WIDTH, OFFSETS = 64, 16, (-2, -1, 1, 2)
BATCH, RATE = 512, 0.3
#: Parameters in a piece that is averaged by itself, and copies that are averaged together.
PIECE, FAN_IN = 1 << 14, 512
#: Ends a word and stands before it; no word holds a space.
SPACE = 32


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (lower case, split at white space) and ``n``, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def taken() -> pa.RecordBatch:
            columns = [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").lower().split())
            if len(seen) > 500_000:
                yield taken()
        yield taken()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of ``words`` and the space after each word, and the two bytes before as one number."""
    codes = np.frombuffer(f"  {' '.join(words)} ".encode(), np.uint8)
    before = codes[:-2].astype(np.int32) * 256 + codes[1:-1]
    before[codes[1:-1] == SPACE] = SPACE * 257  # a word doesn't depend on the spelling of the last
    return before, codes[2:]


class SpellingModel:
    """Log-probability of each byte after each two, backed off to shorter runs."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        pairs, at = np.unique(grams // 256, return_inverse=True)
        two, one = np.zeros((len(pairs), 256)), np.zeros((256, 256))
        two[at, grams % 256] = counts
        np.add.at(one, pairs % 256, two)
        known = (one.sum(0) + 1) / (one.sum() + 256)
        one = (one + 5 * known) / (one.sum(1, keepdims=True) + 5)
        two = (two + 5 * one[pairs % 256]) / (two.sum(1, keepdims=True) + 5)
        self.table = np.log(np.concatenate([one, two])).astype(np.float32)
        #: Row of each pair; those never seen have the row of their last byte.
        self.rows = np.tile(np.arange(256, dtype=np.int32), 256)
        self.rows[pairs] = 256 + np.arange(len(pairs))

    def log_likelihood(self, words: list[str]) -> float:
        """Sum over all ``words``."""
        if not words:
            return 0.0
        before, codes = _spelled(words)
        return float(self.table[self.rows[before], codes].sum(dtype=np.float64))


def learn_spelling(counts: DataFrame, numbered: Broadcast) -> SpellingModel:
    """The spelling of all words of ``word_counts`` that have no number, weighted by how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbered.value
        for batch in batches:
            rare = [(w, n) for w, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if w not in known]
            if not rare:
                continue
            words, times = zip(*rare)
            before, codes = _spelled(words)
            grams, at = np.unique(before * 256 + codes, return_inverse=True)
            total = np.zeros(len(grams), np.int64)
            np.add.at(total, at, np.repeat(times, [len(w.encode()) + 1 for w in words]))
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int32()), pa.array(total)], names=["gram", "n"])

    # Text in UTF-8 has few of the possible runs of three bytes.
    found = counts.mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    return SpellingModel(found["gram"].to_numpy(np.int64), found["n"].to_numpy())


class WindowNetwork:
    """Parameters in one array, and views of it."""

    SHAPES = (
        ("inputs", (len(OFFSETS), SIDE * SIDE, WIDTH)), ("bias", (WIDTH,)), ("classes", (WIDTH, SIDE)), ("class_bias", (SIDE,)),
        ("chosen", (SIDE, WIDTH)), ("places", (WIDTH, SIDE)), ("place_bias", (SIDE,)),
    )
    SIZE = sum(int(np.prod(s)) for _, s in SHAPES)

    def __init__(self, flat: np.ndarray | None = None):
        self.flat = np.random.default_rng(0).normal(0, 0.1, self.SIZE).astype(np.float32) if flat is None else flat
        at = 0
        for name, shape in self.SHAPES:
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + size].reshape(shape))
            at += size

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        # Scores are small; the bounds only rule out overflow and cost less than each row's maximum.
        np.clip(scores, -80, 80, out=scores)
        np.exp(scores, out=scores)
        scores /= (scores @ np.ones(SIDE, np.float32))[:, None]
        return scores

    def _forward(self, padded: np.ndarray, at: np.ndarray) -> tuple:
        """Hidden layer and the probabilities of both halves for the words at ``at``."""
        around = [padded.take(at + o) for o in OFFSETS]
        hidden = self.inputs[0].take(around[0], 0)
        for table, words in zip(self.inputs[1:], around[1:]):
            hidden += table.take(words, 0)
        hidden += self.bias
        np.tanh(hidden, out=hidden)
        second = hidden + self.chosen.take(padded.take(at) // SIDE, 0)
        return around, hidden, second, self._softmax(hidden @ self.classes + self.class_bias), self._softmax(second @ self.places + self.place_bias)

    def log_likelihood(self, padded: np.ndarray) -> np.ndarray:
        """Log-probability of each word but the two at either end, which pad the text."""
        out = []
        for start in range(2, len(padded) - 2, 1024):
            at = np.arange(start, min(start + 1024, len(padded) - 2))
            *_, first, second = self._forward(padded, at)
            rows = np.arange(len(at))
            out.append(np.log(first[rows, padded[at] // SIDE] + 1e-30) + np.log(second[rows, padded[at] % SIDE] + 1e-30))
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def learn(self, padded: np.ndarray, at: np.ndarray) -> None:
        """One gradient step on the words at ``at``."""
        around, hidden, second, first_p, second_p = self._forward(padded, at)
        rows, kind = np.arange(len(at)), padded[at] // SIDE
        first_p[rows, kind] -= 1
        second_p[rows, padded[at] % SIDE] -= 1
        down = second_p @ self.places.T
        back = (first_p @ self.classes.T + down) * (1 - hidden**2)
        rate, each = np.float32(RATE / len(at)), np.ones(len(at), np.float32)
        self.classes -= rate * (hidden.T @ first_p)
        self.class_bias -= rate * (each @ first_p)
        self.places -= rate * (second.T @ second_p)
        self.place_bias -= rate * (each @ second_p)
        self.bias -= rate * (each @ back)
        _take_off(self.chosen, kind, rate * down)
        # Rare words take larger steps, as few examples move them.
        for k, words in enumerate(around):
            _take_off(self.inputs[k], words, 8 * rate * back)


def number_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``numbers`` (the words of the whole text as 16-bit numbers) and ``spelling``.

    The commonest words of the corpus have numbers of their own; ``spelling`` is
    the log-probability of the letters of all others. The table is stored, as
    training and scoring both read it.
    """
    context = docs.sparkSession.sparkContext
    counts = materialize(word_counts(docs, text_col), "word-counts")
    common = counts.orderBy(F.desc("n"), "word").limit(SIDE * SIDE - 2)
    shared = context.broadcast({r["word"]: i + 2 for i, r in enumerate(common.collect())})
    letters = context.broadcast(learn_spelling(counts, shared))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, spelling = shared.value.get, letters.value
        for batch in batches:
            numbers, spelled = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").lower().split()
                found = [get(w, 0) for w in words]
                numbers.append(np.array(found, np.uint16).tobytes())
                spelled.append(spelling.log_likelihood([w for w, n in zip(words, found) if not n]))
            columns = [batch.column(0), pa.array(numbers, pa.binary()), pa.array(spelled, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "numbers", "spelling"])

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return materialize(texts.mapInArrow(number, "doc_id long, numbers binary, spelling double"), "word-numbers")


def _padded(numbers: pa.Array) -> list[np.ndarray]:
    """The words of each text, with the outside of the text on both ends."""
    return [np.pad(np.frombuffer(n.as_py(), np.uint16).astype(np.int32), 2, constant_values=1) for n in numbers]


def _take_off(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Subtract ``values`` from the given rows, repeats included; flat indices are the fast way."""
    places = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.subtract.at(table.reshape(-1), places.ravel(), values.ravel())


def _average(copies: DataFrame) -> DataFrame:
    """Weighted mean of each piece, first within groups of copies, then over them."""

    def mean(group: pa.Table) -> pa.Table:
        weights = group["words"].to_numpy()
        total = sum(w * np.frombuffer(v.as_py(), np.float32).astype(np.float64) for w, v in zip(weights, group["part"]))
        part = (total / max(1, weights.sum())).astype(np.float32).tobytes()
        return pa.table({"piece": group["piece"][:1], "copy": pa.array([0], pa.int64()), "words": [int(weights.sum())], "part": [part]})

    schema = "piece int, copy long, words long, part binary"
    grouped = copies.groupBy("piece", F.expr(f"copy div {FAN_IN}")).applyInArrow(mean, schema)
    return grouped.groupBy("piece").applyInArrow(mean, schema)


def train_fluency(numbered: DataFrame, rounds: int = 2, stride: int = 2) -> np.ndarray:
    """The network's parameters, learned from every word of ``number_words``.

    In each round the network learns to predict every ``stride``-th word, at
    another offset each time, with all words as context; with as many rounds as
    the stride, each word is learned once. Between rounds
    the driver holds one set of parameters, about one megabyte at any scale.
    """
    context, flat = numbered.sparkSession.sparkContext, WindowNetwork().flat
    for turn in range(rounds):
        shared = context.broadcast(flat)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            network, seen = WindowNetwork(shared.value.copy()), 0
            for batch in batches:
                texts = _padded(batch.column(0))
                if not texts:
                    continue
                stream = np.concatenate(texts)
                at = np.flatnonzero(stream != 1)[turn * stride // rounds :: stride]
                at = np.random.default_rng(turn).permutation(at)
                for start in range(0, len(at), BATCH):
                    network.learn(stream, at[start : start + BATCH])
                seen += len(at)
            copy = TaskContext.get().partitionId()
            parts = [network.flat[k : k + PIECE].tobytes() for k in range(0, network.SIZE, PIECE)]
            yield pa.RecordBatch.from_pylist(
                [{"piece": i, "copy": copy, "words": seen, "part": p} for i, p in enumerate(parts)],
                schema=pa.schema([("piece", pa.int32()), ("copy", pa.int64()), ("words", pa.int64()), ("part", pa.binary())]),
            )

        copies = numbered.select("numbers").mapInArrow(learn, "piece int, copy long, words long, part binary")
        pieces = _average(copies.where("words > 0")).orderBy("piece").collect()
        if pieces:
            flat = np.frombuffer(b"".join(bytes(p["part"]) for p in pieces), np.float32)
    return flat


def score_fluency(numbered: DataFrame, flat: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` for every row of ``number_words``.

    The first sums the log-probability of each word of the whole text given its
    neighbours, in natural logarithms, with the spelling of rare words; the mean divides it by the words, so that
    texts of any length compare. Null and empty texts have no words, sum 0 and a
    null mean. Repeated rows score alike; an empty table gives no rows, and
    other columns are ignored.
    """
    shared = numbered.sparkSession.sparkContext.broadcast(flat)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shared.value)
        for batch in batches:
            texts = _padded(batch.column(1))
            sizes = np.array([len(t) - 4 for t in texts], np.int64)
            # Texts are scored together; the two numbers at each end keep them apart.
            each = np.concatenate([np.zeros(2), network.log_likelihood(np.concatenate(texts)), np.zeros(2)]) if texts else np.zeros(0)
            running = np.concatenate([[0.0], np.cumsum(each)])
            starts = np.cumsum(sizes + 4) - sizes - 2
            total = running[starts + sizes] - running[starts] + batch.column(2).to_numpy()
            mean = pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(total), mean],
                names=["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"],
            )

    schema = "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double"
    return numbered.mapInArrow(score, schema)
