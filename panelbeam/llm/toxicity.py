"""Toxicity scores that see through disguised spelling.

Writers hide insults by swapping letters for look-alike signs, by spacing words
out and by repeating letters. Every word that may be disguised becomes a lattice
of readings, each with a price, and the Viterbi path under a character language
model of the whole corpus restores the likeliest one. A logistic model then
scores the restored words by their beginnings, so inflected forms count too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.session import materialize

#: Letters that a sign can stand for.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: Prices, as negative natural logarithms, of a sign for a letter or a needless double letter, of a sign that means
#: itself, and of a space or longer repeat.
SWAP, LITERAL, NOISE = 2.0, 3.0, 1.0
#: The language model knows 26 letters and one symbol for all else, in runs of four.
SYMBOLS, ORDER = 27, 4
LETTERS = re.compile(r"[^\W\d_]+")
SPACED = re.compile(r"(?<!\S)[\w@$!|+€](?:\s+[\w@$!|+€]){2,}(?!\S)")
#: A sign, a separator inside the word or a repeated letter.
DISGUISED = re.compile(r"[0-9@$!|+€]|[^\W_][.*_-]+[^\W_]|([^\W\d_])\1")
#: Longest word that is taken for disguised; keys and hashes are longer.
LONGEST = 40
PREFIXES = range(3, 9)
#: Characters of words whose features a task remembers.
HELD_CHARS = 2_000_000
#: Tasks that share the labelled sample, whose size is bounded.
SAMPLE_TASKS = 32
#: One letter for all signs and letters that can be read alike; separators vanish.
ALIKE = str.maketrans({sign: letters[0] for sign, letters in SIGNS.items()} | {"l": "i"} | dict.fromkeys(" .*_-", ""))
REPEATED = re.compile(r"(.)\1+")
TO_SYMBOL = bytes((c - 96 if 97 <= c <= 122 else 0) for c in range(256))


def corpus_grams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``gram`` and ``n``: how often each run of four characters occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for text in batch.column(0):
                codes = np.frombuffer((text.as_py() or "").lower().encode("latin-1", "replace").translate(TO_SYMBOL), np.uint8)
                codes = np.concatenate([[0] * (ORDER - 1), codes, [0]]).astype(np.int32)
                grams = ((codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]) * SYMBOLS + codes[3:]
                if len(grams) > 20_000:
                    total += np.bincount(grams, minlength=len(total))
                else:
                    np.add.at(total, grams, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["gram", "n"])

    return docs.select(text_col).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def language_model(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probability of each symbol after each three, backed off to shorter runs."""
    table = np.zeros(SYMBOLS**ORDER)
    table[grams] = counts
    known = np.full(SYMBOLS, 1 / SYMBOLS)
    for k in range(1, ORDER + 1):
        part = table.reshape(-1, SYMBOLS**k).sum(0).reshape(-1, SYMBOLS)
        prior = np.tile(known.reshape(-1, SYMBOLS), (len(part) // len(known.reshape(-1, SYMBOLS)), 1))
        known = (part + 5 * prior) / (part.sum(1, keepdims=True) + 5)
    return np.log(known).astype(np.float32)


def _readings(word: str) -> list[list[tuple[str, float]]]:
    """The lattice: for each place of ``word`` its possible readings and their prices."""
    places = []
    for run in re.finditer(r"(.)\1*", word):
        sign, size = run[1], len(run[0])
        if sign in SIGNS:
            options = [(letter, SWAP) for letter in SIGNS[sign]] + [(sign, LITERAL)]
            places += [options] * min(size, 2) if size < 3 else [options]
        elif sign.isalpha():
            places.append([[(sign, 0.0)], [(sign * 2, 0.0), (sign, SWAP)], [(sign, NOISE), (sign * 2, NOISE)]][min(size, 3) - 1])
        else:
            places.append([("", NOISE), (" ", NOISE)] if sign in " .*_-" else [(run[0], 0.0)])
    return places


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest reading of ``word``, in lower case, by the Viterbi algorithm."""
    paths: dict[int, tuple[float, str]] = {0: (0.0, "")}
    contexts = SYMBOLS ** (ORDER - 1)
    for options in [*_readings(word), [("\n", 0.0)]]:
        after: dict[int, tuple[float, str]] = {}
        for state, (score, text) in paths.items():
            for letters, price in options:
                at, value = state, score - price
                for c in letters:
                    symbol = ord(c) - 96 if "a" <= c <= "z" else 0
                    value += model[at, symbol]
                    at = (at * SYMBOLS + symbol) % contexts
                if at not in after or value > after[at][0]:
                    after[at] = value, text + letters
        paths = after
    return max(paths.values())[1].rstrip("\n")


def _outline(word: str) -> str:
    """What all readings of ``word`` have in common."""
    return REPEATED.sub(r"\1", word.translate(ALIKE))


@dataclass
class ToxicityModel:
    """Language model, weight of each word beginning, and the bias of the score."""

    characters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0


class _Reader:
    """Finds the features of texts; remembers those of words it has seen."""

    def __init__(self, characters: np.ndarray, known: Iterable[str] | None = None):
        self.characters, self.known = characters, None if known is None else set(known)
        self.starts = {name[:3] for name in self.known or ()}
        self.outlines = {_outline(start.rstrip("$")) for start in self.starts}
        self.words: dict[str, tuple[str, ...]] = {}
        self.held = 0

    def _matters(self, word: str) -> bool:
        """Whether any reading of ``word`` can have a known feature; most have none and needn't be restored."""
        if self.known is None:
            return True
        outline = _outline(word)
        return any(outline[i : i + n] in self.outlines for i in range(len(outline)) for n in (1, 2, 3))

    def _features(self, word: str) -> tuple[str, ...]:
        if len(word) <= LONGEST and DISGUISED.search(word):
            if not self._matters(word):
                return ()
            word = restore(word, self.characters)
        found = []
        for letters in LETTERS.findall(word):
            if self.known is not None and (letters + "$")[:3] not in self.starts:
                continue
            found += dict.fromkeys([letters[:n] for n in PREFIXES if n <= len(letters)] + [letters + "$"])
        return tuple(found if self.known is None else filter(self.known.__contains__, found))

    def read(self, text: str | None) -> Counter:
        """How many words of ``text`` have each feature."""
        text = (text or "").lower()
        words = Counter(text.split())
        for span in SPACED.finditer(text):
            letters = " ".join(span[0].split())
            if self._matters(letters):
                words.update(restore(letters[i : i + 200], self.characters) for i in range(0, len(letters), 200))
        if self.held > HELD_CHARS:
            self.words.clear()
            self.held = 0
        total: Counter = Counter()
        for word, n in words.items():
            found = self.words.get(word)
            if found is None:
                found = self.words[word] = self._features(word)
                self.held += len(word)
            for name in found:
                total[name] += n
        return total


def fit_logistic(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a regularised logistic model of sparse examples."""
    w, bias = np.zeros(width), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, 401):
        z = np.bincount(rows, w[cols] * values, len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        grad = np.append(np.bincount(cols, error[rows] * values, width) + 0.1 * w, error.sum()) / max(1, len(labels))
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        step = 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    return w, float(bias)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 2_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id`` and ``toxic``, 0 or 1) and all texts of ``docs``.

    The language model counts every document. The classifier is fitted to at
    most ``max_rows`` labelled documents, drawn by a hash of their ids, and keeps
    the ``max_features`` word beginnings that tell the classes apart best. Rows
    with a null id or label are ignored; without labelled documents every text
    gets the same score, one half.
    """
    counted = corpus_grams(docs, text_col).toPandas()  # at most 27**4 rows
    characters = language_model(counted["gram"].to_numpy(np.int64), counted["n"].to_numpy())
    drawn = (
        labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # The drawn rows are two numbers each and bounded, so they are broadcast.
    sample = materialize(texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled")
    sample = sample.repartition(SAMPLE_TASKS)
    shared = docs.sparkSession.sparkContext.broadcast(characters)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = _Reader(shared.value), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*batch.columns):
                seen[toxic.as_py() == 1].update(reader.read(text.as_py()).keys())
        names = [n for n in seen[0] | seen[1]]
        columns = [pa.array(names, pa.string())] + [pa.array([s[n] for n in names], pa.int64()) for s in seen]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy(F.col("toxic") == 1).count().toDF("toxic", "count").collect()}
    if len(sizes) < 2:
        return ToxicityModel(characters)
    # How far a feature's share of each class lies from the other's, in standard errors.
    p, q = F.col("toxic") / sizes[True], F.col("clean") / sizes[False]
    spread = F.sqrt((p + 1 / sizes[True]) / sizes[True] + (q + 1 / sizes[False]) / sizes[False])
    known = [
        r["feature"]
        for r in sample.mapInArrow(tally, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 3").select("feature", ((p - q) / spread).alias("z"))
        .where("z > 3").orderBy(F.desc("z"), "feature").limit(max_features).collect()
    ]
    place = {name: i for i, name in enumerate(known)}

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(shared.value, place)
        for batch in batches:
            found = [reader.read(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([[place[n] for n in f] for f in found], pa.list_(pa.int32())),
                    pa.array([list(f.values()) for f in found], pa.list_(pa.int32())),
                    pa.array([int(t.as_py() == 1) for t in batch.column(1)], pa.int32()),
                ],
                names=["cols", "values", "toxic"],
            )

    data = sample.mapInArrow(examples, "cols array<int>, values array<int>, toxic int").toPandas()
    rows = np.repeat(np.arange(len(data)), data["cols"].map(len))
    join = lambda name: np.concatenate([np.zeros(0, np.int64), *data[name]]).astype(np.int64)
    weights, bias = fit_logistic(rows, join("cols"), np.log1p(join("values")), data["toxic"].to_numpy(), len(known))
    return ToxicityModel(characters, dict(zip(known, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity``, from 0 to 1.

    Reads whole texts and nothing else. A null text scores like an empty one,
    repeated rows score alike, and an existing column ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        reader = _Reader(model.characters, model.weights)
        for texts in batches:
            z = [model.bias + sum(model.weights[k] * np.log1p(n) for k, n in reader.read(t).items()) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))), dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text_col)))
