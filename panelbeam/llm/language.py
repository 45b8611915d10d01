"""The language of texts by cross-parsing.

A text is cut into phrases, each the longest start of the rest that occurs in a
language's sample. Text in that language needs few phrases. A suffix automaton
of the sample finds them in one pass, and many stretches of text walk through
it in step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The language of texts without letters.
UNKNOWN = "und"
#: Symbols of the automata: 0 ends a stretch, 1 is all but letters, the rest are letters.
SYMBOLS = 64
#: Symbols of a stretch, characters that are parsed together, and characters that are turned into symbols at a time.
STRETCH, TOGETHER, PIECE = 256, 4_000_000, 1 << 20

#: Parts of a language's rows from which samples are drawn at first.
PARTS = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Alphabet:
    """Turns text into symbols: common letters have their own, others share the last ones."""

    def __init__(self, sample: str):
        codes = np.frombuffer(sample.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        found, counts = np.unique(codes[_letters()[codes]], return_counts=True)
        common = found[np.argsort(-counts, kind="stable")][: SYMBOLS * 3 // 4]
        places = np.arange(0x110000) % (SYMBOLS - 2 - len(common)) + 2 + len(common)
        places[common] = np.arange(len(common)) + 2
        self.table = np.where(_letters(), places, 1).astype(np.uint8)

    def symbols(self, text: str) -> np.ndarray:
        """The symbols of ``text`` in lower case; all between two letters is one symbol."""
        parts = (text[at : at + PIECE].lower().encode("utf-32-le", "surrogatepass") for at in range(0, len(text) or 1, PIECE))
        found = np.concatenate([self.table[np.frombuffer(part, "<u4")] for part in parts])
        return found[np.append(True, (found[1:] != 1) | (found[:-1] != 1))[: len(found)]]


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Next state for each state and symbol, -1 where the longer run doesn't occur; state 0 is the start."""
    after: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in symbols.tolist():
        new, at = len(after), last
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in after[at]:
            after[at][c] = new
            at = link[at]
        if at >= 0:
            old = after[at][c]
            if length[at] + 1 < length[old]:
                copy = len(after)
                after.append(dict(after[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                while at >= 0 and after[at].get(c) == old:
                    after[at][c] = copy
                    at = link[at]
                link[old], old = copy, copy
            link[new] = old
        last = new
    table = np.full((len(after), SYMBOLS), -1, np.int32)
    for state, steps in enumerate(after):
        table[state, list(steps)] = list(steps.values())
    return table


class CrossParser:
    """Counts the phrases of texts by the sample of one language."""

    def __init__(self, sample: np.ndarray):
        table = suffix_automaton(sample)
        # Steps that begin a phrase are stored as -1 - state: those from the start, and those where no longer run occurs.
        begun = -1 - np.maximum(table[0], 0)
        table = np.where(table < 0, begun, table)
        table[0] = begun
        table[:, 0] = 0
        self.steps = table.ravel()
        self.bits = np.log2(len(sample) + 2)

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """The phrases in each column of ``stretches``."""
        states, found = np.zeros(stretches.shape[1], np.int32), np.zeros(stretches.shape[1], np.int32)
        for symbols in stretches:
            states = self.steps[states * SYMBOLS + symbols]
            begun = states >> 31  # -1 where a phrase begins, else 0
            found -= begun
            states ^= begun
        return found


class LanguageModel:
    """Parsers for the languages of labelled sample texts."""

    def __init__(self, samples: dict[str, list[str]]):
        self.names = sorted(samples)
        self.alphabet = Alphabet(" ".join(t for name in self.names for t in samples[name]))
        join = lambda texts: np.concatenate([np.append(self.alphabet.symbols(t), 0) for t in texts]).astype(np.uint8)
        self.parsers = [CrossParser(join(samples[name])) for name in self.names]

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text by each language, times the bits that name a phrase; and whether it has letters."""
        parts = [self.alphabet.symbols(t) for t in texts]
        counts = np.array([-(-len(p) // STRETCH) for p in parts])
        stretches = np.zeros((counts.sum(), STRETCH), np.uint8)
        for at, part in zip(np.cumsum(counts) - counts, parts):
            stretches[at:].reshape(-1)[: len(part)] = part
        stretches, owner = np.ascontiguousarray(stretches.T), np.repeat(np.arange(len(texts)), counts)
        phrases = [np.bincount(owner, p.phrases(stretches), len(texts)) * p.bits for p in self.parsers]
        return np.array(phrases).reshape(len(self.parsers), len(texts)), np.array([(p > 1).any() for p in parts], bool)

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text and how clearly it wins."""
        if not self.names:
            return [(UNKNOWN, 0.0)] * len(texts)
        ends, found = np.cumsum([0, *map(len, texts)]), []
        while len(found) < len(texts):
            last = int(np.searchsorted(ends, ends[len(found)] + TOGETHER, "right")) - 1
            costs, lettered = self.costs(texts[len(found) : max(last, len(found) + 1)])
            for own, known in zip(costs.T, lettered):
                best, second = np.sort(np.append(own, np.inf))[:2]
                found.append((self.names[own.argmin()], 1 - best / second) if known else (UNKNOWN, 0.0))
        return found


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, tuple[str, ...]], ...]) -> LanguageModel:
    """One model for each Python worker, kept between tasks."""
    return LanguageModel({name: list(texts) for name, texts in samples})


def sample_languages(docs: DataFrame, excerpts: int = 256, chars: int = 512) -> dict[str, list[str]]:
    """For each ``lang``, up to ``excerpts`` different pieces of ``text``, each of up to ``chars`` characters.

    Rows are drawn by a hash of their text, and the place of the piece too, so
    the sample is the same for any order of rows. Rows without text or language
    are ignored.
    """
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    pieces = docs.where("lang is not null and text is not null").select("lang", draw.alias("draw"), F.substring("text", start, F.lit(chars)).alias("piece"))
    pieces = pieces.where(F.regexp_like("piece", F.lit(r"\p{L}"))).groupBy("lang", "draw").agg(F.min("piece").alias("piece"))
    for parts in (PARTS, 1):  # the first pass leaves few rows of a very common language to the second
        place = F.row_number().over(Window.partitionBy("lang", F.col("draw") % parts).orderBy("draw"))
        pieces = pieces.withColumn("n", place).where(F.col("n") <= excerpts).drop("n")
    samples: dict[str, list[str]] = {}
    for row in pieces.orderBy("lang", "draw").collect():
        samples.setdefault(row["lang"], []).append(row["piece"])
    return samples


def identify_languages(docs: DataFrame, samples: dict[str, list[str]], text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score``.

    The language with the fewest phrases wins, each counted with the bits that
    name a phrase in its sample; ties go to the first name. The score is 0 where
    the second-best language fits as well and nears 1 the worse it fits. A text
    that is null or has no letter is ``und`` with score 0, as is every text when
    there are no samples. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple((name, tuple(texts)) for name, texts in samples.items()))

    @F.pandas_udf("lang_pred string, lang_score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(shared.value)
        for texts in batches:
            yield pd.DataFrame(model.identify(texts.fillna("").tolist()), columns=["lang_pred", "lang_score"])

    found = identify(F.col(text_col))
    return docs.withColumns({name: found[name] for name in ("lang_pred", "lang_score")})
