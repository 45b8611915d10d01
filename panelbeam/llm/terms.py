"""Terms of whole texts, found and counted in numpy.

A term is a longest run of letters, other characters beyond ASCII and, if
wanted, digits. Only A-Z are put in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Documents and bytes of text that are counted together; a longer text is counted alone.
GROUP_DOCS, GROUP_BYTES = 4096, 16_000_000


def term_bytes(digits: bool) -> np.ndarray:
    """What each UTF-8 byte becomes in a term; 0 for those that separate terms."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    kept = np.zeros(256, bool)
    kept[128:] = kept[65:91] = kept[97:123] = True
    kept[48:58] = digits
    return np.where(kept, table, 0).astype(np.uint8)


class TermCounts(NamedTuple):
    """Terms of the texts from ``first`` up to ``last`` of a batch.

    ``docs``, ``ids`` and ``counts`` say how often the text at ``first + docs``
    holds the term at ``ids`` in ``terms``, ordered by text, once for each pair.
    """

    first: int
    last: int
    terms: pa.Array
    docs: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def run_sums(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct ``keys``, which are in order, and the sums of ``values`` for each."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return [keys[starts], *(np.add.reduceat(v, starts) if len(keys) else v for v in values)]


def count_terms(texts: pa.Array, table: np.ndarray) -> Iterator[TermCounts]:
    """Count the terms of each text; a null text has none."""
    texts = pa.array(texts).fill_null("").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + GROUP_DOCS, len(texts))
        raw = table[data[at[first] : at[last]]]
        bounds = at[first : last + 1] - at[first]
        inside = raw != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(raw)]
        begins[heads] = inside[heads]  # a term ends with its text
        per_doc = np.diff(np.searchsorted(np.flatnonzero(begins), bounds))
        letters = raw[inside]
        offsets = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        width = max(1, len(coded.dictionary))
        pairs = np.repeat(np.arange(last - first) * width, per_doc) + coded.indices.to_numpy()
        pairs.sort()
        pairs, counts = run_sums(pairs, np.ones(len(pairs), np.int64))
        yield TermCounts(first, last, coded.dictionary, pairs // width, pairs % width, counts)
        first = last
