"""Exact tokenizer ids at word-cache speed."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

#: Characters of distinct words that one worker remembers, about 80 MB with their ids.
CACHE_CHARS = 4_000_000
#: Characters of text that are looked up together, and new words that are encoded together.
GROUP_CHARS, NEW_WORDS = 2_000_000, 8192
#: Kinds of bytes, and the kind of each one.
BLANK, LETTER, SIGN, OTHER = range(4)
_KINDS = bytes(BLANK if c in b" \n" else OTHER if c > 127 else LETTER if chr(c).isalpha() else SIGN for c in range(256))


class WordTokenizer:
    """Ids of whole texts from a ``tokenizers`` file that ignores case and white space and marks the ends of words.

    The tokens of such a tokenizer span neither white space nor a change from
    letters to signs. So a text is cut there, and every distinct piece, with A-Z
    in lower case, is encoded once and remembered. The result equals encoding
    the whole text with ``add_special_tokens=False``.
    """

    def __init__(self, path: str, cache_chars: int = CACHE_CHARS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size()
        # Runs of a-z need no preparation and are encoded together, which takes half the time.
        plain = json.loads(self.tokenizer.to_str())
        suffix = plain["model"]["end_of_word_suffix"]
        self._plain = Tokenizer.from_str(json.dumps(plain | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))
        self._ends_word = np.zeros(self.vocab_size, bool)
        self._ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._special = [re.compile(re.escape(t.content.encode())) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._cache_chars = cache_chars
        self._ids: dict[str, bytes] = {}
        self._held = 0

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; none for null."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; many texts are looked up together, as that is faster."""
        group, size = [], 0
        for text in texts:
            group.append((text or "").encode())
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from self._look_up(group)
                group, size = [], 0
        if group:
            yield from self._look_up(group)

    def _look_up(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        joined, bounds = b"".join(texts), np.cumsum([0, *map(len, texts)])
        raw = np.frombuffer(joined, np.uint8)
        kinds = np.frombuffer(joined.translate(_KINDS), np.uint8)
        inside = kinds != BLANK
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (kinds[:-1] == LETTER) & (kinds[1:] == SIGN)
        for special in self._special:
            for place in special.finditer(joined):
                begins[place.start() + 1 : place.end()] = False
        heads = bounds[:-1][bounds[:-1] < len(raw)]
        begins[heads] = inside[heads]  # a piece ends with its text
        per_text = np.searchsorted(np.flatnonzero(begins), bounds)
        # A capital before a character beyond ASCII stays, as the two may be one letter.
        lower = np.frombuffer(bytearray(joined.lower()), np.uint8)
        before = np.flatnonzero(kinds[1:] == OTHER)
        lower[before] = raw[before]
        letters = lower[inside]
        offsets = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        pieces = pieces.dictionary_encode()
        found = self._ids_of_each(pieces.dictionary.cast(pa.string()).to_pylist())
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = pieces.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        # The ids of each piece lie together in ``ids``; they are copied to every place where the piece occurs.
        shift = np.repeat((np.cumsum(sizes) - sizes)[at] - ends + sizes[at], sizes[at])
        ids, ends = ids[np.arange(len(shift)) + shift], np.append(0, ends)[per_text]
        return (ids[start:end] for start, end in zip(ends, ends[1:]))

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        found = list(map(self._ids.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = [words[i] for i in missing]
        size = sum(map(len, new))
        if self._held + size > self._cache_chars:
            # Words of this group stay, as common ones are among them.
            self._ids = {w: ids for w, ids in zip(words, found) if ids is not None}
            self._held = sum(map(len, self._ids))
        self._held += size
        plain = [w for w in new if w.isascii() and w.isalpha() and w.islower()]
        for part in batched(plain, NEW_WORDS):
            ids = np.array(self._plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends, ids = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist(), ids.tobytes()
            self._ids.update((word, ids[start:end]) for word, start, end in zip(part, [0, *ends], ends))
        for part in batched(set(new).difference(plain), NEW_WORDS):
            for word, encoded in zip(part, self.tokenizer.encode_batch_fast(list(part), add_special_tokens=False)):
                self._ids[word] = np.array(encoded.ids, dtype="<u4").tobytes()
        for i, word in zip(missing, new):
            found[i] = self._ids[word]
        return found

    def ids_of(self, tokens: Sequence[str]) -> list[int]:
        """The ids of the given vocabulary entries that exist."""
        return [i for t in tokens if (i := self.tokenizer.token_to_id(t)) is not None]


_shared: dict[str, WordTokenizer] = {}


def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker, kept between tasks."""
    if path not in _shared:
        _shared[path] = WordTokenizer(path)
    return _shared[path]
