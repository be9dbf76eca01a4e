"""Hashed words and distinct word-shingle sets of whole texts, computed on Arrow buffers with numpy.

Words are runs of bytes outside a set of separators, ``[\\x20\\x09-\\x0D]`` for shingles, with A-Z lower-cased. Each word
gets a 64-bit polynomial hash, each shingle a 64-bit mix of its words' hashes, so a
text's set is an array of distinct 64-bit integers. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = pow(0x9E3779B97F4A7C15, 3, 1 << 64)
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes that part words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
#: Bytes handled at once; a longer text is still handled whole.
CHUNK_BYTES = 1 << 18


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """The words of some texts: ``bounds`` has the number of words before each text's end, from 0 on."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _words(first_text: int, data: np.ndarray, ends: np.ndarray, apart: np.ndarray) -> Words:
    word = ~apart[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    cuts = ends[(ends > 0) & (ends < len(data))]
    first[cuts] = word[cuts]
    last[cuts - 1] = word[cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _powers(_BASE, len(data)), out=total[1:])
    hashes = (total[stops] - total[starts]) * _powers(_INVERSE, len(data))[starts]
    hashes = mix64(hashes + (stops - starts).astype(np.uint64))
    return Words(first_text, hashes, np.searchsorted(starts, ends), data, starts, stops)


def _text_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Distinct shingles of each text; ``bounds`` has one entry more than there are texts."""
    weights = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - size + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(size):
        grams += words[k:k + n] * weights[k]
    grams = mix64(grams)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(grams[a:b - size + 1]))
        elif b > a:  # fewer words than a shingle: the whole sequence is the only one
            own = (words[a:b] * weights[:b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix64(own + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def hashed_words(texts: pa.Array, apart: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of a whole string array, some texts at a time; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, side="right")) - 1)
        ends = offsets[i:j + 1] - offsets[i]
        if ends[-1]:
            yield _words(i, data[offsets[i]:offsets[j]], ends, apart)
        else:
            none = np.empty(0, np.int64)
            yield Words(i, np.empty(0, np.uint64), ends, np.empty(0, np.uint8), none, none)
        i = j


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (index of the first text, sets of the next texts) over a whole string array.

    A null or word-free text has an empty set.
    """
    for words in hashed_words(texts):
        yield words.first, _text_sets(words.hashes, words.bounds, size)
