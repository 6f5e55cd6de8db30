"""Sets of word shingles as sorted 64-bit hashes, worked out for many texts at a time.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text with fewer words than a shingle takes has one shingle, all its words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_240_607)
# A random number for each byte value; white space counts nothing, capitals as small letters.
_BYTES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _powers(count: int) -> np.ndarray:
    """The first powers of an odd number, modulo 2^64."""
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count - 1, _BASE, np.uint64), dtype=np.uint64)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's first word's place (one more than texts)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    borders = offsets - offsets[0]
    blank = _SPACE[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    inner = borders[(borders > 0) & (borders < len(data))]
    begins[inner] = ~blank[inner]  # a text's first word begins with it, whatever the last one ended with
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # Blanks before the first word count nothing wherever they are put.
    first = np.concatenate([[0], starts[1:], [len(data)]])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(first))
    place = np.maximum(place, 0)
    length = 1 << int(place.max()).bit_length()
    return mixed(np.add.reduceat(_BYTES[data] * _powers(max(length, 1024))[place], starts)), np.searchsorted(starts, borders)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text in ascending order; none without a word."""
    words, bounds = word_hashes(texts)
    count = len(words) - width + 1
    chained = np.zeros(max(count, 0), np.uint64)
    for step in range(width if count > 0 else 0):
        chained = mixed(chained + words[step : step + count]) + _BASE
    sets = []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - start >= width:
            found = np.sort(chained[start : end - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif end > start:
            whole = np.array([end - start], np.uint64)  # the count keeps it apart from full shingles
            for place in range(start, end):
                whole = mixed(whole + words[place : place + 1]) + _BASE
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
