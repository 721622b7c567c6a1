"""Sets of hashed word shingles, computed in numpy over blocks of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kiln.llm.tables import text_bytes

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on all bits."""
    x = (x ^ x >> np.uint64(30)) * _MIX_1
    x = (x ^ x >> np.uint64(27)) * _MIX_2
    return x ^ x >> np.uint64(31)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the joined bytes, and the byte at which each word starts.

    Words are what lies between ASCII white space, with A-Z lower-cased. A word's
    hash mixes the value of each byte with its place in the word, then sums.
    """
    edges = np.flatnonzero(np.diff(~_SPACES[data], prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    letters = data[~_SPACES[data]]
    if not len(letters):
        return np.zeros(0, np.uint64), starts
    first = np.cumsum(lengths) - lengths
    place = (np.arange(len(letters)) - np.repeat(first, lengths)).view(np.uint64)
    values = mix(_BYTE_VALUES[_SMALL[letters]] + place * _BASE)
    return mix(np.add.reduceat(values, first) + lengths.view(np.uint64)), starts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one, of all its words; a text without words, or a
    NULL, has none.
    """
    data, offsets = text_bytes(texts)
    # A space between texts, so that no word spans two of them.
    spaced = np.full(len(data) + len(offsets) - 1, 0x20, np.uint8)
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    spaced[np.arange(len(data)) + row] = data
    hashes, starts = word_hashes(spaced)
    bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    for first, last in zip(bounds[:-1], bounds[1:]):
        words = hashes[first:last]
        if len(words) == 0:
            yield words
            continue
        runs = max(1, len(words) - size + 1)
        total = np.zeros(runs, np.uint64)
        for k in range(min(size, len(words))):
            total = mix(total + words[k : k + runs])
        yield np.unique(total)
