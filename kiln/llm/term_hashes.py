"""64-bit hashes of the terms of texts, computed in slices of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kiln.llm.shingles import mix
from kiln.llm.tables import text_bytes

_INSIDE = np.zeros(257, bool)  # digits, letters and everything beyond ASCII; 256 stands for the end of a text
_INSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
SLICE = 1 << 20  # bytes hashed at once


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all texts, and the text each term stands in.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. A term's hash is a sum over its bytes, so even a single term of
    many megabytes is hashed slice by slice. A NULL text has no terms.
    """
    data, offsets = text_bytes(texts)
    inside = _INSIDE[data]
    # Where terms start and end; a term never goes on into the next text.
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | border))
    ends = np.flatnonzero(before & (~after | border))
    sums = (ends - starts).view(np.uint64).copy()
    for at in range(0, len(data), SLICE):
        letters = np.flatnonzero(inside[at : at + SLICE]) + at
        if not len(letters):
            continue
        term = np.searchsorted(starts, letters, side="right") - 1
        place = (letters - starts[term]).view(np.uint64)
        first = np.flatnonzero(np.diff(term, prepend=-1))
        sums[term[first]] += np.add.reduceat(mix(_BYTE_VALUES[_SMALL[data[letters]]] + place * _BASE), first)
    return mix(sums).view(np.int64), np.searchsorted(offsets, starts, side="right") - 1
