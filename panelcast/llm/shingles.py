"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import xxhash

# Odd multipliers, one per place in a shingle, from a fixed pseudo-random sequence.
_PLACES = np.random.default_rng(7).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Sequence[bytes], width: int = 5) -> list[np.ndarray]:
    """Distinct ``width``-word shingles of each UTF-8 text, sorted.

    Only A-Z are lower-cased; words are split at ASCII white space.  A text of fewer words has
    its whole sequence as one shingle, a text without words none."""
    words = [t.lower().split() for t in texts]
    sizes = [len(w) for w in words]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sum(sizes))
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        rolled += hashes[i:i + len(rolled)] * _PLACES[i]
    out, start = [], 0
    for n in sizes:
        if n >= width:
            out.append(np.unique(rolled[start:start + n - width + 1]))
        elif n:
            short = (hashes[start:start + n] * _PLACES[:n]).sum(dtype=np.uint64) ^ _PLACES[width + n]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        start += n
    return out
