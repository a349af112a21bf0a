"""Hashes of word shingles, shared by the fingerprint operators."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Unsigned XXH64 of every run of ``words`` words, repeats included.

    Words are separated by ASCII white space, with A-Z in lower case, and are joined by one
    space. A shorter text gives one hash, of all its words; a text without words gives none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    starts = [0, *accumulate(len(word) + 1 for word in found)]
    ends = starts[words:] or starts[-1:]
    return np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends, strict=False)], np.uint64)
