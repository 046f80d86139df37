"""Words and word windows of a text as 64-bit hashes, for use inside tasks.

Texts are UTF-8 bytes.  ``bytes.split`` cuts at ASCII white space only, which is
how this package defines words.  The hashes are the same on every executor.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit depending on all others (64-bit finaliser)."""
    values = (values ^ (values >> _MIX[2])) * _MIX[0]
    values = (values ^ (values >> _MIX[2])) * _MIX[1]
    return values ^ (values >> _MIX[2])


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` words, in order; none if there are fewer words."""
    windows = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(windows) else 0):
        windows *= _BASE
        windows += words[k:k + len(windows)]
    return mixed(windows)


def shingles(text: bytes, size: int) -> np.ndarray:
    """The set of ``size``-word shingles, sorted.  A shorter text with a word is one shingle; no word, none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)) or size))
