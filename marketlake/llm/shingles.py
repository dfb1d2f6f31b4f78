"""Word and word-shingle fingerprints of whole texts, computed on byte arrays.

A word is a run of bytes other than blanks (space and the control characters from
tab to carriage return), with A-Z lower-cased.  Texts are hashed a slice of about
``SLICE`` bytes at a time, so memory does not follow the length of a text.
"""

from __future__ import annotations

import numpy as np

SLICE = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones((2, 1), np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, up to ``size`` of each."""
    global _powers
    if _powers.shape[1] < size:
        table = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        table[:, 0] = 1
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits; a one-to-one map."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slices(data: np.ndarray):
    """Cut at blanks, so that no word is split."""
    start = 0
    while start < len(data):
        end = min(len(data), start + SLICE)
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit fingerprint per word of a UTF-8 text, in order."""
    found = []
    for part in _slices(np.frombuffer(text, np.uint8)):
        bounds = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[part], [True])).view(np.int8)))
        starts, ends = bounds[::2], bounds[1::2]
        powers, inverses = _power_table(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((_LOWER[part].astype(np.uint64) + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct ``words``-word shingles of a text as sorted fingerprints.

    A text of fewer words is one shingle; one without words has none.
    """
    w = word_hashes(text)
    if not len(w):
        return w
    n = min(words, len(w))
    h = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        h = mix(h + w[k: len(w) - n + 1 + k])
    return np.unique(h)
