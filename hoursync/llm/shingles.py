"""Hashes of words and word shingles of one text, computed over whole byte arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_501)
_LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)

#: ASCII white space separates words.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII white space and punctuation, for matching that ignores punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each different input."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return (values ^ (values >> _SHIFT)) * _FACTOR


def word_hashes(text: str | None, breaks: np.ndarray = SPACES) -> np.ndarray:
    """A 64-bit hash of each word in order, A-Z taken as a-z.  No text has no words.

    A word's hash sums its letters' random values, each times a factor to the
    power of its place, which differences of one running sum give for all words.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~breaks[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    place = np.arange(len(raw), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.r_[0, starts[1:], len(raw)]))
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _FACTOR, dtype=np.uint64))
    weight = powers[np.clip(place, 0, len(powers) - 1)]
    sums = np.r_[np.uint64(0), np.add.accumulate(_LETTER[_LOWER[raw]] * weight)]
    return mixed(sums[ends] - sums[starts] + lengths.astype(np.uint64))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words in order; fewer words are one run, none are none."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = mixed(out + hashes[k : k + n])
    return out
