"""Hashes of words and word shingles for whole batches of texts at once.

A word's hash is a sum over its bytes, each scrambled together with its place in
the word, and is mixed afterwards so that every bit counts.  Equal words always
agree; two different ones agree with a chance of about one in 2**64.
"""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20_160_305)
_FACTORS = _SEED.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 1 << 21

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _piece_words(data: np.ndarray) -> np.ndarray:
    inside = ~_IS_BREAK[data]
    starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(np.r_[starts, len(data)])
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = mixed((place << 8 | data[starts[0]:]).astype(np.uint64) + np.uint64(1))
    terms[~inside[starts[0]:]] = 0
    return mixed(np.add.reduceat(terms, starts - starts[0]))


def word_hashes(raw: bytes) -> np.ndarray:
    """Hash of every word of a text, in order; memory is bounded by cutting
    long texts at white space."""
    data, found, start = np.frombuffer(raw, dtype=np.uint8), [], 0
    while len(data) - start > _PIECE:
        breaks = np.flatnonzero(_IS_BREAK[data[start + _PIECE:]][:_PIECE])
        if not len(breaks):
            break
        end = start + _PIECE + int(breaks[0])
        found.append(_piece_words(data[start:end]))
        start = end
    found.append(_piece_words(data[start:]))
    return np.concatenate(found)


def shingle_set(raw: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words = word_hashes(raw)
    if not len(words):
        return words
    span = min(size, len(words))
    total = words[:len(words) - span + 1] * _FACTORS[0]
    for i in range(1, span):
        total = total + words[i:len(words) - span + 1 + i] * _FACTORS[i]
    return np.unique(mixed(total + np.uint64(span)))
