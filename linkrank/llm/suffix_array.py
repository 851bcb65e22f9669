"""Suffix arrays by induced sorting, on whole numpy arrays at a time.

A suffix is *small* if it sorts before the one that starts a place later, and
*leftmost small* if the one before it isn't.  Once the leftmost small suffixes
are in order, one pass over the buckets of first symbols puts all large
suffixes in place and a second one all small ones, each in linear time.
"""

from __future__ import annotations

import numpy as np


def _small(text: np.ndarray) -> np.ndarray:
    """Which suffixes are small; the end of the text sorts before any symbol."""
    turns = np.flatnonzero(text[1:] != text[:-1])
    rises = np.r_[text[turns] < text[turns + 1], False]
    return np.repeat(rises, np.diff(np.r_[-1, turns, len(text) - 1]))


def _deal(symbols: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Next free places of buckets for suffixes in order of arrival; ``ends``
    moves on by ``step`` for each."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(ends))
    rank = np.arange(len(symbols)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = np.empty(len(symbols), dtype=np.int64)
    places[order] = ends[symbols[order]] + step * rank
    ends += step * counts
    return places


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array, given the leftmost small suffixes in their order."""
    sizes = np.bincount(text)
    stops = np.cumsum(sizes)
    starts = stops - sizes
    array = np.full(len(text), -1, dtype=np.int64)
    seeds = np.split(leftmost[np.argsort(text[leftmost], kind="stable")],
                     np.cumsum(np.bincount(text[leftmost], minlength=len(sizes)))[:-1])

    def place(found: np.ndarray, wanted: bool, ends: np.ndarray, step: int) -> None:
        before = found[found > 0] - 1
        before = before[small[before] == wanted]
        array[_deal(text[before], ends, step)] = before

    heads = starts.copy()
    place(np.array([len(text)]), False, heads, 1)
    for symbol in np.flatnonzero(sizes):
        done = starts[symbol]
        while done < heads[symbol]:  # suffixes of a run of one symbol lead to each other
            done, found = heads[symbol], array[done:heads[symbol]]
            place(found, False, heads, 1)
        place(seeds[symbol], False, heads, 1)
    tails = stops - 1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = stops[symbol] - 1
        while done > tails[symbol]:
            done, found = tails[symbol], array[tails[symbol] + 1:done + 1][::-1]
            place(found, True, tails, -1)
        place(array[starts[symbol]:heads[symbol]][::-1], True, tails, -1)
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """For every place of the text, how many symbols its suffix has in common
    with the one before it in the array, up to ``most``.

    Symbols are below 2**15, so four of them are compared at once.
    """
    common = np.zeros(len(text), dtype=np.int64)
    padded = np.append(text.astype("<i2"), np.full(most + 4, -1, dtype="<i2"))
    fours = np.ndarray(len(text) + most, dtype="<u8", buffer=padded.tobytes(), strides=(2,))
    left, right = array[:-1], array[1:]
    for length in range(0, most, 4):
        differ = fours[left + length] ^ fours[right + length]
        same = differ == 0
        ends = differ[~same]
        lowest_bit = np.log2((ends & (~ends + np.uint64(1))).astype(np.float64))
        common[right[~same]] = length + lowest_bit.astype(np.int64) // 16
        left, right = left[same], right[same]
    common[right] = most
    return np.minimum(common, most)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (small integers from 0) in order.

    Suffixes that agree on their first ``depth`` symbols may stand in any
    order among themselves.
    """
    if not len(text):
        return np.empty(0, dtype=np.int64)
    small = _small(text)
    leftmost = np.flatnonzero(small & ~np.r_[True, small[:-1]])
    if len(leftmost) > 1:
        # Inducing from unsorted ones sorts the pieces between them.  Equal
        # pieces get equal names; then names of ever longer rows of pieces
        # are ranked by pairs, until all differ or reach deep enough.
        rough = _induce(text, small, leftmost)
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        rough = rough[is_leftmost[rough]]
        length = np.diff(np.r_[leftmost, len(text) - 1]) + 1
        number = np.empty(len(text), dtype=np.int64)
        number[leftmost] = np.arange(len(leftmost))
        own = length[number[rough]]
        differs = np.r_[True, own[1:] != own[:-1]]
        check = np.flatnonzero(~differs)
        for offset in range(int(own.max())):
            check = check[own[check] > offset]
            if not len(check):
                break
            unequal = text[rough[check] + offset] != text[rough[check - 1] + offset]
            differs[check[unequal]] = True
            check = check[~unequal]
        names = np.empty(len(leftmost), dtype=np.int64)
        names[number[rough]] = np.cumsum(differs)
        pieces = 1
        while pieces < depth and names.max() < len(names):
            following = np.zeros(len(names), dtype=np.int64)
            following[:-pieces] = names[pieces:]
            names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1] + 1
            pieces *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return _induce(text, small, leftmost)
