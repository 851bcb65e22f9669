"""Periodic runs of words: stretches that repeat one passage over and over.

A run of period ``q`` holds a block of words whose next occurrence is exactly
``q`` words on.  Blocks are *dyadic*: of every length ``2**k`` from 2 on, one starts
at each multiple of half of it, and so every long enough run has one inside that is
at least ``q`` words long, but not twice as long.  All texts of a slice are laid end
to end:

1. Their suffix array is built by doubling.  At length ``2**k`` it also tells, for
   every block, the interval of the array that holds its occurrences.
2. A wavelet tree over the array finds the next occurrence of each block, the
   smallest number in its interval beyond the block's own start.
3. Blocks of one shift that touch form a progression.  Its shift is a candidate
   period, and the stretch is widened as far as words one period apart agree.

Every step is array work over a whole slice.  A text is never cut, so memory
grows with the longest one, by about 150 bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from linkrank.llm.text import byte_strings, slices

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)),
                      StructField("collapsed", StringType())])
_SLICE = 1 << 17  # bytes of text whose words are sorted together


def sort_suffixes(words: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Suffixes of ``words`` in order of their first ``depth`` words or more, and the blocks.

    For each length ``2**k`` from 2 up to ``depth`` there are the starts of its
    blocks that occur again, with the interval of the array that holds each one's
    occurrences.
    """
    order = np.argsort(words, kind="stable")
    names = np.empty(len(words), dtype=np.int64)  # where a suffix's interval begins
    starts = np.flatnonzero(np.r_[True, words[order[1:]] != words[order[:-1]]])
    sizes = np.diff(np.r_[starts, len(words)])
    names[order] = np.repeat(starts, sizes)
    size_at = np.zeros(len(words), dtype=np.int64)  # an interval's size, where it begins
    size_at[starts] = sizes
    blocks, length = [], 1
    while length <= depth:
        if length > 1:
            at = np.arange(0, len(words), length // 2)
            at = at[size_at[names[at]] > 1]
            blocks.append((at, names[at], names[at] + size_at[names[at]]))
        # Only suffixes that still tie are sorted by the words that follow.
        open_at = np.flatnonzero(size_at > 1)
        tied = order[np.repeat(open_at - np.cumsum(size_at[open_at]) + size_at[open_at], size_at[open_at])
                     + np.arange(size_at[open_at].sum())]
        if not len(tied):
            break
        places = np.sort(names[tied], kind="stable")
        places = places + np.arange(len(places)) - np.searchsorted(places, places)
        following = np.full(len(tied), -1, dtype=np.int64)
        inside = tied + length < len(words)
        following[inside] = names[tied[inside] + length]
        keys = names[tied] * (len(words) + 1) + following + 1
        rank = np.argsort(keys, kind="stable")
        tied, keys = tied[rank], keys[rank]
        order[places] = tied
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[new, len(keys)])
        size_at[open_at] = 0
        size_at[places[new]] = sizes
        names[tied] = np.repeat(places[new], sizes)
        length *= 2
    return order, blocks


def _tree_levels(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The wavelet tree of ``numbers`` from the highest bit down: for each bit,
    how many numbers before each place have it clear.  Levels are built one by
    one, so that only one is held at a time."""
    for bit in reversed(range(int(numbers.max()).bit_length())):
        clear = (numbers >> bit & 1) == 0
        yield bit, np.r_[0, np.cumsum(clear)]
        numbers = np.concatenate([numbers[clear], numbers[~clear]])


def range_successors(numbers: np.ndarray, low: np.ndarray, high: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """For each query the smallest of ``numbers[low:high]`` above ``beyond``, or -1.

    ``numbers`` are different from each other.  One descent counts those up to
    ``beyond``, a second one finds the next in size.
    """
    left, right, rank = low.copy(), high.copy(), np.zeros(len(low), dtype=np.int64)
    for bit, clear in _tree_levels(numbers):
        to_left, to_right = clear[left], clear[right]
        up = (beyond >> bit & 1) == 1
        rank += np.where(up, to_right - to_left, 0)
        left = np.where(up, clear[-1] + left - to_left, to_left)
        right = np.where(up, clear[-1] + right - to_right, to_right)
    rank += right - left
    found = np.flatnonzero(rank < high - low)
    left, right, rank = low[found], high[found], rank[found]
    value = np.zeros(len(found), dtype=np.int64)
    for bit, clear in _tree_levels(numbers):
        to_left, to_right = clear[left], clear[right]
        up = rank >= to_right - to_left
        rank -= np.where(up, to_right - to_left, 0)
        left = np.where(up, clear[-1] + left - to_left, to_left)
        right = np.where(up, clear[-1] + right - to_right, to_right)
        value += up.astype(np.int64) << bit
    successors = np.full(len(low), -1, dtype=np.int64)
    successors[found] = value
    return successors


def _agreeing(words: np.ndarray, start: int, shift: int, step: int) -> int:
    """How many words in a row, from ``start`` on in direction ``step``, equal
    those ``shift`` later."""
    total, size = 0, 16
    while True:
        low, high = (start + total, start + total + size) if step > 0 else (start - total - size + 1,
                                                                           start - total + 1)
        low, high = max(low, 0), min(high, len(words) - shift)
        if high <= low:
            return total
        same = (words[low:high] == words[low + shift:high + shift])[::step]
        if not same.all():
            return total + int(np.argmin(same))
        total, size = total + high - low, 2 * size


def find_runs(words: np.ndarray, longest: int, *, least: int = 6, repeats: int = 4) -> np.ndarray:
    """``start, length, period`` of every run in ``words``, by start and period.

    A run is as long as it can be, has ``least`` words and ``repeats`` (4 or more)
    times its smallest period.  Separators between texts are numbers that occur
    once; ``longest`` is the length of the longest text.
    """
    if longest < least:
        return np.empty((0, 3), dtype=np.int64)
    array, blocks = sort_suffixes(words, 2 * max(longest // repeats, 1))
    if not blocks:
        return np.empty((0, 3), dtype=np.int64)
    starts, low, high = map(np.concatenate, zip(*blocks))
    size = np.repeat(2 << np.arange(len(blocks)), [len(block[0]) for block in blocks])
    shift = range_successors(array, low, high, starts) - starts
    # A block finds the periods above half its length; shorter ones are found by shorter
    # blocks, but for period 1, which blocks of two words find.
    close = (shift > 0) & (shift <= size) & ((2 * shift > size) | (size == 2))
    starts, size, shift = starts[close], size[close], shift[close]
    order = np.lexsort((starts, shift))
    starts, size, shift = starts[order], size[order], shift[order]
    ends = starts + size
    first = np.flatnonzero(np.r_[True, (shift[1:] != shift[:-1]) | (starts[1:] > ends[:-1])][:len(starts)])
    begin, end, period = starts[first], ends[np.r_[first[1:], len(starts)][:len(first)] - 1], shift[first]
    # The blocks before and after don't agree whole, so a run adds less than half a block at either end.
    possible = end - begin + size[first] >= np.maximum(least, repeats * period) - period
    runs = set()
    for at, to, apart in zip(begin[possible].tolist(), end[possible].tolist(), period[possible].tolist()):
        at -= _agreeing(words, at - 1, apart, -1)
        length = to - at + _agreeing(words, to, apart, 1) + apart
        if length >= max(least, repeats * apart):
            runs.add((at, length, apart))
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)


def _batch_runs(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(words) for words in texts])
    bounds = np.r_[0, np.cumsum(sizes + 1)]
    number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    joined = np.empty(bounds[-1], dtype=np.int64)
    separator = np.zeros(len(joined), dtype=bool)
    separator[bounds[1:] - 1] = True
    joined[separator] = len(number) + np.arange(len(texts))
    joined[~separator] = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    runs = find_runs(joined, int(sizes.max(initial=0)))
    cuts = np.searchsorted(runs[:, 0], bounds)
    for start, low, high in zip(bounds, cuts, cuts[1:]):
        yield runs[low:high] - [start, 0, 0]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, that no run has after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


@arrow_udf(_RESULT)
def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in slices(batches, _SLICE):
        texts = [raw.split() for raw in byte_strings(batch)]
        runs = list(_batch_runs(texts))
        table = np.concatenate([*runs, np.empty((0, 3), dtype=np.int64)])
        offsets = np.cumsum([0, *map(len, runs)])
        structs = pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=RUN.fieldNames())
        yield pa.StructArray.from_arrays(
            [pa.array([len(words) for words in texts], pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
             pa.array([collapse(*pair).decode("utf-8", "replace") for pair in zip(texts, runs)], pa.string())],
            names=_RESULT.fieldNames())


def find_document_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` added.

    ``runs`` lists every stretch of 6 words or more that has 4 times its smallest
    period or more and is as long as it can be: ``start`` (from 0), ``length`` and
    ``period`` in words, by start and period.  ``collapsed`` is the text with each
    run cut to its first period and single spaces between words.  Null and empty
    texts have no words; repeated rows are treated alike; existing columns of
    those names are replaced.
    """
    return (docs.withColumn("__runs", _runs("text"))
            .withColumns({name: F.col(f"__runs.{name}") for name in _RESULT.fieldNames()}).drop("__runs"))
