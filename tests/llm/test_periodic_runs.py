"""Periodic runs against a search through all periods.  All texts are made up."""

import random

import numpy as np
from test_text_operators import table

from linkrank.llm import periodic_runs


def slow_runs(words):
    """Every run, from each period's stretches of words that agree one period on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_text(draw):
    words = []
    while len(words) < draw.randint(0, 120):
        passage = [draw.choice("abcd"[:draw.randint(1, 4)]) for _ in range(draw.randint(1, 12))]
        words += passage * draw.choice([1, 1, 2, 4, 7])
        words = words[:len(words) - draw.randint(0, 2)]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(150):
        texts = [random_text(draw) for _ in range(draw.randint(1, 12))]
        encoded = [[word.encode() for word in words] for words in texts]
        found = [list(map(tuple, runs.tolist())) for runs in periodic_runs._batch_runs(encoded)]
        assert found == [slow_runs(words) for words in texts]


def test_range_successors():
    draw = np.random.default_rng(2)
    numbers = draw.permutation(200)
    low = draw.integers(0, 200, 500)
    high = low + draw.integers(0, 201 - low)
    beyond = draw.integers(0, 200, 500)
    wanted = [min((n for n in numbers[a:b] if n > x), default=-1) for a, b, x in zip(low, high, beyond)]
    assert periodic_runs.range_successors(numbers, low, high, beyond).tolist() == wanted


def test_long_periods_are_found_whole():
    draw = random.Random(6)
    for period in (3, 100, 1023, 1024, 1025):
        passage = [str(draw.random()).encode() for _ in range(period)]
        words = [b"start", *(passage * 5)[:max(6, 4 * period)], b"end"]
        runs, = periodic_runs._batch_runs([words])
        assert runs.tolist() == [[1, max(6, 4 * period), period]]


def test_runs_of_odd_rows(spark):
    # A no-break space separates no words and so is one itself.
    docs = table(spark, [None, "", " \n", "x " * 7 + "\u00a0 y", "one\ttwo " * 4, "one\ttwo " * 4])
    rows = periodic_runs.find_document_runs(docs).orderBy("doc_id").collect()
    assert [(row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in rows] == [
        (0, [], ""), (0, [], ""), (0, [], ""), (9, [(0, 7, 1)], "x \u00a0 y"),
        (8, [(0, 8, 2)], "one two"), (8, [(0, 8, 2)], "one two")]
    assert periodic_runs.find_document_runs(docs.limit(0)).count() == 0
