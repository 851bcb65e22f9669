"""The two-way core of a link graph, and suggestions for mistyped titles."""

import random

from linkrank.operators import strong, suggest


def reached(edges, start, forward=True):
    seen, waiting = {start}, [start]
    while waiting:
        at = waiting.pop()
        for a, b in edges:
            a, b = (a, b) if forward else (b, a)
            if a == at and b not in seen:
                seen.add(b)
                waiting.append(b)
    return seen


def core_of(edges):
    vertices = {v for edge in edges for v in edge}
    parts = {v: min(reached(edges, v) & reached(edges, v, False)) for v in vertices}
    core = min(set(parts.values()), key=lambda c: (-list(parts.values()).count(c), c))
    leads_out, leads_in = reached(edges, core), reached(edges, core, False)
    return {(v, c, "core" if c == core else "in" if v in leads_in else "out" if v in leads_out else "other")
            for v, c in parts.items()}


def check_core(spark, edges):
    rows = strong.link_graph_core(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len(rows) == len(core_of(edges)) and set(map(tuple, rows)) == core_of(edges)


def test_core_of_loops_chains_and_repeated_links(spark):
    check_core(spark, [(9, 1), (1, 2), (2, 3), (3, 1), (1, 2), (3, 4), (4, 5), (5, 4), (6, 6), (7, 8), (9, 10)])


def test_core_of_a_random_graph(spark):
    draw = random.Random(5)
    check_core(spark, [(draw.randrange(40), draw.randrange(40)) for _ in range(55)])


def test_core_of_an_empty_graph_is_empty(spark):
    assert strong.link_graph_core(spark.createDataFrame([], "src bigint, dst bigint")).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_closest_titles_match_brute_force(spark):
    draw = random.Random(3)

    def title(most):
        return "".join(draw.choice("Aé_b語") for _ in range(draw.randrange(1, most)))

    known = [title(9) for _ in range(60)] + ["Straße_in_Köln", "Dup", "Dup", None, ""]
    searched = [title(10) for _ in range(80)] + [" strase in Köln ", "Dup", "dup", "  ", "Far_from_everything", None, ""]
    found = suggest.closest_titles(spark.createDataFrame([(t,) for t in known], "title string"),
                                   spark.createDataFrame([(t,) for t in searched], "title string")).collect()
    expected = {}
    for asked in set(filter(None, searched)) - set(known):
        form = asked.strip(" ").replace(" ", "_")
        form = form[:1].upper() + form[1:]
        distance, _, best = min((edits(form, k), k.encode(), k) for k in filter(None, known))
        expected[asked] = (best, distance) if distance <= 2 else (None, None)
    assert len(found) == len(expected)
    assert {r.title: (r.suggestion, r.distance) for r in found} == expected
