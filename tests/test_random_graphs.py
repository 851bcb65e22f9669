"""Random small graphs checked against plain Python."""

import math
from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators import paths, rank

GRAPHS = st.lists(st.tuples(st.integers(1, 9), st.integers(1, 9)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def plain_ranks(edge_list, rounds=30):
    out = {}
    for s, d in edge_list:
        out.setdefault(s, []).append(d)
    vertices = {v for e in edge_list for v in e}
    r = {v: 0.15 for v in vertices}
    for _ in range(rounds):
        nxt = {v: 0.0 for v in vertices}
        for s, ds in out.items():
            for d in ds:
                nxt[d] += r[s] / len(ds)
        r = {v: 0.15 + 0.85 * nxt[v] for v in vertices}
    return r


def fewest_hop_paths(edge_list, src, dst, max_hops):
    """Every fewest-hop path (parallel links repeat it) by plain enumeration."""
    out = {}
    for s, d in edge_list:
        out.setdefault(s, []).append(d)
    found, level = [], [[src]]
    for _ in range(max_hops):
        level = [p + [d] for p in level for d in out.get(p[-1], []) if d not in p]
        found = [p for p in level if p[-1] == dst]
        if found:
            return found
    return []


def bfs_distance(edge_list, src, dst):
    out = {}
    for s, d in edge_list:
        out.setdefault(s, []).append(d)
    seen, queue = {src: 0}, deque([src])
    while queue:
        u = queue.popleft()
        for v in out.get(u, []):
            if v not in seen:
                seen[v] = seen[u] + 1
                queue.append(v)
    return seen.get(dst)


@SETTINGS
@given(GRAPHS)
def test_weights_and_ranks(spark, edge_list):
    edges = spark.createDataFrame(edge_list, "src bigint, dst bigint")
    sums = {}
    for r in rank.link_weights(edges).collect():
        sums[r.src] = sums.get(r.src, 0.0) + r.weight
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())
    got = {r.page_id: r.rank for r in rank.pagerank(edges).collect()}
    expected = plain_ranks(edge_list)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) < 1e-9 and got[k] >= 0.15 - 1e-12 for k, v in expected.items())


@SETTINGS
@given(GRAPHS)
def test_paths_against_enumeration(spark, edge_list):
    edges = spark.createDataFrame(edge_list, "src bigint, dst bigint")
    links = rank.link_weights(edges)
    weight = {}
    for r in links.collect():
        weight[(r.src, r.dst)] = r.weight
    vertices = sorted({v for e in edge_list for v in e})
    pair_rows = [(i * 100 + j, i, j) for i in vertices[:3] for j in vertices]
    pairs = spark.createDataFrame(pair_rows, "request_id bigint, from_id bigint, to_id bigint")
    lightest = {r.request_id: (r.hops, list(r.path)) for r in paths.lightest_path(links, pairs).collect()}
    shortest = {r.request_id: (r.hops, list(r.path)) for r in paths.shortest_path(edges, pairs).collect()}
    for request_id, src, dst in pair_rows:
        candidates = [] if src == dst else fewest_hop_paths(edge_list, src, dst, 4)
        if not candidates:
            assert request_id not in lightest
        else:
            def cost(p):
                return sum(math.floor(weight[(a, b)] * 1e12 + 0.5) for a, b in zip(p, p[1:]))
            best = min(candidates, key=lambda p: (cost(p), p))
            assert lightest[request_id] == (len(best) - 1, best)
        distance = None if src == dst else bfs_distance(edge_list, src, dst)
        expected = distance and (distance, min(fewest_hop_paths(edge_list, src, dst, 9)))
        assert shortest.get(request_id) == expected


TITLE_CHARS = st.sampled_from(list("Aab_%ZΩé ,'"))
TITLES = st.lists(st.text(TITLE_CHARS, min_size=0, max_size=10), min_size=1, max_size=25)
PREFIXES = st.lists(st.one_of(st.none(), st.text(TITLE_CHARS, min_size=0, max_size=9)),
                    min_size=1, max_size=12)


@SETTINGS
@given(TITLES, PREFIXES, st.data())
def test_prefix_search_against_brute_force(spark, titles, prefixes, data):
    from linkrank.operators import search

    cuts = data.draw(st.lists(st.tuples(st.integers(0, len(titles) - 1), st.integers(1, 10)),
                              max_size=8))
    prefixes = prefixes + [titles[i][:n] for i, n in cuts]
    nodes = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(titles)],
                                  "page_id bigint, title string, rank double")
    searches = spark.createDataFrame(list(enumerate(prefixes)), "search_id bigint, prefix string")
    got = sorted(tuple(r) for r in search.search_titles(nodes, searches, key_length=6).collect())
    expected = sorted((s, i, t) for s, p in enumerate(prefixes) if p is not None and len(p) >= 4
                      for i, t in enumerate(titles) if t.startswith(p))
    assert got == expected
