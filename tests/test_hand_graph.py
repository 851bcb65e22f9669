"""A twelve-article graph with values worked out by hand and in plain Python.

The rows are invented for the test.  Page 9 has no links, page 12 only
incoming ones; page 3 links to itself and twice to page 5.
"""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import paths, rank, search

ARTICLES = [(1, "Alpha"), (2, "Alpha_Centauri"), (3, "Alphabet"), (4, "Gamma"),
            (5, "Delta,_Inc."), (6, "Epsilon"), (7, "Zeta"), (8, "Eta"), (9, "Isolated"),
            (10, "alpha_particle"), (11, "Theta"), (12, "Omega")]
LINKS = {1: [2, 3], 2: [4], 3: [3, 4, 5, 5], 4: [6], 5: [1, 7], 6: [8], 7: [1, 2, 6, 8],
         8: [12], 10: [2, 11], 11: [4]}
RANKS = {1: 0.341217775, 2: 0.418568606, 3: 0.374625463, 4: 0.767078722, 5: 0.309215820,
         6: 0.861817961, 7: 0.281416722, 8: 0.942346311, 10: 0.150000000, 11: 0.213750000,
         12: 0.950994349}
NORMALIZED = {1: 0.668931421, 2: 0.820571818, 3: 0.734424650, 4: 1.503799318,
              5: 0.606194031, 6: 1.689528409, 7: 0.551696015, 8: 1.847398162,
              10: 0.294063543, 11: 0.419040548, 12: 1.864352085}


@pytest.fixture(scope="module")
def graph(spark):
    articles = spark.createDataFrame(ARTICLES, "page_id bigint, title string")
    edges = spark.createDataFrame([(s, d) for s, ds in LINKS.items() for d in ds],
                                  "src bigint, dst bigint")
    return articles, edges


@pytest.fixture(scope="module")
def nodes(graph):
    articles, edges = graph
    return rank.ranked_pages(articles, rank.pagerank(edges)).cache()


def plain_pagerank(links, rounds=30):
    vertices = set(links) | {d for ds in links.values() for d in ds}
    r = {v: 0.15 for v in vertices}
    for _ in range(rounds):
        nxt = {v: 0.0 for v in vertices}
        for s, ds in links.items():
            for d in ds:
                nxt[d] += r[s] / len(ds)
        r = {v: 0.15 + 0.85 * nxt[v] for v in vertices}
    return r


def test_weights(graph):
    _, edges = graph
    got = {(r.src, r.dst, r.weight) for r in rank.link_weights(edges).collect()}
    assert (3, 5, 0.25) in got and (1, 2, 0.5) in got and (8, 12, 1.0) in got


def test_ranks_match_recurrence(graph, nodes):
    got = {r.page_id: r.rank for r in nodes.collect()}
    assert set(got) == set(RANKS)
    for k, v in RANKS.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    for k, v in plain_pagerank(LINKS).items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_normalized_ranks(graph):
    _, edges = graph
    got = {r.page_id: r.rank for r in rank.pagerank(edges, initial=1.0, normalize=True).collect()}
    for k, v in NORMALIZED.items():
        assert got[k] == pytest.approx(v, abs=1e-8)


REQUESTS = [(1, "Alpha", "Alpha_Centauri"), (2, "Alpha", "Gamma"), (3, "Alphabet", "Epsilon"),
            (4, "alpha_particle", "Gamma"), (5, "Alpha", "Delta,_Inc."),
            (6, "alpha_particle", "Eta"), (7, "alpha_particle", "Omega"),
            (8, "Alpha_Centauri", "Alpha"), (9, "Alphabet", "Alphabet"), (10, "Alpha", "Isolated"),
            (11, None, "Alpha"), (12, "", "Alpha")]
EXPECTED_PATHS = {1: [1, 2], 2: [1, 3, 4], 3: [3, 4, 6], 4: [10, 2, 4], 5: [1, 3, 5],
                  6: [10, 2, 4, 6, 8]}
EXPECTED_WEIGHTS = {1: 0.5, 2: 0.75, 3: 1.25, 4: 1.5, 5: 0.75, 6: 3.5}


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "request_id bigint, from_title string, to_title string")


def test_lightest_path_hops_before_weight(graph, nodes, requests):
    _, edges = graph
    pairs = paths.resolve_endpoints(requests, nodes)
    got = {r.request_id: r for r in paths.lightest_path(rank.link_weights(edges), pairs).collect()}
    assert {k: list(v.path) for k, v in got.items()} == EXPECTED_PATHS
    for k, w in EXPECTED_WEIGHTS.items():
        assert got[k].total_weight == pytest.approx(w)


def test_all_shortest_paths_counts_parallel_links(graph, nodes, requests):
    _, edges = graph
    pairs = paths.resolve_endpoints(requests, nodes)
    rows = paths.all_shortest_paths(rank.link_weights(edges), pairs).collect()
    per_request = {}
    for r in rows:
        per_request[r.request_id] = per_request.get(r.request_id, 0) + 1
    assert per_request == {1: 1, 2: 2, 3: 1, 4: 2, 5: 2, 6: 2}


def test_pruned_search_equals_enumeration(graph, nodes, requests):
    _, edges = graph
    links = rank.link_weights(edges)
    pairs = paths.resolve_endpoints(requests, nodes)
    enumerated = paths.pick_lightest(paths.path_weights(paths.all_shortest_paths(links, pairs)))
    pruned = paths.lightest_path(links, pairs)
    a = sorted((r.request_id, tuple(r.path), r.cost) for r in enumerated.collect())
    b = sorted((r.request_id, tuple(r.path), r.cost) for r in pruned.collect())
    assert a == b


def test_shortest_path_has_no_hop_limit(graph, nodes, requests):
    _, edges = graph
    pairs = paths.resolve_endpoints(requests, nodes)
    got = {r.request_id: list(r.path) for r in paths.shortest_path(edges, pairs).collect()}
    assert got[7] == [10, 2, 4, 6, 8, 12]
    assert 8 not in got and 9 not in got and 10 not in got


def test_hops_and_status(graph, nodes, requests):
    _, edges = graph
    hops = paths.weighted_path(nodes, rank.link_weights(edges), requests)
    rows = sorted(hops.where(F.col("request_id") == 5).collect(), key=lambda r: r.step)
    assert [(r.source, r.target, r.value) for r in rows] == [
        ("Alpha", "Alphabet", 1), ("Alphabet", "Delta,_Inc.", 1)]
    chosen = paths.lightest_path(rank.link_weights(edges), paths.resolve_endpoints(requests, nodes))
    status = {r.request_id: r.status for r in paths.path_status(requests, chosen).collect()}
    assert status[1] == "ok" and status[7] == "no_path" and status[9] == "no_path"
    assert status[11] == "invalid_input" and status[12] == "invalid_input"


def test_search_prefixes(spark, nodes):
    prefixes = spark.createDataFrame([(1, "Alph"), (2, "Alpha_"), (3, "alph"), (4, "Alp"),
                                      (5, "Isol"), (6, None)], "search_id bigint, prefix string")
    got = {}
    for r in search.search_titles(nodes, prefixes).collect():
        got.setdefault(r.search_id, set()).add(r.page_id)
    assert got == {1: {1, 2, 3}, 2: {2}, 3: {10}}


def test_node_labels_round_half_up(spark):
    df = spark.createDataFrame([(1, "A", 2.5), (1, "B", 0.49)], "request_id bigint, name string, rank double")
    got = {r.name: r.rank_label for r in paths.node_labels(df, "u/").collect()}
    assert got == {"A": 3, "B": 0}


def test_least_weight_path_matches_dijkstra(spark, graph, nodes, requests):
    import heapq
    import math

    _, edges = graph
    ranks = nodes.select("page_id", "rank")
    costs = {(r.src, r.dst): r.weight for r in paths.rank_link_costs(edges, ranks).collect()}
    pairs = paths.resolve_endpoints(requests, nodes)
    got = {r.request_id: r for r in paths.least_weight_path(
        paths.rank_link_costs(edges, ranks), pairs).collect()}

    def dijkstra(src, dst):
        dist, heap = {src: 0.0}, [(0.0, src)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist.get(u, math.inf):
                continue
            for (a, b), w in costs.items():
                if a == u and d + w < dist.get(b, math.inf):
                    dist[b] = d + w
                    heapq.heappush(heap, (d + w, b))
        return dist.get(dst)

    for p in pairs.collect():
        expected = None if p.from_id == p.to_id else dijkstra(p.from_id, p.to_id)
        if expected is None:
            assert p.request_id not in got
        else:
            assert got[p.request_id].total_cost == pytest.approx(expected, abs=1e-9)


def test_view_weights_reduce_to_uniform_with_equal_views(spark, graph):
    _, edges = graph
    views = spark.createDataFrame([(p, 7) for p, _ in ARTICLES], "page_id bigint, views bigint")
    weighted = rank.view_weights(edges, views)
    sums = {r.src: r.s for r in weighted.groupBy("src").agg(F.sum("weight").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())
    got = {r.page_id: r.rank for r in rank.pagerank(edges, weighted=weighted).collect()}
    for k, v in RANKS.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_salted_hot_sources_give_the_same_ranks(spark, graph):
    _, edges = graph
    got = {r.page_id: r.rank for r in rank.pagerank(edges, min_hot_degree=2).collect()}
    for k, v in RANKS.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_star_graph_hot_source(spark):
    # One source holds most links (invented graph): 0 -> 1..600, and a short chain.
    rows = [(0, i) for i in range(1, 601)] + [(1, 2), (2, 3), (3, 0), (600, 0)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    assert rank.hot_sources(rank.link_weights(edges), 4, min_degree=10).count() == 1
    plain = {r.page_id: r.rank for r in rank.pagerank(edges).collect()}
    salted = {r.page_id: r.rank for r in rank.pagerank(edges, min_hot_degree=10).collect()}
    assert plain.keys() == salted.keys()
    assert all(salted[k] == pytest.approx(v, rel=1e-12) for k, v in plain.items())


def test_two_ended_search_leaves_far_vertices_alone(spark, monkeypatch):
    """Made up: 1 leads to 4 over three hops; 200 more vertices lie behind 4, and 200
    lead to 1.  A busy vertex has its links spread over buckets."""
    links = [(1, 2), (2, 3), (3, 4), (1, 9), (9, 3), *((4, 1000 + i) for i in range(200)),
             *((2000 + i, 1) for i in range(200)), *((1000 + i, 3000 + i) for i in range(200))]
    followed, follow = set(), paths._follow

    def watched(frontier, *rest):
        followed.update(row.node for row in frontier.select("node").collect())
        return follow(frontier, *rest)

    monkeypatch.setattr(paths, "_follow", watched)
    edges = spark.createDataFrame(links, "src long, dst long")
    pairs = spark.createDataFrame([(1, 1, 4), (2, 1, 2000)], "request_id long, from_id long, to_id long")
    for min_hot_degree in (None, 50):
        found = paths.shortest_path(edges, pairs.where("request_id = 1"), min_hot_degree=min_hot_degree).collect()
        assert [(row.hops, row.path) for row in found] == [(3, [1, 2, 3, 4])]
    assert followed <= {1, 2, 3, 4, 9}
    assert paths.shortest_path(edges, pairs.where("request_id = 2")).count() == 0


def test_lightest_path_does_not_follow_the_linkers_of_a_busy_target(spark, monkeypatch):
    """Made up: 1 leads to 4 over three hops, and 200 more vertices link to 4."""
    links = [(1, 2), (2, 3), (3, 4), *((1000 + i, 4) for i in range(200)), *((3000 + i, 1000 + i) for i in range(200))]
    followed, follow = set(), paths._follow

    def watched(frontier, *rest):
        followed.update(row.node for row in frontier.select("node").collect())
        return follow(frontier, *rest)

    monkeypatch.setattr(paths, "_follow", watched)
    weighted = rank.link_weights(spark.createDataFrame(links, "src long, dst long"))
    found = paths.lightest_path(weighted, spark.createDataFrame([(1, 1, 4)], "request_id long, from_id long, to_id long"))
    assert [(row.hops, row.path, row.total_weight) for row in found.collect()] == [(3, [1, 2, 3, 4], 3.0)]
    assert followed <= {1, 2, 3}
