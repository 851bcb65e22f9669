"""Physical-plan properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank, search
from linkrank.plans import main_wiki, views
from linkrank.sources import tables


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_outside_cache(node):
    """Exchange nodes of a physical plan, not counting cached subplans."""
    if node.nodeName() == "InMemoryTableScan":
        return []
    found = [node.toString()] if node.nodeName() == "Exchange" else []
    children = node.children()
    for i in range(children.size()):
        found += exchanges_outside_cache(children.apply(i))
    return found


@pytest.mark.parametrize("name", ["known_sources", "link_weights", "wanted_pages",
                                  "orphan_articles", "search_titles", "resolve_endpoints",
                                  "reciprocal_links", "degree_histogram"])
def test_no_cartesian_or_python_rows(spark, small_tables, name):
    plan = physical(getattr(main_wiki, name)(spark, small_tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = physical(main_wiki.known_sources(spark, small_tables))
    assert "EqualTo(pl_namespace,0)" in plan and "EqualTo(page_namespace,0)" in plan
    assert "ReadSchema: struct<pl_from:bigint,pl_namespace:int,pl_title:string,pl_from_namespace:int>" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, small_tables):
    nodes = main_wiki.unranked_nodes(spark, small_tables).withColumn("rank", F.lit(1.0))
    plan = physical(search.ranked_autocomplete(nodes, tables.title_prefixes(spark, small_tables)))
    assert "WindowGroupLimit" in plan
    assert "WindowGroupLimit" in physical(views.top_viewed_daily(spark, small_tables))


def test_ranking_does_not_clean_the_links_again(spark, small_tables):
    edges = main_wiki.stored_edges(spark, small_tables)
    assert "pl_title" not in physical(rank.link_weights(edges))
    assert sorted(edges.collect()) == sorted(main_wiki.main_edges(spark, small_tables).collect())


def test_path_searches_do_not_clean_the_links_again(spark, small_tables):
    nodes, links, edges = main_wiki._path_inputs(spark, small_tables, ranked=False)
    assert not any("pl_title" in physical(df) for df in (nodes, links, edges))
    assert sorted(edges.collect()) == sorted(main_wiki.main_edges(spark, small_tables).collect())


def test_pagerank_round_reuses_link_partitioning(spark, small_tables):
    edges = main_wiki.main_edges(spark, small_tables)
    links, vertices, hot = rank.prepare_graph(edges)
    try:
        ranks = vertices.select("page_id", F.lit(0.15).alias("rank"))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        two_rounds = rank._step(links, vertices, rank._step(links, vertices, ranks, 0.15, hot),
                                0.15, hot)
        shuffles = exchanges_outside_cache(two_rounds._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        rank.release(links, vertices)
    # Two rounds: one shuffle each for the contributions, none for links or vertices.
    assert len(shuffles) == 2 and all("hashpartitioning(dst" in e for e in shuffles)
