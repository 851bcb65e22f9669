"""Jobs over the main wiki's ``wiki_page`` and ``wiki_pagelinks`` tables.

The graph: articles are namespace-0 page rows with a title, as distinct
``(page_id, title)``; an edge is a namespace-0 link whose target title
equals an article title exactly and whose source id is an article id.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import clean, density, paths, rank, redirects, related, search, stats, strong, suggest
from linkrank.session import scratch_path, shuffle_partitions
from linkrank.sinks import tables as sink_tables
from linkrank.sinks import text
from linkrank.sources import staged as staged_source
from linkrank.sources import tables
from linkrank.streaming import requests as request_stream


def main_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.wiki_articles(tables.wiki_page(spark, tables_dir))


def main_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(articles, edges)`` of the main wiki."""
    return clean.wiki_graph(tables.wiki_page(spark, tables_dir),
                            tables.wiki_pagelinks(spark, tables_dir))


def main_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_graph(spark, tables_dir)[1]


def stored_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``main_graph`` with its edges written once, for jobs that read them more than
    once: two ids take far less room than the titles that cleaning has to shuffle."""
    articles, edges = main_graph(spark, tables_dir)
    path = scratch_path(spark, "edges")
    edges.write.parquet(path)
    return articles, spark.read.schema(edges.schema).parquet(path)


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_graph(spark, tables_dir)[1]


def main_ranks(spark: SparkSession, tables_dir: str, iterations: int = 30) -> DataFrame:
    return rank.pagerank(stored_edges(spark, tables_dir), iterations=iterations)


def main_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked articles ``(page_id, title, rank)``."""
    articles, edges = stored_graph(spark, tables_dir)
    return rank.ranked_pages(articles, rank.pagerank(edges))


def unranked_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that are graph vertices, without running PageRank.

    Path searches only need to know which titles are nodes; ranks are joined
    on at the end by the queries that print them.
    """
    articles, edges = main_graph(spark, tables_dir)
    vertices = rank.graph_vertices(edges)
    return (articles.join(vertices, "page_id", "left_semi")
            .select("page_id", "title", F.lit(None).cast("double").alias("rank")))


# --- cleaning ---------------------------------------------------------------

def article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespace-0 page rows as ``(page_id, page_title)``, titles as given."""
    return (tables.wiki_page(spark, tables_dir)
            .where(F.col("page_namespace") == clean.ARTICLE_NS)
            .select("page_id", "page_title"))


def article_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.wiki_article_links(tables.wiki_pagelinks(spark, tables_dir))


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = main_articles(spark, tables_dir)
    return clean.resolve_targets(article_links(spark, tables_dir), articles)


def known_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_edges(spark, tables_dir)


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.graph_vertices(main_edges(spark, tables_dir))


def link_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.link_weights(main_edges(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_ranks(spark, tables_dir)


def ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_nodes(spark, tables_dir)


def pagerank_to_tolerance(spark: SparkSession, tables_dir: str, tol: float = 1e-6) -> DataFrame:
    return rank.pagerank_to_tolerance(stored_edges(spark, tables_dir), tol=tol)


def link_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows left after each cleaning stage, in one pass per stage."""
    pagelinks = tables.wiki_pagelinks(spark, tables_dir)
    articles = main_articles(spark, tables_dir)
    ns0 = clean.wiki_article_links(pagelinks)
    resolved = clean.resolve_targets(ns0, articles)
    known = clean.known_sources(resolved, articles)

    def counted(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("link_count")).select(
            F.lit(stage).alias("stage"), "link_count")

    return (counted(pagelinks, "input").unionByName(counted(ns0, "namespace_0"))
            .unionByName(counted(resolved, "target_resolved"))
            .unionByName(counted(known, "source_known")))


# --- paths --------------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.path_requests(spark, tables_dir).select("request_id", "from_title", "to_title")


def _path_inputs(spark: SparkSession, tables_dir: str, ranked: bool):
    articles, edges = stored_graph(spark, tables_dir)
    if ranked:
        nodes = rank.ranked_pages(articles, rank.pagerank(edges))
    else:
        vertices = rank.graph_vertices(edges)
        nodes = (articles.join(vertices, "page_id", "left_semi")
                 .select("page_id", "title", F.lit(None).cast("double").alias("rank")))
    links = rank.link_weights(edges)
    return nodes, links, edges


def resolve_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.resolve_endpoints(_requests(spark, tables_dir), unranked_nodes(spark, tables_dir))


def shortest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, _, edges = _path_inputs(spark, tables_dir, ranked=False)
    pairs = paths.resolve_endpoints(_requests(spark, tables_dir), nodes)
    return paths.shortest_path(edges, pairs)


def _all_shortest(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, links, _ = _path_inputs(spark, tables_dir, ranked=False)
    pairs = paths.resolve_endpoints(_requests(spark, tables_dir), nodes)
    return paths.all_shortest_paths(links, pairs)


def all_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_shortest(spark, tables_dir).drop("weights")


def path_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.path_weights(_all_shortest(spark, tables_dir)).drop("weights")


def lightest_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, links, _ = _path_inputs(spark, tables_dir, ranked=False)
    pairs = paths.resolve_endpoints(_requests(spark, tables_dir), nodes)
    return paths.lightest_path(links, pairs)


def ranked_answers(spark: SparkSession, tables_dir: str):
    """``(requests, chosen paths, ranked nodes)`` for the path requests.

    The path search needs only which articles are nodes, not their ranks, so
    PageRank and the search are submitted from two driver threads and run as
    concurrent Spark jobs; the ranks are joined on to the chosen paths.  Both
    read one cleaned edge list, written once, and PageRank has a session of its
    own, because it changes settings that the search must not see.
    """
    requests = _requests(spark, tables_dir)
    articles, edges = main_graph(spark, tables_dir)
    folder = scratch_path(spark, "ranked_answers")
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    unranked = (articles.join(rank.graph_vertices(edges), "page_id", "left_semi")
                .select("page_id", "title", F.lit(None).cast("double").alias("rank")))
    pairs = paths.resolve_endpoints(requests, unranked).checkpoint()
    ranking = spark.newSession()
    ranking.conf.set("spark.sql.shuffle.partitions", shuffle_partitions(spark))

    def rank_pages() -> DataFrame:
        rank.pagerank(ranking.read.parquet(f"{folder}/edges")).write.parquet(f"{folder}/ranks")
        return spark.read.parquet(f"{folder}/ranks")

    def search() -> DataFrame:
        return paths.lightest_path(rank.link_weights(edges), pairs).checkpoint()

    with ThreadPoolExecutor(max_workers=2) as pool:
        ranks = pool.submit(rank_pages)
        chosen = pool.submit(search)
        return requests, chosen.result(), rank.ranked_pages(articles, ranks.result())


def weighted_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: hop rows of every request's lightest fewest-hop path."""
    _, chosen, nodes = ranked_answers(spark, tables_dir)
    return paths.path_hops(chosen, nodes)


def path_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop rows of already chosen paths, with titles and ranks."""
    _, chosen, nodes = ranked_answers(spark, tables_dir)
    return paths.path_hops(chosen.select("request_id", "path"), nodes)


def path_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    nodes, links, _ = _path_inputs(spark, tables_dir, ranked=False)
    chosen = paths.lightest_path(links, paths.resolve_endpoints(requests, nodes))
    return paths.path_status(requests, chosen).select("request_id", "status")


def path_hop_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    nodes, links, _ = _path_inputs(spark, tables_dir, ranked=False)
    chosen = paths.lightest_path(links, paths.resolve_endpoints(requests, nodes))
    return (paths.path_status(requests, chosen)
            .groupBy("status", "hops").agg(F.count(F.lit(1)).alias("request_count")))


def path_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.path_nodes(weighted_path(spark, tables_dir))


# Article link prefix of the path drawing page; the title follows unencoded.
ARTICLE_URL = "http://wikipedia.org/wiki/"


def node_labels(spark: SparkSession, tables_dir: str, base_url: str = ARTICLE_URL) -> DataFrame:
    return paths.node_labels(path_nodes(spark, tables_dir), base_url)


def reachable_within_4(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, _, edges = _path_inputs(spark, tables_dir, ranked=False)
    sources = (nodes.join(_requests(spark, tables_dir)
                          .select(F.col("from_title").alias("title")), "title", "left_semi")
               .select("page_id").distinct())
    return paths.reachable_counts(edges, sources, max_hops=4)


# --- search -------------------------------------------------------------------

def search_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = main_nodes_for_search(spark, tables_dir)
    return search.search_titles(nodes, tables.title_prefixes(spark, tables_dir))


def search_inside_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose title holds a search text anywhere, in any case."""
    return search.search_inside_titles(unranked_nodes(spark, tables_dir),
                                       tables.title_prefixes(spark, tables_dir))


def ranked_autocomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = main_nodes(spark, tables_dir)
    return search.ranked_autocomplete(nodes, tables.title_prefixes(spark, tables_dir))


def did_you_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest article title for every requested title that names none."""
    requests = _requests(spark, tables_dir)
    return suggest.closest_titles(main_articles(spark, tables_dir),
                                  requests.select(F.col("from_title").alias("title"))
                                  .union(requests.select("to_title")))


def main_nodes_for_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable titles are those of ranked articles; the rank value itself
    is not needed to match prefixes, so PageRank is skipped."""
    return unranked_nodes(spark, tables_dir)


# --- statistics and data quality ------------------------------------------------

def top_ranked_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_ranked(main_nodes(spark, tables_dir), k=100)


def top_linked_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_linked(main_edges(spark, tables_dir), k=100)


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.wanted_titles(article_links(spark, tables_dir), main_articles(spark, tables_dir))


def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles, edges = main_graph(spark, tables_dir)
    return stats.orphans(articles, edges)


def dead_end_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles, edges = main_graph(spark, tables_dir)
    return stats.dead_ends(articles, edges)


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = main_edges(spark, tables_dir)
    return stats.degree_histogram(edges, rank.graph_vertices(edges))


def namespace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.namespace_summary(tables.wiki_page(spark, tables_dir),
                                   tables.wiki_pagelinks(spark, tables_dir))


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.title_collisions(main_articles(spark, tables_dir))


def page_row_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.page_row_conflicts(tables.wiki_page(spark, tables_dir))


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.redirect_targets(main_edges(spark, tables_dir),
                                  stats.redirect_ids(tables.wiki_page(spark, tables_dir)))


def double_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.double_redirects(main_edges(spark, tables_dir),
                                  stats.redirect_ids(tables.wiki_page(spark, tables_dir)))


def merged_redirect_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often real articles link to each other, redirects followed."""
    return redirects.merged_redirect_links(stored_edges(spark, tables_dir),
                                           stats.redirect_ids(tables.wiki_page(spark, tables_dir)))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.reciprocal_links(main_edges(spark, tables_dir))


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = stored_edges(spark, tables_dir)
    return stats.weakly_connected_components(edges, rank.graph_vertices(edges))


def link_graph_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which articles reach each other both ways, and which only lead into or
    out of that core: requests between the others may have no path."""
    return strong.link_graph_core(main_edges(spark, tables_dir))


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A "see also" list: the ten articles most alike in which pages link to them."""
    return related.related_articles(stored_edges(spark, tables_dir))


def link_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs of each article's neighbours are linked too."""
    return density.link_triangles(main_edges(spark, tables_dir))


def link_graph_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each article lies in the densely linked part of the wiki."""
    return density.link_graph_layers(main_edges(spark, tables_dir))


# --- published files -------------------------------------------------------------

def write_weights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write weighted links as ``src<TAB>dst<TAB>weight`` lines; return them."""
    out_dir = out_dir or scratch_path(spark, "write_weights")
    text.write_weights(rank.link_weights(main_edges(spark, tables_dir)), out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def publish_graph_job(spark: SparkSession, ranks_path: str, weights_path: str,
                      out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load rank and weight TSV files into typed ``nodes`` and ``links``
    Parquet tables under ``out_dir`` (replacing earlier ones).  Nodes are
    sorted by title and links by source, so title lookups and link scans
    skip row groups by their statistics."""
    nodes_path, links_path = os.path.join(out_dir, "nodes"), os.path.join(out_dir, "links")
    sink_tables.write_table(staged_source.read_tsv_nodes(spark, ranks_path), nodes_path, "title")
    sink_tables.write_table(staged_source.read_tsv_links(spark, weights_path), links_path, "src")
    return spark.read.parquet(nodes_path), spark.read.parquet(links_path)


def publish_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "publish_graph")
    articles, edges = stored_graph(spark, tables_dir)
    ranks_path, weights_path = os.path.join(out_dir, "ranks"), os.path.join(out_dir, "weights")
    text.write_ranks(rank.ranked_pages(articles, rank.pagerank(edges)), ranks_path)
    text.write_weights(rank.link_weights(edges), weights_path)
    _, links = publish_graph_job(spark, ranks_path, weights_path, os.path.join(out_dir, "tables"))
    return links


def search_directory(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table that a search page looks names up in: every real article
    with its rank and all names it goes by.  A rerun replaces it."""
    out_dir = out_dir or scratch_path(spark, "search_directory")
    articles, edges = stored_graph(spark, tables_dir)
    nodes = rank.ranked_pages(articles, rank.pagerank(edges))
    sink_tables.write_table(
        redirects.search_directory(nodes, articles, edges, stats.redirect_ids(tables.wiki_page(spark, tables_dir))),
        out_dir, "title")
    return spark.read.parquet(out_dir)


def weighted_path_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve a batch end to end: write hop rows as CSV and statuses as
    Parquet under ``out_dir``; return ``(request_id, status, hops)``."""
    out_dir = out_dir or scratch_path(spark, "weighted_path_csv")
    requests, chosen, nodes = ranked_answers(spark, tables_dir)
    sink_tables.write_path_csv(paths.path_hops(chosen, nodes), os.path.join(out_dir, "hops"))
    status = paths.path_status(requests, chosen)
    status.write.mode("overwrite").parquet(os.path.join(out_dir, "status"))
    return spark.read.parquet(os.path.join(out_dir, "status"))


def _streamed_answers(spark: SparkSession, tables_dir: str,
                      work_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Answer ``path_requests`` read as a stream: ``(hops, status)``."""
    work_dir = work_dir or scratch_path(spark, "streaming_path_answers")
    nodes, links, _ = _path_inputs(spark, tables_dir, ranked=True)
    request_stream.answer_request_stream(spark, tables.table_path(tables_dir, "path_requests"),
                                         nodes, links, os.path.join(work_dir, "answers"),
                                         os.path.join(work_dir, "checkpoint"))
    return request_stream.read_answers(spark, os.path.join(work_dir, "answers"))


def streaming_path_answers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hop rows of the path requests that arrive on a stream."""
    return _streamed_answers(spark, tables_dir, work_dir)[0]


def streaming_path_answers_status(spark: SparkSession, tables_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    """One status per path request that arrives on a stream, misses included."""
    return _streamed_answers(spark, tables_dir, work_dir)[1].select("request_id", "status")


def least_weight_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least total-cost paths with PageRank-derived link costs."""
    articles, edges = stored_graph(spark, tables_dir)
    ranks = rank.pagerank(edges)
    nodes = rank.ranked_pages(articles, ranks)
    pairs = paths.resolve_endpoints(_requests(spark, tables_dir), nodes)
    return paths.least_weight_path(paths.rank_link_costs(edges, ranks), pairs)
