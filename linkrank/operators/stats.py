"""Graph statistics and data-quality reports over a cleaned link graph.

Counts use partial (map-side) aggregation, so a hub id costs one row per
partition in the shuffle.  Top-k lists use ``orderBy(...).limit(k)``, which
Spark runs as a per-partition top-k followed by a merge of at most
``k * partitions`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.search import rank_order_key
from linkrank.operators.components import connected_components


def _positioned(top: DataFrame, *order) -> DataFrame:
    # ``top`` already holds at most k rows, so one ordered window is cheap.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_ranked(nodes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked nodes; ties by title then id."""
    order = [rank_order_key(), F.col("title"), F.col("page_id")]
    top = nodes.orderBy(*order).limit(k)
    return _positioned(top, *order).select("position", "page_id", "title", "rank")


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_edges"))


def top_linked(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` ids with the most incoming edges; ties by id."""
    order = [F.col("in_edges").desc(), F.col("page_id")]
    top = in_degrees(edges).orderBy(*order).limit(k)
    return _positioned(top, *order).select("position", "page_id", "in_edges")


def wanted_titles(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Target titles that are no article: link rows and distinct sources."""
    titles = articles.select(F.col("title").alias("to_title"))
    missing = links.join(titles, "to_title", "left_anti")
    return (missing.groupBy(F.col("to_title").alias("title"))
            .agg(F.count(F.lit(1)).alias("link_rows"),
                 F.countDistinct("from_id").alias("linking_pages")))


def orphans(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Article ids that no other article links to (self-links do not count)."""
    linked = edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("page_id"))
    return articles.select("page_id").distinct().join(linked, "page_id", "left_anti")


def dead_ends(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Article ids with no outgoing edge."""
    sources = edges.select(F.col("src").alias("page_id"))
    return articles.select("page_id").distinct().join(sources, "page_id", "left_anti")


def degree_histogram(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(direction, degree, vertex_count)`` over all vertices, zeros included."""
    def histogram(key: str, direction: str) -> DataFrame:
        degrees = edges.groupBy(F.col(key).alias("page_id")).agg(F.count(F.lit(1)).alias("d"))
        per_vertex = (vertices.join(degrees, "page_id", "left")
                      .select(F.coalesce(F.col("d"), F.lit(0)).cast("bigint").alias("degree")))
        return (per_vertex.groupBy("degree").agg(F.count(F.lit(1)).alias("vertex_count"))
                .select(F.lit(direction).alias("direction"), "degree", "vertex_count"))

    return histogram("dst", "in").unionByName(histogram("src", "out"))


def namespace_summary(wiki_page: DataFrame, wiki_pagelinks: DataFrame) -> DataFrame:
    """Page rows, distinct page ids, and link rows from and to each namespace."""
    pages = (wiki_page.groupBy(F.col("page_namespace").alias("ns"))
             .agg(F.count(F.lit(1)).alias("page_rows"),
                  F.countDistinct("page_id").alias("distinct_pages")))
    from_ns = (wiki_pagelinks.groupBy(F.col("pl_from_namespace").alias("ns"))
               .agg(F.count(F.lit(1)).alias("links_from")))
    to_ns = (wiki_pagelinks.groupBy(F.col("pl_namespace").alias("ns"))
             .agg(F.count(F.lit(1)).alias("links_to")))
    joined = pages.join(from_ns, "ns", "full").join(to_ns, "ns", "full")
    return joined.select("ns", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("page_rows", "distinct_pages", "links_from", "links_to")])


def title_collisions(raw_articles: DataFrame) -> DataFrame:
    """Titles held by two or more distinct ids, with the ids ascending."""
    return (raw_articles.select("title", "page_id").distinct()
            .groupBy("title").agg(F.array_sort(F.collect_list("page_id")).alias("page_ids"))
            .where(F.size("page_ids") >= 2))


def page_row_conflicts(wiki_page: DataFrame) -> DataFrame:
    """Ids in several rows: row count, distinct full rows, distinct titles."""
    counts = (wiki_page.groupBy("page_id").agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") >= 2))
    distinct_rows = (wiki_page.distinct().groupBy("page_id")
                     .agg(F.count(F.lit(1)).alias("distinct_rows"),
                          F.array_sort(F.collect_set("page_title")).alias("titles")))
    return counts.join(distinct_rows, "page_id").select("page_id", "row_count",
                                                         "distinct_rows", "titles")


def redirect_ids(wiki_page: DataFrame) -> DataFrame:
    """Ids with a namespace-0 row flagged as a redirect."""
    return (wiki_page.where((F.col("page_namespace") == 0) & (F.col("page_is_redirect") == 1))
            .select("page_id").distinct())


def redirect_targets(edges: DataFrame, redirects: DataFrame) -> DataFrame:
    return (edges.join(redirects.select(F.col("page_id").alias("src")), "src", "left_semi")
            .select(F.col("src").alias("redirect_id"), F.col("dst").alias("target_id"))
            .distinct())


def double_redirects(edges: DataFrame, redirects: DataFrame) -> DataFrame:
    ids = redirects.select("page_id")
    return (edges.where(F.col("src") != F.col("dst"))
            .join(ids.withColumnRenamed("page_id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("page_id", "dst"), "dst", "left_semi")
            .select(F.col("src").alias("redirect_id"), F.col("dst").alias("via_id"))
            .distinct())


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs with an edge each way, as ``page_a < page_b``."""
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"))
    return forward.join(backward, ["page_a", "page_b"], "left_semi")


def weakly_connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id of its undirected component."""
    found = connected_components(edges, "src", "dst").withColumnRenamed("vertex", "page_id")
    return (vertices.select("page_id").join(found, "page_id", "left")
            .select("page_id", F.coalesce("component", "page_id").alias("component_id")))
