"""From raw page and link rows to a clean edge list.

A link names its source by page id and its target by title, so cleaning is
two joins: target titles become ids (``resolve_targets``), then links whose
source id is not an article are dropped (``known_sources``).  Duplicate links
and self-links are kept; they count in out-degrees and PageRank.

Scale notes: the title join shuffles links by target title.  A hub title can
be the target of a large share of all links; adaptive execution splits that
partition (``spark.sql.adaptive.skewJoin.enabled``) instead of one task
taking it all.  The source check is a left-semi join, so an id with two
article rows never multiplies edges and no distinct pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARTICLE_NS = 0


def article_pages(raw_pages: DataFrame, ns: int = ARTICLE_NS) -> DataFrame:
    """Keep the pages of one namespace as ``(page_id, title)``."""
    return raw_pages.where(F.col("ns") == ns).select("page_id", "title")


def article_links(raw_links: DataFrame, ns: int = ARTICLE_NS) -> DataFrame:
    """Keep links whose target and source are both in ``ns``, as join keys."""
    return (raw_links
            .where((F.col("to_ns") == ns) & (F.col("from_ns") == ns))
            .select("from_id", "to_title"))


def resolve_targets(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Turn target titles into ids: one ``(src, dst)`` per matching article.

    Titles match byte for byte.  A title held by two article ids yields two
    rows; links to titles that are no article vanish.
    """
    targets = articles.select(F.col("title").alias("to_title"),
                              F.col("page_id").alias("dst"))
    return (links.join(targets, "to_title", "inner")
            .select(F.col("from_id").alias("src"), "dst"))


def known_sources(resolved: DataFrame, articles: DataFrame) -> DataFrame:
    """Drop resolved links whose source id is not an article id."""
    ids = articles.select(F.col("page_id").alias("src"))
    return resolved.join(ids, "src", "left_semi").select("src", "dst")


def clean_edges(links: DataFrame, articles: DataFrame) -> DataFrame:
    """``known_sources(resolve_targets(links, articles), articles)``."""
    return known_sources(resolve_targets(links, articles), articles)


# --- adapters for MediaWiki ``page`` / ``pagelinks`` tables -----------------

def wiki_raw_pages(wiki_page: DataFrame) -> DataFrame:
    """MediaWiki page rows as ``raw_pages`` (page_id, ns, title)."""
    return wiki_page.select("page_id", F.col("page_namespace").alias("ns"),
                            F.col("page_title").alias("title"))


def wiki_raw_links(wiki_pagelinks: DataFrame) -> DataFrame:
    """MediaWiki pagelinks rows as ``raw_links``."""
    return wiki_pagelinks.select(F.col("pl_from").alias("from_id"),
                                 F.col("pl_namespace").alias("to_ns"),
                                 F.col("pl_title").alias("to_title"),
                                 F.col("pl_from_namespace").alias("from_ns"))


def wiki_articles(wiki_page: DataFrame, ns: int = ARTICLE_NS) -> DataFrame:
    """Distinct ``(page_id, title)`` of a namespace with a non-null title.

    A moved page can leave two rows with one id and two titles; both stay.
    """
    return (article_pages(wiki_raw_pages(wiki_page), ns)
            .where(F.col("title").isNotNull())
            .distinct())


def wiki_article_links(wiki_pagelinks: DataFrame, ns: int = ARTICLE_NS) -> DataFrame:
    return article_links(wiki_raw_links(wiki_pagelinks), ns)


def wiki_graph(wiki_page: DataFrame, wiki_pagelinks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(articles, edges)`` of a MediaWiki page and pagelinks table pair."""
    articles = wiki_articles(wiki_page)
    edges = clean_edges(wiki_article_links(wiki_pagelinks), articles)
    return articles, edges
