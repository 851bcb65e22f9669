"""Jobs over SQL dump text (``dump_lines``).

``dump_to_staged`` is the ingestion step: page and link tuples become
staged space-separated lines.  ``dump_to_ranked_graph`` runs the whole batch
chain and writes every stage's files: staged text, cleaned edges and
articles, ranked articles and weighted links.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import clean, rank
from linkrank.session import scratch_path
from linkrank.sinks import text
from linkrank.sources import dumps, tables


def _statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.dump_statements(tables.dump_lines(spark, tables_dir))


def staged_text(statements: DataFrame) -> DataFrame:
    """``(kind, line)``: ``page`` lines ``id ns title`` and ``link`` lines
    ``from_id to_ns to_title from_ns``, titles with escapes as written."""
    pages = text.staged_page_lines(dumps.dump_pages(statements)).select(
        F.lit("page").alias("kind"), "line")
    links = text.staged_link_lines(dumps.dump_links(statements)).select(
        F.lit("link").alias("kind"), "line")
    return pages.unionByName(links)


def dump_to_staged_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse dump lines and write ``pages`` and ``pagelinks`` text folders
    under ``out_dir``; returns the written lines with their kind."""
    staged = staged_text(dumps.dump_statements(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    pages_dir, links_dir = os.path.join(out_dir, "pages"), os.path.join(out_dir, "pagelinks")
    text.write_lines(staged.where(F.col("kind") == "page").select("line"), pages_dir)
    text.write_lines(staged.where(F.col("kind") == "link").select("line"), links_dir)
    staged.unpersist()
    spark = lines.sparkSession
    return (spark.read.text(pages_dir).select(F.lit("page").alias("kind"), F.col("value").alias("line"))
            .unionByName(spark.read.text(links_dir)
                         .select(F.lit("link").alias("kind"), F.col("value").alias("line"))))


def ranked_graph_job(raw_pages: DataFrame, raw_links: DataFrame, out_dir: str,
                     iterations: int = 30) -> DataFrame:
    """The batch chain after parsing; writes ``staged``, ``graph`` (edges,
    articles) and ``ranked`` (ranks, weights) under ``out_dir`` and returns the
    ranked articles ``(page_id, title, rank)``.  Both inputs are read repeatedly."""
    text.write_staged(raw_pages, os.path.join(out_dir, "staged", "pages"))
    text.write_staged(raw_links, os.path.join(out_dir, "staged", "pagelinks"))
    articles = clean.article_pages(raw_pages).where(F.col("title").isNotNull())
    edges = clean.known_sources(
        clean.resolve_targets(clean.article_links(raw_links), articles.distinct()), articles)
    text.write_edges(edges, os.path.join(out_dir, "graph", "edges"))
    text.write_articles(articles, os.path.join(out_dir, "graph", "articles"))
    ranks = rank.pagerank(edges, iterations=iterations)
    nodes = rank.ranked_pages(articles.distinct(), ranks)
    text.write_ranks(nodes, os.path.join(out_dir, "ranked", "ranks"))
    text.write_weights(rank.link_weights(edges), os.path.join(out_dir, "ranked", "weights"))
    return nodes


def dump_to_ranked_graph_job(lines: DataFrame, out_dir: str, iterations: int = 30) -> DataFrame:
    """:func:`ranked_graph_job` from dump text, which is parsed once."""
    tuples = dumps.store_tuples(lines, scratch_path(lines.sparkSession, "dump_tuples"))
    return ranked_graph_job(dumps.page_rows(tuples), dumps.link_rows(tuples), out_dir, iterations)


# --- published queries -----------------------------------------------------------

def dump_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _statements(spark, tables_dir).select("line_id", "file_name", "line_no",
                                                 "table_name", "payload")


def dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.dump_pages(_statements(spark, tables_dir))


def dump_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.dump_links(_statements(spark, tables_dir))


def dump_titles_unescaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.dump_pages(_statements(spark, tables_dir), unescape=True)


def dump_to_staged(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "dump_to_staged")
    return dump_to_staged_job(tables.dump_lines(spark, tables_dir), out_dir)


def dump_to_ranked_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "dump_to_ranked_graph")
    return dump_to_ranked_graph_job(tables.dump_lines(spark, tables_dir), out_dir)
