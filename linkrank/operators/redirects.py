"""Redirects and the articles they finally lead to: merged links and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import copy_to_buckets, hot_sources, spread_links
from linkrank.operators.stats import redirect_targets
from linkrank.session import checkpoint_dir, shuffle_partitions


def final_articles(edges: DataFrame, redirects: DataFrame) -> DataFrame:
    """``(redirect_id, final_id)``: the non-redirects that a redirect reaches
    through redirects only.

    Final articles are handed back from redirect to redirect, one step a round,
    so only pairs of the result are ever held and loops end by themselves.
    """
    checkpoint_dir(edges.sparkSession)
    targets = redirect_targets(edges, redirects).checkpoint()
    ids = redirects.select(F.col("page_id").alias("target_id"))
    onward = targets.join(ids, "target_id", "left_semi").checkpoint()
    fresh = (targets.join(ids, "target_id", "left_anti")
             .select("redirect_id", F.col("target_id").alias("final_id")).checkpoint())
    found = fresh
    while not fresh.isEmpty():
        fresh = (onward.join(fresh.withColumnRenamed("redirect_id", "target_id"), "target_id")
                 .select("redirect_id", "final_id").distinct()
                 .join(found, ["redirect_id", "final_id"], "left_anti").checkpoint())
        found = found.unionByName(fresh).checkpoint()
    return found


def _followed(counted: DataFrame, ends: DataFrame, hot: DataFrame | None) -> DataFrame:
    """``counted`` with the ``redirect`` and ``final_id`` of each target in ``ends``, and
    nulls for others.  Links to one of the ``hot`` targets are spread over tasks."""
    links = counted.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    ends = ends.withColumnRenamed("redirect", "src").withColumn("redirect", F.lit(True))
    keys = ["src"]
    if hot is not None:
        links = spread_links(links, hot, shuffle_partitions(counted.sparkSession))
        ends, keys = copy_to_buckets(ends, hot), ["src", "salt"]
    return (links.join(ends, keys, "left")
            .select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links", "redirect", "final_id"))


def merged_redirect_links(edges: DataFrame, redirects: DataFrame, min_hot_degree: int | None = None) -> DataFrame:
    """``(src, dst, links)`` between non-redirects, where a link to a redirect
    counts for each of its final articles.  Repeated links and self-links count;
    links to redirects that lead nowhere vanish."""
    ids = redirects.select(F.col("page_id").alias("redirect")).distinct()
    ends = ids.join(final_articles(edges, redirects).withColumnRenamed("redirect_id", "redirect"), "redirect", "left")
    counted = (edges.join(ids.withColumnRenamed("redirect", "src"), "src", "left_anti")
               .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))
    hot = hot_sources(edges.select(F.col("dst").alias("src")), shuffle_partitions(edges.sparkSession), min_hot_degree)
    return (_followed(counted, ends, hot).where(F.col("redirect").isNull() | F.col("final_id").isNotNull())
            .groupBy("src", F.coalesce("final_id", "dst").alias("dst")).agg(F.sum("links").alias("links")))


def search_directory(nodes: DataFrame, articles: DataFrame, edges: DataFrame,
                     redirects: DataFrame) -> DataFrame:
    """``(page_id, title, rank, aliases)``: every ranked article that is no
    redirect, with all other names that lead to it.

    ``title`` is the smallest of its own titles.  ``aliases`` are the rest and the
    titles of redirects that end there, each once and in order; empty titles and
    ``title`` itself are none.
    """
    real = nodes.join(redirects, "page_id", "left_anti")
    own = real.groupBy("page_id").agg(F.min("title").alias("title"), F.max("rank").alias("rank"))
    ends = final_articles(edges, redirects).withColumnRenamed("redirect_id", "page_id")
    lent = articles.join(ends, "page_id").select(F.col("final_id").alias("page_id"), F.col("title").alias("name"))
    names = (real.select("page_id", F.col("title").alias("name")).unionByName(lent)
             .where(F.col("name") != "")
             .groupBy("page_id").agg(F.array_sort(F.collect_set("name")).alias("names")))
    aliases = F.array_remove(F.coalesce("names", F.array().cast("array<string>")), F.col("title"))
    return own.join(names, "page_id", "left").select("page_id", "title", "rank", aliases.alias("aliases"))
