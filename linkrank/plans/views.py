"""Jobs over hourly page-view counts (``page_views``) of the main wiki."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.times import utc_hour
from linkrank.operators import rank, views
from linkrank.plans.main_wiki import main_articles, main_nodes, stored_graph
from linkrank.session import scratch_path
from linkrank.sources import tables


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.matched_views(tables.page_views(spark, tables_dir),
                               main_articles(spark, tables_dir))


def pageview_ingest_job(page_views: DataFrame, articles: DataFrame, out_dir: str) -> DataFrame:
    """Write per-article hourly views and quarantine the rows that match no
    article.  Both tables are partitioned by hour, so a run replaces the hours
    it is given and leaves all others alone.  An hour that has no rows for a table
    gets a row of nulls there, which takes the place of earlier ones; read both
    tables with :func:`read_hours`."""
    spark = page_views.sparkSession
    given = page_views.select("view_hour").distinct()
    outputs = {"article_hourly": views.hourly_article_views(views.matched_views(page_views, articles)),
               "unmatched": views.unmatched_rows(page_views, articles)}
    for name, rows in outputs.items():
        missing = given.join(rows.select("view_hour").distinct(), "view_hour", "left_anti")
        (rows.unionByName(missing, allowMissingColumns=True).withColumn("utc_hour", utc_hour(F.col("view_hour")))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("utc_hour").parquet(os.path.join(out_dir, name)))
    return read_hours(spark, os.path.join(out_dir, "article_hourly")).select("page_id", "view_hour", "views")


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """A table that :func:`pageview_ingest_job` wrote."""
    return spark.read.parquet(path).where(F.col("views").isNotNull()).drop("utc_hour")


def pageview_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "pageview_ingest")
    return pageview_ingest_job(tables.page_views(spark, tables_dir),
                               main_articles(spark, tables_dir), out_dir)


def daily_article_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.daily_article_views(_matched(spark, tables_dir))


def top_viewed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.top_viewed_daily(daily_article_views(spark, tables_dir), k=10)


def views_vs_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.views_vs_rank(main_nodes(spark, tables_dir), _matched(spark, tables_dir))


def trending_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.trending(daily_article_views(spark, tables_dir), k=20)


def project_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.project_hourly_totals(tables.page_views(spark, tables_dir))


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.title_variants(_matched(spark, tables_dir))


def approx_top_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.heavy_titles(tables.page_views(spark, tables_dir), share=0.01)


def view_weighted_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of an intentional surfer whose link choices follow page views;
    returns ranked articles ``(page_id, title, rank)``."""
    articles, edges = stored_graph(spark, tables_dir)
    totals = (_matched(spark, tables_dir).groupBy("page_id")
              .agg(F.sum("views").alias("views")))
    weighted = rank.view_weights(edges, totals)
    return rank.ranked_pages(articles, rank.pagerank(edges, weighted=weighted))
