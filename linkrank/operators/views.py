"""Hourly page-view counts matched to articles.

Only the main wiki's projects count (desktop ``en`` and mobile ``en.m``);
exact repeated rows (a doubled hour file) count once.  Titles are
normalized (:mod:`linkrank.functions.titles`) and matched byte for byte to
article titles.  Percent decoding is the one Python step (an Arrow-batched
pandas UDF), and only titles that contain ``%`` go through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.titles import with_normal_title
from linkrank.functions.times import utc_day

MAIN_PROJECTS = ("en", "en.m")


def main_project_rows(page_views: DataFrame, projects=MAIN_PROJECTS) -> DataFrame:
    """Rows of the given projects, exact repeats removed."""
    return page_views.where(F.col("project").isin(*projects)).distinct()


def matched_views(page_views: DataFrame, articles: DataFrame) -> DataFrame:
    """``(page_id, title, raw_title, view_hour, views)`` for every deduplicated
    main-project row whose normalized title is an article title; a title
    held by two ids matches both."""
    rows = main_project_rows(page_views).select(F.col("page_title").alias("raw_title"),
                                                "view_hour", "views")
    normalized = with_normal_title(rows, "raw_title", "title")
    return normalized.join(articles.select("page_id", "title"), "title")


def unmatched_rows(page_views: DataFrame, articles: DataFrame) -> DataFrame:
    """Deduplicated main-project rows whose normalized title is no article."""
    rows = main_project_rows(page_views)
    normalized = with_normal_title(rows, "page_title", "title")
    return (normalized.join(articles.select("title"), "title", "left_anti")
            .drop("title"))


def hourly_article_views(matched: DataFrame) -> DataFrame:
    return matched.groupBy("page_id", "view_hour").agg(F.sum("views").alias("views"))


def daily_article_views(matched: DataFrame) -> DataFrame:
    return (matched.groupBy("page_id", utc_day(F.col("view_hour")).alias("day"))
            .agg(F.sum("views").alias("views")))


def matched_view_days(view_days: DataFrame, articles: DataFrame) -> DataFrame:
    """``(page_id, day, views)`` from a table of daily counts, its rows chosen
    and matched to articles as hourly ones are."""
    normalized = with_normal_title(main_project_rows(view_days), "page_title", "title")
    return (normalized.join(articles.select("page_id", "title"), "title")
            .groupBy("page_id", F.col("view_day").alias("day")).agg(F.sum("views").alias("views")))


def top_viewed_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed articles per day; ties by id.  The filter on
    ``row_number`` lets Spark keep only the top ``k`` per day on each map
    task before the shuffle."""
    order = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("page_id"))
    return (daily.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= k)
            .select("day", "position", "page_id", "views"))


def views_vs_rank(nodes: DataFrame, matched: DataFrame) -> DataFrame:
    totals = matched.groupBy("page_id").agg(F.sum("views").alias("total_views"))
    return (nodes.join(totals, "page_id", "left")
            .select("page_id", "title", "rank",
                    F.coalesce(F.col("total_views"), F.lit(0)).cast("bigint").alias("total_views")))


def trending(daily: DataFrame, k: int = 20, prior_days: int = 6, min_views: int = 100) -> DataFrame:
    """Articles whose views on the last day jump most above their average
    over the ``prior_days`` before it: ``score = last / (1 + prior_mean)``."""
    last_day = daily.agg(F.max("day").alias("d")).first()["d"]
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "position int, page_id bigint, last_day bigint, prior_mean double, score double")
    window = daily.where((F.col("day") <= F.lit(last_day))
                         & (F.col("day") >= F.date_sub(F.lit(last_day), prior_days)))
    per_page = window.groupBy("page_id").agg(
        F.sum(F.when(F.col("day") == F.lit(last_day), F.col("views")).otherwise(0)).alias("last_day"),
        F.sum(F.when(F.col("day") < F.lit(last_day), F.col("views")).otherwise(0)).alias("prior"))
    scored = (per_page.where(F.col("last_day") >= min_views)
              .select("page_id", F.col("last_day").cast("bigint").alias("last_day"),
                      (F.col("prior") / F.lit(float(prior_days))).alias("prior_mean"))
              .withColumn("score", F.col("last_day") / (F.lit(1.0) + F.col("prior_mean"))))
    order = [F.col("score").desc(), F.col("page_id")]
    top = scored.orderBy(*order).limit(k)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("position", "page_id", "last_day", "prior_mean", "score"))


def project_hourly_totals(page_views: DataFrame) -> DataFrame:
    return (page_views.distinct().groupBy("project", "view_hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("views").alias("views"),
                 F.sum("bytes_sent").alias("bytes_sent")))


def title_variants(matched: DataFrame) -> DataFrame:
    """Raw titles that reach an article only after normalization."""
    return (matched.where(F.col("raw_title") != F.col("title"))
            .groupBy("page_id", F.col("raw_title").alias("variant"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("views").alias("views")))


def heavy_titles(page_views: DataFrame, share: float = 0.01) -> DataFrame:
    """Raw titles holding at least ``share`` of all views, with their exact
    totals.  The per-title sums are partial aggregates; one scalar (the grand
    total) sets the threshold."""
    totals = page_views.groupBy("page_title").agg(F.sum("views").alias("views_estimate"))
    grand = page_views.agg(F.sum("views").alias("n")).first()["n"] or 0
    # The slack keeps titles exactly at the threshold despite float rounding.
    return totals.where(F.col("views_estimate") >= F.lit(share * grand * (1 - 1e-12)))
