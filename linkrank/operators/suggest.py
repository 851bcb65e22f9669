"""Closest existing titles for titles that name no article.

Two titles at most ``MOST_EDITS`` characters apart share a piece: of an article
title cut into ``MOST_EDITS + 1`` pieces, every edit spoils one at most, and the
piece left whole stands in the other title no more than ``MOST_EDITS``
characters away.  So an article title has one join key per piece and a searched
title a fixed number of keys, and only pairs that agree in one are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.titles import stored_form

MOST_EDITS = 2
_PIECES = MOST_EDITS + 1


def _cut(length: Column, piece: Column) -> Column:
    """Where a piece, counted from 0, begins in a title of ``length`` characters."""
    return F.floor(length * piece / _PIECES).cast("int")


def _each(first: Column, last: Column) -> Column:
    """One row for each number from ``first`` to ``last``."""
    return F.explode(F.sequence(first, last))


def _article_keys(titles: DataFrame) -> DataFrame:
    begin = _cut(F.col("size"), F.col("piece"))
    return (titles.select(F.col("title").alias("suggestion"), F.length("title").alias("size"))
            .withColumn("piece", _each(F.lit(0), F.lit(MOST_EDITS)))
            .withColumn("part", F.substring("suggestion", begin + 1, _cut(F.col("size"), F.col("piece") + 1) - begin)))


def _search_keys(wanted: DataFrame) -> DataFrame:
    """Keys for every article length within reach and every shift of a piece."""
    begin = _cut(F.col("size"), F.col("piece"))
    width = _cut(F.col("size"), F.col("piece") + 1) - begin
    start = begin + F.col("shift")
    return (wanted.withColumn("size", _each(F.length("form") - MOST_EDITS, F.length("form") + MOST_EDITS))
            .where(F.col("size") > 0)
            .withColumn("piece", _each(F.lit(0), F.lit(MOST_EDITS)))
            .withColumn("shift", _each(F.lit(-MOST_EDITS), F.lit(MOST_EDITS)))
            .where((start >= 0) & (start + width <= F.length("form")))
            .select("form", "size", "piece", F.substring("form", start + 1, width).alias("part")).distinct())


def closest_titles(titles: DataFrame, searched: DataFrame) -> DataFrame:
    """``(title, suggestion, distance)`` for each distinct ``title`` of
    ``searched`` that is not among ``titles(title)``.

    The searched title is brought to its stored form first.  The distance
    counts inserted, deleted and replaced characters; equally close titles go
    by byte order.  Without a title ``MOST_EDITS`` away or nearer both are
    null.  Null and empty titles are left out on either side.
    """
    known = titles.select("title").where(F.col("title") != "").distinct()
    unknown = (searched.select("title").where(F.col("title") != "").distinct()
               .join(known, "title", "left_anti").withColumn("form", stored_form(F.col("title"))))
    pairs = _search_keys(unknown.select("form").distinct()).join(_article_keys(known), ["size", "piece", "part"])
    best = (pairs.withColumn("distance", F.levenshtein("form", "suggestion", MOST_EDITS))
            .where(F.col("distance") >= 0)
            .groupBy("form").agg(F.min(F.struct("distance", "suggestion")).alias("best")))
    return (unknown.join(best, "form", "left")
            .select("title", "best.suggestion", "best.distance"))
