"""Title search by literal prefix or by any part, for a whole batch of searches.

A prefix matches a title when the title starts with it, byte for byte:
case-sensitive, no trimming, and ``_`` or ``%`` are ordinary characters
(so no ``LIKE``).  Prefixes shorter than ``min_length`` code points match
nothing.

Plan: every title emits its own prefixes of the lengths that are searched for,
and each distinct prefix joins on all of its characters.  So no pair that
cannot match is formed, and a prefix that many people type is matched once.
Prefixes longer than ``key_length`` characters, more than a wiki allows in a
title, join on the first of them and are then checked whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir

MIN_LENGTH = 4
KEY_LENGTH = 255
AUTOCOMPLETE_SIZE = 10


def _searches(prefixes: DataFrame, min_length: int) -> DataFrame:
    return prefixes.where(F.length("prefix") >= min_length).select("search_id", "prefix")


def prefix_matches(nodes: DataFrame, prefixes: DataFrame, key_length: int = KEY_LENGTH) -> DataFrame:
    """The columns of ``nodes`` with each distinct ``prefix`` of their titles."""
    keyed = (prefixes.select("prefix").distinct()
             .withColumn("_key", F.substring("prefix", 1, key_length)))
    lengths = [row.n for row in keyed.select(F.length("_key").alias("n")).distinct().collect()]
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("title"))
    titles = (nodes.withColumn("_n", F.explode(fitting))
              .withColumn("_key", F.expr("substring(title, 1, _n)")))
    return (keyed.join(titles, "_key").where(F.col("title").startswith(F.col("prefix")))
            .select("prefix", *nodes.columns))


def search_titles(nodes: DataFrame, prefixes: DataFrame, min_length: int = MIN_LENGTH,
                  key_length: int = KEY_LENGTH) -> DataFrame:
    """``(search_id, page_id, title)`` for every node title starting with the
    search's prefix."""
    searches = _searches(prefixes, min_length)
    matches = prefix_matches(nodes.select("page_id", "title"), searches, key_length)
    return searches.join(matches, "prefix").select("search_id", "page_id", "title")


def folded(text: Column) -> Column:
    """``text`` as compared inside titles: spaces are underscores and each
    character is lower case.  Every character stays one character, so the two
    that ``lower`` treats by their surroundings or lengthens are replaced first."""
    return F.lower(F.translate(text, " \u0130\u03a3", "_i\u03c3"))


def _pieces(rows: DataFrame, column: str, size: int) -> DataFrame:
    """``rows`` with each distinct ``piece`` of ``size`` characters of ``column``."""
    starts = F.sequence(F.lit(1), F.length(column) - size + 1)
    pieces = F.transform(starts, lambda start: F.col(column).substr(start, F.lit(size)))
    return (rows.where(F.length(column) >= size)
            .withColumn("piece", F.explode(F.array_distinct(pieces))))


def search_inside_titles(nodes: DataFrame, texts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(search_id, page_id, title)`` for every node title that holds the
    search's ``prefix`` anywhere, in any case and with ``_`` for spaces.

    Titles are listed under their pieces of ``min_length`` characters, as far as
    some text has them.  A text is only compared with the titles of its rarest
    piece, and once however many searches ask for it.  Texts that are null or
    shorter than a piece match nothing.
    """
    checkpoint_dir(nodes.sparkSession)
    searches = _searches(texts, min_length).withColumn("text", folded(F.col("prefix")))
    wanted = _pieces(searches.select("text").distinct(), "text", min_length).checkpoint()
    listed = (_pieces(nodes.select("page_id", "title", folded(F.col("title")).alias("name")), "name", min_length)
              .join(wanted.select("piece").distinct(), "piece", "left_semi").checkpoint())
    sizes = listed.groupBy("piece").agg(F.count("*").alias("titles"))
    rarest = (wanted.join(sizes, "piece", "left").groupBy("text")
              .agg(F.min_by("piece", F.struct(F.coalesce("titles", F.lit(0)), "piece")).alias("piece")))
    matches = (rarest.join(listed, "piece").where(F.contains("name", "text"))
               .select("text", "page_id", "title"))
    return searches.join(matches, "text").select("search_id", "page_id", "title")


def rank_order_key(rank_col: str = "rank"):
    """Descending sort key that treats ranks within ~1e-9 relative as equal."""
    return F.round(F.log(F.col(rank_col)), 9).desc()


def ranked_autocomplete(nodes: DataFrame, prefixes: DataFrame, size: int = AUTOCOMPLETE_SIZE,
                        min_length: int = MIN_LENGTH) -> DataFrame:
    """Each search's ``size`` best matches by rank, then title, then id."""
    searches = _searches(prefixes, min_length)
    matches = prefix_matches(nodes.select("page_id", "title", "rank"), searches)
    order = Window.partitionBy("prefix").orderBy(rank_order_key(), F.col("title"), F.col("page_id"))
    best = (matches.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= size))
    return searches.join(best, "prefix").select("search_id", "position", "page_id", "title", "rank")
