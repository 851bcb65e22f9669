"""Vertices, link weights and PageRank over an edge list.

The recurrence is the static (fixed round count) PageRank::

    weight(u->v) = 1 / out_degree(u)      repeated links and self-links count
    r_0(v)       = reset                  (or ``initial``)
    r_k+1(v)     = reset + (1 - reset) * sum over edges u->v of r_k(u) * weight(u->v)

Rank at dead ends is not redistributed and nothing is rescaled unless
``normalize`` is set (then ranks sum to the vertex count).

Physical plan per round: ``links`` is hash-partitioned by ``src`` once and
persisted; the previous ranks (one row per vertex, partitioned by id) are
the hash side of a shuffled hash join, so the edge list is never re-sorted
or re-shuffled.  Sources with a large share of all links are spread over
salt buckets (and only their ranks replicated), so one source's fan-out
never sits in one task.  Contributions are summed per ``dst`` with a partial
(map-side) aggregate, so a hub target costs one row per partition in the
shuffle.  Every few rounds the ranks are checkpointed to the shared
checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import (adaptive_disabled, checkpoint_dir, fixed_cache_partitioning,
                              shuffle_partitions)


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of an edge, as ``page_id``."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("page_id"))
            .distinct())


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)``; repeats and self-links count."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def link_weights(edges: DataFrame) -> DataFrame:
    """Every edge with ``weight = 1 / out_degree(src)`` as a double.

    The degree aggregate and the join back both key on ``src``, so the edge
    list is shuffled once and the join reuses that partitioning.
    """
    return (edges.join(out_degrees(edges), "src")
            .select("src", "dst",
                    (F.lit(1.0) / F.col("out_degree").cast("double")).alias("weight")))


def ranked_pages(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """Attach titles to ranks: one row per article whose id has a rank."""
    return articles.join(ranks, "page_id", "inner").select("page_id", "title", "rank")


def contributions(links: DataFrame, ranks: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``(dst, share)`` rows: each link's share of its source's rank.

    Without hot sources the links and ranks are co-partitioned by source and
    join without a shuffle.  With hot sources, each hot source's rank is
    replicated to the salt buckets its links were spread over.
    """
    shares = ranks.select(F.col("page_id").alias("src"), "rank")
    if hot is None:
        return links.join(shares.hint("shuffle_hash"), "src").select(
            "dst", (F.col("rank") * F.col("weight")).alias("share"))
    return links.join(copy_to_buckets(shares, hot).hint("shuffle_hash"), ["src", "salt"]).select(
        "dst", (F.col("rank") * F.col("weight")).alias("share"))


def _step(links: DataFrame, vertices: DataFrame, ranks: DataFrame, reset: float,
          hot: DataFrame | None = None) -> DataFrame:
    summed = (contributions(links, ranks, hot)
              .groupBy("dst").agg(F.sum("share").alias("total"))
              .withColumnRenamed("dst", "page_id"))
    # Vertices without incoming links get no contribution row; the left join
    # keeps them.  Both sides are hash-partitioned by page_id, so it needs no
    # shuffle.
    return (vertices.join(summed.hint("shuffle_hash"), "page_id", "left")
            .select("page_id", (F.lit(reset) + F.lit(1.0 - reset)
                                * F.coalesce(F.col("total"), F.lit(0.0))).alias("rank")))


def hot_sources(weights: DataFrame, parts: int, min_degree: int | None = None) -> DataFrame | None:
    """Sources with more than ``total / (2 * parts)`` links (and at least
    ``min_degree``), with the number of salt buckets to spread them over.

    Their count is below ``2 * parts`` by construction, so the list is a
    bounded broadcast.  Returns ``None`` when there is no such source.
    """
    degrees = weights.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    stats = degrees.agg(F.sum("d").alias("total"), F.max("d").alias("top")).first()
    total, top = stats["total"] or 0, stats["top"] or 0
    threshold = max(total / (2.0 * parts), float(min_degree if min_degree is not None else 100_000))
    if top <= threshold:
        return None
    return (degrees.where(F.col("d") > threshold)
            .select("src", F.least(F.lit(parts), F.ceil(F.col("d") / F.lit(threshold)))
                    .cast("int").alias("fan"))
            .checkpoint())


def spread_links(links: DataFrame, hot: DataFrame | None, parts: int) -> DataFrame:
    """``links`` hash-partitioned by source.  Those of ``hot`` sources are
    spread over ``salt`` buckets by target, so no task holds one source's
    whole fan-out; the column is there only with hot sources."""
    if hot is None:
        return links.repartition(parts, "src")
    salt = F.when(F.col("fan").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("dst"), F.col("fan")).cast("int"))
    return (links.join(F.broadcast(hot), "src", "left")
            .select(*links.columns, salt.alias("salt")).repartition(parts, "src", "salt"))


def copy_to_buckets(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """``rows`` with a ``salt`` column: one copy for each bucket that
    :func:`spread_links` gave the links of the row's ``src``."""
    return (rows.join(F.broadcast(hot), "src", "left")
            .select(*rows.columns, F.explode(F.sequence(
                F.lit(0), F.coalesce(F.col("fan"), F.lit(1)) - 1)).alias("salt")))


def prepare_graph(edges: DataFrame, weighted: DataFrame | None = None,
             min_hot_degree: int | None = None):
    """Hash-partition the weighted links by source and the vertex set by id,
    and persist both, so every round joins them without re-running the
    cleaning plan.  A lost cached block
    is rebuilt from its lineage; the ranks are checkpointed to reliable
    storage."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = shuffle_partitions(spark)
    source = link_weights(edges) if weighted is None else weighted
    hot = hot_sources(source, parts, min_hot_degree)
    with fixed_cache_partitioning(spark):
        links = spread_links(source, hot, parts).persist(StorageLevel.MEMORY_AND_DISK)
        vertices = (graph_vertices(edges).repartition(parts, "page_id")
                    .persist(StorageLevel.MEMORY_AND_DISK))
        links.count()
        vertices.count()
    return links, vertices, hot


def release(*frames: DataFrame) -> None:
    for frame in frames:
        frame.unpersist()


def _normalized(ranks: DataFrame) -> DataFrame:
    totals = ranks.agg(F.sum("rank").alias("rank_sum"), F.count(F.lit(1)).alias("n")).first()
    if not totals["n"]:
        return ranks
    scale = float(totals["n"]) / totals["rank_sum"]
    return ranks.select("page_id", (F.col("rank") * F.lit(scale)).alias("rank"))


def pagerank(edges: DataFrame, iterations: int = 30, reset: float = 0.15,
             initial: float | None = None, normalize: bool = False,
             checkpoint_every: int = 5, weighted: DataFrame | None = None,
             min_hot_degree: int | None = None) -> DataFrame:
    """Static PageRank: ``iterations`` rounds of the recurrence above.

    Returns ``(page_id, rank)`` for every vertex; a vertex without incoming
    links keeps ``reset``.  The result is checkpointed, so it does not depend
    on cached inputs after the call.  ``weighted`` replaces the uniform
    ``1 / out_degree`` transition weights with given ``(src, dst, weight)``.
    """
    links, vertices, hot = prepare_graph(edges, weighted, min_hot_degree)
    start = reset if initial is None else initial
    ranks = vertices.select("page_id", F.lit(float(start)).alias("rank"))
    with adaptive_disabled(edges.sparkSession):
        for i in range(iterations):
            ranks = _step(links, vertices, ranks, reset, hot)
            if (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
                ranks = ranks.checkpoint()
        if normalize:
            ranks = _normalized(ranks)
        ranks = ranks.checkpoint()
    release(links, vertices)
    return ranks


def pagerank_to_tolerance(edges: DataFrame, tol: float = 1e-6, reset: float = 0.15,
                          max_rounds: int | None = None,
                          min_hot_degree: int | None = None) -> DataFrame:
    """PageRank run until no rank moves by ``tol`` or more in one round.

    Returns ``(page_id, rank, rounds)`` where ``rounds`` is the first k >= 1
    with ``max |r_k - r_k-1| < tol``.  Each round checkpoints its ranks, then
    a single-value aggregate over the co-partitioned old and new ranks
    decides whether to go on; nothing else reaches the driver.
    """
    links, vertices, hot = prepare_graph(edges, min_hot_degree=min_hot_degree)
    ranks = vertices.select("page_id", F.lit(float(reset)).alias("rank")).checkpoint()
    rounds = 0
    with adaptive_disabled(edges.sparkSession):
        while True:
            new = _step(links, vertices, ranks, reset, hot).checkpoint()
            rounds += 1
            moved = (new.join(ranks.withColumnRenamed("rank", "old"), "page_id")
                     .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("d"))
                     .first()["d"])
            ranks = new
            if moved is None or moved < tol or (max_rounds is not None and rounds >= max_rounds):
                break
    release(links, vertices)
    return ranks.withColumn("rounds", F.lit(rounds).cast("int"))


def view_weights(edges: DataFrame, views: DataFrame) -> DataFrame:
    """Transition weights of an intentional surfer who follows links in
    proportion to the target's page views (plus one, so unviewed targets
    keep a share): ``(views(v) + 1) / sum over u's links of (views(w) + 1)``.
    Repeated links count once per row, as in the uniform weights."""
    pull = (edges.join(views.select(F.col("page_id").alias("dst"), "views"), "dst", "left")
            .select("src", "dst", (F.coalesce(F.col("views"), F.lit(0)) + F.lit(1))
                    .cast("double").alias("pull")))
    totals = pull.groupBy("src").agg(F.sum("pull").alias("total"))
    return (pull.join(totals, "src")
            .select("src", "dst", (F.col("pull") / F.col("total")).alias("weight")))


def extrapolated_pagerank(edges: DataFrame, rounds: int = 15, target: int = 30,
                          reset: float = 0.15, checkpoint_every: int = 5,
                          min_hot_degree: int | None = None) -> DataFrame:
    """Estimate the ``target``-round ranks from ``rounds`` rounds.

    The per-round changes ``d_k = r_k - r_k-1`` of the recurrence shrink
    geometrically, so the remaining ``target - rounds`` changes are summed
    as a geometric series with each vertex's own ratio ``d_k / d_k-1``
    (clamped to ``[0, 1 - reset]``).  Costs ``rounds`` rounds instead of
    ``target``.  Returns ``(page_id, rank_estimate)``.
    """
    if rounds < 3 or rounds > target:
        raise ValueError("need 3 <= rounds <= target")
    links, vertices, hot = prepare_graph(edges, min_hot_degree=min_hot_degree)
    ranks = vertices.select("page_id", F.lit(float(reset)).alias("rank"))
    history = []
    with adaptive_disabled(edges.sparkSession):
        for i in range(1, rounds + 1):
            ranks = _step(links, vertices, ranks, reset, hot)
            if i >= rounds - 2 or i % checkpoint_every == 0:
                ranks = ranks.checkpoint()
            if i >= rounds - 2:
                history.append(ranks)
    older, previous, last = history
    joined = (last.join(previous.withColumnRenamed("rank", "r1"), "page_id")
              .join(older.withColumnRenamed("rank", "r2"), "page_id"))
    change, before = F.col("rank") - F.col("r1"), F.col("r1") - F.col("r2")
    ratio = F.when(before > 0, F.least(F.greatest(change / before, F.lit(0.0)),
                                       F.lit(1.0 - reset))).otherwise(F.lit(0.0))
    remaining = target - rounds
    series = ratio * (F.lit(1.0) - F.pow(ratio, F.lit(float(remaining)))) / (F.lit(1.0) - ratio)
    result = (joined.select("page_id", (F.col("rank") + change * series).alias("rank_estimate"))
              .checkpoint())
    release(links, vertices)
    return result
