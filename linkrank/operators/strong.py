"""Strongly connected components, and what leads into and out of the largest.

Each round gives every vertex the first vertex, in a random order, that reaches
it.  A component never has two such labels, so the component of a label's own
vertex is what reaches it among the vertices with its label.  These components
are taken out together with all links between labels.  The first round goes by
numbers of links instead, which settles the large component at once; the random
order then halves what is left of a long chain, on average, in each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir, fixed_cache_partitioning, shuffle_partitions


@contextmanager
def _kept_by_source(edges: DataFrame) -> Iterator[DataFrame]:
    """``edges`` held in partitions by ``src``, so that steps need not shuffle them."""
    spark = edges.sparkSession
    with fixed_cache_partitioning(spark):
        held = edges.repartition(shuffle_partitions(spark), "src").persist()
        try:
            yield held
        finally:
            held.unpersist()


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``page_id`` of the seeds and of all that ``edges`` lead to from them."""
    found = newest = seeds.select("page_id").distinct().checkpoint()
    with _kept_by_source(edges.select("src", "dst")) as links:
        while not newest.isEmpty():
            newest = (links.join(newest, F.col("src") == F.col("page_id"))
                      .select(F.col("dst").alias("page_id")).distinct()
                      .join(found, "page_id", "left_anti").checkpoint())
            found = found.union(newest)
    return found


def _first_to_reach(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels(page_id, label)`` with the least label among all that reach a vertex."""
    state = labels.withColumn("changed", F.lit(True)).checkpoint()
    with _kept_by_source(edges) as links:
        while not state.where("changed").isEmpty():
            offers = (links.join(state.where("changed"), F.col("src") == F.col("page_id"))
                      .groupBy(F.col("dst").alias("page_id")).agg(F.min("label").alias("offer")))
            state = (state.join(offers, "page_id", "left")
                     .select("page_id", F.least("label", "offer").alias("label"),
                             F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("changed"))
                     .checkpoint())
    return state.drop("changed")


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _labels(edges: DataFrame, turn: int) -> DataFrame:
    ends = (edges.select(F.col("src").alias("page_id"), F.lit(1).alias("out"), F.lit(0).alias("in"))
            .union(edges.select("dst", F.lit(0), F.lit(1)))
            .groupBy("page_id").agg(F.sum("out").alias("out"), F.sum("in").alias("in")))
    order = F.xxhash64("page_id", F.lit(turn)) if turn else -F.least("out", "in")
    return ends.select("page_id", F.struct(order.alias("order"), F.col("page_id").alias("of")).alias("label"))


def strong_components(edges: DataFrame) -> DataFrame:
    """``page_id, component_id`` for every vertex of ``edges(src, dst)``.

    Two vertices share a component when each reaches the other;
    ``component_id`` is the smallest id in it.
    """
    checkpoint_dir(edges.sparkSession)
    left = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    vertices = edges.select(F.col("src").alias("page_id")).union(edges.select("dst")).distinct()
    settled, turn = None, 0
    while not left.isEmpty():
        owners = _first_to_reach(left, _labels(left, turn)).select("page_id", F.col("label.of").alias("root"))
        inside = (left.join(owners.toDF("src", "root"), "src").join(owners.toDF("dst", "other"), "dst")
                  .where(F.col("root") == F.col("other")).select("src", "dst").checkpoint())
        members = reachable(_turned(inside), owners.where(F.col("page_id") == F.col("root"))).checkpoint()
        found = owners.join(members, "page_id")
        settled = found if settled is None else settled.union(found)
        left = (inside.join(members.toDF("src"), "src", "left_anti")
                .join(members.toDF("dst"), "dst", "left_anti").select("src", "dst").checkpoint())
        turn += 1
    if settled is None:
        return vertices.withColumn("component_id", F.col("page_id"))
    smallest = settled.groupBy("root").agg(F.min("page_id").alias("component_id"))
    return (vertices.join(settled.join(smallest, "root"), "page_id", "left")
            .select("page_id", F.coalesce("component_id", "page_id").alias("component_id")))


def link_graph_core(edges: DataFrame) -> DataFrame:
    """``page_id, component_id, region`` for every vertex of ``edges``.

    The ``core`` is the component with the most vertices, of equals the one
    with the smallest id.  Others are ``in`` when they reach it, ``out`` when
    it reaches them, and else ``other``.
    """
    edges = edges.select("src", "dst").distinct().checkpoint()
    parts = strong_components(edges).checkpoint()
    largest = (parts.groupBy("component_id").count()
               .orderBy(F.desc("count"), "component_id").limit(1).select(F.col("component_id").alias("page_id")))
    core = parts.join(largest.toDF("component_id"), "component_id", "left_semi").select("page_id").checkpoint()
    marks = [found.join(core, "page_id", "left_anti").withColumn(name, F.lit(True)) for name, found in
             (("leads_in", reachable(_turned(edges), core)), ("leads_out", reachable(edges, core)))]
    return (parts.join(core.withColumn("central", F.lit(True)), "page_id", "left")
            .join(marks[0], "page_id", "left").join(marks[1], "page_id", "left")
            .select("page_id", "component_id",
                    F.when(F.col("central"), "core").when(F.col("leads_in"), "in")
                    .when(F.col("leads_out"), "out").otherwise("other").alias("region")))
