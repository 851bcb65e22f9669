"""Connected components by contracting the graph.

Each round points every vertex at the smallest vertex near it, in two steps:
*large-star* moves a vertex's larger neighbours to its smallest one, and
*small-star* moves the vertex itself there together with its smaller
neighbours.  Paths shrink to stars in a number of rounds that grows with the
logarithm of the graph's size, whatever its diameter.  No join is keyed on a
component's label: neighbours of a hub meet it under their own ids after the
first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high"))
    lowest = (both.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("nearest"))
              .select("at", F.least("at", "nearest").alias("lowest")))
    return (both.where(F.col("low") > F.col("high")).join(lowest, F.col("high") == F.col("at"))
            .select(F.col("low").alias("high"), F.col("lowest").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("lowest"))
    moved = (links.join(lowest, F.col("high") == F.col("at"))
             .select(F.col("low").alias("high"), F.col("lowest").alias("low")))
    own = lowest.select(F.col("at").alias("high"), F.col("lowest").alias("low"))
    return moved.where(F.col("high") != F.col("low")).union(own).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex`` and ``component`` (the smallest vertex reachable) for every
    vertex at an end of an edge between two different vertices.

    ``a`` and ``b`` name the integer columns of the ends; direction, repeated
    edges, self-links and edges with a null end make no difference.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("vertex"), F.col("low").alias("component")).union(roots)
