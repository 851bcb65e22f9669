"""Approximate nearest neighbours by inner product, in a forest of trees.

Each tree halves the vectors again and again by a hyperplane through the median
of a random direction.  A query walks all trees at once: one priority queue
holds every branch not taken, nearest to the query first, and leaves are
visited in that order, whichever tree they are in.  The vectors of the visited
leaves are then ranked by their exact inner product.

How many leaves to visit depends on the data: clustered vectors need few,
vectors without structure many.  It is measured, by finding the true
neighbours of some queries among all rows and taking the fewest leaves that
would have found the wanted share of them.

Inner products become distances by one more coordinate that lifts all vectors
to the same length, so long vectors are not lost among near ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir

HIT = "struct<score:double,minus_id:long>"


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth; node 1 is a root and node n has 2n and 2n + 1."""

    planes: np.ndarray  # tree, node, coordinate
    offsets: np.ndarray  # tree, node
    longest: float

    @property
    def width(self) -> int:
        return self.offsets.shape[1]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0.0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        lifted, found = self.lifted(vectors), []
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets)):
            side = lifted @ planes.T > offsets
            node = np.ones(len(vectors), dtype=np.int64)
            while node.size and node[0] < self.width:
                node = 2 * node + side[np.arange(len(node)), node]
            found.append(node - self.width + tree * self.width)
        return np.column_stack(found)

    def visits(self, query: np.ndarray, most: int, held: np.ndarray | None = None,
               least: int = 0) -> list[int]:
        """The first ``most`` leaves in order of the shared priority queue, and
        more until those of one tree have ``least`` rows; ``held`` counts each
        leaf's.  Other trees have the same rows again."""
        margins = self.planes @ np.append(query, 0.0) - self.offsets
        queue = [(0.0, tree, 1) for tree in range(len(self.planes))]
        found: list[int] = []
        met = [0] * len(self.planes)
        while queue and (len(found) < most or max(met) < least):
            cost, tree, node = heapq.heappop(queue)
            while node < self.width:
                margin = float(margins[tree, node])
                heapq.heappush(queue, (cost + margin * margin, tree, 2 * node + (margin <= 0)))
                node = 2 * node + (margin > 0)
            found.append(node - self.width + tree * self.width)
            if held is not None:
                met[tree] += held[found[-1]]
        return found


def grow(sample: np.ndarray, trees: int, depth: int, longest: float, seed: int = 0) -> Forest:
    """A forest over ``sample``, which holds at least one vector."""
    random, width = np.random.default_rng(seed), 1 << depth
    forest = Forest(np.zeros((trees, width, sample.shape[1] + 1)), np.zeros((trees, width)), longest)
    lifted = forest.lifted(sample)
    for planes, offsets in zip(forest.planes, forest.offsets):
        node = np.ones(len(lifted), dtype=np.int64)
        for split in range(1, width):
            inside = np.flatnonzero(node == split)
            if len(inside) > 1:
                a, b = lifted[random.choice(inside, 2, replace=False)]
                planes[split] = (a - b) / (np.linalg.norm(a - b) or 1.0)
                along = lifted[inside] @ planes[split]
                offsets[split] = np.median(along)
                node[inside] = 2 * split + (along > offsets[split])
    return forest


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
              count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the exact scores and ids of its best rows but itself.

    A matrix product finds the candidates; those near the last place are then
    scored one by one, always in the same order of additions, so that equal
    vectors tie exactly wherever they are met.
    """
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ rows.T
        for query, own, scores in zip(queries[start:], query_ids[start:], rough):
            scores[ids == own] = -np.inf
            if len(scores) > count:
                last = np.partition(scores, -count)[-count]
                near = np.flatnonzero(scores >= last - 1e-9 * (1 + abs(last)))
            else:
                near = np.arange(len(scores))
            near = near[ids[near] != own]
            exact = (rows[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:count]
            yield exact[order], ids[near][order]


def _hits(query_ids, found) -> dict[str, pa.Array]:
    found = list(found)
    cuts = pa.array(np.cumsum([0, *(len(scores) for scores, _ in found)]), pa.int32())
    scores = np.concatenate([np.empty(0), *(s for s, _ in found)])
    ids = np.concatenate([np.empty(0, np.int64), *(i for _, i in found)])
    return {"query_id": pa.array(query_ids, pa.int64()),
            "hits": pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(
                [pa.array(scores), pa.array(-ids)], names=["score", "minus_id"]))}


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The best of all hits of a query; one found in several trees counts once.
    Once sorted, equal hits are neighbours, so each is compared with one other."""
    hits = F.sort_array(F.flatten(F.collect_list("hits")), asc=False)
    first = F.filter("hits", lambda hit, i: (i == 0) | (hit != F.get("hits", i - 1)))
    return (found.groupBy("query_id").agg(hits.alias("hits"))
            .select("query_id", F.slice(first, 1, count).alias("hits")))


def usable(vector: Column, size: int) -> Column:
    """Of the given size, all components finite, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _exact(rows: DataFrame, queries: np.ndarray, query_ids: np.ndarray, count: int) -> DataFrame:
    """True neighbours of a few queries, from one pass over all rows."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict(_hits(query_ids, best_rows(
                    queries, query_ids, _matrix(batch["vector"]), batch["id"].to_numpy(), count)))

    return _merged(rows.mapInArrow(scan, f"query_id long, hits array<{HIT}>"), count)


def _leaves_needed(forest: Forest, rows: DataFrame, queries: DataFrame, count: int, recall: float,
                   measured: int) -> int:
    """Fewest leaves to visit for the wanted recall over ``measured`` queries."""
    some = queries.orderBy(F.xxhash64("id"), "id").limit(measured).toArrow()
    vectors, ids = _matrix(some["vector"]), some["id"].to_numpy()
    truth = {row["query_id"]: [-hit["minus_id"] for hit in row["hits"]]
             for row in _exact(rows, vectors, ids, count).collect()}
    wanted = sorted({i for found in truth.values() for i in found})
    if not wanted:
        return 1
    near = rows.join(F.broadcast(rows.sparkSession.createDataFrame([(i,) for i in wanted], "id long")),
                     "id").toArrow()
    leaves = dict(zip(near["id"].to_pylist(), forest.leaves(_matrix(near["vector"]))))
    total = forest.width * len(forest.planes)
    first_met = []
    for vector, own in zip(vectors, ids.tolist()):
        place = np.empty(total, dtype=np.int64)
        place[forest.visits(vector, total)] = np.arange(1, total + 1)
        first_met += [int(place[leaves[i]].min()) for i in truth.get(own, ())]
    return sorted(first_met)[min(int(np.ceil(recall * len(first_met))), len(first_met)) - 1]


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, id_column: str = "vec_id",
                       vector_column: str = "embedding", count: int = 20, trees: int = 4,
                       leaf_rows: int = 1024, sample_rows: int = 20_000, recall: float = 0.95,
                       measured: int = 100, block_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` best rows found for each
    row where ``is_query`` holds, by inner product, ties to the smaller id.

    The forest is grown on at most ``sample_rows`` vectors and every row is
    indexed by it; ``measured`` queries set how many leaves are visited, and a
    query that meets fewer than ``count`` other rows there visits more.  Leaves
    are cut into blocks of about ``block_rows`` rows and queries, so equal
    vectors in any number never meet in one task.  Rows without id, and vectors
    that are null, zero, not finite or of another size than most, take no part.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                           is_query.alias("is_query")).where(F.col("id").isNotNull())
    size = given.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count() \
        .orderBy(F.desc("count"), "size").first()
    rows = given.where(usable(F.col("vector"), size["size"] if size else 0))
    facts = rows.agg(F.count("*").alias("rows"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("square"))
    facts = facts.first()
    if not facts["rows"] or rows.where("is_query").isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()["vector"])
    depth = int(np.ceil(np.log2(max(1, min(facts["rows"] / leaf_rows, len(sample) / 16)))))
    forest = grow(sample, trees, depth, float(np.sqrt(facts["square"])))
    rows, queries = rows.select("id", "vector"), rows.where("is_query").select("id", "vector")
    visits = _leaves_needed(forest, rows, queries, count, recall, measured)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("leaves", pa.array(list(forest.leaves(_matrix(batch["vector"])))))

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = [forest.visits(query, visits, sizes, count + 1) for query in _matrix(batch["vector"])]
                yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids = asked["id"].to_numpy()
        if not len(asked) or not len(held):
            return pa.table(_hits(ids[:0], ()))
        return pa.table(_hits(ids, best_rows(_matrix(asked["vector"]), ids, _matrix(held["vector"]),
                                             held["id"].to_numpy(), count)))

    element = rows.schema["vector"].dataType.simpleString()
    placed = f"id long, vector {element}, leaves array<long>"
    dealt = {"held": rows.mapInArrow(place, placed).checkpoint()}
    sizes = np.zeros(forest.offsets.size, dtype=np.int64)
    for leaf, held in dealt["held"].select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = held
    dealt["asked"] = queries.mapInArrow(plan, placed).checkpoint()
    blocks = None  # of either side for each leaf: a row for each leaf at most
    for side, found in dealt.items():
        counted = (found.select(F.explode("leaves").alias("leaf")).groupBy("leaf")
                   .agg(F.ceil(F.count("*") / block_rows).cast("int").alias(f"{side}_blocks")))
        blocks = counted if blocks is None else blocks.join(counted, "leaf")
    blocks = F.broadcast(blocks.checkpoint())

    def blocked(side: str, other: str) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.col(f"{side}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return (dealt[side].select("id", "vector", F.explode("leaves").alias("leaf")).join(blocks, "leaf")
                .withColumn(side, own).withColumn(other, every)
                .select("id", "vector", "leaf", "held", "asked"))

    key = ["leaf", "held", "asked"]
    found = (blocked("asked", "held").groupBy(*key).cogroup(blocked("held", "asked").groupBy(*key))
             .applyInArrow(compare, f"query_id long, hits array<{HIT}>"))
    return (_merged(found, count).select("query_id", F.posexplode("hits").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), (-F.col("hit.minus_id")).alias("vec_id"),
                    F.col("hit.score").alias("score")))
