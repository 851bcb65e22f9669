"""Path requests answered over a whole batch at once.

A request names two titles.  ``resolve_endpoints`` turns it into pairs of
node ids; the searches below run one breadth-first search per distinct
source id, level by level, as distributed joins:

* both ends of a request are searched, forwards from its source and backwards from
  its target, until they meet; requests that share an end share its work;
* each request grows the end that has fewer links to follow, so neither the many
  linkers of a hub nor the far levels of a source are followed without need;
* a node is kept only at the level where it is first reached, which is what "fewest
  hops" means;
* a request retires once its ends have met or one has nothing left to follow;
* links are held twice, by source and by target, so no level shuffles them;
* of the nodes reached so far, a level shuffles only those of ends that still grow;
* the links of a node with a large share of all links are spread over buckets;
* every level is written to the shared checkpoint folder.

The lightest-path search keeps, per end and node, only the minimum of
``(cost, path)``.  Because every part of a fewest-hop path is a fewest-hop path
between its own ends, the least path through a node joins the least ones on both
sides of it, so this pruning gives the same answer as enumerating every
candidate.  ``cost`` is the integer ``sum(floor(weight * 1e12 + 0.5))``:
integer sums make ties exact and independent of summation order.

Full enumeration (``all_shortest_paths``) keeps every link into a node instead, and
builds the arrays outwards from the nodes where both ends met.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.picking import rows_among
from linkrank.operators.rank import copy_to_buckets, hot_sources, spread_links
from linkrank.session import checkpoint_dir, fixed_cache_partitioning, scratch_path, shuffle_partitions

COST_SCALE = 1e12
STATUS_OK = "ok"
STATUS_NO_PATH = "no_path"
STATUS_INVALID = "invalid_input"


def link_cost(weight_col="weight"):
    """Integer cost of one link: ``floor(weight * 1e12 + 0.5)``."""
    return F.floor(F.col(weight_col) * F.lit(COST_SCALE) + F.lit(0.5)).cast("bigint")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with exact repeats counted once (copies share request_id)."""
    return requests.dropDuplicates(["request_id"])


def node_titles(nodes: DataFrame) -> DataFrame:
    """One row per node id: its smallest title (UTF-8 byte order) and rank."""
    return nodes.groupBy("page_id").agg(F.min("title").alias("title"),
                                        F.first("rank").alias("rank"))


def resolve_endpoints(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(request_id, from_id, to_id)`` for every pair of nodes titled exactly
    ``from_title`` and ``to_title``.  Null or empty titles match nothing."""
    reqs = (distinct_requests(requests)
            .where(F.col("from_title").isNotNull() & (F.length("from_title") > 0)
                   & F.col("to_title").isNotNull() & (F.length("to_title") > 0))
            .select("request_id", "from_title", "to_title"))
    titled = nodes.select("page_id", "title").distinct()
    src = titled.select(F.col("title").alias("from_title"), F.col("page_id").alias("from_id"))
    dst = titled.select(F.col("title").alias("to_title"), F.col("page_id").alias("to_id"))
    return (reqs.join(src, "from_title").join(dst, "to_title")
            .select("request_id", "from_id", "to_id"))


def _search_pairs(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("from_id") != F.col("to_id"))
            .select("from_id", "to_id").distinct())


def _reversed(links: DataFrame) -> DataFrame:
    others = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others)


def _two_ended_search(links: DataFrame, pairs: DataFrame, max_hops: int | None, start: Column,
                      longer: Callable[[str], Column], best: Callable[[str], Column],
                      min_hot_degree: int | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Where the fewest-hop paths of each searched pair meet, and the ways there.

    One end follows links forwards from the sources, the other one backwards from
    the targets.  Each hop, every pair grows the end with fewer links to follow; what
    one pair has grown serves all others of that end, so its links count as shared
    among them.  A pair that has grown ``a`` and ``b`` levels meets at the nodes on
    exactly these levels, which are on its paths of ``a + b`` hops, the fewest if
    there was no such node before.  It is given up once an end has nothing to follow.

    Returns ``(met, reached)``.  ``met`` has ``(from_id, to_id, from_at, to_at, node)``
    and ``reached`` has, for each end, ``(end, node, at, onward, way)`` with one row
    per node and its level ``at``.  ``way`` is ``start`` at level 0.  ``longer(end)``
    adds a link to the way of its ``node``, and ``best`` aggregates these.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "two_ended_search")
    given = links.persist(StorageLevel.MEMORY_AND_DISK)
    ends, pieces, levels, schemas = {}, {}, {}, {}
    remaining = _search_pairs(pairs).select("*", F.lit(0).alias("from_at"), F.lit(0).alias("to_at")).checkpoint()

    def keep(end: str, level: DataFrame, asked: DataFrame) -> None:
        """Add a level, and how many links lead on from it, for each id of ``asked``."""
        pieces.setdefault(end, []).append(f"{folder}/{end}/{len(pieces.get(end, ()))}")
        schemas.setdefault(end, level.schema)
        level.write.parquet(pieces[end][-1])
        added = spark.read.schema(schemas[end]).parquet(pieces[end][-1])
        work = added.groupBy(end, "at").agg(F.sum("onward").alias("work"))
        sizes = asked.join(work, [end, "at"], "left").select(end, "at", F.coalesce("work", F.lit(0)).alias("work"))
        levels[end] = (levels[end].union(sizes) if end in levels else sizes).checkpoint()

    def reached(end: str) -> DataFrame:
        return spark.read.schema(schemas[end]).parquet(*pieces[end])

    for end, outward in (("from_id", given), ("to_id", _reversed(given))):
        onward = outward.groupBy("src").agg(F.count("*").alias("onward"))
        followed = outward.join(onward.withColumnRenamed("src", "dst"), "dst", "left").fillna(0, ["onward"])
        ends[end] = _cached_by_source(followed, min_hot_degree)
        ids = remaining.select(end).distinct()
        first = (ids.join(onward.withColumnRenamed("src", end), end, "left").withColumn("node", F.col(end))
                 .select(end, "node", F.lit(0).alias("at"),
                         F.coalesce("onward", F.lit(0)).alias("onward"), start.alias("way")))
        keep(end, first, ids.select(end, F.lit(0).alias("at")))
    given.unpersist()

    def share(end: str, at: str) -> DataFrame:
        """Links to follow for the next level of an end, shared among its pairs."""
        return (remaining.groupBy(end, at).agg(F.count("*").alias("users"))
                .join(levels[end].where("work > 0").withColumnRenamed("at", at), [end, at])
                .select(end, at, (F.col("work") / F.col("users")).alias(f"{at}_cost")))

    met, hops = [], 0
    while (max_hops is None or hops < max_hops) and (left := remaining.count()):
        hops += 1
        forwards = (F.col("from_at_cost") <= F.col("to_at_cost")).cast("int")
        remaining = (remaining.join(share("from_id", "from_at"), ["from_id", "from_at"])
                     .join(share("to_id", "to_at"), ["to_id", "to_at"])
                     .select("from_id", "to_id", (F.col("from_at") + forwards).alias("from_at"),
                             (F.col("to_at") + 1 - forwards).alias("to_at")).checkpoint())
        for end, at in (("from_id", "from_at"), ("to_id", "to_at")):
            asked = (remaining.select(end, F.col(at).alias("at")).distinct()
                     .join(levels[end], [end, "at"], "left_anti").checkpoint())
            growing = asked.count()
            if not growing:
                continue
            known = rows_among(reached(end), asked, growing, [end])
            frontier = rows_among(reached(end), asked.withColumn("at", F.col("at") - 1), growing, [end, "at"])
            grown = (_follow(frontier.drop("onward"), *ends[end])
                     .groupBy(end, F.col("dst").alias("node"))
                     .agg((F.max("at") + 1).alias("at"), F.max("onward").alias("onward"), best(longer(end)).alias("way"))
                     .join(known.select(end, "node"), [end, "node"], "left_anti"))
            keep(end, grown, asked)
        outer = {end: rows_among(reached(end).select(end, F.col("at").alias(at), "node"), remaining, left, [end, at])
                 for end, at in (("from_id", "from_at"), ("to_id", "to_at"))}
        meeting = (remaining.join(outer["from_id"], ["from_id", "from_at"])
                   .join(outer["to_id"], ["to_id", "to_at", "node"])
                   .select("from_id", "to_id", "from_at", "to_at", "node").checkpoint())
        met.append(meeting)
        remaining = remaining.join(meeting, ["from_id", "to_id"], "left_anti").checkpoint()
    for links_held, _ in ends.values():
        links_held.unpersist()
    none = remaining.limit(0).select("from_id", "to_id", "from_at", "to_at", F.col("from_id").alias("node"))
    return reduce(DataFrame.union, met, none), {end: reached(end) for end in ends}


def _extended(end: str, values: Column | str, value: Column) -> Column:
    """Arrays run from source to target, whichever end they grow from."""
    return F.array_append(values, value) if end == "from_id" else F.array_prepend(values, value)


def _joined_ways(met: DataFrame, reached: dict[str, DataFrame]) -> DataFrame:
    """``met`` with the ways of both ends, as ``head`` and ``tail``."""
    count = met.count()
    heads, tails = (rows_among(reached[end].select(end, "node", F.col("way").alias(way)), met, count, [end, "node"])
                    for end, way in (("from_id", "head"), ("to_id", "tail")))
    return met.join(heads, ["from_id", "node"]).join(tails, ["to_id", "node"])


def _joined_path(head: str, tail: str) -> Column:
    return F.concat(head, F.slice(tail, F.lit(2), F.size(tail)))


def _cached_by_source(links: DataFrame, min_hot_degree: int | None = None
                      ) -> tuple[DataFrame, DataFrame | None]:
    """Links hash-partitioned by ``src`` and cached with that partitioning,
    so each search level shuffles only its frontier, never the link list.
    Returned with the sources whose links are spread over buckets, if any."""
    spark = links.sparkSession
    parts = shuffle_partitions(spark)
    hot = hot_sources(links, parts, min_hot_degree)
    with fixed_cache_partitioning(spark):
        cached = spread_links(links, hot, parts).persist(StorageLevel.MEMORY_AND_DISK)
        cached.count()
    return cached, hot


def _follow(frontier: DataFrame, links: DataFrame, hot: DataFrame | None) -> DataFrame:
    """The frontier's rows with each link out of their ``node``.  A row at a hot
    node is copied to the buckets of its links."""
    rows = frontier.withColumnRenamed("node", "src")
    if hot is None:
        return rows.join(links, "src")
    return copy_to_buckets(rows, hot).join(links, ["src", "salt"]).drop("salt")


def lightest_path(links: DataFrame, pairs: DataFrame, max_hops: int = 4,
                  min_hot_degree: int | None = None) -> DataFrame:
    """Per request, the lightest of the fewest-hop paths of its pairs.

    Candidates of a pair are its paths with the fewest hops (1..max_hops).
    Among all candidates of a request the least ``cost`` wins, then the
    smallest id array.  Returns ``(request_id, hops, path, total_weight,
    cost)``; a lighter but longer path never beats a shorter one of the same
    pair.
    """
    def longer(end: str) -> Column:
        return F.struct((F.col("way.cost") + F.col("c")).alias("cost"),
                        _extended(end, "way.path", F.col("dst")).alias("path"),
                        _extended(end, "way.weights", F.col("weight")).alias("weights"))

    start = F.struct(F.lit(0).cast("bigint").alias("cost"), F.array("node").alias("path"),
                     F.array().cast("array<double>").alias("weights"))
    costed = links.select("src", "dst", "weight", link_cost().alias("c"))
    found = _joined_ways(*_two_ended_search(costed, pairs, max_hops, start, longer, F.min, min_hot_degree))
    whole = F.struct((F.col("head.cost") + F.col("tail.cost")).alias("cost"),
                     _joined_path("head.path", "tail.path").alias("path"),
                     F.concat("head.weights", "tail.weights").alias("weights"))
    found = found.groupBy("from_id", "to_id").agg(F.min(whole).alias("b"))
    total = F.aggregate("b.weights", F.lit(0.0), lambda acc, w: acc + w)
    return (pairs.join(found, ["from_id", "to_id"]).groupBy("request_id").agg(F.min("b").alias("b"))
            .select("request_id", (F.size("b.path") - 1).alias("hops"), "b.path",
                    total.alias("total_weight"), "b.cost"))


def shortest_path(edges: DataFrame, pairs: DataFrame, max_hops: int | None = None,
                  min_hot_degree: int | None = None) -> DataFrame:
    """One fewest-hop path per request, with no hop limit by default.

    ``hops`` is the least over the request's pairs, and ``path`` the smallest
    id array among the fewest-hop paths.  Returns ``(request_id, hops, path)``.
    """
    found = _joined_ways(*_two_ended_search(
        edges.select("src", "dst").distinct(), pairs, max_hops, F.array("node"),
        lambda end: _extended(end, "way", F.col("dst")), F.min, min_hot_degree))
    found = found.groupBy("from_id", "to_id").agg(F.min(_joined_path("head", "tail")).alias("path"))
    best = F.min(F.struct(F.size("path").alias("n"), "path"))
    return (pairs.join(found, ["from_id", "to_id"]).groupBy("request_id").agg(best.alias("b"))
            .select("request_id", (F.col("b.n") - 1).alias("hops"), "b.path"))


def all_shortest_paths(links: DataFrame, pairs: DataFrame, max_hops: int = 4) -> DataFrame:
    """Every fewest-hop path (1..max_hops hops) of every pair.

    Parallel links give separate, identical rows.  Returns ``(request_id,
    from_id, to_id, hops, path, weights)``; ``weights`` lists the link
    weights along the path, in path order.
    """
    met, reached = _two_ended_search(
        links.select("src", "dst", "weight"), pairs, max_hops,
        F.array().cast("array<struct<node:bigint,weight:double>>"),
        lambda end: F.struct(F.col("src").alias("node"), "weight"), F.collect_list)
    # Walk from each meeting node back to the source, then on to the target.
    partial = met.select("*", F.array("node").alias("path"), F.array().cast("array<double>").alias("weights"))
    for end, other, at in (("from_id", "to_id", "from_at"), ("to_id", "from_id", "to_at")):
        partial = partial.withColumn("cur", F.col("node")).checkpoint()
        for level in range(partial.agg(F.max(at)).first()[0] or 0, 0, -1):
            here = (partial.where(F.col(at) == level)
                    .join(rows_among(reached[end].withColumnRenamed("node", "cur"), partial, partial.count(), [end, "cur"])
                          .select(end, "cur", F.explode("way").alias("link")), [end, "cur"])
                    .withColumns({"cur": F.col("link.node"), at: F.col(at) - 1,
                                  "path": _extended(other, "path", F.col("link.node")),
                                  "weights": _extended(other, "weights", F.col("link.weight"))})
                    .select(partial.columns))
            partial = partial.where(F.col(at) != level).union(here).checkpoint()
    return (pairs.join(partial, ["from_id", "to_id"])
            .select("request_id", "from_id", "to_id", (F.size("path") - 1).alias("hops"), "path", "weights"))


def path_weights(paths: DataFrame) -> DataFrame:
    """Add ``total_weight`` (sum of ``weights`` from 0, in path order) and the
    integer ``cost`` (sum of ``floor(weight * 1e12 + 0.5)``)."""
    total = F.aggregate("weights", F.lit(0.0), lambda acc, w: acc + w)
    cost = F.aggregate("weights", F.lit(0).cast("bigint"),
                       lambda acc, w: acc + F.floor(w * F.lit(COST_SCALE) + F.lit(0.5)).cast("bigint"))
    return paths.withColumn("total_weight", total).withColumn("cost", cost)


def pick_lightest(candidates: DataFrame) -> DataFrame:
    """One candidate per request: least cost, then smallest id array."""
    order = Window.partitionBy("request_id").orderBy("cost", "path")
    return (candidates.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") == 1)
            .select("request_id", "hops", "path", "total_weight", "cost"))


def path_hops(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per consecutive pair of pages on each path.

    ``source``/``target`` are titles (an id's smallest title), ``value`` is
    always 1 and ``rank1``/``rank2`` the two ranks.
    """
    titles = node_titles(nodes)
    stops = (paths.select("request_id", F.posexplode("path").alias("step", "page_id"))
             .join(titles, "page_id"))
    order = Window.partitionBy("request_id").orderBy("step")
    return (stops.select("request_id", "step", F.col("title").alias("target"),
                         F.col("rank").alias("rank2"),
                         F.lag("title").over(order).alias("source"),
                         F.lag("rank").over(order).alias("rank1"))
            .where(F.col("step") > 0)
            .select("request_id", F.col("step").cast("int").alias("step"), "source", "target",
                    F.lit(1).alias("value"), "rank1", "rank2"))


def weighted_path(nodes: DataFrame, links: DataFrame, requests: DataFrame,
                  max_hops: int = 4) -> DataFrame:
    """The flagship: hop rows of each request's lightest fewest-hop path."""
    pairs = resolve_endpoints(requests, nodes)
    return path_hops(lightest_path(links, pairs, max_hops), nodes)


def path_status(requests: DataFrame, chosen: DataFrame) -> DataFrame:
    """``ok``, ``no_path`` or ``invalid_input`` for every distinct request.

    ``chosen`` holds the requests that have a path (``request_id``, ``hops``).
    Returns ``(request_id, status, hops)``; ``hops`` is null unless ok.
    """
    reqs = distinct_requests(requests)
    invalid = (F.col("from_title").isNull() | (F.length("from_title") == 0)
               | F.col("to_title").isNull() | (F.length("to_title") == 0))
    joined = reqs.join(chosen.select("request_id", F.col("hops").alias("_hops")),
                       "request_id", "left")
    status = (F.when(invalid, F.lit(STATUS_INVALID))
              .when(F.col("_hops").isNotNull(), F.lit(STATUS_OK))
              .otherwise(F.lit(STATUS_NO_PATH)))
    return joined.select("request_id", status.alias("status"),
                         F.when(status == STATUS_OK, F.col("_hops")).cast("int").alias("hops"))


def path_nodes(hops: DataFrame) -> DataFrame:
    """Distinct pages of each request's path with the first rank seen."""
    ends = hops.select("request_id", F.explode(F.array(
        F.struct(F.col("step"), F.lit(0).alias("pos"), F.col("source").alias("name"),
                 F.col("rank1").alias("rank")),
        F.struct(F.col("step"), F.lit(1).alias("pos"), F.col("target").alias("name"),
                 F.col("rank2").alias("rank")))).alias("e"))
    return (ends.groupBy("request_id", F.col("e.name").alias("name"))
            .agg(F.min_by("e.rank", F.struct("e.step", "e.pos")).alias("rank")))


def node_labels(nodes: DataFrame, base_url: str) -> DataFrame:
    """Whole-number rank label (halves round up) and article URL per page."""
    return nodes.select("request_id", "name",
                        F.floor(F.col("rank") + F.lit(0.5)).cast("bigint").alias("rank_label"),
                        F.concat(F.lit(base_url), F.col("name")).alias("url"))


def reachable_counts(edges: DataFrame, sources: DataFrame, max_hops: int = 4) -> DataFrame:
    """For each source id, the number of vertices at each exact forward
    distance 1..max_hops.  Returns ``(page_id, hops, reached)`` with zeros."""
    checkpoint_dir(edges.sparkSession)
    step, hot = _cached_by_source(edges.select("src", "dst").distinct())
    frontier = sources.select(F.col("page_id").alias("from_id"),
                              F.col("page_id").alias("node")).distinct().checkpoint()
    visited = frontier
    counts = []
    for level in range(1, max_hops + 1):
        reached = (_follow(frontier, step, hot)
                   .select("from_id", F.col("dst").alias("node")).distinct()
                   .join(visited, ["from_id", "node"], "left_anti")
                   .checkpoint())
        counts.append(reached.groupBy("from_id").agg(F.count(F.lit(1)).alias("reached"))
                      .withColumn("hops", F.lit(level)))
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    grid = (sources.select(F.col("page_id").alias("from_id")).distinct()
            .select("from_id", F.explode(F.sequence(F.lit(1), F.lit(max_hops))).alias("hops")))
    total = counts[0]
    for part in counts[1:]:
        total = total.unionByName(part)
    total = total.checkpoint()
    step.unpersist()
    return (grid.join(total, ["from_id", "hops"], "left")
            .select(F.col("from_id").alias("page_id"), "hops",
                    F.coalesce(F.col("reached"), F.lit(0)).cast("bigint").alias("reached")))


def rank_link_costs(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Link costs from PageRank: a surfer at ``u`` picks out-link ``v`` with
    probability ``rank(v) / sum of rank over u's links``; the cost is minus
    its logarithm, so the least-cost path is the most likely one."""
    linked = edges.join(ranks.select(F.col("page_id").alias("dst"), "rank"), "dst")
    totals = linked.groupBy("src").agg(F.sum("rank").alias("out_rank"))
    return (linked.join(totals, "src")
            .select("src", "dst", (-F.log(F.col("rank") / F.col("out_rank"))).alias("weight"))
            .groupBy("src", "dst").agg(F.min("weight").alias("weight")))


def _cost_limits(best: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(from_id, most)`` for each source whose targets all have a cost: the
    largest of them.  Costs only grow along a path, so dearer nodes are on no
    better path to a target."""
    costs = wanted.join(best.select("from_id", F.col("node").alias("to_id"), "cost"),
                        ["from_id", "to_id"], "left")
    return (costs.groupBy("from_id")
            .agg(F.max("cost").alias("most"), F.count_if(F.col("cost").isNull()).alias("missing"))
            .where(F.col("missing") == 0).select("from_id", "most"))


def least_weight_path(costs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Least total-cost path per request, any number of hops (non-negative
    costs).  Frontier Bellman-Ford: each round relaxes only the links out of
    nodes whose best cost improved in the previous round, per ``(from_id,
    node)``, and no node dearer than all targets of its source (once these have
    a cost); it stops when nothing improves.  Ties go to fewer hops, then the
    smaller id array.  Returns ``(request_id, hops, path, total_cost)``."""
    checkpoint_dir(costs.sparkSession)
    wanted = _search_pairs(pairs).checkpoint()
    step, hot = _cached_by_source(costs.select("src", "dst", "weight"))
    best = (wanted.select("from_id").distinct()
            .select("from_id", F.col("from_id").alias("node"), F.lit(0.0).alias("cost"),
                    F.array(F.col("from_id")).alias("path"))
            .checkpoint())
    frontier = best
    while True:
        offered = (_follow(frontier, step, hot)
                   .where(~F.array_contains("path", F.col("dst")))
                   .select("from_id", F.col("dst").alias("node"),
                           (F.col("cost") + F.col("weight")).alias("cost"),
                           F.array_append("path", F.col("dst")).alias("path"))
                   .groupBy("from_id", "node")
                   .agg(F.min(F.struct("cost", F.size("path").alias("n"), "path")).alias("o"))
                   .select("from_id", "node", "o.cost", "o.path"))
        current = best.select("from_id", "node", F.col("cost").alias("old"),
                              F.col("path").alias("old_path"))
        improved = (offered.join(_cost_limits(best, wanted), "from_id", "left")
                    .where(F.col("most").isNull() | (F.col("cost") <= F.col("most")))
                    .join(current, ["from_id", "node"], "left")
                    .where(F.col("old").isNull()
                           | (F.struct("cost", F.size("path"), "path")
                              < F.struct("old", F.size("old_path"), "old_path")))
                    .select("from_id", "node", "cost", "path")
                    .checkpoint())
        if improved.isEmpty():
            break
        best = (best.join(improved.select("from_id", "node"), ["from_id", "node"], "left_anti")
                .unionByName(improved).checkpoint())
        frontier = improved
    step.unpersist()
    reached = best.join(wanted.withColumnRenamed("to_id", "node"), ["from_id", "node"], "left_semi")
    per_request = pairs.join(reached.withColumnRenamed("node", "to_id"), ["from_id", "to_id"])
    choice = F.min(F.struct("cost", F.size("path").alias("n"), "path"))
    return (per_request.groupBy("request_id").agg(choice.alias("b"))
            .select("request_id", (F.col("b.n") - 1).cast("int").alias("hops"), "b.path",
                    F.col("b.cost").alias("total_cost")))
