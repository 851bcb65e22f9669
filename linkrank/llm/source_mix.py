"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled and queued, once for every time they
may be repeated.  A document's *virtual finish time* is the number of tokens
of its source up to its end, divided by the source's target.  All queues are
then merged in order of finish time and cut off at the total budget: at any
moment every source has had nearly its share, so a prefix of the mix is as
well mixed as the whole.

Everything is DataFrame work on ids and sizes; texts are read once, to count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.order import running_total
from linkrank.session import checkpoint_dir


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sizes(source, source_size)`` with ``weight``: ``weights`` in turn, over
    the sources in code-point order and null last."""
    ranked = running_total(sizes.withColumn("unnamed", F.col("source").isNull()),
                           ["unnamed", "source"], F.lit(1).cast("long"), "place")
    cycle = F.array(*map(F.lit, weights))
    return (ranked.withColumn("weight", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")))
            .drop("unnamed", "place"))


def capped_targets(weighted: DataFrame, share: float, most: float) -> DataFrame:
    """``weighted(source, source_size, weight)`` with ``target``.

    ``share`` times all sizes is dealt out by weight.  No source gets more
    than ``most`` times its size; what it can't take goes to the others by
    weight.  With sources in order of ``size / weight`` the full ones come
    first, so two running sums find the level at which the rest settle.
    """
    ranked = weighted.withColumn("fills_at", most * F.col("source_size") / F.col("weight"))
    ranked = running_total(ranked, ["fills_at", "source"], most * F.col("source_size"), "filled")
    ranked = running_total(ranked, ["fills_at", "source"], F.col("weight"), "weight_before")
    totals = weighted.agg((share * F.sum("source_size")).alias("budget"),
                          F.sum("weight").alias("weights")).first()
    if totals["weights"] is None:
        return ranked.select("source", "source_size", F.lit(0.0).alias("target"))
    capacity = most * F.col("source_size")
    level = ((F.lit(totals["budget"]) - F.col("filled") + capacity)
             / (F.lit(totals["weights"]) - F.col("weight_before") + F.col("weight")))
    settled = (ranked.where(level <= F.col("fills_at"))
               .agg(F.min(F.struct("fills_at", level.alias("level"))).alias("first")).first()["first"])
    target = F.least(capacity, F.col("weight") * settled["level"]) if settled else capacity
    return ranked.select("source", "source_size", target.alias("target"))


def fair_queue(sized: DataFrame, targets: DataFrame, *, repeats: int, seed: int = 0) -> DataFrame:
    """The mix of ``sized(doc_id, source, size)`` in the order it is drawn.

    ``targets(source, source_size, target)`` names each source's tokens.  The
    result has a row for each time a document is taken, with ``turn`` (from 0)
    and ``finish``, range-partitioned and sorted by ``finish``; a document
    appears ``repeats`` times at most.  Documents without id or tokens and
    sources without target are not drawn.  Equal input and seed give the same
    mix.
    """
    queued = running_total(
        sized.where((F.col("size") > 0) & F.col("doc_id").isNotNull())
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed))),
        ["draw", "doc_id"], F.col("size"), "served", within=["source"])
    wanted = targets.where(F.col("target") > 0).withColumnRenamed("source", "of")
    finish = (F.col("served") + F.col("turn") * F.col("source_size")) / F.col("target")
    timed = (queued.join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .withColumn("finish", finish))
    budget = wanted.agg(F.sum("target")).first()[0] or 0.0
    merged = running_total(timed, ["finish", "draw", "doc_id"], F.col("size"), "drawn")
    return (merged.where(F.col("drawn") <= budget)
            .select("doc_id", "source", "size", "turn", "finish")
            .repartitionByRange("finish").sortWithinPartitions("finish"))


def plan_mix(docs: DataFrame, size: Column, *, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
             share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How much of every document of ``docs(doc_id, source, ...)`` the mix takes.

    ``size`` counts a document's tokens.  Returns ``doc_id, size, source_size,
    target, taken, times`` with a row for each input row; a document without id
    or tokens is taken 0 times.  Rows that repeat an id are drawn alike.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = capped_targets(cyclic_weights(sizes, weights), share, repeats).checkpoint()
    times = (fair_queue(sized, targets, repeats=repeats, seed=seed)
             .groupBy("doc_id").agg((F.max("turn") + 1).alias("times")))
    return (sized.join(targets.withColumnRenamed("source", "of"),
                       F.col("source").eqNullSafe(F.col("of")), "left")
            .join(times, "doc_id", "left")
            .withColumn("times", F.coalesce("times", F.lit(0)))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("times") * F.col("size")).alias("taken"), "times"))


def mix_documents(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out as planned by
    :func:`plan_mix` with the same options, with their own columns."""
    times = (plan_mix(docs, size, **options).where(F.col("times") > 0)
             .groupBy("doc_id").agg(F.max("times").alias("__times")))
    return (docs.join(times, "doc_id")
            .withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(*docs.columns))
