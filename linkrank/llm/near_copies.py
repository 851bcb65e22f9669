"""Near-copies of documents by tensored MinHash bands, verified on full sets.

A document is the set of its word shingles.  Two small collections of band
keys are computed for it, each key from a few minimum hashes.  A table key is
a *pair* of band keys, one from either collection, so ``bands`` keys on each
side serve ``bands ** 2`` tables: similar documents agree on some table with
near certainty, for the square root of the hashing.

The first document of a table bucket is its leader.  Every document goes to
the leaders it met, and there documents are compared on their full sets.
Comparisons are matrix products inside a task; only which documents hang
together comes out.  A leader with many followers is cut into blocks, so no task
holds a whole group and no pairs are written:

1. Within each block, all documents and the leader are compared.  Most then hang
   on the leader, if only through others of their block.
2. Those that don't, *loose* ones, are compared with each other and with all
   documents of the group.  Two that both hang on the leader need no comparison,
   for it could not change which documents belong together.

So a large group of real copies costs work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.documents import one_row_each
from linkrank.llm.shingles import mixed, shingle_set
from linkrank.llm.text import byte_strings, slices
from linkrank.operators.components import connected_components
from linkrank.operators.picking import rows_among
from linkrank.session import checkpoint_dir

#: At 12 bands of 3 hashes, a pair of similarity 0.85 meets in no table with a
#: chance of 2e-5, and a pair of 0.1 meets in any with one of 1e-4.
BANDS, HASHES = 12, 3
_RANDOM = np.random.default_rng(7)
_MINHASH = _RANDOM.integers(1, 1 << 63, 2 * BANDS * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_COMBINE = _RANDOM.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = mixed(np.arange(1, 2 * BANDS + 1, dtype=np.uint64))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of both collections, one after the other."""
    lowest = np.full(len(_MINHASH), ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096, None] * _MINHASH
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return mixed((lowest.reshape(-1, HASHES) * _COMBINE).sum(axis=1, dtype=np.uint64) + _BAND)


def _describe(shingle_words: int):
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, prints, keys = [], [], []
            for raw in byte_strings(batch["text"]):
                found = shingle_set(raw.lower(), shingle_words)
                sizes.append(len(found))
                scrambled = mixed(found + np.uint64(1))
                prints.append(scrambled.sum(dtype=np.uint64).tobytes()
                              + np.bitwise_xor.reduce(scrambled).tobytes() if len(found) else None)
                keys.append(band_keys(found).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "print", "keys"])

    return describe


def _followers(kinds: DataFrame) -> DataFrame:
    """Each ``doc_id`` with the ``leader`` of every table bucket it is in,
    leaders included, for buckets of two documents or more."""
    halves = kinds.select("doc_id", F.posexplode("keys").alias("band", "half"))
    shared = (halves.groupBy("half").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where(F.col("low") < F.col("high")).select("half"))
    side = [F.collect_list(F.when(condition, F.col("half"))) for condition in
            (F.col("band") < BANDS, F.col("band") >= BANDS)]
    usable = (halves.join(shared, "half").groupBy("doc_id")
              .agg(side[0].alias("left"), side[1].alias("right")))
    tables = (usable.withColumn("one", F.explode("left")).withColumn("other", F.explode("right"))
              .select("doc_id", F.xxhash64("one", "other").alias("table")).checkpoint())
    leaders = (tables.groupBy("table").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .where(F.col("leader") < F.col("last")).select("table", "leader"))
    return tables.join(leaders, "table").select("leader", "doc_id").distinct()


def _block_count(rows: int, shingles: int):
    """Into how many blocks an aggregate's documents go."""
    return F.greatest(F.ceil(F.count("*") / rows), F.ceil(F.sum("n_shingles") / shingles)).cast("int")


def _own_block(blocks: str):
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def first_meetings(sized: DataFrame, rows: int, shingles: int) -> DataFrame:
    """``leader, first, second, doc_id, blocks`` for ``sized(leader, doc_id,
    n_shingles)``: each document in a block of its group, the leader in all."""
    blocks = sized.groupBy("leader").agg(_block_count(rows, shingles).alias("blocks"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (sized.join(blocks, "leader")
            .withColumn("first", F.explode(F.when(F.col("doc_id") == F.col("leader"), every)
                                           .otherwise(F.array(_own_block("blocks")))))
            .select("leader", "first", F.lit(-1).alias("second"), "doc_id", "blocks"))


def loose_meetings(sized: DataFrame, hanging: DataFrame, rows: int, shingles: int) -> DataFrame:
    """``leader, first, second, doc_id`` by which loose documents meet all others.

    ``hanging(leader, doc_id)`` are the followers known to belong to their leader.
    Loose documents have blocks of their own; each of these meets every block.
    """
    told = (sized.join(hanging.withColumn("hangs", F.lit(1)), ["leader", "doc_id"], "left")
            .withColumn("hangs", F.when(F.col("doc_id") == F.col("leader"), 1).otherwise(F.coalesce("hangs", F.lit(0)))))
    counted = told.groupBy("leader", "hangs").agg(_block_count(rows, shingles).alias("blocks"))
    blocks = (counted.groupBy("leader").agg(F.max(F.when(F.col("hangs") == 0, F.col("blocks"))).alias("loose"),
                                            F.max(F.when(F.col("hangs") == 1, F.col("blocks"))).alias("held"))
              .where(F.col("loose").isNotNull()))
    placed = (told.join(blocks, "leader")
              .withColumn("own", F.when(F.col("hangs") == 1, F.col("loose") + _own_block("held"))
                          .otherwise(_own_block("loose"))))
    others = F.sequence(F.lit(0), F.col("loose") + F.when(F.col("hangs") == 1, 0).otherwise(F.col("held")) - 1)
    return (placed.withColumn("other", F.explode(others))
            .select("leader", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                    "doc_id"))


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one it hangs together with by links.

    Two sets link when ``100 * |both| >= percent * |either|``.
    """
    sizes = np.array([len(s) for s in sets])
    element = np.concatenate(sets)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    new = np.r_[True, element[1:] != element[:-1]][:len(element)]
    common = ~(new & np.r_[new[1:], True])  # elements of one set only can't be shared
    owner, element = owner[common], np.cumsum(new[common], dtype=np.int32) - 1
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(256, (1 << 21) // len(sets))
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        low, high = np.searchsorted(element, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[low:high], element[low:high] - start] = 1
        both += part @ part.T
    links = np.empty(both.shape, dtype=bool)
    for i, row in enumerate(both):
        links[i] = 100 * row.astype(np.int64) >= percent * (sizes[i] + sizes - row.astype(np.int64))
    np.fill_diagonal(links, True)
    roots = np.arange(len(sets))
    while True:
        nearest = np.array([roots[row].min() for row in links])
        nearest = nearest[nearest]
        if (nearest == roots).all():
            return roots
        roots = nearest


def _compare(shingle_words: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = [shingle_set((text.as_py() or "").encode().lower(), shingle_words) for text in group["text"]]
        order = np.argsort(ids)  # a leader has the smallest id, so it is the root of what hangs on it
        roots = linked_roots([sets[i] for i in order], percent)
        moved = roots != np.arange(len(roots))
        return pa.table({"leader": np.full(moved.sum(), group["leader"][0].as_py()),
                         "doc_id": ids[order][moved], "root": ids[order][roots[moved]]})

    return compare


def near_copies(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80,
                block_rows: int = 1000, block_shingles: int = 1 << 19) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for ``docs(doc_id, text)``.

    Texts are compared without regard to the case of A to Z.  Documents whose
    sets have at least ``percent`` of their union in common are linked;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the document that has it.  A null text, or one without words, is linked
    with nothing; a text shorter than a shingle is one shingle.  Each id has
    one row, for its longest text; a row without id stands alone and is kept.
    """
    checkpoint_dir(docs.sparkSession)
    docs = one_row_each(docs)
    described = (docs.select("doc_id", "text")
                 .mapInArrow(_describe(shingle_words),
                             "doc_id long, n_shingles long, print binary, keys array<long>").checkpoint())
    named = described.where(F.col("doc_id").isNotNull() & F.col("print").isNotNull())
    firsts = named.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    kinds = named.join(firsts.select(F.col("first").alias("doc_id")), "doc_id")
    followers = _followers(kinds).join(kinds.select("doc_id", "n_shingles"), "doc_id").checkpoint()
    texts, key = docs.select("doc_id", "text"), ["leader", "first", "second"]

    def compared(meetings: DataFrame) -> DataFrame:
        ids = meetings.select("doc_id").distinct().checkpoint()
        return (meetings.join(rows_among(texts, ids, ids.count(), ["doc_id"]), "doc_id").groupBy(*key)
                .applyInArrow(_compare(shingle_words, percent), "leader long, doc_id long, root long").checkpoint())

    meetings = first_meetings(followers, block_rows, block_shingles)
    links = compared(meetings.drop("blocks"))
    # A group of one block is done.
    large = followers.join(meetings.where(F.col("blocks") > 1).select("leader").distinct(), "leader", "left_semi")
    loose = loose_meetings(large, links.where(F.col("root") == F.col("leader")).select("leader", "doc_id").distinct(),
                           block_rows, block_shingles).checkpoint()
    if not loose.isEmpty():
        links = links.union(compared(loose))
    merged = connected_components(links, "doc_id", "root")
    owners = (firsts.join(merged, F.col("first") == F.col("vertex"), "left")
              .select("print", F.col("n_shingles").alias("size"),
                      F.coalesce("component", "first").alias("component_id")))
    same = (described["print"] == owners["print"]) & (described["n_shingles"] == owners["size"])
    return (described.join(owners, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near-copies, the first,
    and one row of each document."""
    docs = one_row_each(docs)
    dropped = near_copies(docs, **options).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
