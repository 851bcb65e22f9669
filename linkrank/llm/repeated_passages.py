"""Removal of passages that an earlier document already has, to the byte.

A byte goes if some run of ``length`` bytes over it also starts in a document
with a smaller id.  Suffix arrays find such runs, but no array can hold the
corpus, so text that can match is first brought together:

1. Every run of ``length`` bytes picks an *anchor*, the 16 bytes in it with the
   smallest hash.  Equal runs pick equal anchors.  Neighbouring runs mostly
   share theirs and form a *segment*.
2. Segments meet by anchor.  Where a smaller document has the very same
   segment, all its runs are repeats.  Where an anchor has only one segment,
   none is.
3. What is left, segments that partly agree, goes by anchor to shards.  Each
   shard sorts its suffixes by induced sorting and reads the repeats off the
   common prefixes of neighbours.

A common phrase can be the anchor of any number of different segments, too many
for one task.  Such *crowded* anchors are found beforehand, and each run that
picks one is a segment of its own with its own hash as anchor: equal runs still
meet, and the phrase's segments spread over all shards.

Hashes and positions travel packed, a few arrays for each batch and shard, and
texts travel compressed, to keep the shuffles below the size of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.documents import one_row_each
from linkrank.llm.shingles import mixed
from linkrank.llm.suffix_array import common_prefixes, suffix_array
from linkrank.llm.text import byte_strings, slices
from linkrank.session import checkpoint_dir, shuffle_partitions

ANCHOR = 16
_RUN = 1 << 20  # bytes hashed at a time
_PROBE = 1 << 16  # bytes hashed at a time to look for crowded anchors
_BATCH = 1 << 23  # bytes whose segments are packed together, fewer if there are
_SEGMENTS = 1 << 19  # so many segments; crowded anchors give one for each byte
_SHARD = 1 << 22  # bytes of text for each shard and block
_CROWD = 1 << 14  # different segments from which an anchor is crowded, about
_BYTE = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15

SPOTS = "doc_id array<long>, start array<int>, runs array<int>"
SEGMENTS = f"shard int, {SPOTS}, anchor array<int>, print array<long>"
FINDINGS = f"block int, {SPOTS}, anchor array<int>"
PIECES = f"shard int, {SPOTS}, body binary"


class _Hasher:
    """Hashes of any stretches of a text from one running sum."""

    def __init__(self, size: int):
        powers = [np.full(size + 1, base, dtype=np.uint64)
                  for base in (_BASE, pow(_BASE, -1, 1 << 64))]
        for power in powers:
            power[0] = 1
            np.multiply.accumulate(power, out=power)
        self.up, self.down = powers

    def sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * self.up[:len(data)], out=sums[1:])
        return sums

    def stretch(self, sums: np.ndarray, starts, ends) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


def find_segments(hasher: _Hasher, data: np.ndarray, bounds: np.ndarray,
                  length: int, crowded: np.ndarray = np.empty(0, np.uint64)) -> tuple[np.ndarray, ...]:
    """Segments of texts laid end to end, text ``i`` from ``bounds[i]``; those
    of ``crowded`` anchors, which are in order, as single runs.

    Returns for each the text, its first run's place in ``data``, its number
    of runs, the anchor's hash and the hash of all its bytes.
    """
    if len(data) < length:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    sums = hasher.sums(data)
    places = np.arange(len(data) - ANCHOR + 1)
    grams = hasher.stretch(sums, places, places + ANCHOR)
    lowest = grams & ~np.uint64(0xFFFFFFFF) | places.astype(np.uint64)
    width, done = length - ANCHOR + 1, 1
    while done < width:
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.r_[True, chosen[1:] != chosen[:-1]]
    sizes = np.diff(bounds)
    long = sizes >= length
    new[bounds[:-1][long]] = True
    new[np.minimum(bounds[1:][long] - length + 1, len(new) - 1)] |= bounds[1:][long] - length + 1 < len(new)
    starts = np.flatnonzero(new)
    runs = np.diff(np.r_[starts, len(new)])
    text = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + length <= bounds[text + 1]
    starts, runs, text = starts[inside], runs[inside], text[inside]
    anchor = grams[chosen[starts]]
    split = np.searchsorted(crowded, anchor, side="right") > np.searchsorted(crowded, anchor)
    if split.any():
        times = np.where(split, runs, 1)
        text, starts, runs, anchor, split = (np.repeat(x, times) for x in (text, starts, runs, anchor, split))
        starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(times) - times, times)
        runs = np.where(split, 1, runs)
    print_ = hasher.stretch(sums, starts, starts + runs + length - 1)
    return text, starts, runs, np.where(split, print_, anchor), print_


def _pieces(raws: list[bytes], length: int, most: int = _RUN) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts as ``(index, place, bytes)`` in lists of up to ``most`` bytes; long
    ones are cut so that every run of ``length`` bytes is in one piece."""
    group, held = [], 0
    for index, raw in enumerate(raws):
        for place in range(0, max(len(raw) - length + 1, 0), most - length):
            piece = raw[place:place + most - 1]
            if held + len(piece) > most:
                yield group
                group, held = [], 0
            group.append((index, place, piece))
            held += len(piece)
    if group:
        yield group


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values.astype(kind.to_pandas_dtype())))


def _packed(key: np.ndarray, name: str, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each value of ``key`` with the other columns as lists."""
    order = np.argsort(key, kind="stable")
    keys, starts = np.unique(key[order], return_index=True)
    cuts = np.r_[starts, len(key)]
    kinds = {"doc_id": pa.int64(), "print": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int32()), *(_lists(values[order], cuts, kinds.get(column, pa.int32()))
                                       for column, values in columns.items())],
        names=[name, *columns])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _part(doc_ids: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(doc_ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _first_owner(doc: np.ndarray, anchor: np.ndarray, print_: np.ndarray):
    """Order that brings equal segments together, where each kind begins, and
    which rows belong to a later document than the kind's first."""
    order = np.lexsort((doc, print_, anchor))
    anchor, print_, doc = anchor[order], print_[order], doc[order]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (print_[1:] != print_[:-1])]
    return order, new, doc > doc[new][np.cumsum(new) - 1]


def _some_segments(length: int, groups: int, prints: int):
    """Anchors and hashes of segments: one in ``prints`` of all different ones
    in one of ``groups`` stretches of text."""
    def some(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, draw = _Hasher(_PROBE), np.random.default_rng(TaskContext.get().partitionId())
        for batch in slices(batches):
            for group in _pieces(byte_strings(batch["text"]), length, _PROBE):
                if draw.integers(groups):
                    continue
                bodies = [body for _, _, body in group]
                *_, anchor, print_ = find_segments(hasher, np.frombuffer(b"".join(bodies), dtype=np.uint8),
                                                   np.cumsum([0, *map(len, bodies)]), length)
                own = print_ % np.uint64(prints) == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[own].view(np.int64)) for x in (anchor, print_)], names=["anchor", "print"])

    return some


def crowded_anchors(docs: DataFrame, length: int, crowd: int) -> np.ndarray:
    """Anchors of more than about ``crowd`` different segments, in order.

    Large crowds are estimated from some segments.  That decides only where
    segments meet, never what repeats.
    """
    thin = max(1, crowd // 64)
    groups = min(8, thin)
    prints = thin // groups
    counted = (docs.mapInArrow(_some_segments(length, groups, prints), "anchor long, print long").distinct()
               .groupBy("anchor").count().where(F.col("count") * (groups * prints) > crowd))
    return np.sort(counted.select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64))


def _send_segments(length: int, shards: int, blocks: int, crowded: np.ndarray):
    """Segments to the shard of their anchor; of those that a batch holds more
    than once only the first document's, the others being repeats already."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(_RUN)
        for batch in batches:
            ids, raws = batch["doc_id"].to_numpy(), byte_strings(batch["text"])
            found, held, segments = [], 0, 0
            for group in _pieces(raws, length):
                index, place, bodies = zip(*group)
                bounds = np.cumsum([0, *map(len, bodies)])
                text, start, runs, anchor, print_ = find_segments(
                    hasher, np.frombuffer(b"".join(bodies), dtype=np.uint8), bounds, length, crowded)
                found.append((ids[np.array(index)[text]], start - bounds[text] + np.array(place)[text],
                              runs, anchor, print_))
                held += int(bounds[-1])
                segments += len(text)
                if held >= _BATCH or segments >= _SEGMENTS:
                    yield from pack(found)
                    found, held, segments = [], 0, 0
            if found:
                yield from pack(found)

    def pack(found) -> Iterator[pa.RecordBatch]:
        doc, start, runs, anchor, print_ = map(np.concatenate, zip(*found))
        if not len(doc):
            return
        order, _, repeat = _first_owner(doc, anchor, print_)
        again, first = np.sort(order[repeat]), np.sort(order[~repeat])  # by document: packs well
        shard = (anchor[first] % np.uint64(shards)).astype(np.int64)
        yield _packed(shard, "shard", doc_id=doc[first], start=start[first], runs=runs[first],
                      anchor=(anchor[first] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                      print=print_[first].view(np.int64))
        if len(again):
            none = np.empty(0, dtype=np.int64)
            known = _packed(_part(doc[again], blocks), "shard", doc_id=doc[again], start=start[again],
                            runs=runs[again])
            empty = _lists(none, np.zeros(len(known) + 1, dtype=np.int64), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*known.columns, empty, empty.cast(pa.list_(pa.int64()))],
                names=[*known.schema.names, "anchor", "print"])

    return send


def _settle_segments(blocks: int):
    """What is known of a shard's segments: repeats have no anchor, and those
    that may repeat in part keep theirs."""
    def settle(table: pa.Table) -> pa.Table:
        sent = pa.compute.list_value_length(table["anchor"]).to_numpy() > 0
        known, open_ = table.filter(pa.array(~sent)), table.filter(pa.array(sent))
        results = []
        if len(known):
            doc = _flat(known, "doc_id")
            results.append((doc, _flat(known, "start"), _flat(known, "runs"), np.zeros(len(doc), bool),
                            np.zeros(len(doc), np.int32)))
        if len(open_):
            doc, start, runs, anchor, print_ = (
                _flat(open_, c) for c in ("doc_id", "start", "runs", "anchor", "print"))
            order, new, repeat = _first_owner(doc, anchor, print_)
            doc, start, runs, anchor = doc[order], start[order], runs[order], anchor[order]
            group = np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]]) - 1
            several = np.bincount(group, weights=new)[group] > 1
            keep = repeat | several
            results.append((doc[keep], start[keep], runs[keep], ~repeat[keep], anchor[keep]))
        doc, start, runs, partial, anchor = map(np.concatenate, zip(*results))
        # Even blocks hold repeats and odd ones partial matches, one row each.
        rows = _packed(2 * _part(doc, blocks) + partial, "block", doc_id=doc, start=start, runs=runs,
                       anchor=anchor)
        return pa.Table.from_batches([rows])

    return settle


def _send_texts(blocks: int):
    """Texts to the block of their document, compressed together."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, raws = batch["doc_id"].to_numpy(), byte_strings(batch["text"])
            part = _part(ids, blocks)
            for block in np.unique(part):
                own = np.flatnonzero(part == block)
                body = b"".join(raws[i] for i in own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), pa.array([ids[own]], pa.list_(pa.int64())),
                     pa.array([[len(raws[i]) for i in own]], pa.list_(pa.int32())),
                     pa.array([zstandard.compress(body, 3)], pa.binary())],
                    names=["block", "doc_id", "size", "body"])

    return send


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Ids in order, the bounds of their texts, and all texts end to end."""
    ids, sizes = _flat(table, "doc_id"), _flat(table, "size").astype(np.int64)
    joined = b"".join(zstandard.decompress(body) if body else b"" for body in table["body"].to_pylist())
    return ids, np.cumsum(np.r_[0, sizes]), joined


def _places(ids: np.ndarray, bounds: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    order = np.argsort(ids, kind="stable")
    return bounds[order[np.searchsorted(ids, doc, sorter=order)]] + start


def _send_partial(length: int, shards: int):
    """The text of segments that may repeat in part, to the shard of their anchor."""
    def send(texts: pa.Table, findings: pa.Table) -> pa.Table:
        if not len(findings) or not len(texts):
            return pa.table({"shard": pa.array([], pa.int32()), **{
                name: pa.array([], pa.list_(kind)) for name, kind in
                (("doc_id", pa.int64()), ("start", pa.int32()), ("runs", pa.int32()))},
                "body": pa.array([], pa.binary())})
        ids, bounds, joined = _texts(texts)
        doc, start, runs, anchor = (_flat(findings, c) for c in ("doc_id", "start", "runs", "anchor"))
        shard = (anchor.view(np.uint32) % np.uint32(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        doc, start, runs, shard = doc[order], start[order], runs[order], shard[order]
        rows = _packed(shard, "shard", doc_id=doc, start=start, runs=runs)
        places = _places(ids, bounds, doc, start)
        cuts = np.r_[np.unique(shard, return_index=True)[1], len(shard)]
        stretches = [joined[a:b] for a, b in zip(places.tolist(), (places + runs + length - 1).tolist())]
        bodies = [b"".join(stretches[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pa.Table.from_batches([rows]).append_column("body", pa.array(bodies, pa.binary()))

    return send


def _sort_shard(length: int, blocks: int):
    """Runs of a shard's segments that also start in a smaller document."""
    def sort(table: pa.Table) -> pa.Table:
        doc, start, runs = (_flat(table, c) for c in ("doc_id", "start", "runs"))
        data = np.frombuffer(b"".join(table["body"].to_pylist()), dtype=np.uint8)
        sizes = runs.astype(np.int64) + length - 1
        owner = np.repeat(np.arange(len(doc)), sizes + 1)
        begins = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(len(owner), dtype=np.int16)  # 0 ends each segment
        offset = np.arange(len(owner)) - begins[owner]
        text[offset < sizes[owner]] = data.astype(np.int16) + 1
        array = suffix_array(text, length)
        starts_run = offset < runs[owner]
        shared = common_prefixes(text, array, length) >= length
        array = array[starts_run[array]]
        group = np.cumsum(~shared[array])
        smallest = np.full(int(group[-1]) + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, doc[owner[array]])
        repeats = np.sort(array[doc[owner[array]] > smallest[group]])
        new = np.r_[True, (np.diff(repeats) > 1) | (np.diff(owner[repeats]) > 0)][:len(repeats)]
        first = repeats[new]
        count = np.diff(np.r_[np.flatnonzero(new), len(repeats)])
        found = doc[owner[first]]
        rows = _packed(2 * _part(found, blocks), "block", doc_id=found,
                       start=start[owner[first]] + offset[first], runs=count,
                       anchor=np.zeros(len(found), np.int32))
        return pa.Table.from_batches([rows])

    return sort


def _cut(length: int, whole_characters: bool):
    """The texts of a block without their repeated bytes."""
    def cut(texts: pa.Table, findings: pa.Table) -> pa.Table:
        ids, bounds, joined = _texts(texts)
        data = np.frombuffer(joined, dtype=np.uint8)
        change = np.zeros(len(data) + 1, dtype=np.int64)
        if len(findings):
            doc, start, runs = (_flat(findings, c) for c in ("doc_id", "start", "runs"))
            places = _places(ids, bounds, doc, start)
            np.add.at(change, places, 1)
            np.add.at(change, places + runs + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        if whole_characters:  # a character goes only if all its bytes go
            first = np.flatnonzero(data & 0xC0 != 0x80)
            if len(first):
                whole = np.logical_and.reduceat(gone, first)
                gone = np.repeat(whole, np.diff(np.r_[first, len(data)]))
        begins = gone & ~np.r_[False, gone[:-1]]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = gone[bounds[:-1][bounds[:-1] < len(data)]]
        removed, spans = (np.r_[0, np.cumsum(x)][bounds] for x in (gone, begins))
        left = data[~gone].tobytes()
        ends = bounds - removed
        return pa.table({
            "doc_id": ids, "n_bytes": np.diff(bounds), "n_removed": np.diff(removed),
            "n_spans": np.diff(spans),
            "remaining": pa.array([left[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    return cut


def remove_repeats(docs: DataFrame, *, length: int = 50, whole_characters: bool = False,
                   crowd: int = _CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, remaining`` for ``docs(doc_id, text)``.

    ``remaining`` holds the bytes left of each text, ``n_spans`` counts the
    maximal runs removed.  What repeats is judged on the texts as given.  A
    null text is empty, and one shorter than ``length`` bytes stays whole.
    With ``whole_characters``, a character that is removed only in part stays.
    Anchors of more than about ``crowd`` segments are spread over all tasks.
    Each id has one row, for its longest text; rows without id are left out.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = one_row_each(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(shuffle_partitions(spark), -(-size // _SHARD))
    crowded = crowded_anchors(docs, length, crowd)
    found = (docs.mapInArrow(_send_segments(length, parts, parts, crowded), SEGMENTS)
             .groupBy("shard").applyInArrow(_settle_segments(parts), FINDINGS).checkpoint())
    repeats = found.where(F.col("block") % 2 == 0).withColumn("block", F.expr("block div 2").cast("int"))
    partial = found.where(F.col("block") % 2 == 1).withColumn("block", F.expr("block div 2").cast("int"))
    texts = docs.mapInArrow(_send_texts(parts),
                            "block int, doc_id array<long>, size array<int>, body binary")
    sorted_ = (texts.groupBy("block").cogroup(partial.groupBy("block"))
               .applyInArrow(_send_partial(length, parts), PIECES)
               .groupBy("shard").applyInArrow(_sort_shard(length, parts), FINDINGS)
               .withColumn("block", F.expr("block div 2").cast("int")))
    return (texts.groupBy("block").cogroup(repeats.union(sorted_).groupBy("block"))
            .applyInArrow(_cut(length, whole_characters),
                          "doc_id long, n_bytes long, n_removed long, n_spans long, remaining binary"))


def drop_repeats(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns
    stay, and so do documents of which nothing is left, with an empty text.
    Of rows with the same id one stays."""
    docs = one_row_each(docs)
    cut = (remove_repeats(docs, length=length, whole_characters=True)
           .select("doc_id", F.col("remaining").cast("string").alias("__text")))
    text = F.when(F.col("text").isNotNull(), F.coalesce("__text", "text")).alias("text")
    return (docs.join(cut, "doc_id", "left")
            .select(*[text if name == "text" else F.col(name) for name in docs.columns]))
