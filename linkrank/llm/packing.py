"""Packing documents into sequences of a fixed number of tokens, best fit first.

Best fit puts each piece, longest first, where it leaves the least room.  For
that only lengths matter, and there are no more lengths than a sequence has
tokens.  So the packing is *planned* on a histogram: equal sequences are
handled as one range, and the plan stays small however many documents there
are.  It lists, for each length, ranges of slots.  Every piece then takes the
slot of its rank among the pieces of its length, through a join.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, IntegerType, StructField, StructType

from linkrank.llm.byte_tokens import byte_tokens
from linkrank.llm.order import running_total
from linkrank.llm.text import byte_strings, slices
from linkrank.session import checkpoint_dir


class Slots(NamedTuple):
    """Places for the pieces of one length that rank from ``low`` up to ``high``:
    ``times`` in each sequence from ``sequence`` on, the first at ``place``."""

    size: int
    low: int
    high: int
    times: int
    place: int
    sequence: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Best-fit packing of ``histogram[length]`` pieces of each length.

    Sequences with equal room are kept as ranges.  A length opens or splits
    two ranges at most, and a range at least halves its room each time that it
    is filled, so the plan has at most ``2 * capacity * log2(2 * capacity)`` rows.
    """
    rooms: list[int] = []  # rooms that some sequences have, in order
    ranges: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            if not ranges.setdefault(room, []):
                insort(rooms, room)
            ranges[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                count = -(-left // (capacity // length))
                put(capacity, opened, count)
                opened += count
            room = rooms[at]
            first, count = ranges[room].pop()
            if not ranges[room]:
                del rooms[at]
            times = min(room // length, left)
            filled = min(count, left // times)
            plan.append(Slots(length, rank, rank + filled * times, times, capacity - room, first))
            rank += filled * times
            left -= filled * times
            put(room, first + filled, count - filled)
            put(room - times * length, first, filled)
    return plan


def cut_documents(docs: DataFrame, tokenizer_json: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` for ``docs(doc_id, text)``.

    A document is its ids by the ``tokenizers`` file, which the driver reads,
    and then ``end_id``; a null text is empty.  Longer ones than ``capacity``
    are cut; only their first piece may be shorter.  ``token_ids`` are packed
    little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokens(definition).encode
        for batch in slices(batches):
            rows, counts, starts, lengths, ids = [], [], [], [], []
            for row, raw in enumerate(byte_strings(batch["text"])):
                tokens = np.append(encode(raw.decode("utf-8", "replace")), end_id).astype("<u4")
                bounds = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                rows += [row] * (len(bounds) - 1)
                counts += range(len(bounds) - 1)
                starts += bounds[:-1]
                lengths += np.diff(bounds).tolist()
                ids += [tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(counts, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "token_ids"])

    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("token_ids", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, order: list[str], *, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``length`` is 1 to ``capacity``.  Pieces of one length take their slots in
    the order of the columns ``order``; rows that agree in all of them, such as
    repeated ones, get different slots.  No pieces give no sequences.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = F.broadcast(spark.createDataFrame(
        plan_slots(histogram, capacity),
        "size long, low long, high long, times long, place long, sequence long"))
    ranked = running_total(pieces, order, F.lit(1).cast("long"), "__rank", within=["length"])
    rank = F.col("__rank") - 1
    taken = (F.col("length") == F.col("size")) & (rank >= F.col("low")) & (rank < F.col("high"))
    return (ranked.join(plan, taken)
            .select(*pieces.columns,
                    (F.col("sequence") + F.floor((rank - F.col("low")) / F.col("times"))).alias("sequence_id"),
                    (F.col("place") + (rank - F.col("low")) % F.col("times") * F.col("length")).alias("offset")))


def pack_sequences(docs: DataFrame, tokenizer_json: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The packed corpus: ``sequence_id``, its ``token_ids`` and the ``doc_ids``
    of its pieces, in order."""
    pieces = cut_documents(docs, tokenizer_json, capacity=capacity, end_id=end_id)
    placed = place_pieces(pieces, ["doc_id", "piece", "token_ids"], capacity=capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
                    .alias("token_ids")))
