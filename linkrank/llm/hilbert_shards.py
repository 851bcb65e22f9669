"""Shards whose files can be skipped by any of several columns.

Documents are placed on a Hilbert curve through their metadata: every column
is cut into equally many steps, and the cell a document falls in gets the
number at which the curve passes it.  Neighbours on the curve are neighbours
in every column, so consecutive runs of documents cover a small range of each,
and a reader that filters on any of the columns skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.order import running_total
from linkrank.session import checkpoint_dir


def curve_place(cell: Sequence[int], bits: int) -> int:
    """Place on the Hilbert curve of a cell with ``bits``-bit coordinates.

    Skilling's transform: undo the turns of the curve from the coarsest bit
    down, Gray-decode across the axes, then read the bits crosswise.
    """
    axes = list(cell)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(axes)):
            if axes[i] >> bit & 1:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[i]) & low
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = 0
    for bit in range(bits - 1, 0, -1):
        if axes[-1] >> bit & 1:
            flip ^= (1 << bit) - 1
    place = 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ flip) >> bit & 1)
    return place


def curve_index(steps: Sequence[Column], bits: int) -> Column:
    """:func:`curve_place` of columns, looked up in a table of all cells
    (``2 ** (bits * len(steps))`` integers, kept as one literal)."""
    places = [curve_place(cell, bits) for cell in product(range(1 << bits), repeat=len(steps))]
    table = F.split(F.lit(",".join(map(str, places))), ",").cast("array<int>")
    cell = F.lit(0)
    for step in steps:
        cell = cell * (1 << bits) + step
    return F.get(table, cell.cast("int"))


def with_step(rows: DataFrame, column: str, steps: int, name: str, total: int) -> DataFrame:
    """``rows`` with ``name``: which of ``steps`` equal parts of all rows, in
    order of ``column``, the row's value begins in.  Null comes first."""
    counted = running_total(rows.groupBy(F.col(column).alias("__value")).agg(F.count("*").alias("__rows")),
                            ["__value"], F.col("__rows"), "__upto")
    found = counted.select(
        "__value", F.floor((F.col("__upto") - F.col("__rows")) * steps / total).cast("int").alias(name))
    return rows.join(found, F.col(column).eqNullSafe(F.col("__value"))).drop("__value")


def assign_shards(docs: DataFrame, columns: Sequence[str], shards: int, *,
                  bits: int = 4) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``curve`` with ``shard`` and ``slot``.

    ``columns`` name the metadata to prune by, of ``docs`` or among ``size``
    and ``text_crc32``.  Shards are consecutive runs of the curve whose row
    counts differ by one at most; ``slot`` counts from 0 within a shard.
    Equal texts with equal metadata stand side by side.  Null values stand
    together at the low end of their column, and a null text counts as empty.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    own = [c for c in columns if c not in ("size", "text_crc32")]
    rows = docs.select("doc_id", *own, (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32")).checkpoint()
    total = max(rows.count(), 1)
    names = [f"__step{i}" for i in range(len(columns))]
    for column, name in zip(columns, names):
        rows = with_step(rows, column, 1 << bits, name, total)
    placed = rows.withColumn("curve", curve_index([F.col(n) for n in names], bits)).drop(*names)
    ranked = running_total(placed, ["curve", "text_crc32", "doc_id"], F.lit(1).cast("long"), "place")
    before = F.col("place") - 1
    shard = F.floor(before * shards / total)
    return (ranked.withColumn("shard", shard.cast("int"))
            .withColumn("slot", before - F.ceil(F.col("shard") * F.lit(total) / shards))
            .select("doc_id", "size", "text_crc32", "curve", "shard", "slot"))
