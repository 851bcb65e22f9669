"""Picking the rows of a large table that a step needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of up to this many rows is sent to all tasks to pick rows of a large one.
FEW_ROWS = 1_000_000


def rows_among(rows: DataFrame, wanted: DataFrame, count: int, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` are in ``wanted``, which has at most ``count`` rows.  They are
    picked before anything is shuffled, unless these are too many to send to all tasks."""
    wanted = wanted.select(keys)
    return rows.join(F.broadcast(wanted) if count <= FEW_ROWS else wanted, keys, "left_semi")
