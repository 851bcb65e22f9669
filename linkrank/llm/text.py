"""Words and bytes of texts, shared by the operators of this package.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAKS = " \t\n\v\f\r"


def word_count(text: Column) -> Column:
    """Number of words of a text column; a null text has none."""
    pieces = F.split(text, r"[\x20\x09-\x0D]+", -1)
    return F.coalesce(F.size(F.array_remove(pieces, "")), F.lit(0)).cast("long")


def slices(batches: Iterable[pa.Array | pa.RecordBatch],
           most: int = 1 << 22) -> Iterator[pa.Array | pa.RecordBatch]:
    """Arrow arrays or record batches cut into parts of about ``most`` bytes, so that only a small
    part of a batch is ever held as Python objects."""
    for batch in batches:
        rows = max(1, len(batch) * most // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()  # a Python worker outlives its tasks


def byte_strings(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow array; null gives none."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
