"""Token counts of whole documents, huge ones included.

Short texts are encoded as they are.  A long text is encoded in overlapping
chunks, so that memory does not grow with its length.  Where two chunks
overlap, both encodings are compared by token offsets: once both begin the
same pre-token at the same place, everything after it is tokenized alike,
because a pre-tokenizer scans from left to right and looks only ahead.  The
chunks are spliced there.  If the overlap holds no such place (a run of
thousands of letters, say), it is widened until it does.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from linkrank.llm.text import byte_strings, slices


class ChunkedCounter:
    """Counts tokens of one text at a time with a ``tokenizers.Tokenizer``.

    ``chunk`` and ``overlap`` are numbers of characters.
    """

    def __init__(self, tokenizer, chunk: int = 1 << 16, overlap: int = 256):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        #: A cut inside a special token changes what stands just before it.
        self.margin = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()),
                          default=0)

    def _encode(self, text: str, start: int, end: int):
        """Number of tokens and ``{(place, token id): index}`` of those that
        begin a pre-token; the first pre-token may be cut and is left out."""
        encoded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words, offsets, ids = encoded.word_ids, encoded.offsets, encoded.ids
        starts = {(start + offsets[i][0], ids[i]): i for i in range(1, len(ids))
                  if (words[i] is None or words[i] != words[i - 1]) and offsets[i][0] < offsets[i][1]}
        return len(ids), starts

    def _splice(self, left: dict, end: int, right: dict) -> tuple[int, int] | None:
        """Indexes of the earliest token at which both encodings agree for good.

        The last two pre-tokens of the left chunk may depend on text it lacks.
        """
        settled = list(left)[:-2]
        for key in settled:
            if key in right and key[0] + self.margin < end:
                return left[key], right[key]
        return None

    def count(self, text: str) -> int:
        total, start, skip = 0, 0, 0
        end = min(self.chunk, len(text))
        size, places = self._encode(text, start, end)
        while end < len(text):
            overlap, joint = self.overlap, None
            while joint is None and end - overlap > start:
                next_start, next_end = end - overlap, min(end - overlap + max(self.chunk, 2 * overlap),
                                                          len(text))
                next_size, next_places = self._encode(text, next_start, next_end)
                joint = self._splice({k: i for k, i in places.items() if i >= skip}, end, next_places)
                overlap *= 2
            if joint is None:  # nothing to splice at: take twice as much text at once
                end = min(start + 2 * (end - start), len(text))
                size, places = self._encode(text, start, end)
                continue
            total += joint[0] - skip
            start, end, size, places, skip = next_start, next_end, next_size, next_places, joint[1]
        return total + size - skip


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """A tokenizer without truncation or padding, kept for a worker's later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _runs(texts: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run


def token_count(text: Column, tokenizer_json: str, *, chunk: int = 1 << 16,
                overlap: int = 256) -> Column:
    """Number of tokens of each whole text; null and empty texts have none.

    ``tokenizer_json`` is the path of a ``tokenizers`` file that the driver
    can read; its contents travel with the function.  No tokens are added, and
    special strings inside a text count as the library's default has it.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()

    @arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(definition)
        counter = ChunkedCounter(tokenizer, chunk, overlap)
        for batch in slices(batches):
            texts = [raw.decode("utf-8", "replace") for raw in byte_strings(batch)]
            counts = np.zeros(len(texts), dtype=np.int64)
            short = [i for i, text in enumerate(texts) if len(text) <= chunk]
            done = 0
            for run in _runs([texts[i] for i in short], 1 << 20):
                encoded = tokenizer.encode_batch_fast(run, add_special_tokens=False)
                counts[short[done:done + len(run)]] = [len(e) for e in encoded]
                done += len(run)
            for i, text in enumerate(texts):
                if len(text) > chunk:
                    counts[i] = counter.count(text)
            yield pa.array(counts)

    return count(text)


def count_document_tokens(docs: DataFrame, tokenizer_json: str, *, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` added.

    Existing columns of those names are replaced.  Every row is counted by
    itself, so repeated rows get equal counts and an empty table stays empty.
    """
    return (docs.withColumn("n_tokens", token_count(F.col("text"), tokenizer_json))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
