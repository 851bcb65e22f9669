"""Byte-level BPE encoding and decoding by a table of merge ranks.

A text is split by a pattern, and the bytes of each piece are merged pair by
pair, lowest rank first, leftmost first among equals.  Waiting pairs sit in
one bucket per rank; a two-level bitmap marks the buckets in use, so the next
rank is found from the lowest set bits instead of by scanning the piece.  The
work therefore grows with a piece's length, not with its square, which matters
for pieces of many thousand bytes such as base64 or text without spaces.
Pairs that an earlier merge has changed stay in their bucket and are skipped.

Many pieces share one queue: they are laid end to end in linked lists that never
cross from one to the next, and all pairs of a rank are merged by array operations.

Token ids are kept packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StructField, StructType

from linkrank.llm.text import byte_strings, slices

#: How texts are cut into pieces before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def parse_ranks(table: bytes) -> dict[bytes, int]:
    """Ranks by token from lines of ``base64-token rank``."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, table.splitlines())}


class RankQueue:
    """Positions waiting by rank; gives all those of the lowest rank.

    Bit ``r % 256`` of ``words[r // 256]`` is set while rank ``r`` has a
    bucket, and bit ``w`` of ``summary`` while ``words[w]`` is not zero.
    """

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.summary = 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(positions)
            return
        self.buckets[rank] = [positions]
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.summary |= 1 << word

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Positions with a rank each; those without one (-1) don't wait."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        first = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]][:len(ranks)])
        for rank, start, end in zip(ranks[first].tolist(), first.tolist(), [*first[1:].tolist(), len(ranks)]):
            if rank >= 0:
                self.push(rank, positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.summary &= self.summary - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class Merger:
    """Merges the bytes of pieces by a table of ranks, many pieces at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(left, right, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None]
        left, right, rank = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self._keys, self._merged = (left << 32 | right)[order], rank[order]
        self._byte = np.array([ranks.get(bytes([i]), -1) for i in range(256)])
        #: Ranks whose token can go on to merge at a lower rank.
        self._restless = np.zeros(max(ranks.values(), default=0) + 1, dtype=bool)
        self._restless[left[rank < left]] = self._restless[right[rank < right]] = True

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens joined, or -1."""
        if not len(self._keys):
            return np.full(len(left), -1)
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[place] == keys) & (right >= 0), self._merged[place], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece."""
        raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        size, lengths = len(raw), np.array([len(piece) for piece in pieces], dtype=np.int64)
        owner, ends = np.repeat(np.arange(len(pieces)), lengths), np.cumsum(lengths)
        # One place more than there are bytes stands for the outside of every piece.
        token = np.append(self._byte[raw], -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends[lengths > 0] - 1] = before[(ends - lengths)[lengths > 0]] = size
        #: Rank of each token together with its right neighbour.
        waiting = np.append(self._ranks(token[:-1], token[after[:-1]]), -1)
        queue = RankQueue()
        queue.push_all(waiting[:-1], np.arange(size))
        while queue.summary:
            rank, at = queue.pop()
            at = np.unique(at[waiting[at] == rank])
            if not len(at):
                continue
            if self._restless[rank]:  # a lower rank may come up: only the leftmost of each piece
                first = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
                if not first.all():
                    queue.push(rank, at[~first])
                    at = at[first]
            else:  # of pairs that overlap in a row, every other one
                number = np.arange(len(at))
                alone = np.r_[True, after[at[:-1]] != at[1:]]
                at = at[(number - np.maximum.accumulate(np.where(alone, number, 0))) % 2 == 0]
            gone = after[at]
            right = after[gone]
            waiting[gone], token[gone] = -1, -1
            token[at], after[at], before[right] = rank, right, at
            left = before[at]
            changed = np.concatenate([at, left[left < size]])
            waiting[changed] = self._ranks(token[changed], token[after[changed]])
            queue.push_all(waiting[changed], changed)
        kept = token[:-1] >= 0
        packed, cuts = token[:-1][kept].astype("<u4").tobytes(), np.r_[0, np.cumsum(kept)][np.r_[0, ends]] * 4
        return [packed[start:end] for start, end in zip(cuts.tolist(), cuts[1:].tolist())]


class Codec:
    """Encodes and decodes whole texts.

    White space after anything else must start a piece of ``pattern``.  A text is
    looked up word by word, and words not met before are merged together; at most
    ``remembered`` of them and those of one call are kept.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 1 << 18):
        import regex

        # White space as Unicode defines it, without the control characters
        # U+001C to U+001F that Python counts as well.
        pattern = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self._pieces = regex.compile(pattern).findall
        self._words = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+").findall
        self._ranks, self._merger, self._remembered = ranks, Merger(ranks), remembered
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        cut = [[piece.encode() for piece in self._pieces(word)] for word in words]
        pieces = list(dict.fromkeys(chain.from_iterable(cut)))
        packed = {piece: self._ranks[piece].to_bytes(4, "little") for piece in pieces if piece in self._ranks}
        others = [piece for piece in pieces if piece not in packed]
        packed.update(zip(others, self._merger.merge(others)))
        self._known.update((word, b"".join([packed[piece] for piece in of_word])) for word, of_word in zip(words, cut))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        if len(self._known) > self._remembered:
            self._known.clear()
        cut = [self._words(text) for text in texts]
        self._learn([word for word in dict.fromkeys(chain.from_iterable(cut)) if word not in self._known])
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(table: bytes, pattern: str) -> Codec:
    """The codec of a rank table, kept for a Python worker's later tasks."""
    return Codec(parse_ranks(table), pattern)


def encode(text: Column, table: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of each whole text; none for a null or empty text."""
    @arrow_udf(BinaryType())
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = codec(table, pattern).encode
        for batch in slices(batches):
            yield pa.array(encode_texts([raw.decode("utf-8", "replace") for raw in byte_strings(batch)]), pa.binary())

    return apply(text)


def decode(token_ids: Column, table: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that packed token ids stand for."""
    @arrow_udf(BinaryType())
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = codec(table, pattern).decode
        for batch in slices(batches):
            yield pa.array(map(decode_ids, byte_strings(batch)), pa.binary())

    return apply(token_ids)


def encode_and_decode(text: Column, table: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of ``token_ids`` and the bytes they decode to, ``decoded``, made
    together so that a task needs one Python worker only."""
    @arrow_udf(StructType([StructField("token_ids", BinaryType()), StructField("decoded", BinaryType())]))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(table, pattern)
        for batch in slices(batches):
            packed = own.encode([raw.decode("utf-8", "replace") for raw in byte_strings(batch)])
            yield pa.StructArray.from_arrays(
                [pa.array(packed, pa.binary()), pa.array(map(own.decode, packed), pa.binary())],
                names=["token_ids", "decoded"])

    return apply(text)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``decoded`` added.

    ``ranks_path`` is read on the driver.  Existing columns of those names are
    replaced; repeated rows are encoded alike and an empty table stays empty.
    """
    with open(ranks_path, "rb") as file:
        table = file.read()
    return (docs.withColumn("__both", encode_and_decode(F.col("text"), table))
            .withColumn("token_ids", F.col("__both.token_ids"))
            .withColumn("decoded", F.col("__both.decoded")).drop("__both")
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))
