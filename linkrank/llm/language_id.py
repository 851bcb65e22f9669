"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, most frequent
first, counted over every training document.  A document gets such a list of
its own, and each language is charged for how far out of place the document's
n-grams stand in its profile.  The language with the smallest charge wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from linkrank.llm.text import byte_strings, slices

UNDETERMINED = "und"
PROFILE_SIZE = 300
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")
_BITS = 21  # hold any Unicode code point
_PIECE = 1 << 18  # characters whose n-grams are held at once


def _sum_equal(ngrams: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(ngrams), return_inverse=True)
    return found, np.bincount(place, np.concatenate(times), len(found)).astype(np.int64)


def count_ngrams(raw: bytes, piece: int = _PIECE) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of one to three characters and how often each occurs.

    An n-gram is packed into one integer; they come in ascending order.  Letters
    are lower-cased, and whatever stands between words becomes a blank.  A long
    text is counted ``piece`` characters at a time, each with the two before it.
    """
    text = raw.decode("utf-8", "replace").lower()
    found, counts = [], []
    if any(map(str.isalpha, text)):
        before = " "
        for start in range(0, len(text) + 1, piece):
            end = start + piece
            part = _BETWEEN_WORDS.sub(" ", text[start:end] + (" " if end > len(text) else ""))
            if before.endswith(" "):
                part = part.removeprefix(" ")
            chars = np.frombuffer((before + part).encode("utf-32-le"), dtype="<u4").astype(np.int64)
            pairs = chars[:-1] << _BITS | chars[1:]
            single = chars[len(before):]
            new, times = np.unique(np.concatenate([single[single != ord(" ")], pairs[len(before) - 1:],
                                                   pairs[:-1] << _BITS | chars[2:]]), return_counts=True)
            found.append(new)
            counts.append(times)
            if len(found) > 16:
                found, counts = ([kept] for kept in _sum_equal(found, counts))
            before = (before + part)[-2:]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return (found[0], counts[0]) if len(found) == 1 else _sum_equal(found, counts)


def most_frequent(raw: bytes) -> np.ndarray:
    """The profile of one text; equal counts go in order of the n-grams."""
    found, counts = count_ngrams(raw)
    return found[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts: dict[str, list[bytes]] = defaultdict(list)
        for lang, raw in zip(batch["lang"].to_pylist(), byte_strings(batch["text"])):
            texts[lang].append(raw)
        for lang, raws in texts.items():
            found, counts = count_ngrams(b"\n".join(raws))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()),
                 pa.array(counts, pa.int64())], names=["lang", "ngram", "times"])


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Profiles from the ``lang`` and ``text`` of every row whose lang is known.

    Only the finished profiles come to the driver: ``PROFILE_SIZE``
    integers for each language.
    """
    counts = (docs.where(F.col("lang").isNotNull()).select("lang", "text")
              .mapInArrow(_count_by_language, "lang string, ngram long, times long")
              .groupBy("lang", "ngram").agg(F.sum("times").alias("times")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "ngram"))
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in (counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
                .orderBy("lang", "place").select("lang", "ngram").collect()):
        profiles[row["lang"]].append(row["ngram"])
    return dict(profiles)


class Profiles:
    """All profiles side by side: one row of places for each n-gram."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.ngrams = np.unique(np.array([n for p in profiles.values() for n in p], dtype=np.int64))
        self.places = np.full((len(self.ngrams) + 1, len(self.languages)), -1, dtype=np.int32)
        for column, lang in enumerate(self.languages):
            rows = np.searchsorted(self.ngrams, profiles[lang])
            self.places[rows, column] = np.arange(len(rows))

    def guess(self, raw: bytes) -> tuple[str, float]:
        own = most_frequent(raw)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        rows = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        places = self.places[np.where(self.ngrams[rows] == own, rows, -1)]
        moved = np.abs(places - np.arange(len(own), dtype=np.int32)[:, None])
        charges = np.where(places < 0, PROFILE_SIZE, moved).sum(axis=0)
        best = int(charges.argmin())
        return self.languages[best], 1.0 - float(charges[best]) / (PROFILE_SIZE * len(own))


def identify(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1, higher is closer).

    A text that is null or has no letters is ``und`` with score 0; languages
    at equal distance go to the first by name.
    """
    @arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = Profiles(profiles)
        for batch in slices(batches):
            guesses = [table.guess(raw) for raw in byte_strings(batch)]
            yield pa.StructArray.from_arrays(
                [pa.array([g[0] for g in guesses], pa.string()),
                 pa.array([g[1] for g in guesses], pa.float64())], names=["lang", "score"])

    return apply(text)


def identify_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score`` added.

    One fifth of the documents, by a checksum of the id, is held out of the
    learning, so that accuracy can be measured on them.  Existing columns of
    the new names are replaced.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.withColumn("held_out", held_out)
            .withColumn("lang_pred", identify(F.col("text"), profiles))
            .withColumn("score", F.col("lang_pred.score"))
            .withColumn("lang_pred", F.col("lang_pred.lang")))
