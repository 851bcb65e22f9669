"""A quality classifier trained from two views of a document.

One classifier sees only the text (how often each pair of bytes occurs), the
other only what is known about the page (language, source, length, layout).
Few documents are labelled, so over some rounds each classifier scores all
unlabelled documents and hands those it is surest of to the other one to learn
from; only these reach the driver.  On labelled documents kept aside, both are
calibrated and weighed, and the joint score is given to every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from linkrank.llm.text import byte_strings
from linkrank.session import checkpoint_dir

TEXT_SIZE = 512
_PAIR = np.random.default_rng(11).integers(0, TEXT_SIZE, 1 << 16)


def text_view(raw: bytes) -> np.ndarray:
    """Share of each class of byte pairs, as square roots to tame common ones."""
    data = np.frombuffer(raw, dtype=np.uint8).astype(np.int64)
    pairs = np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
    counts = np.bincount(_PAIR, weights=pairs, minlength=TEXT_SIZE)
    return np.sqrt(counts / max(len(data) - 1, 1))


def page_view(raw: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source as marks, length and line layout as magnitudes."""
    marks = np.zeros(64)
    marks[zlib.crc32((lang or "").encode()) % 16] = 1
    marks[16 + zlib.crc32((source or "").encode()) % 48] = 1
    lines = [line for line in raw.split(b"\n") if line.strip()]
    longest = max(map(len, lines), default=0)
    layout = np.log1p([len(raw), len(lines), longest, len(raw) / max(len(lines), 1)]) / 5
    return np.r_[marks, layout, len(set(lines)) / max(len(lines), 1)]


def _views(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raws = byte_strings(texts)
    pages = [page_view(*row) for row in zip(raws, langs.to_pylist(), sources.to_pylist())]
    return np.array([text_view(raw) for raw in raws]), np.array(pages)


_FLOATS = ArrayType(FloatType())


@arrow_udf(StructType([StructField("text", _FLOATS), StructField("page", _FLOATS)]))
def _features(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
    views = _views(texts, langs, sources)
    return pa.StructArray.from_arrays(
        [pa.array(list(view.astype(np.float32)), pa.list_(pa.float32())) for view in views],
        names=["text", "page"])


def fit_logistic(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, the constant last, by Newton steps; both classes weigh alike."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    weight = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1)) * len(good)
    beta, penalty = np.zeros(rows.shape[1]), np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (good - chance)) - penalty * beta
        curve = (rows * (weight * chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def log_odds(rows: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return rows @ beta[:-1] + beta[-1]


@dataclass(frozen=True)
class Judge:
    """One weight vector for each view, their calibrations, and the joint one."""

    views: tuple[np.ndarray, np.ndarray]
    scales: tuple[np.ndarray, np.ndarray]
    joint: np.ndarray
    threshold: float = 0.5

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Chance of being good by text, by page and by both."""
        odds = [log_odds(log_odds(rows, beta)[:, None], scale)
                for rows, beta, scale in zip(views, self.views, self.scales)]
        both = log_odds(np.column_stack(odds), self.joint)
        return 1 / (1 + np.exp(-np.clip([*odds, both], -30, 30)))


#: What a view hands over: rows as the other view sees them, and their labels.
Handed = tuple[np.ndarray, np.ndarray]
Betas = tuple[np.ndarray, np.ndarray]


def co_train(labelled: tuple[np.ndarray, np.ndarray], good: np.ndarray,
             surest: Callable[[Betas, float, float], tuple[Handed, Handed]], *, rounds: int = 5,
             lost: float = 0.002) -> Judge | None:
    """A judge from labelled rows, given once for each view, and unlabelled ones.

    ``surest(betas, part, good_share)`` gives what each view hands the other in a
    round; ``part`` grows to 1, and ``good_share`` is the proportion of the labels.
    Every fourth labelled row is kept aside to calibrate, and to set a threshold
    below which only ``lost`` of the good ones fall.  Without both classes there is
    no judge.
    """
    aside = np.arange(len(good)) % 4 == 3
    if len(set(good[aside])) < 2 or len(set(good[~aside])) < 2:
        return None
    learned = [view[~aside] for view in labelled]
    betas = tuple(fit_logistic(rows, good[~aside]) for rows in learned)
    for turn in range(1, rounds + 1):
        given = surest(betas, turn / rounds, float(good.mean()))[::-1]
        betas = tuple(fit_logistic(np.concatenate([rows, pool]), np.r_[good[~aside], marks])
                      for rows, (pool, marks) in zip(learned, given))
    odds = [log_odds(view[aside], beta)[:, None] for view, beta in zip(labelled, betas)]
    scales = [fit_logistic(own, good[aside]) for own in odds]
    joint = fit_logistic(np.column_stack([log_odds(o, s) for o, s in zip(odds, scales)]), good[aside])
    judge = Judge(betas, tuple(scales), joint)
    held_good = judge.scores(tuple(view[aside][good[aside]] for view in labelled))[2]
    return replace(judge, threshold=min(0.5, float(np.quantile(held_good, lost))))


def _odds(betas: Betas, docs: DataFrame) -> DataFrame:
    """``doc_id`` and the log-odds ``text`` and ``page`` of every document."""
    @arrow_udf(StructType([StructField("text", DoubleType()), StructField("page", DoubleType())]))
    def odds(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.empty((2, len(batch[0])))
            for start in range(0, len(batch[0]), 1024):
                views = _views(*(column.slice(start, 1024) for column in batch))
                found[:, start:start + 1024] = [log_odds(*pair) for pair in zip(views, betas)]
            yield pa.StructArray.from_arrays([pa.array(row) for row in found], names=["text", "page"])

    return docs.select("doc_id", odds("text", "lang", "source").alias("odds")).select("doc_id", "odds.*")


def surest_of(scored: DataFrame, most: int, good_share: float) -> DataFrame:
    """``doc_id, view, good`` of the ``most`` documents that each view of ``scored
    (doc_id, text, page)`` is surest of, ``good_share`` of them good ones."""
    best = round(most * good_share)
    parts = [scored.orderBy(order, "doc_id").limit(count)
             .select("doc_id", F.lit(view).alias("view"), F.lit(good).alias("good"))
             for view in ("text", "page")
             for good, count, order in ((False, most - best, F.col(view)), (True, best, F.desc(view)))]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def _matrices(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both views of rows of ``_features``."""
    return tuple(np.array(sample[name].combine_chunks().flatten()).reshape(len(sample), -1)
                 if len(sample) else np.empty((0, size)) for name, size in (("text", TEXT_SIZE), ("page", 69)))


def fit_judge(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 10_000, share: float = 0.05,
              max_handed: int = 1_000) -> Judge | None:
    """A judge from ``labels`` and all other documents.

    At most ``max_labelled`` labels are used, drawn by a hash of the document's id.
    In the last round a view hands over ``share`` of the unlabelled documents, but
    no more than ``max_handed``.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang", "source").where(F.col("doc_id").isNotNull())
    marked = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    known = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def fetch(chosen: DataFrame) -> pa.Table:
        names = [name for name in chosen.columns if name != "doc_id"]
        return (docs.join(F.broadcast(chosen), "doc_id")
                .select("doc_id", *names, _features("text", "lang", "source").alias("views"))
                .select("doc_id", *names, "views.*").toArrow().sort_by("doc_id"))

    def surest(betas: Betas, part: float, good_share: float) -> tuple[Handed, Handed]:
        scored = _odds(betas, docs).join(marked, "doc_id", "left_anti").checkpoint()
        most = int(part * min(share * scored.count(), max_handed))
        found = fetch(surest_of(scored, most, good_share).checkpoint())
        text, page = _matrices(found)
        view, good = found["view"].to_numpy(), found["good"].to_numpy()
        return (page[view == "text"], good[view == "text"]), (text[view == "page"], good[view == "page"])

    sample = fetch(known)
    return co_train(_matrices(sample), sample["quality"].to_numpy() > 0, surest) if len(sample) else None


def judge_column(judge: Judge | None, text: Column, lang: Column, source: Column) -> Column:
    names = ("text_score", "page_score", "score")

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = np.full((3, len(batch[0])), 0.5)
            for start in range(0, len(batch[0]) if judge else 0, 1024):
                part = [column.slice(start, 1024) for column in batch]
                scores[:, start:start + 1024] = judge.scores(_views(*part))
            yield pa.StructArray.from_arrays([pa.array(s) for s in scores], names=list(names))

    return apply(text, lang, source)


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score``, ``score`` and ``good`` added.

    ``docs`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id,
    quality`` (0 is bad).  Null texts count as empty.  Where the labels don't
    hold both classes every score is 0.5, which passes.
    """
    judge = fit_judge(docs, labels)
    judged = docs.withColumn("__judged", judge_column(judge, F.col("text"), F.col("lang"), F.col("source")))
    return (judged.withColumns({name: F.col(f"__judged.{name}") for name in
                                ("text_score", "page_score", "score")}).drop("__judged")
            .withColumn("good", F.col("score") >= (judge.threshold if judge else 0.5)))
