"""Quality rules: a decision list learned from labelled text statistics.

Every text is reduced to a few counts.  From documents labelled good or bad,
sequential covering learns an ordered list of rules; each rule is a
conjunction of thresholds on ratios of those counts.  A rule is *grown* on two
thirds of the sample by information gain and *pruned* on the last third; the
documents it covers are then set aside and the next rule is learned from the
rest.  The list becomes one Spark ``CASE WHEN`` expression, so applying it
needs no model at run time and a reader can check every rule.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from linkrank.llm.text import WORD_BREAKS, byte_strings, slices

_BLANK = re.compile(rb"\s")
_WINDOWS = 1 << 20  # windows looked up at once
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks")


def word_numbers(raw: bytes, piece: int = 1 << 20) -> tuple[np.ndarray, int]:
    """A number for each word, equal for equal words, and how many differ.  A
    long text is split ``piece`` bytes at a time, on to the end of a word."""
    numbers: dict[bytes, int] = {}
    parts, start = [], 0
    while start < len(raw):
        blank = _BLANK.search(raw, start + piece)
        end = blank.end() if blank else len(raw)
        parts.append(np.array([numbers.setdefault(word, len(numbers)) for word in raw[start:end].split()],
                              dtype=np.int64))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.int64), len(numbers)


def _repeated_words(words: np.ndarray, distinct: int) -> int:
    """Words inside a window of three words that occurs at least twice."""
    if len(words) < 4:
        return 0
    windows = words[:-2] * distinct
    windows += words[1:-1]
    if distinct >= 1 << 21:  # three numbers would not fit into 63 bits
        windows = np.unique(windows, return_inverse=True)[1]
    windows *= distinct
    windows += words[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    inside = np.zeros(len(words), dtype=bool)
    for start in range(0, len(windows), _WINDOWS):
        part = windows[start:start + _WINDOWS]
        repeated = twice[np.minimum(np.searchsorted(twice, part), len(twice) - 1)] == part
        for shift in range(start, start + 3):
            inside[shift:shift + len(part)] |= repeated
    return int(inside.sum())


def count_text(raw: bytes) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    text = raw.decode("utf-8", "replace")
    words, distinct = word_numbers(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, WORD_BREAKS)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(words, distinct), len(lines),
            sum(map(str.isupper, text)), sum(map(text.count, "!?")))


@arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts of each whole text; a null or empty text has zeros throughout."""
    for texts in slices(batches):
        rows = [count_text(raw) for raw in byte_strings(texts)]
        columns = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS)).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(COUNTS))


def ratios(counts: Column) -> dict[str, Column]:
    """The figures that rules test, none of which grows with a text's length
    except the number of words itself."""
    words = F.greatest(counts["n_words"], F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "marks_per_word": counts["n_marks"] / words,
        "upper_share": counts["n_upper"] / chars,
        "repeated_share": counts["n_repeat_words"] / words,
        "duplicate_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, figures: dict[str, Column]) -> Column:
        value = figures[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    inside = np.ones(len(next(iter(table.values()))), dtype=bool)
    for condition in rule:
        inside &= condition.holds(table)
    return inside


def _best_condition(table, bad, inside, cuts: int) -> Condition | None:
    """The threshold with the largest information gain for the bad class."""
    all_bad, rows = int(bad[inside].sum()), int(inside.sum())
    if not all_bad or all_bad == rows:
        return None
    best_gain, best = 1e-9, None
    before = math.log2(all_bad / rows)
    for feature in table:
        values, is_bad = table[feature][inside], bad[inside]
        order = np.argsort(values, kind="stable")
        values, bad_so_far = values[order], np.cumsum(is_bad[order])
        steps = np.flatnonzero(values[1:] > values[:-1])
        if len(steps) > cuts:
            steps = steps[np.linspace(0, len(steps) - 1, cuts).astype(int)]
        for at in steps:
            threshold = float((values[at] + values[at + 1]) / 2)
            low_bad, low_rows = int(bad_so_far[at]), int(at) + 1
            for above, kept_bad, kept in ((False, low_bad, low_rows),
                                          (True, all_bad - low_bad, rows - low_rows)):
                if kept_bad:
                    gain = kept_bad * (math.log2(kept_bad / kept) - before)
                    if gain > best_gain:
                        best_gain, best = gain, Condition(feature, above, threshold)
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, *, min_precision: float = 0.9,
                min_covered: int = 5, max_rules: int = 20, max_conditions: int = 4,
                cuts: int = 64) -> list[Rule]:
    """Sequential covering over one row per labelled document.

    A rule is accepted while, on the rows kept back for pruning, at least
    ``min_precision`` of what it covers is bad.  No bad or no good examples
    give an empty list, which rejects nothing.
    """
    held_back = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule, inside = [], left & ~held_back
        while len(rule) < max_conditions and (
                found := _best_condition(table, bad, inside, cuts)) is not None:
            rule.append(found)
            inside = inside & found.holds(table)

        def precision(prefix: Rule) -> float:
            seen = _covered(prefix, table) & left & held_back
            return float(bad[seen].mean()) if seen.any() else -1.0

        prefixes = [tuple(rule[:n]) for n in range(1, len(rule) + 1)]
        if not prefixes:
            break
        pruned = max(prefixes, key=precision)  # the shortest of equals
        covered = _covered(pruned, table) & left
        checked = covered & held_back
        if covered.sum() < min_covered or not checked.any() \
                or bad[checked].mean() < min_precision or bad[covered].mean() < min_precision:
            break
        rules.append(pruned)
        left &= ~covered
    return rules


def rejecting_rule(rules: list[Rule], counts: Column) -> Column:
    """Number of the first rule that covers a document, from 1; else null."""
    figures = ratios(counts)
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column(figures)
        chosen = F.when(test, F.lit(number)).otherwise(chosen)
    return chosen


def base_failure(counts: Column) -> Column:
    """Too short (under 50 words), or over half of the words repeated."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def fit_on_labels(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000) -> list[Rule]:
    """Learn rules from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    At most ``max_labelled`` labels are used, chosen by a hash of the id, so
    the fit is repeatable and its memory bounded.  Documents that fail the
    base rules need no learned one and are left out, as are null labels.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    counted = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
               .select("doc_id", "quality", text_counts("text").alias("counts")))
    sample = (counted.where(~base_failure(F.col("counts")))
              .select("doc_id", "quality", *(c.alias(n) for n, c in ratios(F.col("counts")).items()))
              .toPandas().sort_values("doc_id"))
    if sample.empty:
        return []
    bad = sample.pop("quality").to_numpy() == 0
    return learn_rules({name: sample[name].to_numpy() for name in sample if name != "doc_id"}, bad)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``counts``, ``base_failed``, ``rule`` and ``kept`` added.

    Existing columns of those names are replaced, all others pass through.  A
    null or empty text has no words and so fails the base rules.  Repeated
    rows are judged alike, one by one.
    """
    rules = fit_on_labels(docs, labels)
    counted = docs.withColumn("counts", text_counts("text"))
    return (counted.withColumn("base_failed", base_failure(F.col("counts")))
            .withColumn("rule", rejecting_rule(rules, F.col("counts")))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
