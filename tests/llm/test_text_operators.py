"""Operators on single texts against brute force and the tokenizers' own results.

All texts are made up for the tests, odd characters and broken rows included.
"""

import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import byte_bpe, cotraining, language_id, quality_rules, token_counts
from linkrank.llm.queries import tokenizer_file

PARTS = ["a", "b", "hello", " ", "  ", "\n", "\t", "\r\n", ";\r", "<|endoftext|>", "<|endof", "text|>", "é", "漢字",
         "😀", "'s", "123", "!!", "\x1c", "\x85", "　", "aaaaaaa", "ab" * 30, "."]


def odd_texts(count, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 120))) for _ in range(count)]


def table(spark, texts):
    rows = [(i, text, "en", None, 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int")


def test_spliced_chunks_count_like_the_whole():
    tokenizer = token_counts.load_tokenizer(open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read())
    draw = random.Random(2)
    for text in odd_texts(500):
        counter = token_counts.ChunkedCounter(tokenizer, draw.choice([20, 40, 90]), draw.choice([1, 5, 16]))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False)), text


def merge_word(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece, found by looking through all its pairs."""
    none = 1 << 32
    parts = [piece[i:i + 1] for i in range(len(piece))]
    waiting = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while waiting and (lowest := min(waiting)) != none:
        at = waiting.index(lowest)
        parts[at] += parts.pop(at + 1)
        del waiting[at]
        if at < len(waiting):
            waiting[at] = ranks.get(parts[at] + parts[at + 1], none)
        if at:
            waiting[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
    return [ranks[part] for part in parts]


def test_bpe_matches_tiktoken_and_decodes():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.parse_ranks(open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read())
    codec = byte_bpe.Codec(ranks)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(500), "ab" * 3000, "漢" * 500, "a" * 999]
    for text, packed in zip(texts, codec.encode(texts)):
        ids = expected.encode_ordinary(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert codec.decode(packed) == text.encode()
    pieces = [piece.encode() for text in texts[:-3] for piece in text.split()]
    for piece, packed in zip(pieces, byte_bpe.Merger(ranks).merge(pieces)):
        assert np.frombuffer(packed, "<u4").tolist() == merge_word(piece, ranks)


def test_any_table_of_ranks_merges_in_order():
    """Tables in which a merge can make a pair of lower rank possible."""
    draw = random.Random(8)
    for _ in range(300):
        tokens = {bytes(draw.choices(b"ab", k=draw.randint(2, 5))) for _ in range(draw.randint(0, 12))}
        ranks = {token: i for i, token in enumerate([b"a", b"b", *draw.sample(sorted(tokens), len(tokens))])}
        pieces = [bytes(draw.choices(b"ab", k=draw.randint(0, 25))) for _ in range(20)]
        for piece, packed in zip(pieces, byte_bpe.Merger(ranks).merge(pieces)):
            assert np.frombuffer(packed, "<u4").tolist() == merge_word(piece, ranks), (ranks, piece)


def test_short_pieces_go_through_the_rank_queue(monkeypatch):
    pushed = []

    class Watched(byte_bpe.RankQueue):
        def push(self, rank, positions):
            pushed.append((rank, positions.tolist()))
            super().push(rank, positions)

    monkeypatch.setattr(byte_bpe, "RankQueue", Watched)
    packed, = byte_bpe.Merger({b"a": 0, b"b": 1, b"c": 2, b"bc": 3}).merge([b"abc"])
    assert np.frombuffer(packed, "<u4").tolist() == [0, 3]
    assert pushed == [(3, [1])]


def test_tokens_of_null_empty_and_repeated_rows(spark):
    docs = table(spark, [None, "", "hello there", "hello there"])
    counted = token_counts.count_document_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in counted.orderBy("doc_id").collect()] == [
        (0, 0, False), (0, 0, False), (11, 2, False), (11, 2, False)]
    encoded = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert [bytes(r.decoded) for r in encoded.orderBy("doc_id").collect()] == [
        b"", b"", b"hello there", b"hello there"]
    assert byte_bpe.encode_documents(docs.limit(0), tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_text_counts():
    text = "a b c a b c\nx | y\n\nx | y\n \n \nend"
    words = text.split()
    covered = set()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    for i, window in enumerate(windows):
        if windows.count(window) > 1:
            covered |= {i, i + 1, i + 2}
    counts = quality_rules.count_text(text.encode())
    assert counts[:5] == (len(words), sum(map(len, words)), 2, 1, len(covered))


def test_rules_separate_junk_and_survive_one_class():
    draw = np.random.default_rng(1)
    symbols, length = draw.random(600), draw.random(600)
    junk = (symbols > 0.7) & (length < 0.5)
    figures = {"symbols": symbols, "length": length}
    rules = quality_rules.learn_rules(figures, junk)
    caught = np.any([quality_rules._covered(rule, figures) for rule in rules], axis=0)
    assert (caught == junk).mean() > 0.97 and (caught & ~junk).mean() < 0.02
    assert quality_rules.learn_rules(figures, np.zeros(600, bool)) == []


def test_quality_of_odd_rows(spark):
    docs = table(spark, [None, "", "word " * 60, " ".join(f"w{i}" for i in range(60))])
    labels = spark.createDataFrame([(2, 1), (None, 0)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels).orderBy("doc_id").collect()
    assert [r.kept for r in judged] == [False, False, False, True]


def test_words_numbered_in_pieces():
    for text in odd_texts(100):
        raw = text.encode()
        words = raw.split()
        for piece in (1, 5, 1 << 20):
            numbers, distinct = quality_rules.word_numbers(raw, piece)
            assert distinct == len(set(words)) and len(numbers) == len(words)
            assert len(set(zip(numbers.tolist(), words))) == distinct


def test_ngrams_counted_in_pieces():
    """Against counting slices of the whole text, for texts with runs of blanks and marks."""
    draw = random.Random(4)
    for text in odd_texts(200) + ["", " ", "a", "ΑΣ ΟΔΟΣ", "  ab  1 c", "12"]:
        words = re.findall(r"[^\W\d_]+", text.lower())
        spaced = f" {' '.join(words)} " if words else ""
        plain = Counter(spaced[i:i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1))
        del plain[" "]
        found, counts = language_id.count_ngrams(text.encode(), piece=draw.choice([1, 2, 3, 7, 50, 1 << 18]))
        packed = {sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram))): n for gram, n in plain.items()}
        assert dict(zip(found.tolist(), counts.tolist())) == packed, text


def test_languages_are_learned(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 !?", None)],
                                "doc_id long, text string, lang string")
    found = language_id.identify_documents(docs.select("doc_id", "text", "lang").union(odd))
    rows = found.where("doc_id < 0").collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    held = found.where(F.col("held_out") & F.col("lang").isNotNull())
    assert held.where(F.col("lang") == F.col("lang_pred")).count() > 0.97 * held.count()


def test_co_training_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    learned = labels.where("doc_id % 3 > 0")
    judged = cotraining.classify_documents(docs, learned).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = judged.where(F.col("good") == (F.col("quality") == 1)).count()
    assert right > 0.93 * judged.count()
    nobody = cotraining.classify_documents(docs.limit(3), labels.limit(0))
    assert {(r.score, r.good) for r in nobody.collect()} == {(0.5, True)}


def test_the_surest_of_all_documents_are_handed_over(spark):
    """Made-up scores: the surest documents are a few among 30,000."""
    scored = spark.range(30_000).selectExpr("id as doc_id", "cast((id * 7919) % 30011 as double) as text",
                                            "-cast((id * 104729) % 30011 as double) as page")
    rows = [tuple(row) for row in scored.collect()]
    expected = set()
    for place, view in ((1, "text"), (2, "page")):
        ordered = [row[0] for row in sorted(rows, key=lambda row: row[place])]
        expected |= {(i, view, False) for i in ordered[:15]} | {(i, view, True) for i in ordered[-5:]}
    assert set(map(tuple, cotraining.surest_of(scored, 20, 0.25).collect())) == expected
