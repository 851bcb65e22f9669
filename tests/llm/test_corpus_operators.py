"""Operators over whole corpora against brute force on small made-up tables."""

import random
import time
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm import hilbert_shards, near_copies, nearest, repeated_passages, shingles, source_mix
from linkrank.llm.suffix_array import common_prefixes, suffix_array
from linkrank.llm.text import word_count
from linkrank.operators import picking

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int"


def corpus(spark):
    """Made-up documents: near-copies, shared passages, short, null and empty ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(6)) for _ in range(300)]
    base = draw.choices(vocabulary, k=120)
    texts = [None, "", " \n ", "one", "one two", "ONE two", " ".join(base)]
    for edits in range(12):
        words = list(base)
        for _ in range(edits // 2):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(draw.choices(vocabulary, k=40) + base[20:45]) for _ in range(20)]
    rows = [(i * 3, text, "en", None if i % 5 == 0 else f"s{i % 3}", len(text or ""), 9)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {row[0]: row[1] for row in rows}


def test_near_copies_match_all_pairs(spark):
    docs, texts = corpus(spark)
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
    root = {doc: doc for doc in texts}
    for _ in texts:
        for a, b in product(texts, texts):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    for block in (1000, 3):
        found = near_copies.near_copies(docs, shingle_words=3, percent=85, block_rows=block).collect()
        assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {
            doc: (root[doc], len(sets[doc])) for doc in texts}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_only_texts_to_compare_are_moved(spark, monkeypatch):
    docs, _ = corpus(spark)
    pick, picked = near_copies.rows_among, []

    def watched(rows, *rest):
        picked.append({row.doc_id for row in pick(rows, *rest).collect()})
        return pick(rows, *rest)

    monkeypatch.setattr(near_copies, "rows_among", watched)
    found = sorted(near_copies.near_copies(docs, shingle_words=3, percent=85).collect())
    assert picked and all(0 < len(ids) < 20 for ids in picked)
    monkeypatch.setattr(picking, "FEW_ROWS", 0)
    assert sorted(near_copies.near_copies(docs, shingle_words=3, percent=85).collect()) == found


def test_comparisons_grow_with_a_group(spark):
    """Made-up groups in which all but five documents hang on the leader."""
    meetings = []
    for size in (200, 400, 800):
        group = spark.range(size).selectExpr("0L as leader", "id as doc_id", "10L as n_shingles")
        first = near_copies.first_meetings(group, 20, 1000).drop("blocks")
        loose = near_copies.loose_meetings(group, group.where("doc_id > 5").drop("n_shingles"), 20, 1000)
        met = first.union(loose).groupBy("leader", "first", "second").count()
        meetings.append(met.count())
        assert met.agg(F.max("count")).first()[0] < 100
    assert meetings[2] < 4.5 * meetings[0]


def test_words_of_two_letters_differ():
    """Sequences on which sums of powers modulo 2**64 agree."""
    word = b"a"
    for _ in range(10):
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    other = word.translate(bytes.maketrans(b"ab", b"ba"))
    assert len(set(shingles.word_hashes(word + b" " + other).tolist())) == 2


def test_repeated_passages_match_every_window(spark):
    docs, texts = corpus(spark)
    seen, expected = set(), {}
    for doc, text in sorted(texts.items()):
        raw = (text or "").encode()
        windows = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = {i + j for i, window in enumerate(windows) if window in seen for j in range(50)}
        seen |= set(windows)
        expected[doc] = bytes(byte for i, byte in enumerate(raw) if i not in gone)
    for crowd in (1 << 14, 3):
        found = repeated_passages.remove_repeats(docs, crowd=crowd).collect()
        assert {r.doc_id: bytes(r.remaining) for r in found} == expected
    kept = repeated_passages.drop_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_rows_that_occur_twice_count_once(spark):
    docs, texts = corpus(spark)
    twice = docs.union(docs.where("doc_id % 2 = 0")).union(docs.where("doc_id = 9").withColumn("text", F.lit("a")))
    for operator in (near_copies.near_copies, near_copies.drop_near_copies,
                     repeated_passages.remove_repeats, repeated_passages.drop_repeats):
        once, found = (sorted(map(repr, operator(rows).collect())) for rows in (docs, twice))
        assert found == once
    nameless = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    assert near_copies.near_copies(twice.union(nameless)).count() == len(texts) + 3


def test_common_phrase_spreads_over_shards(spark):
    draw = random.Random(8)
    around = ["".join(draw.choices("abcdefgh", k=60)) for _ in range(1200)]
    texts = [f"{a} a phrase that all of them hold {b}" for a, b in zip(around[::2], around[1::2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    crowded = repeated_passages.crowded_anchors(docs, 50, 100)
    sent = docs.mapInArrow(repeated_passages._send_segments(50, 64, 64, crowded), repeated_passages.SEGMENTS)
    loads = sent.groupBy("shard").agg(F.sum(F.size("anchor")).alias("load")).toPandas().load
    assert len(crowded) and loads.max() < 2 * loads.mean()


def test_suffix_arrays_match_sorting():
    draw = random.Random(3)
    for _ in range(300):
        text = np.array([draw.randrange(3) for _ in range(draw.randint(0, 60))], dtype=np.int16)
        array = suffix_array(text, 100)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        common = common_prefixes(text, array, 9)
        for a, b in zip(array, array[1:]):
            same = next((i for i in range(9) if text[a + i:a + i + 1].tolist() != text[b + i:b + i + 1].tolist()
                         or max(a, b) + i >= len(text)), 9)
            assert common[b] == same


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 4 else None) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = source_mix.plan_mix(docs, word_count(F.col("text"))).toPandas().sort_values("doc_id")
    assert (planned.taken <= 2 * planned["size"]).all()
    by_target = planned.groupby(["target", "source_size"]).agg(taken=("taken", "sum")).reset_index()
    assert (abs(by_target.taken - by_target.target) <= 20).all()
    assert abs(by_target.target.sum() - 1.5 * planned["size"].sum()) < 1e-6
    again = source_mix.plan_mix(docs.repartition(7), word_count(F.col("text"))).toPandas()
    assert again.sort_values("doc_id").taken.tolist() == planned.taken.tolist()
    assert source_mix.mix_documents(docs, word_count(F.col("text"))).count() == planned.times.sum()
    assert source_mix.plan_mix(docs.limit(0), word_count(F.col("text"))).count() == 0


def test_curve_neighbours_touch_and_shards_are_even(spark):
    cells = sorted(product(range(8), repeat=3), key=lambda cell: hilbert_shards.curve_place(cell, 3))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))
    docs, texts = corpus(spark)
    placed = hilbert_shards.assign_shards(docs, ["lang", "source", "size"], 5).toPandas()
    assert sorted(placed.doc_id) == sorted(texts)
    sizes = placed.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert len(sizes) == 5 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all()


def test_neighbours_are_found_and_ranked(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 8)) * draw.uniform(0.5, 2, size=(600, 1))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0]), (1004, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, leaf_rows=40, block_rows=50).toPandas()
    assert found.vec_id.max() < 1000 and (found.vec_id != found.query_id).all()
    hits = []
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:20]
        hits.append(len(set(best) & set(rows.vec_id)) / 20)
        assert np.allclose(rows.score, scores[rows.vec_id]) and len(rows) == 20
        assert sorted(zip(-rows.score, rows.vec_id)) == list(zip(-rows.score, rows.vec_id))
    assert np.mean(hits) >= 0.9


def test_merging_many_hits_takes_time_in_proportion(spark):
    hit = F.struct((F.col("id") % 50_000).cast("double").alias("score"), (-(F.col("id") % 50_000)).alias("minus_id"))
    found = spark.range(100_000).select(F.lit(1).alias("query_id"), F.array(hit).alias("hits"))
    began = time.monotonic()
    [row] = nearest._merged(found, 20).collect()
    assert [-hit["minus_id"] for hit in row["hits"]] == list(range(49_999, 49_979, -1))
    assert time.monotonic() - began < 15


def test_every_query_finds_enough_neighbours_among_equal_vectors(spark):
    draw = np.random.default_rng(6)
    vectors = np.tile(draw.normal(size=6), (1500, 1))
    vectors[:600] = draw.normal(size=(600, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    assert nearest.nearest_neighbours(table, F.col("vec_id") < 0).count() == 0
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 3 == 0, leaf_rows=40, recall=0.01)
    found = found.groupBy("query_id").count().toPandas()
    assert len(found) == 500 and (found["count"] == 20).all()
