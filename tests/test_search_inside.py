"""Search inside titles; the titles are made up for the test."""

import random

from linkrank.operators import search

NODES = "page_id bigint, title string"
TEXTS = "search_id bigint, prefix string"


def test_special_characters(spark):
    nodes = spark.createDataFrame([(1, "The_100%_Club"), (2, "ΟΔΟΣ_ΑΒΓ"), (3, "İzmir_Bay"), (4, "abc")], NODES)
    texts = spark.createDataFrame([(1, "100%"), (2, "the 100"), (3, "οδοσ"), (4, "IZMI"), (5, "abc"), (6, None),
                                   (7, "e_1_"), (8, "THE 100")], TEXTS)
    found = search.search_inside_titles(nodes, texts).select("search_id", "page_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 2), (4, 3), (8, 1)]


def test_equals_comparing_every_pair(spark):
    rng = random.Random(3)
    titles = ["".join(rng.choices("aAb_ ", k=rng.randrange(12))) for _ in range(300)]
    texts = ["".join(rng.choices("aAb_ ", k=rng.randrange(3, 7))) for _ in range(80)]
    found = search.search_inside_titles(spark.createDataFrame(list(enumerate(titles)), NODES),
                                        spark.createDataFrame(list(enumerate(texts)), TEXTS)).collect()
    plain = [(i, j, title) for i, text in enumerate(texts) for j, title in enumerate(titles)
             if len(text) >= 4 and text.lower().replace(" ", "_") in title.lower().replace(" ", "_")]
    assert sorted(map(tuple, found)) == plain
