"""Packing into sequences, against the tokenizer's own ids and a piece-by-piece plan.

All texts are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
from test_text_operators import odd_texts, table

from linkrank.llm import byte_tokens, packing, token_counts
from linkrank.llm.queries import tokenizer_file

FILE = tokenizer_file("byte_bpe_50k.json")


def test_ids_are_those_of_the_library(monkeypatch):
    definition = open(FILE, encoding="utf-8").read()
    library = token_counts.load_tokenizer(definition)
    own = byte_tokens.ByteTokens(definition)
    texts = [*odd_texts(500), "ab" * 3000, " " * 2_000_000 + "x"]
    assert all(own.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)
    monkeypatch.setattr(byte_tokens, "_PART", 7)
    for text in odd_texts(300, seed=4):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def best_fit(lengths, capacity):
    """Number of sequences when pieces are placed one by one."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_plan_equals_best_fit_piece_by_piece():
    draw = random.Random(3)
    for _ in range(200):
        capacity = draw.randint(1, 40)
        lengths = [draw.randint(1, draw.randint(1, capacity)) for _ in range(draw.randint(0, 150))]
        plan = packing.plan_slots(Counter(lengths), capacity)
        used, taken = {}, Counter()
        for slots in plan:
            assert slots.low == taken[slots.size]
            taken[slots.size] = slots.high
            for rank in range(slots.high - slots.low):
                sequence, turn = divmod(rank, slots.times)
                start = slots.place + turn * slots.size
                used.setdefault(slots.sequence + sequence, []).append((start, start + slots.size))
        assert taken == Counter(lengths)
        for places in used.values():
            places.sort()
            assert places[0][0] == 0 and places[-1][1] <= capacity
            assert all(end == start for (_, end), (start, _) in zip(places, places[1:]))
        assert len(used) == best_fit(lengths, capacity)


def test_plan_stays_small():
    plan = packing.plan_slots({length: 10**9 + length for length in range(1, 2049)}, 2048)
    assert len(plan) <= 2 * 2048 * 12


def test_sequences_hold_every_document_once(spark):
    texts = [None, "", "", "hello there", "<|endoftext|>", "long " * 100, *odd_texts(40)]
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id = 3"))  # a repeated row
    library = token_counts.load_tokenizer(open(FILE, encoding="utf-8").read())
    wanted = Counter()
    for text in [*texts, texts[3]]:
        wanted.update([*library.encode(text or "", add_special_tokens=False).ids, 0])
    rows = packing.pack_sequences(docs, FILE, capacity=64).collect()
    found = [np.frombuffer(row.token_ids, "<u4").tolist() for row in rows]
    assert Counter(token for ids in found for token in ids) == wanted
    assert max(map(len, found)) <= 64 and len({row.sequence_id for row in rows}) == len(rows)
    assert packing.pack_sequences(docs.limit(0), FILE).count() == 0


def test_only_the_first_piece_is_short(spark):
    pieces = packing.cut_documents(table(spark, ["word " * 150]), FILE, capacity=64).orderBy("piece").collect()
    lengths = [row.length for row in pieces]
    assert lengths[1:] == [64] * (len(lengths) - 1) and 0 < lengths[0] <= 64
    assert [row.start for row in pieces] == np.cumsum([0, *lengths[:-1]]).tolist()
