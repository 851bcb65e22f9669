"""Alignment of two tokenizers against token by token comparison.  Texts are made up."""

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from test_text_operators import odd_texts, table

from linkrank.llm import token_alignment, token_counts
from linkrank.llm.byte_tokens import byte_alphabet
from linkrank.llm.queries import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def slow_groups():
    """Groups and links of a text, from whole encodings by both libraries."""
    a_tokens = token_counts.load_tokenizer(open(FILES[0], encoding="utf-8").read())
    a_tokens.encode_special_tokens = True
    b_tokens, letters = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_alphabet()

    def ranges(tokens):
        start, found = 0, []
        for token, raw in tokens:
            found.append((token, start, start + len(raw)))
            start += len(raw)
        return found

    def describe(text):
        if not text:
            return None
        a = [(i, bytes(letters[c] for c in a_tokens.id_to_token(i)))
             for i in a_tokens.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(b_tokens.id_to_piece(i)[3:5], 16)]) if b_tokens.is_byte(i)
              else b_tokens.id_to_piece(i).replace("▁", " ").encode()) for i in b_tokens.encode(text)]
        if any(b"".join(raw for _, raw in side) != (" " + text).encode() for side in (a, b)):
            return None
        a, b = ranges(a), ranges(b)
        links = [(i, j) for i, start, end in a for j, low, high in b if start < high and low < end]
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
                  for low, high in zip([0, *ends], ends)]
        return len(a), len(b), groups, links

    yield describe
    a_tokens.encode_special_tokens = False


def test_documents_against_brute_force(spark, slow_groups, monkeypatch):
    texts = [None, "", " ", "  two  spaces ", "a▁b", "plain words here", "plain words here", "　x  y",
             "!\x1c?", "tab\tand\nline ", *odd_texts(80, seed=9)]
    expected = [slow_groups(text) for text in texts]
    counts = Counter(link for found in expected if found for link in set(found[3]))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    wanted = []
    for i, found in enumerate(expected):
        if not found:
            wanted.append((i, 0, 0, 0, 0, "", 0, 0))
            continue
        n_a, n_b, groups, links = found
        wanted.append((i, n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest(),
                       sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links)))
    docs = table(spark, texts).repartition(3)
    rows = token_alignment.align_documents(docs, *FILES).collect()
    assert sorted(map(tuple, rows)) == wanted
    written = docs.select("doc_id", token_alignment.token_groups(F.col("text"), *FILES)).collect()
    assert {i: text for i, text in written} == {
        i: ";".join(found[2]) if found else "" for i, found in enumerate(expected)}
    dictionary = token_alignment.token_dictionary(docs, *FILES).collect()
    assert {(row.a, row.b): row.documents for row in dictionary} == counts


def test_no_documents(spark):
    assert token_alignment.align_documents(table(spark, ["x"]).limit(0), *FILES).count() == 0


def test_many_small_blocks(monkeypatch):
    aligner = token_alignment.load_aligner(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    chunks = [chunk for text in odd_texts(30, seed=2) for chunk in aligner.chunks(text)]
    whole = [text for *_, texts in aligner.align(chunks) for text in texts]
    monkeypatch.setattr(token_alignment, "_JOINED", 5)
    assert [text for *_, texts in aligner.align(chunks) for text in texts] == whole
