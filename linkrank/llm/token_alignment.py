"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text into byte ranges.  Tokens whose ranges overlap are
*linked*, and groups end where both tokenizers end a token.  To label groups,
every token points to the farthest token on its right that it overlaps;
replacing each pointer by the pointer it leads to doubles its reach, so after a
few rounds over whole arrays each token points to the last one of its group.

White space after anything else starts a token in both tokenizers (unless side B
has a token in which it doesn't), so a text is a row of independent *chunks*,
mostly words.  A task aligns each chunk of a block of documents once, all new ones
at a time.

How often two tokens are linked is counted over all documents.  Each block sends
one row for each pair of tokens in it, not for each document and pair, gets the
totals back, and sums them up for its documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linkrank.llm.byte_tokens import ByteTokens
from linkrank.llm.text import byte_strings, slices
from linkrank.session import scratch_path

_FIGURES = ("n_a", "n_b", "n_groups", "n_links")
#: White space and all else, as the split patterns of tokenizers see it.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_JOINED = 1 << 18  # characters that are encoded at a time
_BLOCK_TEXT, _BLOCK_CHUNKS = 1 << 25, 400_000  # a block of documents ends beyond either
_PAIR_ROWS = 1 << 16


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either side, which token of side B ends its group.

    ``ends_a`` and ``ends_b`` are the ends of all tokens in order; both sides
    cover the same bytes.
    """
    starts_a, starts_b = np.r_[0, ends_a[:-1]], np.r_[0, ends_b[:-1]]
    n_a = len(ends_a)
    farthest_b = np.searchsorted(starts_b, ends_a) - 1
    farthest_a = np.searchsorted(starts_a, ends_b) - 1
    itself = n_a + np.arange(len(ends_b))
    pointer = np.r_[n_a + farthest_b, np.where(ends_a[farthest_a] > ends_b, farthest_a, itself)]
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    return pointer[:n_a] - n_a, pointer[n_a:] - n_a


def token_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as places on side A and on side B."""
    first = np.searchsorted(ends_b, np.r_[0, ends_a[:-1]], side="right")
    count = np.searchsorted(np.r_[0, ends_b[:-1]], ends_a) - first
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(count) + count, count)


class Aligner:
    """Aligns chunks of text between a byte-level BPE (A) and a piece model (B)."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self._a = ByteTokens(definition, specials=False)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        spelled = [name.replace("▁", " ") for name in names]
        self._bytes_b = [bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else text.encode()
                         for i, (name, text) in enumerate(zip(names, spelled))]
        self._size_a = np.zeros(max(self._a.tokens) + 1, dtype=np.int64)
        self._size_a[list(self._a.tokens)] = list(map(len, self._a.tokens.values()))
        self._size_b = np.array(list(map(len, self._bytes_b)))
        self.n_b = len(names)
        numbers = range(max(len(self._size_a), self.n_b))
        self._written = np.array([f"{i}{mark}" for mark in ",|;" for i in numbers], dtype=object)
        # A chunk goes on over white space that stands inside or at the end of some piece.
        inner = {space for text in spelled for space in re.findall(rf"(?<={_OTHER}){_SPACE}", text)}
        joint = f"[{re.escape(''.join(sorted(inner)))}]{_SPACE}*" if inner else "(?!)"
        self._chunks = re.compile(rf"{_SPACE}*{_OTHER}+(?:{joint}{_OTHER}+)*(?:{joint}\Z)?|{_SPACE}+").findall

    def chunks(self, text: str) -> list[str]:
        """The chunks of a space and the text; an empty text has none."""
        return self._chunks(" " + text) if text else []

    def _tokens(self, chunks: list[str]) -> Iterator[tuple[list[str], np.ndarray | None, np.ndarray | None]]:
        """Token ids for runs of chunks.  A chunk that model B doesn't give back
        byte for byte comes alone and without ids."""
        joined = " a" + "".join(chunks)  # the model puts a space before what it is given
        ids_b = self._b.encode(joined[1:])
        if b"".join(map(self._bytes_b.__getitem__, ids_b)) == joined.encode():
            yield chunks, self._a.encode(joined).astype(np.int64), np.array(ids_b)
        elif len(chunks) == 1:
            yield chunks, None, None
        else:
            half = len(chunks) // 2
            yield from self._tokens(chunks[:half])
            yield from self._tokens(chunks[half:])

    def _runs(self, chunks: list[str]) -> Iterator[list[str]]:
        """Chunks that can be joined: only the last one may end in white space."""
        run, held = [], 0
        for chunk in chunks:
            run.append(chunk)
            held += len(chunk)
            if held > _JOINED or chunk[-1].isspace():
                yield run
                run, held = [], 0
        if run:
            yield run

    def align(self, chunks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
        """For runs of the chunks, in order: the figures of each chunk (a row of
        ``_FIGURES``), all links as ``a * n_b + b``, and each chunk's groups as
        text.  A chunk that can't be aligned has figures of -1."""
        for run in self._runs(chunks):
            for part, ids_a, ids_b in self._tokens(run):
                if ids_a is None:
                    yield np.full((1, 4), -1), np.empty(0, dtype=np.int64), [""]
                    continue
                ends_a, ends_b = np.cumsum(self._size_a[ids_a]) - 2, np.cumsum(self._size_b[ids_b]) - 2
                ids_a, ids_b = ids_a[ends_a > 0], ids_b[ends_b > 0]
                yield self._describe(part, ids_a, ends_a[ends_a > 0], ids_b, ends_b[ends_b > 0])

    def _describe(self, chunks, ids_a, ends_a, ids_b, ends_b):
        chunk_ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        group_a, group_b = group_ends(ends_a, ends_b)
        link_a, link_b = token_links(ends_a, ends_b)
        of_a, of_b = np.searchsorted(chunk_ends, ends_a), np.searchsorted(chunk_ends, ends_b)
        last = np.unique(group_b)
        counts = [np.bincount(of, minlength=len(chunks)) for of in (of_a, of_b, of_b[last], of_a[link_a])]
        # Tokens by group, side A first; what follows each one decides the mark after it.
        ids, group = np.r_[ids_a, ids_b], np.r_[2 * group_a, 2 * group_b + 1]
        order = np.argsort(group, kind="stable")
        ids, group = ids[order], group[order]
        following = np.r_[group[1:], -1]
        mark = np.where(following == group, 0, np.where(following == group + 1, 1, 2))
        mark[(mark == 1) & (group % 2 == 1)] = 2
        written = self._written[ids + mark * (len(self._written) // 3)].tolist()
        bounds = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        texts = ["".join(written[a:b]) for a, b in zip(bounds, bounds[1:])]
        return np.column_stack(counts), ids_a[link_a] * self.n_b + ids_b[link_b], texts


@lru_cache(maxsize=1)
def load_aligner(definition: str, model: bytes) -> Aligner:
    """An aligner, kept for a Python worker's later tasks."""
    return Aligner(definition, model)


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<i4").tobytes())


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_py()), dtype="<i4")


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, ``counts`` long."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class Block:
    """Documents of one task that share a list of aligned chunks."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.size = aligner, 0
        self.index: dict[str, int] = {}
        self.figures, self.links, self.texts = [np.empty((0, 4), dtype=np.int64)], [], []
        self.rows: list[pa.RecordBatch] = []
        self.used: list[tuple[np.ndarray, ...]] = []

    def full(self) -> bool:
        return self.size > _BLOCK_TEXT or len(self.index) > _BLOCK_CHUNKS

    def add(self, doc_ids: pa.Array, texts: list[str]) -> None:
        cut = [self.aligner.chunks(text) for text in texts]
        fresh = [chunk for chunk in dict.fromkeys(chain.from_iterable(cut)) if chunk not in self.index]
        self.index.update(zip(fresh, range(len(self.index), len(self.index) + len(fresh))))
        for figures, links, groups in self.aligner.align(fresh):
            self.figures.append(figures)
            self.links.append(links)
            self.texts += groups
        self.figures = [np.concatenate(self.figures)]
        counts = np.array([len(chunks) for chunks in cut], dtype=np.int64)
        chunks = np.fromiter(map(self.index.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        whole = _sums(self.figures[0][chunks, 0] < 0, counts) == 0
        figures = [np.where(whole, _sums(column, counts), 0) for column in self.figures[0][chunks].T]
        digests, at = [], 0
        for count, usable in zip(counts.tolist(), (whole & (counts > 0)).tolist()):
            groups = "".join([self.texts[i] for i in chunks[at:at + count].tolist()]) if usable else ""
            digests.append(hashlib.sha256(groups[:-1].encode()).hexdigest() if usable else "")
            at += count
        self.rows.append(pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, figures), pa.array(digests, pa.string())],
                                                    names=["doc_id", *_FIGURES, "groups_sha256"]))
        owner = np.repeat(np.arange(len(texts)), counts)
        usable = np.repeat(whole, counts)
        keys, times = np.unique(owner[usable] << 32 | chunks[usable], return_counts=True)
        self.used.append((np.bincount(keys >> 32, minlength=len(texts)), keys & 0xFFFFFFFF, times))
        self.size += sum(map(len, texts))

    def close(self, number: int) -> Iterator[pa.RecordBatch]:
        """Rows of ``block, pair, documents``, then one with all that is needed
        to sum totals up for the documents."""
        count = np.maximum(self.figures[0][:, 3], 0)
        pairs, place = np.unique(np.concatenate([*self.links, np.empty(0, dtype=np.int64)]), return_inverse=True)
        first = np.cumsum(count) - count
        documents = np.zeros(len(pairs), dtype=np.int64)
        for per_doc, chunks, _ in self.used:
            n = count[chunks]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            owner = np.repeat(np.repeat(np.arange(len(per_doc)), per_doc), n)
            held = np.unique(owner << 32 | place[np.repeat(first[chunks], n) + inside])
            documents += np.bincount(held & 0xFFFFFFFF, minlength=len(pairs))
        # Chunks of an unusable document may hold pairs that no usable one has.
        for start in range(0, len(pairs), _PAIR_ROWS):
            part = slice(start, start + _PAIR_ROWS)
            n = len(pairs[part])
            yield _block_rows(pa.array(np.full(n, number)), pa.array(pairs[part]), pa.array(documents[part]),
                              *[pa.nulls(n, pa.binary())] * 6)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for rows in self.rows:
                writer.write_batch(rows)
        per_doc, chunks, times = map(np.concatenate, zip(*self.used))
        packed = [_pack(numbers) for numbers in (per_doc, np.diff(chunks, prepend=0), times, count, place)]
        yield _block_rows(pa.array([number]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                          *[pa.array([part], pa.binary()) for part in (sink.getvalue().to_pybytes(), *packed)])


_PARTS = ("rows", "per_doc", "chunks", "times", "count", "place")
_BLOCK_SCHEMA = ", ".join(["block long, pair long, documents long", *(f"{name} binary" for name in _PARTS)])


def _block_rows(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=["block", "pair", "documents", *_PARTS])


def _blocks(definition: str, model: bytes):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = load_aligner(definition, model), TaskContext.get().partitionId() << 32
        block = Block(aligner)
        for batch in slices(batches):
            block.add(batch["doc_id"], [raw.decode("utf-8", "replace") for raw in byte_strings(batch["text"])])
            if block.full():
                yield from block.close(number)
                number, block = number + 1, Block(aligner)
        if block.rows:
            yield from block.close(number)

    return build


def _sum_up(block: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of a block, with its pairs' totals summed over their links."""
    row = {name: block[name][0] for name in _PARTS}
    docs = pa.ipc.open_stream(row["rows"].as_py()).read_all()
    per_doc, steps, times, count, place = (_unpack(row[name]) for name in _PARTS[1:])
    chunks, totals = np.cumsum(steps, dtype=np.int64), totals.sort_by("pair")
    for name, value in (("n_best", "best"), ("count_sum", "total")):
        of_chunk = _sums(totals[value].to_numpy()[place], count)
        docs = docs.append_column(name, pa.array(_sums(of_chunk[chunks] * times, per_doc)))
    return docs


def _read(tokenizer_json: str, piece_model: str) -> tuple[str, bytes]:
    with open(tokenizer_json, encoding="utf-8") as a, open(piece_model, "rb") as b:
        return a.read(), b.read()


def _pair_totals(pairs: DataFrame) -> DataFrame:
    """``pair, total`` and whether no other pair of its A token has more."""
    own = Window.partitionBy("a")  # at most as many rows as vocabulary B has tokens
    return (pairs.groupBy("a", "pair").agg(F.sum("documents").alias("total"))
            .withColumn("best", (F.col("total") == F.max("total").over(own)).cast("long")))


def _aligned_blocks(docs: DataFrame, definition: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """All blocks, written once: their documents, and their pairs of tokens."""
    folder, read = scratch_path(docs.sparkSession, "token_alignment"), docs.sparkSession.read
    docs.select("doc_id", "text").mapInArrow(_blocks(definition, model), _BLOCK_SCHEMA).write.parquet(folder)
    pairs = (read.parquet(folder).where(F.col("pair").isNotNull())
             .withColumn("a", F.floor(F.col("pair") / load_aligner(definition, model).n_b)))
    return (read.parquet(folder).where(F.col("pair").isNull()).select("block", *_PARTS),
            pairs.select("block", "a", "pair", "documents"))


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: str) -> DataFrame:
    """How two tokenizers cut each of ``docs(doc_id, text)``.

    ``tokenizer_json`` (A) and ``piece_model`` (B) are files that the driver can
    read.  Both encode a space and the text, special strings as ordinary text.
    Returns for each row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups and of links between overlapping tokens; ``n_best``, the links whose
    pair of ids is in as many documents as any pair of its A id; ``count_sum``,
    the number of those documents added up over links; and ``groups_sha256``, a
    digest of :func:`token_groups`.  A null or empty text, or one that B does not
    give back byte for byte, has zeros and an empty digest.  Repeated rows are
    documents of their own.
    """
    blocks, pairs = _aligned_blocks(docs, *_read(tokenizer_json, piece_model))
    valued = pairs.select("block", "pair").join(_pair_totals(pairs).drop("a"), "pair")
    schema = StructType([docs.schema["doc_id"], *(StructField(name, LongType()) for name in _FIGURES),
                         StructField("groups_sha256", StringType()),
                         StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return (blocks.groupBy("block").cogroup(valued.groupBy("block"))
            .applyInArrow(_sum_up, schema))


def token_dictionary(docs: DataFrame, tokenizer_json: str, piece_model: str) -> DataFrame:
    """``a, b, documents, best`` for all pairs of ids that are linked somewhere:
    a dictionary between both vocabularies, to carry embeddings over."""
    definition, model = _read(tokenizer_json, piece_model)
    n_b = load_aligner(definition, model).n_b
    totals = _pair_totals(_aligned_blocks(docs, definition, model)[1]).where(F.col("total") > 0)
    return totals.select("a", (F.col("pair") % n_b).alias("b"), F.col("total").alias("documents"),
                         (F.col("best") == 1).alias("best"))


def token_groups(text: Column, tokenizer_json: str, piece_model: str) -> Column:
    """The groups of each text, such as ``5,6|70;8|90,91``: ids of A, then of B."""
    definition, model = _read(tokenizer_json, piece_model)

    @arrow_udf(StringType())
    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = load_aligner(definition, model)
        for batch in slices(batches):
            written = []
            for raw in byte_strings(batch):
                parts = list(aligner.align(aligner.chunks(raw.decode("utf-8", "replace"))))
                whole = all((figures >= 0).all() for figures, _, _ in parts)
                written.append("".join(chain.from_iterable(texts for _, _, texts in parts))[:-1] if whole else "")
            yield pa.array(written, pa.string())

    return groups(text)
