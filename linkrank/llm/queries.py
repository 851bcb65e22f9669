"""The operators of this package applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns one row per document
(or per neighbour), with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (byte_bpe, cotraining, hilbert_shards, language_id, near_copies,
                          nearest, packing, repeated_passages, source_mix, token_alignment, token_counts)
from linkrank.llm import quality_rules as rules
from linkrank.llm.text import word_count
from linkrank.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the base rules and the learned decision list keep."""
    judged = rules.judge_quality(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols",
                         "counts.n_dup_lines", "counts.n_repeat_words", "base_failed", "kept", "rule")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    planned = source_mix.plan_mix(_documents(spark, tables_dir), word_count(F.col("text")))
    return planned.select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512."""
    counted = token_counts.count_document_tokens(_documents(spark, tables_dir),
                                                 tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id 20 divides."""
    return nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"),
                                      F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, by its text, its page and both."""
    judged = cotraining.classify_documents(_documents(spark, tables_dir),
                                           read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "text_score", "page_score", "score", "good")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_copies.near_copies(_documents(spark, tables_dir), shingle_words=3, percent=85)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte runs of earlier ones."""
    cut = repeated_passages.remove_repeats(_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("remaining", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_documents(_documents(spark, tables_dir),
                                        tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of equally many rows, along a curve through
    language, source and size."""
    placed = hilbert_shards.assign_shards(_documents(spark, tables_dir), ["lang", "source", "size"], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    found = language_id.identify_documents(_documents(spark, tables_dir))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    pieces = (packing.cut_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
              .select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
    return packing.place_pieces(pieces, ["doc_id", "piece", "ids_crc32"])


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common
    the overlapping pairs are in all documents."""
    aligned = token_alignment.align_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"),
                                              tokenizer_file("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
