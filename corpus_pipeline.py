"""From crawled documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; what it returns is written and read again as the next one's input.
``tables_dir`` holds the other tables a stage needs, such as quality labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import byte_bpe, near_copies, quality_rules, repeated_passages, source_mix
from linkrank.llm.queries import tokenizer_file
from linkrank.llm.text import word_count
from linkrank.session import scratch_path
from linkrank.sources.tables import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the base rules and the learned decision list reject."""
    judged = quality_rules.judge_quality(docs, read_table(spark, tables_dir, "labels"))
    return judged.where(F.col("kept")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_copies.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out 50-byte runs that an earlier document has; drop what is left empty."""
    cut = repeated_passages.drop_repeats(docs)
    return (cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .where(word_count(F.col("text")) > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents, some of them twice, so that sources reach their weights."""
    return source_mix.mix_documents(docs, word_count(F.col("text")))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, packed, and whether they decode to it again."""
    encoded = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids",
                          (F.col("decoded") == F.col("text").cast("binary")).alias("exact"))


STAGES = [
    ("quality_rules", reject_poor_texts),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
