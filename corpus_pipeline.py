"""Clean a corpus of documents and encode it for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteworks.llm import byte_pairs, languages, repeated_lines, signature_forest, string_tiling
from quoteworks.llm.jobs import rank_path
from quoteworks.sources.tables import read_table
from quoteworks.sources.workdir import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any identifiable language; those that mix languages stay."""
    return languages.with_known_language(docs, languages.learn(docs.where(~languages.held_out())))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them."""
    kept = repeated_lines.drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return signature_forest.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return string_tiling.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ranks = byte_pairs.read_ranks(spark, rank_path())
    texts = docs.select("doc_id", "lang", "source", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest"))
    decoded = byte_pairs.encode_and_decode(texts, ranks)
    return decoded.select(
        "doc_id", "lang", "source", "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("_digest")).alias("round_trip"),
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
