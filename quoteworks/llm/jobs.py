"""The jobs of this package over a folder of tables: each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quoteworks.llm import (
    byte_pairs, exact_copies, importance_resampling, languages, perspectives, repeated_lines, signature_forest,
    string_tiling, toxicity,
)
from quoteworks.llm import repeated_passages as passages
from quoteworks.llm.personal_data import personal_data_report
from quoteworks.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_path() -> str:
    """The vocabulary's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    return languages.document_languages(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they cover."""
    return string_tiling.leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document under shingles of four words, and which one of each group stays."""
    return signature_forest.near_duplicates(read_table(spark, root, "documents"), shingle_words=4)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    return byte_pairs.token_digests(read_table(spark, root, "documents"), byte_pairs.read_ranks(spark, rank_path()))


def kept_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that other documents repeat."""
    return repeated_lines.kept_line_digests(read_table(spark, root, "documents"))


def speaker_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as training dialogue of each of its speakers."""
    return perspectives.rotate_perspectives(read_table(spark, root, "conversations"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.toxic_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Long passages that documents repeat, and which one of each stays."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document by its likeness to the benchmark, with the rank of those drawn."""
    return importance_resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and which one of each group stays."""
    return exact_copies.copy_report(read_table(spark, root, "documents"))
