"""Prepare the documents of a folder for language-model training.

Every stage takes the documents that the one before it kept and returns a
DataFrame. ``run`` writes each result to the shared checkpoint folder and reads
it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, decontaminate, jobs, line_dedup, near_dedup, quality
from ledgerlens.session import stage
from ledgerlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    ratios = jobs.quality_ratios(docs, read_table(spark, folder, "labels"))
    return quality.with_quality(docs, ratios).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that resemble an earlier line; documents without any line left go."""
    found = line_dedup.with_removed_lines(docs)
    text = line_dedup.remaining_text(F.col("text"), F.col("removed"))
    left = found.withColumn("text", text).where(F.col("text").isNotNull() | (F.size("removed") == 0))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontaminate.contained_items(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("items") == 0).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = byte_bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", whole.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
