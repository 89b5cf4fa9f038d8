"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``benchmark``.

Every job reads whole tables and returns one row per document unless it says
otherwise. Vocabulary files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    alignment,
    byte_bpe,
    decontaminate,
    line_dedup,
    near_dedup,
    personal_data,
    prefix_trie,
    quality,
    quality_model,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from ledgerlens.session import stage
from ledgerlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans_digest(spans: Column, kinds: list[str]) -> Column:
    """SHA-256 of the spans of ``kinds``, written as ``kind:start:end``."""
    return F.sha2(secret_scan.spans_text(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256)


def kind_counts(spans: Column, kinds: list[str]) -> dict[str, Column]:
    found = F.transform(spans, lambda s: s["kind"])
    return {f"n_{kind}": (F.size(found) - F.size(F.array_remove(found, kind))).cast("bigint") for kind in kinds}


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document and benchmark item that it contains: ``doc_id``, ``item_id``, ``score``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.contained_items(docs, read_table(spark, folder, "benchmark"))
    return (found.select("doc_id", F.explode("items").alias("one"))
            .select("doc_id", F.col("one.item").alias("item_id"), F.col("one.score").alias("score")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 percent of their union."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=80)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and digest of the base kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = secret_scan.BASE_RULES + secret_scan.SERVICE_RULES
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    found = secret_scan.find_secrets(docs, rules)
    return found.select("doc_id", *(count.alias(name) for name, count in kind_counts(F.col("secrets"), base).items()),
                        spans_digest(F.col("secrets"), base).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def repeated_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the lines of every document and similar lines of the corpus.

    ``class_id`` is shared by documents with equal texts, ``n_lines`` counts all
    lines and ``n_links`` the links of the document's line texts to different
    ones. ``removed`` lists the numbers of lines that resemble an earlier line,
    each with the document and line it repeats.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = line_dedup.with_line_links(docs)
    return found.select("doc_id", "class_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("bigint").alias("n_lines"),
                        "n_links", "removed")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("word_bpe_49k.json"), limit=2048)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the base kinds, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(docs))
    kinds = personal_data.KINDS
    return found.select("doc_id", *(count.alias(name) for name, count in kind_counts(F.col("base_spans"), kinds).items()),
                        spans_digest(F.col("base_spans"), kinds).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 equal shards, and its shard if there were 25.

    The document's key and the number of shards alone decide.
    """
    docs = read_table(spark, folder, "documents")
    records = docs.select("doc_id", sharding.text_size(F.col("text")).alias("size"),
                          sharding.text_checksum(F.col("text")).alias("text_crc32"))
    placed = sharding.assign_shards(records, "doc_id", [1.0] * 24, order=["size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), "grown_shard")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Likelihood ratios of documents labelled as good against the whole corpus."""
    return quality.learn_ratios(docs, labels.where("quality = 1").select("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rated = quality.with_quality(docs, quality_ratios(docs, read_table(spark, folder, "labels")))
    return rated.select("doc_id", *quality.STATISTICS, "base_failed", "kept", "log_ratio")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the keys is held out and never trained on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.learn_weights(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def shared_conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, with the counts of its subtree.

    ``conversations`` names all conversations, those without turns included.
    """
    found = prefix_trie.with_ends_digest(prefix_trie.prefix_trie(turns, conversations))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    rows = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times")
    return alignment.with_pair_counts(stage(rows, "aligned")).drop("pairs", "times")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. A third of the keys is held out and never trained on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = quality_model.with_quality_score(docs, quality_model.learn_model(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
