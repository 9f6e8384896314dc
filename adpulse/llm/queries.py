"""The corpus operators applied to whole stored tables with production settings.

Each function takes a session and the folder of ``<table>.parquet`` and returns
one row for each row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    decontamination,
    exact_dedup,
    language,
    lexical_search,
    line_dedup,
    mixing,
    repeated_strings,
    sharding,
    simhash,
    substring_dedup,
    token_alignment,
    url_filter,
)
from adpulse.sources.tables import load_table

SHARDS = 24


def mix_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document a training mix takes, in training order."""
    docs = load_table(spark, base_dir, "documents")
    return mixing.mixed_order(mixing.mixing_plan(docs))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that also stand in benchmark items."""
    return decontamination.contamination_digests(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the address of each page may be used."""
    return url_filter.judged_pages(load_table(spark, base_dir, "pages"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of each document."""
    return simhash.near_duplicate_digests(load_table(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, and whether it was held out from training."""
    return language.predicted_languages(load_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without passages of earlier ones."""
    return substring_dedup.passage_digests(load_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(load_table(spark, base_dir, "documents"))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of each document; shards hold equal numbers of rows."""
    docs = load_table(spark, base_dir, "documents")
    placed = sharding.shard_slots(docs, SHARDS, sharding.document_dimensions(docs))
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without lines that many documents share."""
    return line_dedup.line_digests(load_table(spark, base_dir, "documents"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return lexical_search.search(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two public tokenizers' tokens correspond in each document; their files are in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        load_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without strings of 100 bytes that stand earlier in the corpus."""
    return repeated_strings.string_digests(load_table(spark, base_dir, "documents"))
