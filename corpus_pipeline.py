"""From raw documents to training shards.

Each stage takes what the one before kept.  ``run`` writes every stage's result
as Parquet, so a stage is computed once and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import decontamination, language, mixing, sharding, simhash
from adpulse.session import stored
from adpulse.sources.tables import load_table

SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts in no recognisable language."""
    return language.keep_known_languages(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share."""
    return mixing.mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the documents by shard and by place in the shard."""
    return sharding.shard_slots(docs, SHARDS, sharding.document_dimensions(docs))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
