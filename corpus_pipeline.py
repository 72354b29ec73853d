"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage is materialized as Parquet and read back by the next, so no stage is recomputed and a
lost executor costs only its running tasks. The operators' docstrings describe how they handle nulls,
empty texts, duplicate rows and extra columns. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tellerlake.llm import curriculum, host_quality, minhash_join, resharding, winnowing
from tellerlake.llm.corpus import read_table
from tellerlake.llm.queries import NUM_SHARDS
from tellerlake.sources.scratch import materialize, scratch_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a blocked source."""
    return host_quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the lowest id in each group."""
    return minhash_join.deduplicate_by_similarity(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return winnowing.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero to three times according to the source mix."""
    # Pack the input columns into a struct to avoid name collisions with the columns added by mixing.
    packed_df = docs.select("doc_id", "source", "text", struct("*").alias("original"))
    schedules = curriculum.assign_round_robin_schedules(docs)
    positioned_df = curriculum.assign_training_positions(
        packed_df, schedules, carried=["doc_id", "source", "original"]
    )
    return curriculum.sort_for_training(positioned_df).select("original.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicates, balancing shards by size in bytes."""
    return resharding.shard_documents(docs, NUM_SHARDS, scratch_dir(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
