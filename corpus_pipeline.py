"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the previous stage's output documents, and the input table directory. Every stage
returns documents except the last, which returns the manifest assigning each document to a shard.

All stages process texts of any length without truncation and return no rows for empty input. Extra columns, regardless
of name, pass through the first four stages unchanged and are ignored by the last.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillguard.llm.decontamination import drop_contaminated
from tillguard.llm.jobs import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    SOURCE_MIX,
    build_shard_manifest,
    read_corpus,
)
from tillguard.llm.mixing import mix_documents
from tillguard.llm.quality import drop_low_quality
from tillguard.llm.simhash import drop_near_duplicates
from tillguard.runtime import materialize_stages, repartition_small_scan


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source is treated as a regular value, and duplicate
    rows are kept or dropped together.
    """
    return drop_low_quality(repartition_small_scan(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Null and empty texts form a single cluster, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        repartition_small_scan(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        repartition_small_scan(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their original id.

    A null source is treated as a regular value, null and empty texts count as zero words, and copy counts for
    duplicate rows are rounded together.
    """
    return mix_documents(docs, SOURCE_MIX)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including copies. Identical texts share a shard; null text is 0 bytes."""
    return build_shard_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage as Parquet, read back, and cleaned up once the next is written.
    """
    return materialize_stages(
        read_corpus(spark, sf_dir),
        (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES),
    )
