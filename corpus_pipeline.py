"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwright.llm.exact_dedup import drop_exact_duplicates
from tillwright.llm.near_dedup import drop_near_duplicates
from tillwright.llm.quality import drop_low_quality
from tillwright.llm.queries import (
    read_documents,
    round_trip_documents,
    plan_training_mix,
    read_trusted_ids,
)
from tillwright.llm.tables import spread, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on documents labelled good."""
    return drop_low_quality(spread(docs), read_trusted_ids(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources in their target proportions. Each document is sampled zero, one or two times."""
    return plan_training_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with digests of the ids and of the decoded bytes."""
    return round_trip_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
