"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, octet_length, sha2

from tillwright.llm.bpe import encode_documents
from tillwright.llm.corpus import doc_id, text_or_empty
from tillwright.llm.exact_dedup import find_exact_duplicates
from tillwright.llm.line_dedup import remove_duplicate_chunks
from tillwright.llm.lm_scoring import score_documents
from tillwright.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from tillwright.llm.near_dedup import find_near_duplicates
from tillwright.llm.neighbours import nearest_neighbours
from tillwright.llm.quality import classify_quality
from tillwright.llm.sharding import assign_shards
from tillwright.llm.tables import spread
from tillwright.llm.token_files import read_token_files, write_token_files
from tillwright.llm.tokenization import tokenize_documents, get_vocabulary_size
from tillwright.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    narrowest_id_type,
    read_tokenizer_file,
)
from tillwright.sources.scratch import new_scratch_location

# Vocabulary files in TOKENIZER_DIR, and the token id that ends each document in the token files.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

HELD_OUT_FOLD, FOLDS = 1, 5
QUERY_SPACING, NEIGHBOURS = 50, 5

NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# Training mix: round-robin source weights, a budget of 1.5 times the corpus size, and at most two epochs per document.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are unanimously labelled good and never labelled toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    worst_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return worst_labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )


def round_trip_documents(documents: DataFrame) -> DataFrame:
    """Encode and decode documents, returning ``token_ids`` with digests of the ids and the decoded bytes."""
    return encode_documents(
        spread(documents), read_tokenizer_file(RANK_FILE), decode=True
    ).select(
        "doc_id",
        _token_count(),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan the training mix for the given documents."""
    return plan_mix(
        documents,
        assign_round_robin_weights(documents, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded bytes."""
    return round_trip_documents(read_documents(spark, data_dir)).drop("token_ids")


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on four of five folds, alongside a unigram baseline."""
    fold = crc32(doc_id().cast("string").cast("binary")) % FOLDS
    documents = spread(read_documents(spark, data_dir))
    return score_documents(
        documents, read_tokenizer_file(RANK_FILE), fold == HELD_OUT_FOLD
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalising whitespace."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, partitioned by language, source and length.

    Shards are balanced by size rather than assigned by key, so ``grown_shard`` (the assignment after adding one shard)
    is null.
    """
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", *SHARD_DIMENSIONS, checksum
    )
    return assign_shards(
        documents, SHARD_DIMENSIONS, shards=NUM_SHARDS, carry=["text_crc32"]
    ).select(
        "doc_id",
        "size",
        "carried.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_duplicate_chunks(read_documents(spark, data_dir))


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in the scratch directory, then read them back and summarise each document."""
    tokenizer = read_tokenizer_file(TOKENIZER_FILE)
    location = new_scratch_location(spark, "tokens")
    vocab_size = get_vocabulary_size(tokenizer)
    id_type = narrowest_id_type(vocab_size - 1)
    encoded = tokenize_documents(
        spread(read_documents(spark, data_dir)), tokenizer, EOS_TOKEN_ID, id_type
    )
    write_token_files(encoded, location, vocab_size, id_type=id_type)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, location).select(
        "doc_id", "start", _token_count(), checksum
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    return classify_quality(
        spread(read_documents(spark, data_dir)), read_trusted_ids(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a 75% similarity threshold on five-word shingles."""
    return find_near_duplicates(spread(read_documents(spark, data_dir)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings, col("vec_id") % QUERY_SPACING == 0, NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    return plan_training_mix(read_documents(spark, data_dir)).usage()


def _token_count() -> Column:
    return (
        (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens")
    )
