"""Read and write token ids as Huffman-coded files, sorted by document id.

Directory layout:

- ``shards/``: globally sorted, uncompressed Parquet files with one row per document: its ``doc_id``, its ``shard``,
  the ``offset`` of its first token in that shard, ``n_tokens``, the encoded ``bits`` and their ``checkpoints``.
- ``code.json``: the code length of each id, the number of ids per block, and each shard's starting token offset. It is
  written last, so a location without it is incomplete.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64

from tillwright.errors import MissingInputError
from tillwright.functions.numbers import constant_array
from tillwright.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    map_batches,
    pack,
    cache_per_worker,
    slices,
    unpack,
)
from tillwright.llm.corpus import MAX_ID, doc_id
from tillwright.llm.huffman import HuffmanCode, code_lengths
from tillwright.llm.tables import get_shuffle_partitions, store_with_row_ids
from tillwright.llm.tallies import count_token_ids
from tillwright.llm.vocabulary import TOKEN_ID_DTYPE
from tillwright.operators.ordering import number_rows
from tillwright.sources import files

ENCODED_SCHEMA = (
    "doc_id long, shard int, n_tokens long, bits binary, checkpoints array<long>"
)
STORED_SCHEMA = f"{ENCODED_SCHEMA}, offset long"

# Output sort order: ascending document id with nulls last, then content hash to break ties.
SORT_COLUMNS = ["doc_key", "content", "row"]
SORT_KEY_DTYPE = np.dtype([(name, np.int64) for name in SORT_COLUMNS])


def write_token_files(
    encoded_df: DataFrame,
    location: str,
    vocabulary_size: int,
    max_code_bits: int = 20,
    ids_per_block: int = 128,
    shards: int | None = None,
    id_type: np.dtype = TOKEN_ID_DTYPE,
) -> None:
    """Write ``doc_id`` and ``token_ids`` (packed as ``id_type``) to a new location, Huffman-coded from global counts.

    All rows are written, including duplicates. Null ids sort last, and null ``token_ids`` are treated as empty. The
    shard count defaults to the number of shuffle partitions. Documents are compressed before they are sorted, so their
    single shuffle moves only compressed data.
    """
    spark = encoded_df.sparkSession
    token_ids = coalesce("token_ids", lit(b"")).alias("token_ids")
    doc_key = coalesce(doc_id(), lit(MAX_ID)).alias("doc_key")
    content_key = shiftright(xxhash64(token_ids), 2) + when(
        doc_id().isNull(), 1 << 62
    ).otherwise(0)
    keyed_df = store_with_row_ids(
        encoded_df.select(doc_id(), doc_key, content_key.alias("content"), token_ids)
    )

    lengths = code_lengths(
        count_token_ids(keyed_df, vocabulary_size, id_type), max_code_bits
    )
    get_codec = cache_per_worker(spark, HuffmanCode, lengths, ids_per_block)
    boundaries = _compute_shard_boundaries(
        keyed_df, shards or get_shuffle_partitions(spark)
    )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "token_ids", SLICE_BYTES // 4):
            yield _compress_batch(batch, id_type, get_codec(), boundaries)

    sorted_df = (
        map_batches(keyed_df, compress, f"{ENCODED_SCHEMA}, doc_key long, content long")
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "doc_key", "content")
        .drop("doc_key", "content")
    )
    map_batches(sorted_df, _with_offsets, STORED_SCHEMA).write.parquet(
        f"{location}/shards", compression="none"
    )

    sizes = dict(
        _read_shards(spark, location).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    starts = lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(len(boundaries) + 1)]
    )
    header = {
        "block_ids": ids_per_block,
        "shard_starts": starts.tolist(),
        "code_lengths": lengths.tolist(),
    }
    if not files.write_text_if_absent(
        spark, f"{location}/code.json", json.dumps(header)
    ):
        raise FileExistsError(f"{location} already holds a code")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset) and packed ``token_ids``."""
    if not files.exists(spark, f"{location}/code.json"):
        raise MissingInputError(f"no complete token files at {location}")
    header = json.loads(files.read_text(spark, f"{location}/code.json"))
    get_codec = cache_per_worker(
        spark,
        HuffmanCode,
        np.array(header["code_lengths"], np.uint8),
        header["block_ids"],
    )

    def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bits", SLICE_BYTES // 4):
            offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            ids = get_codec().decode(
                *unpack(batch["bits"]),
                batch["checkpoints"].flatten().to_numpy(),
                offsets,
            )
            yield batch.select(["doc_id", "start"]).append_column(
                "token_ids", pack(ids, offsets)
            )

    start = constant_array(header["shard_starts"], "bigint")[col("shard")] + col(
        "offset"
    )
    compressed_df = _read_shards(spark, location).withColumn("start", start)
    return map_batches(
        compressed_df, decompress, "doc_id long, start long, token_ids binary"
    )


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{location}/shards")


def _compute_shard_boundaries(df: DataFrame, shards: int) -> np.ndarray:
    """Return the starting sort key of every shard except the first, balancing shards by row count."""
    numbered = number_rows(df.select(*SORT_COLUMNS), SORT_COLUMNS, "number", start=0)
    rows_per_shard = max(1, -(-numbered.count // shards))
    start_keys = (
        numbered.rows.filter(f"number > 0 AND number % {rows_per_shard} = 0")
        .select(*SORT_COLUMNS)
        .collect()
    )
    return np.array(sorted(map(tuple, start_keys)), SORT_KEY_DTYPE)


def _compress_batch(
    batch: pa.RecordBatch, id_type: np.dtype, codec: HuffmanCode, boundaries: np.ndarray
) -> pa.RecordBatch:
    ids, offsets = unpack(batch["token_ids"], id_type)
    data, byte_offsets, checkpoints = codec.encode(ids, offsets)
    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // codec.block_ids))
    keys = np.rec.fromarrays(
        [batch[name].to_numpy() for name in SORT_COLUMNS], SORT_KEY_DTYPE
    )
    columns = {
        "doc_id": batch["doc_id"],
        "shard": np.searchsorted(boundaries, keys, side="right").astype(np.int32),
        "n_tokens": np.diff(offsets),
        "bits": pack(data, byte_offsets),
        "checkpoints": pa.ListArray.from_arrays(
            pa.array(block_offsets, pa.int32()), checkpoints
        ),
    }
    return pa.record_batch(
        columns | {"doc_key": batch["doc_key"], "content": batch["content"]}
    )


def _with_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each document's token offset within its shard. The input must be sorted."""
    current_shard, next_offset = None, 0
    for batch in batches:
        offsets = []
        for shard, count in zip(
            batch["shard"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True
        ):
            offsets.append(next_offset if shard == current_shard else 0)
            current_shard = shard
            next_offset = offsets[-1] + count
        yield batch.append_column("offset", pa.array(offsets, pa.int64()))
