"""Streaming file sources. Options such as ``maxBytesPerTrigger`` are passed through to Spark's file source."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillwright.schemas import CHECKOUT_FEED_SCHEMA, SCORE_REQUESTS_SCHEMA

# By default Spark silently skips a file whose timestamp is a week older than the newest one it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_checkout_stream(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Read a stream of checkouts from Parquet files."""
    return (
        spark.readStream.schema(CHECKOUT_FEED_SCHEMA)
        .options(**_FILE_SOURCE_OPTIONS | options)
        .parquet(folder)
    )


def read_request_stream(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Read a stream of scoring requests from Parquet files."""
    return (
        spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
        .options(**_FILE_SOURCE_OPTIONS | options)
        .parquet(folder)
    )


def read_sales_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``file_path`` of each CSV file. Each micro-batch then loads its files with the batch export reader."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.options(**_FILE_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch)
        .load(folder)
        .select("_metadata.file_path")
    )


def deduplicate_checkouts(checkouts_df: DataFrame) -> DataFrame:
    """Deduplicate checkouts by ``feed_id``, emitting each in the micro-batch where it first arrives.

    Duplicates can arrive arbitrarily late, so no watermark is safe. The state store keeps every ``feed_id`` and no
    other columns. Streaming deduplication shuffles all duplicates of a checkout to one task, so each Arrow batch is
    deduplicated locally first to limit skew.
    """

    def deduplicate_arrow_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["feed_id"]), batch["feed_id"]))

    return checkouts_df.mapInArrow(
        deduplicate_arrow_batches, checkouts_df.schema
    ).dropDuplicates(["feed_id"])
