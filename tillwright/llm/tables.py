"""Materialise intermediate tables in the shared checkpoint directory and choose join hints from their size."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tillwright.operators.joins import broadcast_if_small
from tillwright.session import temporary_conf_defaults
from tillwright.sources import files
from tillwright.sources.scratch import new_scratch_location, temporary_location

# A Parquet file below this size usually has one row group, which only one task can read.
SMALL_FILE_BYTES = 128 << 20

# A table's shuffle files are not read after it is written, so Spark can clean them up immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

TableWriter = Callable[[DataFrame], DataFrame]


def store(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet on shared storage, where it survives executor loss, and read it back."""
    spark = df.sparkSession
    location = location or new_scratch_location(spark, "table")
    with temporary_conf_defaults(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[TableWriter]:
    """Yield a writer whose tables are deleted when the context exits instead of when the application ends."""
    with temporary_location(spark, "tables") as temp_dir:
        yield lambda df: store(df, f"{temp_dir}/{uuid.uuid4().hex}")


def store_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame with a unique ``row`` id. The ids are arbitrary but stable once written."""
    return store(df.withColumn("row", monotonically_increasing_id()))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the cell count is small. Expects a materialised table of numbers or short strings."""
    return broadcast_if_small(df, df.count() * len(df.columns))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition for CPU-heavy work if the input files are too few and too small to use every core."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    sizes = (files.get_size_in_bytes(spark, unquote(path)) for path in paths)
    if 0 < len(paths) <= parallelism // 2 and max(sizes) < SMALL_FILE_BYTES:
        return df.repartition(parallelism)
    return df
