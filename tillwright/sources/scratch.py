"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwright.session import is_local
from tillwright.sources import files

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_materialization_dir: ContextVar[str | None] = ContextVar(
    "landing_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = _create_app_scratch_dir(spark, tempfile.gettempdir())
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _app_scratch_dirs:
            _app_scratch_dirs[cache_key] = _create_app_scratch_dir(
                spark, checkpoint_dir
            )
    return f"{_app_scratch_dirs[cache_key]}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_location(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch location and delete it when the block exits."""
    location = new_scratch_location(spark, label)
    try:
        yield location
    finally:
        file_system, path = files.resolve_hadoop_path(spark, location)
        file_system.delete(path, True)


@contextmanager
def temporary_materializations(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit, so it does not accumulate in long-running jobs."""
    with temporary_location(spark, "landings") as temp_dir:
        token = _materialization_dir.set(temp_dir)
        try:
            yield
        finally:
            _materialization_dir.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse. Best for results with few columns that are reread in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back in ``spark``, which defaults to the DataFrame's session.

    Unlike a checkpoint, the result supports column pruning and predicate pushdown and has accurate size statistics.
    """
    spark = spark or df.sparkSession
    temp_dir = _materialization_dir.get()
    location = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_location(spark, "table")
    )
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def _create_app_scratch_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    scratch_dir = f"{parent_dir}/tillwright-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir
