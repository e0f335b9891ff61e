"""Helpers for converting between Arrow batches and flat NumPy arrays inside a task.

Variable-length sequences are stored as flat ``values`` plus ``offsets``: sequence i is values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwright.session import set_conf_if_unset

Built = TypeVar("Built")

# Intermediate arrays are roughly ten times the input size, so tasks process batches in slices of about this size.
SLICE_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``SLICE_BYTES``, unless the session already sets a batch size.

    Spark's default 64 MB batch is held in several copies, all outside the executor heap. Python workers are reused
    across tasks, so each task also releases unused memory from Arrow's pool.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    set_conf_if_unset(rows.sparkSession, BATCH_BYTES_CONF, SLICE_BYTES)
    return rows.mapInArrow(process_partition, schema)


def unpack(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column without copying its data."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column containing the raw bytes of each sequence."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.typing.ArrayLike) -> np.ndarray:
    """Convert sequence lengths to offsets, starting at zero."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def strided_positions(offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``step``-th position of each sequence, starting at its first, and each position's sequence index."""
    counts = -(-np.diff(offsets) // step)
    seq_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        offsets[seq_idx]
        + (np.arange(len(seq_idx)) - lengths_to_offsets(counts)[seq_idx]) * step,
        seq_idx,
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices with about ``size`` bytes in ``column``. Oversized rows are never split."""
    for batch in batches:
        if batch.num_rows:
            offsets = unpack(batch[column])[1]
            num_slices = max(1, round(offsets[-1] / size))
            starts = np.flatnonzero(
                np.diff(offsets[:-1] * num_slices // (offsets[-1] + 1), prepend=-1)
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([*starts.tolist(), batch.num_rows])
            )


def replace_columns(
    batch: pa.RecordBatch, old_column: str, **new_columns: pa.Array
) -> pa.RecordBatch:
    """Return the batch with ``old_column`` dropped and ``new_columns`` appended."""
    return pa.record_batch(
        {name: batch[name] for name in batch.schema.names if name != old_column}
        | new_columns
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily builds ``factory(*args)`` once per worker process.

    The arguments must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
