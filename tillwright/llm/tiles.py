"""Run pairwise comparisons inside a task without materialising the pairs as DataFrame rows.

A tile is a bounded set of build rows (``host`` is true) and a bounded set of probe rows, compared as a cross product.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.batches import lengths_to_offsets, map_batches

PROBE_BATCH_SIZE = 128

# Takes a batch of complete tiles and an iterator over arrays of (probe, build) row indices, and yields result batches.
Comparison = Callable[[pa.RecordBatch, Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


def compare_in_tiles(rows: DataFrame, compare: Comparison, schema: str) -> DataFrame:
    """Repartition by ``tile`` and compare the rows within each tile. Small tiles are batched together."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from compare(batch, _iter_pairs(batch))

    return map_batches(
        rows.repartition("tile").sortWithinPartitions("tile"), compare_partition, schema
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_start or (pending and pending[0]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def _iter_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    tile_ids = batch["tile"].to_numpy()
    is_build = batch["host"].to_numpy(zero_copy_only=False)
    build_idx = np.flatnonzero(is_build)
    all_probe_idx = np.flatnonzero(~is_build)
    for start in range(0, len(all_probe_idx), PROBE_BATCH_SIZE):
        probe_idx = all_probe_idx[start : start + PROBE_BATCH_SIZE]
        starts, ends = (
            np.searchsorted(tile_ids[build_idx], tile_ids[probe_idx], side)
            for side in ("left", "right")
        )
        counts = ends - starts
        offsets = lengths_to_offsets(ends - starts)
        positions = np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)
        yield np.column_stack([probe_idx.repeat(counts), build_idx[positions]])
