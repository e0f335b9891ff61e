"""Sum fixed-size vectors across partitions, such as per-id counts or weighted model parameters."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import map_batches, slices, unpack
from tillwright.llm.vocabulary import TOKEN_ID_DTYPE


def sum_partition_vectors(
    df: DataFrame, compute: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector per partition and sum them in Spark, so the driver collects at most ``size`` values."""

    def emit_nonzero_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"cell": indices, "value": vector[indices].astype(np.float64)}
        )

    partials_df = map_batches(df, emit_nonzero_entries, "cell long, value double")
    sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def count_token_ids(
    encoded_df: DataFrame, vocabulary_size: int, id_type: np.dtype = TOKEN_ID_DTYPE
) -> np.ndarray:
    """Count the occurrences of each id in the packed ``token_ids`` column."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in slices(batches, "token_ids"):
            ids = unpack(batch["token_ids"], id_type)[0]
            if ids.max(initial=0) >= vocabulary_size:
                raise ValueError(
                    f"id {ids.max()} lies outside a vocabulary of {vocabulary_size}"
                )
            counts += np.bincount(ids, minlength=vocabulary_size)
        return counts

    return sum_partition_vectors(
        encoded_df.select("token_ids"), count_partition, vocabulary_size
    ).astype(np.int64)
