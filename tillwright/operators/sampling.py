"""Deterministic sampling based on a hash of the row key, so results do not depend on row order or task retries."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, when

from tillwright.functions.numbers import unit_hash


def sample_rows(df: DataFrame, key_col: str, size: int, seed: int = 42) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer. The key must be unique.

    Selects the rows with the smallest hashes. A pre-filter drops hashes well above the expected cutoff, so the
    final sort handles only slightly more than ``size`` rows regardless of the partition count. By the Chernoff
    bound, the probability that the filter drops a row belonging to the sample is below 1e-20.
    """
    expected_candidates = size + 10 * math.sqrt(size) + 100
    key_hash = unit_hash(key_col, seed)
    return (
        df.filter(key_hash < expected_candidates / max(df.count(), 1))
        .orderBy(key_hash, key_col)
        .limit(size)
    )


def split_holdout(
    df: DataFrame, key_col: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``subset`` column assigning about ``test_fraction`` of the keys to 'test' and the rest to 'train'."""
    return df.withColumn(
        "subset",
        when(unit_hash(key_col, seed) < test_fraction, "test").otherwise("train"),
    )


def preview(df: DataFrame, order_by: Sequence[str], size: int = 5) -> list[Row]:
    """Collect the first ``size`` rows, sorted by ``order_by``, for logging or console output."""
    return df.orderBy(*(asc_nulls_last(col_name) for col_name in order_by)).take(size)
