"""Deduplication, top-k selection, consecutive row numbers and order statistics, without a single-task table sort."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillwright.functions.numbers import constant_array
from tillwright.sources.scratch import checkpoint

# monotonically_increasing_id is documented to store the row number within a partition in its lower 33 bits.
POSITION_MASK = 2**33 - 1


def get_first_row_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each non-null key. Each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name != key]
    deduplicated = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(min_by(struct(*value_cols), order_by).alias("first"))
    )
    return deduplicated.select(
        *(name if name == key else f"first.{name}" for name in df.columns)
    )


def get_top_rows(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the first ``count`` rows in a total order, with their ``rank``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_rows_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's first ``count`` rows, ranked in ``rank_col``. Spark also limits them before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= count)


@dataclass(frozen=True)
class NumberedRows:
    """A numbered DataFrame and its row count, or its total weight in the case of a running total."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> NumberedRows:
    """Number rows consecutively in a total order, as the range partition's offset plus the row's position in it."""
    sorted_df = _checkpoint_sorted_ranges(df, order_by)
    offset, count = _compute_range_offsets(sorted_df, lit(1))
    row_number = offset + col("_position") + lit(start)
    return NumberedRows(
        sorted_df.select(*df.columns, row_number.alias(output_col)), count
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> NumberedRows:
    """Add the cumulative sum of an integer column in a total order, including the current row."""
    sorted_df = _checkpoint_sorted_ranges(df, order_by)
    offset, total = _compute_range_offsets(sorted_df, col(weight_col))
    window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return NumberedRows(
        sorted_df.select(
            *df.columns, (offset + F.sum(weight_col).over(window)).alias(output_col)
        ),
        total,
    )


def rank_values(histogram: DataFrame) -> NumberedRows:
    """Add each value's exclusive end rank, ``next_rank``, to a histogram of distinct ``value`` and ``rows`` counts."""
    return add_running_total(histogram, ["value"], "rows", "next_rank")


def lookup_values_at_ranks(
    ranked: NumberedRows, targets: DataFrame, target_count: int
) -> DataFrame:
    """Look up the ``value`` at the zero-based ``rank`` of each of a fixed number of target rows.

    Ranks are binned into as many blocks as there are target rows, which turns the range join into an equi-join.
    """
    block_size = -(-ranked.count // target_count)
    blocks = expr(
        f"explode(sequence((next_rank - rows) div {block_size}, (next_rank - 1) div {block_size}))"
    )
    return (
        ranked.rows.withColumn("block", blocks)
        .join(
            broadcast(targets.withColumn("block", expr(f"rank div {block_size}"))),
            "block",
        )
        .filter("rank >= next_rank - rows AND rank < next_rank")
        .select(*targets.columns, "value")
    )


def _checkpoint_sorted_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into range partitions and checkpoint them, since partition boundaries are resampled on every evaluation."""
    position = monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    # Project computed keys into columns first, or the sort would re-evaluate them for every comparison.
    key_exprs = {
        f"_key_{index}": key
        for index, key in enumerate(order_by)
        if isinstance(key, Column)
    }
    keys = [
        key if isinstance(key, str) else f"_key_{index}"
        for index, key in enumerate(order_by)
    ]
    sorted_df = (
        df.withColumns(key_exprs)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop(*key_exprs)
    )
    return checkpoint(
        sorted_df.withColumns({"_range": spark_partition_id(), "_position": position})
    )


def _compute_range_offsets(sorted_df: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return the cumulative weight before each row's partition, and the grand total. Collects one sum per partition."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    return constant_array(offsets, "bigint")[col("_range")], offsets[-1]
