"""Join and union helpers that handle data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, lit

# Broadcast threshold for tables with a known row count, measured in values (numbers or short strings).
BROADCAST_VALUES = 4_000_000


def skew_aware_join(
    rows: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to an aggregate grouped by the join key, allowing a hot key to be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would be joined without another shuffle, so it is rebalanced first. If it turns
    out to be small, it is broadcast as usual.
    """
    return rows.join(
        aggregated_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(table: DataFrame, value_count: int) -> DataFrame:
    """Broadcast the table if it is within the threshold; otherwise rebalance it so a join can split hot keys."""
    return (
        broadcast(table) if value_count <= BROADCAST_VALUES else table.hint("rebalance")
    )


def find_new_rows(
    rows: DataFrame, stored_df: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key does not exist in ``stored_df``.

    An anti join can only broadcast the stored side. Filtering that side to the incoming keys first lets a small
    batch be checked against a large table without shuffling the table. Pass ``keys`` if there is a cheaper source of
    the incoming keys than ``rows``.
    """
    existing_keys = stored_df.select(key).join(
        (rows if keys is None else keys).select(key).distinct(), key, "left_semi"
    )
    return rows.join(existing_keys, key, "left_anti").select(*rows.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_per_frame(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several DataFrames in a single action."""
    counts = union_all(
        df.select(lit(name).alias("name"), count("*")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(counts.collect())
