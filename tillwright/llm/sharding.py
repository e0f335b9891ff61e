"""Shard documents with a k-d tree over their metadata (Bentley, 1975). Each equal-size shard covers one region."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillwright.functions.numbers import constant_array
from tillwright.llm.corpus import doc_id, text_or_empty
from tillwright.llm.tables import with_join_hint, store, store_with_row_ids
from tillwright.operators.joins import broadcast_if_small
from tillwright.operators.ordering import number_rows, add_running_total
from tillwright.session import create_local_dataframe

# Per-record overhead in a shard, in addition to the text.
RECORD_BYTES = 16

# Duplicate texts stay together up to this fraction of a shard. Larger groups are split to avoid skew.
MAX_GROUP_FRACTION = 0.25

SPLITS_SCHEMA = "shard int, axis int, cut double, right_shard int"


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Partition documents into shards of similar byte size, with the count set by ``shards`` or ``target_bytes``.

    Each tree node is split along its widest dimension, relative to the whole table, at the exact byte-weighted median.
    A node with an odd number of leaves is split proportionally. Numeric and temporal values keep their order; other
    values are treated as categorical and ordered by hash. Nulls, NaN and infinities sort first. Ties are broken by the
    text hash, so a heavily skewed value is split like any other.

    Returns one row per input row, including duplicates: ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``shard``, ``slot``
    (consecutive from 0 within the shard, by ascending id with nulls first) and the ``carry`` columns as the struct
    ``carried``. Some shards are empty if there are too few documents to fill them.
    """
    if (
        not dimensions
        or (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
    ):
        raise ValueError(
            "give at least one dimension, and either a positive number of shards or positive target bytes"
        )
    points_df = store_with_row_ids(
        documents.select(
            doc_id(),
            (octet_length(text_or_empty()).cast("long") + RECORD_BYTES).alias("size"),
            xxhash64(text_or_empty()).alias("text_hash"),
            array(
                *(
                    _to_coordinate(name, documents.schema[name].dataType)
                    for name in dimensions
                )
            ).alias("point"),
            struct(*(carry or ["doc_id"])).alias("carried"),
        )
    )
    total_bytes = points_df.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    members_df = _assign_units(points_df, MAX_GROUP_FRACTION * total_bytes / shards)
    units_df = store(
        members_df.groupBy("unit").agg(
            F.sum("size").alias("size"), F.min("point").alias("point")
        )
    )
    leaves_df = _build_partition_tree(
        units_df.withColumn("shard", lit(0)), len(dimensions), shards
    )
    sharded_df = store(
        members_df.join(leaves_df.select("unit", "shard"), "unit").drop("unit")
    )
    return _assign_slots(sharded_df, shards).select(
        "doc_id", "size", "shard", "slot", *(["carried"] if carry else [])
    )


def _to_coordinate(name: str, data_type: DataType) -> Column:
    """Convert a column to a numeric coordinate, or null for missing and non-finite values."""
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return col(name).cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(
            F.abs(col(name).cast("double")) < math.inf, col(name).cast("double")
        )
    return when(
        col(name).isNotNull(), xxhash64(col(name).cast("string")).cast("double")
    )


def _assign_units(df: DataFrame, max_unit_bytes: float) -> DataFrame:
    """Add a ``unit`` key that co-locates duplicate texts. Each row of an oversized group gets its own key."""
    groups_df = df.groupBy("text_hash").agg(
        (F.sum("size") > max_unit_bytes).alias("oversized")
    )
    row_key = when(col("oversized"), struct("doc_id", "point", "row"))
    flagged_df = df.join(
        with_join_hint(store(groups_df.filter("oversized"))), "text_hash", "left"
    )
    return flagged_df.select(
        *df.columns, struct("text_hash", row_key.alias("own")).alias("unit")
    )


def _build_partition_tree(units_df: DataFrame, num_axes: int, shards: int) -> DataFrame:
    """Split nodes level by level until each leaf is one shard. A node is identified by its first shard id."""
    leaf_counts, root_widths = {0: shards}, None
    while any(num_leaves > 1 for num_leaves in leaf_counts.values()):
        widths = array(*(_half_width(col("point")[axis]) for axis in range(num_axes)))
        nodes = sorted(units_df.groupBy("shard").agg(F.sum("size"), widths).collect())
        splits, children, offset = [], {}, 0
        for shard, size, node_widths in nodes:
            root_widths = root_widths or node_widths
            ratios = [
                width / root if root else 0.0
                for width, root in zip(node_widths, root_widths, strict=True)
            ]
            num_leaves = leaf_counts[shard]
            num_left = num_leaves // 2
            splits.append(
                (
                    shard,
                    ratios.index(max(ratios)),
                    offset + size * num_left / num_leaves,
                    shard + num_left,
                )
            )
            children |= {shard: num_left} | {shard + num_left: num_leaves - num_left}
            offset += size
        units_df, leaf_counts = _split_nodes(units_df, splits), children
    return units_df


def _half_width(coordinate: Column) -> Column:
    """Return half of a node's coordinate range. Halving before subtracting avoids overflow."""
    return coalesce(F.max(coordinate) / 2 - F.min(coordinate) / 2, lit(0.0))


def _split_nodes(units_df: DataFrame, splits: list[tuple]) -> DataFrame:
    """Sort each node along its axis across tasks. Units whose midpoint is past the split go to the right child."""
    plan_df = broadcast_if_small(
        create_local_dataframe(units_df.sparkSession, splits, SPLITS_SCHEMA),
        4 * len(splits),
    )
    joined_df = units_df.join(plan_df, "shard").withColumn(
        "coordinate", col("point")[col("axis")]
    )
    cumulative_df = add_running_total(
        joined_df, ["shard", "coordinate", "unit"], "size", "end"
    ).rows
    child = when(
        col("end") - col("size") / 2 > col("cut"), col("right_shard")
    ).otherwise(col("shard"))
    return store(cumulative_df.select("unit", "size", "point", child.alias("shard")))


def _assign_slots(sharded_df: DataFrame, shards: int) -> DataFrame:
    """Number the rows within each shard without moving a whole shard into a single task."""
    counts = dict(sharded_df.groupBy("shard").count().collect())
    offsets = constant_array(
        list(accumulate((counts.get(shard, 0) for shard in range(shards)), initial=0)),
        "bigint",
    )
    numbered_df = number_rows(
        sharded_df, ["shard", "doc_id", "text_hash", "point", "row"], "number", start=0
    ).rows
    return numbered_df.withColumn("slot", col("number") - offsets[col("shard")])
