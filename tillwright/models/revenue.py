"""A random forest regressor that predicts revenue from quantity and discount and can split at any distinct value.

Rows with identical features always reach the same leaf, so a tree needs only their count and mean. One aggregation
therefore reduces the sales to their distinct feature pairs. The top splits, which all trees share, range-partition
those pairs into regions that fit in a task, and the rest of every tree is fitted per region. Neither the full set of
pairs nor a large forest is ever collected into one process.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillwright.functions.numbers import constant_array, interval_index, is_finite
from tillwright.models.regression_trees import Tree, grow_tree
from tillwright.operators.joins import skew_aware_join
from tillwright.operators.ordering import number_rows
from tillwright.session import estimate_partition_count
from tillwright.sources.scratch import checkpoint, new_scratch_location

FEATURES = ("quantity", "discount")

# Rows with identical features are hashed into this many bags, and each tree's bootstrap samples bags instead of rows.
# Rare feature pairs are thus resampled per row, and the means of common ones vary as in a row-level bootstrap.
BAGS = 32

# Task sizing: bags per region, trees fitted per task, and distinct feature pairs scored per task.
REGION_BAGS = 32_768
TREES_PER_TASK = 10
INPUTS_PER_TASK = 500_000

# A forest within these limits is converted to a lookup table, which gives the same predictions without a join.
TABULATED_NODES = 8192
MAX_TABULATED_THRESHOLDS = 255

_TREES_SCHEMA = "region int, tree int, axes array<tinyint>, values array<double>"
_INPUT_COLUMNS = ["_quantity", "_discount"]


@dataclass(frozen=True)
class TabulatedForest:
    """A small forest as a lookup table: its thresholds and one prediction per grid cell, in quantity-major order.

    ``predictions`` is empty if there was no training data.
    """

    quantity_cuts: Sequence[float]
    discount_cuts: Sequence[float]
    predictions: Sequence[float]
    trees: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_revenue``; null if a feature is null, NaN or infinite."""
        # Project the cast features first, or the search would repeat the cast for every comparison.
        features_df = rows.withColumns(
            dict(zip(_INPUT_COLUMNS, _cast_features(), strict=True))
        )
        quantity_index = interval_index("_quantity", self.quantity_cuts)
        cell_index = quantity_index * (len(self.discount_cuts) + 1) + interval_index(
            "_discount", self.discount_cuts
        )
        prediction = get(constant_array(self.predictions), cell_index)
        return features_df.withColumn(
            "predicted_revenue", when(is_finite(*_INPUT_COLUMNS), prediction)
        ).drop(*_INPUT_COLUMNS)


@dataclass(frozen=True)
class StoredForest:
    """A forest of any size, stored as a Parquet table with one row per region and tree.

    ``borders`` holds the lowest feature pair of every region except the first, in ascending order.
    """

    borders: Sequence[Sequence[float]]
    location: str
    trees: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_revenue``; null if a feature is null, NaN or infinite. ``rows`` is read twice.

        Each distinct feature pair is scored once, by cogrouping it with the trees of its region.
        """
        features_df = rows.withColumns(
            dict(zip(_INPUT_COLUMNS, _cast_features(), strict=True))
        )
        distinct_df = (
            features_df.filter(is_finite(*FEATURES)).select(*_INPUT_COLUMNS).distinct()
        )
        inputs_df = checkpoint(
            distinct_df.withColumn("region", _region_index(self.borders))
        )
        salt_counts_df = inputs_df.groupBy("region").agg(
            ceil(F.count("*") / INPUTS_PER_TASK).alias("shares")
        )
        salted_df = skew_aware_join(inputs_df, salt_counts_df, "region").select(
            col("region").alias("asked_region"),
            pmod(xxhash64(*_INPUT_COLUMNS), "shares").alias("share"),
            *_INPUT_COLUMNS,
        )
        subtrees_df = self.read(rows.sparkSession).join(salt_counts_df, "region")
        subtrees_df = subtrees_df.withColumn(
            "share", expr("explode(sequence(0L, shares - 1))")
        )

        def predict_group(inputs: pa.Table, trees: pa.Table) -> pa.Table:
            return inputs.select(_INPUT_COLUMNS).append_column(
                "predicted_revenue",
                [_mean_prediction(_deserialize_trees(trees), _points(inputs))],
            )

        cogrouped = salted_df.groupBy("asked_region", "share").cogroup(
            subtrees_df.groupBy("region", "share")
        )
        predictions_df = cogrouped.applyInArrow(
            predict_group,
            "_quantity double, _discount double, predicted_revenue double",
        )
        columns = [name for name in rows.columns if name != "predicted_revenue"]
        return skew_aware_join(
            features_df.drop("predicted_revenue"),
            predictions_df,
            _INPUT_COLUMNS,
            "left",
        ).select(*columns, "predicted_revenue")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the Parquet table of trees."""
        return spark.read.schema(_TREES_SCHEMA).parquet(self.location)

    def copied_to(self, spark: SparkSession, folder: str) -> StoredForest:
        """Copy the table to a new subdirectory of ``folder`` and return a forest that points to the copy."""
        copy = dataclasses.replace(self, location=f"{folder}/{uuid.uuid4().hex}")
        self.read(spark).write.parquet(copy.location)
        return copy

    def tabulated(self, spark: SparkSession) -> TabulatedForest | None:
        """Convert the forest to a lookup table, or return None if it is too large."""
        if self.borders:
            return None
        node_columns = (
            when(size("axes") <= TABULATED_NODES, col(name)).alias(name)
            for name in Tree._fields
        )
        tree_table = self.read(spark).select("tree", *node_columns).toArrow()
        if not len(tree_table):
            return TabulatedForest([], [], [], self.trees)
        if tree_table["axes"].null_count:
            return None
        trees = _deserialize_trees(tree_table)
        cuts = [
            np.unique(
                np.concatenate([tree.values[tree.axes == axis] for tree in trees])
            )
            for axis in (0, 1)
        ]
        if max(map(len, cuts)) > MAX_TABULATED_THRESHOLDS:
            return None
        grid = np.meshgrid(
            *(np.append(feature_cuts, np.inf) for feature_cuts in cuts), indexing="ij"
        )
        predictions = _mean_prediction(trees, np.stack(grid, axis=-1).reshape(-1, 2))
        return TabulatedForest(
            cuts[0].tolist(), cuts[1].tolist(), predictions.tolist(), self.trees
        )


RevenueModel = TabulatedForest | StoredForest


def build_revenue_model(**fields) -> RevenueModel:
    """Build a ``StoredForest`` if the fields include ``location``, otherwise a ``TabulatedForest``."""
    return StoredForest(**fields) if "location" in fields else TabulatedForest(**fields)


def filter_training_sales(sales: DataFrame) -> DataFrame:
    """Drop sales with a missing feature or revenue."""
    return sales.dropna(subset=[*FEATURES, "revenue"])


def fit_revenue_model(
    sales: DataFrame, key: str = "sale_id", trees: int = 100, seed: int = 42
) -> RevenueModel:
    """Fit fully grown trees on all sales that have both features and a revenue. ``key`` identifies a row."""
    spark = sales.sparkSession
    bags_df = checkpoint(
        filter_training_sales(sales)
        .groupBy(*_cast_features(), pmod(xxhash64(key), BAGS).alias("bag"))
        .agg(
            F.count("*").alias("rows"),
            (F.sum("revenue") / F.count("*")).cast("double").alias("mean"),
        )
    )
    forest = StoredForest(
        _compute_region_boundaries(bags_df),
        new_scratch_location(spark, "forest"),
        trees,
    )
    _grow_trees(bags_df, forest.borders, trees, seed).write.parquet(forest.location)
    return forest.tabulated(spark) or forest


def pair_mean_baseline(sales: DataFrame) -> DataFrame:
    """Predict the mean revenue of each training sale's feature pair. No model on these features has lower error."""
    training_df = filter_training_sales(sales)
    means_df = training_df.groupBy(*FEATURES).agg(
        (F.sum("revenue").cast("double") / F.count("*")).alias("predicted_revenue")
    )
    return skew_aware_join(training_df, means_df, FEATURES)


def _cast_features() -> list[Column]:
    return [
        col(feature).cast("double").alias(name)
        for feature, name in zip(FEATURES, _INPUT_COLUMNS, strict=True)
    ]


def _compute_region_boundaries(bags_df: DataFrame) -> list[list[float]]:
    """Sort the bags globally by their features and collect the feature pair at each region boundary."""
    if bags_df.count() <= REGION_BAGS:
        return []
    numbered_df = number_rows(bags_df, [*_INPUT_COLUMNS, "bag"], "number", start=0).rows
    return sorted(
        map(
            list,
            numbered_df.filter(f"number > 0 AND number % {REGION_BAGS} = 0")
            .select(*_INPUT_COLUMNS)
            .collect(),
        )
    )


def _region_index(boundaries: Sequence[Sequence[float]]) -> Column:
    """Return the number of boundaries at or before a row's feature pair, using binary search."""
    quantities, discounts = (
        constant_array(boundary[axis] for boundary in boundaries) for axis in (0, 1)
    )

    def advance(index: Column, step: Column) -> Column:
        quantity, discount = (
            get(values, index + step - 1) for values in (quantities, discounts)
        )
        can_advance = (quantity < col("_quantity")) | (quantity == col("_quantity")) & (
            discount <= col("_discount")
        )
        return when(can_advance, index + step).otherwise(index)

    steps = constant_array(
        (2**power for power in reversed(range(len(boundaries).bit_length()))), "int"
    )
    return aggregate(steps, lit(0), advance)


def _grow_trees(
    bags_df: DataFrame, boundaries: Sequence[Sequence[float]], trees: int, seed: int
) -> DataFrame:
    """Fit each region's trees in batches, each tree on its own bootstrap sample of the region's bags."""

    def fit_tree_batch(group_key: tuple, region_bags: pa.Table) -> pa.Table:
        region, first_tree_id = (value.as_py() for value in group_key)
        region_bags = region_bags.sort_by(
            [(name, "ascending") for name in (*_INPUT_COLUMNS, "bag")]
        )
        pairs, pair_indices = np.unique(
            _points(region_bags), axis=0, return_inverse=True
        )
        bag_sizes = region_bags["rows"].to_numpy()
        means = region_bags["mean"].to_numpy()
        tree_records = []
        for tree_id in range(first_tree_id, min(first_tree_id + TREES_PER_TASK, trees)):
            sample = np.random.default_rng([seed, region, tree_id]).integers(
                len(bag_sizes), size=len(bag_sizes)
            )
            counts, totals = (
                np.bincount(pair_indices[sample], values[sample], len(pairs))
                for values in (bag_sizes, bag_sizes * means)
            )
            in_sample = counts > 0
            tree = grow_tree(
                pairs[in_sample],
                counts[in_sample],
                np.clip(
                    totals[in_sample] / counts[in_sample], means.min(), means.max()
                ),
            )
            tree_records.append(
                {
                    "region": np.int32(region),
                    "tree": np.int32(tree_id),
                    **tree._asdict(),
                }
            )
        return pa.Table.from_pylist(tree_records)

    batch_starts = explode(sequence(lit(0), lit(trees - 1), lit(TREES_PER_TASK)))
    num_partitions = estimate_partition_count(
        bags_df.sparkSession, len(boundaries) * trees, TREES_PER_TASK
    )
    replicated_df = bags_df.withColumn("region", _region_index(boundaries)).withColumn(
        "first", batch_starts
    )
    return (
        replicated_df.repartition(num_partitions, "region", "first")
        .groupBy("region", "first")
        .applyInArrow(fit_tree_batch, _TREES_SCHEMA)
    )


def _points(inputs: pa.Table) -> np.ndarray:
    return np.column_stack([inputs[name].to_numpy() for name in _INPUT_COLUMNS])


def _deserialize_trees(table: pa.Table) -> list[Tree]:
    sorted_table = table.sort_by("tree")
    node_arrays = zip(sorted_table["axes"], sorted_table["values"], strict=True)
    return [
        Tree(axes.values.to_numpy(), values.values.to_numpy())
        for axes, values in node_arrays
    ]


def _mean_prediction(trees: Sequence[Tree], points: np.ndarray) -> np.ndarray:
    """Average the trees' predictions. A running mean stops rounding from pushing the result outside their range."""
    mean = np.zeros(len(points))
    for count, tree in enumerate(trees, 1):
        mean += (tree.predict(points) - mean) / count
    return mean
