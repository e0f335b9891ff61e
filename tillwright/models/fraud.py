"""An isolation forest over payment amounts (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Fitting scans the payments once to build a histogram of amounts. Each tree is sampled from it by rank, so rows need no
ids and their order is irrelevant. With one feature the forest's score is a step function of the amount, with at most
one interval per leaf; counting the payments in each interval gives the exact threshold without sorting their scores.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from tillwright.functions.numbers import is_finite, sql_double
from tillwright.operators.ordering import (
    NumberedRows,
    rank_values,
    lookup_values_at_ranks,
)
from tillwright.session import estimate_partition_count

# Number of log-scale amount buckets. Bucketing turns the score lookup from a range join into an equi-join.
LOOKUP_CELLS = 8192


@dataclass(frozen=True)
class FraudModel:
    """``scores[i]`` applies to amounts in ``[cuts[i - 1], cuts[i])``. ``scores`` is empty without training data."""

    cuts: Sequence[float]
    scores: Sequence[float]
    threshold: float | None
    trees: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, between 0 and 1; null where ``amount`` is null, NaN or infinite."""
        if not self.cuts:
            constant_score = lit(self.scores[0] if self.scores else None).cast("double")
            return df.withColumn(
                "anomaly_score", when(is_finite("amount"), constant_score)
            )

        low, high = (
            math.copysign(math.log1p(abs(cut)), cut)
            for cut in (self.cuts[0], self.cuts[-1])
        )
        bucket_args = f"{sql_double(low)}, {sql_double(high + 1e-9)}, {LOOKUP_CELLS}"

        def bucket_sql(column: str) -> str:
            return (
                f"width_bucket(signum({column}) * log1p(abs({column})), {bucket_args})"
            )

        intervals = {
            "_from": [-math.inf, *self.cuts],
            "_to": [*self.cuts, math.inf],
            "anomaly_score": self.scores,
        }
        intervals_df = df.sparkSession.createDataFrame(pa.table(intervals))
        lookup_df = intervals_df.selectExpr(
            "*",
            f"explode(sequence({bucket_sql('_from')}, {bucket_sql('_to')})) AS _cell",
        )
        join_condition = expr(
            f"{bucket_sql('_amount')} = _cell AND _amount >= _from AND _amount < _to"
        )
        return (
            df.withColumn(
                "_amount", when(is_finite("amount"), col("amount").cast("double"))
            )
            .join(broadcast(lookup_df), join_condition, "left")
            .drop("_amount", "_cell", "_from", "_to")
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, the ``threshold`` fixed at training, and ``fraud``: 1 strictly above it, else 0."""
        scored_df = self.score(df).withColumn(
            "threshold", lit(self.threshold).cast("double")
        )
        return scored_df.withColumn("fraud", expr("int(anomaly_score > threshold)"))


def fit_fraud_model(
    payments: DataFrame,
    contamination: float = 0.05,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> FraudModel:
    """Fit the forest on all finite amounts and set the threshold to flag the top ``contamination`` fraction.

    The threshold is the exact, linearly interpolated percentile of the training scores.
    """
    amounts_df = payments.filter(is_finite("amount")).select(
        col("amount").cast("double")
    )
    histogram = rank_values(
        amounts_df.groupBy(col("amount").alias("value")).agg(count("*").alias("rows"))
    )
    if not histogram.count:
        return FraudModel([], [], None, trees)

    model = _build_isolation_forest(
        histogram, trees, min(sample_size, histogram.count), seed
    )
    return dataclasses.replace(
        model, threshold=_score_percentile(model, histogram, 1 - contamination)
    )


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` values."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def build_isolation_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> list[tuple[float, float]]:
    """Build one tree from a sorted sample. Return its leaves from left to right as (lower bound, path length)."""
    max_depth = math.ceil(math.log2(len(sample)))

    def build_leaves(
        values: np.ndarray, lower_bound: float, depth: int
    ) -> list[tuple[float, float]]:
        if depth == max_depth or values[0] == values[-1]:
            return [(lower_bound, depth + average_path_length(len(values)))]
        split_value = max(
            rng.uniform(values[0], values[-1]), math.nextafter(values[0], math.inf)
        )
        split_index = values.searchsorted(split_value)
        return build_leaves(
            values[:split_index], lower_bound, depth + 1
        ) + build_leaves(values[split_index:], split_value, depth + 1)

    return build_leaves(sample, -math.inf, 0)


def _build_isolation_forest(
    histogram: NumberedRows, trees: int, sample_size: int, seed: int
) -> FraudModel:
    spark = histogram.rows.sparkSession
    rng = np.random.default_rng(seed)
    ranks = np.concatenate(
        [rng.choice(histogram.count, sample_size, replace=False) for _ in range(trees)]
    )
    sample_ranks_df = spark.createDataFrame(
        pa.table({"tree": np.arange(trees).repeat(sample_size), "rank": ranks})
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        tree_rng = np.random.default_rng([seed, tree_id + 1])
        bounds, path_lengths = zip(
            *build_isolation_tree(np.sort(sample["value"].to_numpy()), tree_rng),
            strict=True,
        )
        return pa.table(
            {
                "tree": [tree_id],
                "cuts": pa.array([bounds[1:]], pa.list_(pa.float64())),
                "paths": [path_lengths],
            }
        )

    forest = (
        lookup_values_at_ranks(histogram, sample_ranks_df, len(ranks))
        .repartition(min(trees, estimate_partition_count(spark)), "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, "tree long, cuts array<double>, paths array<double>")
        .collect()
    )
    cuts = np.unique(np.concatenate([tree.cuts for tree in forest]))
    lower_bounds = np.append(-math.inf, cuts)
    path_lengths = [
        np.take(tree.paths, np.searchsorted(tree.cuts, lower_bounds, side="right"))
        for tree in sorted(forest)
    ]
    normalised_lengths = (
        np.mean(path_lengths, axis=0) / average_path_length(sample_size)
        if sample_size > 1
        else np.ones(1)
    )
    return FraudModel(cuts.tolist(), (2.0**-normalised_lengths).tolist(), None, trees)


def _score_percentile(
    model: FraudModel, histogram: NumberedRows, quantile: float
) -> float:
    scored_df = model.score(histogram.rows.selectExpr("value AS amount", "rows"))
    score_counts = (
        scored_df.groupBy("anomaly_score")
        .agg(F.sum("rows").alias("rows"))
        .toArrow()
        .sort_by("anomaly_score")
    )
    rank = quantile * (histogram.count - 1)
    indices = np.cumsum(score_counts["rows"].to_numpy()).searchsorted(
        [math.floor(rank), math.ceil(rank)], side="right"
    )
    lower, upper = score_counts["anomaly_score"].to_numpy()[indices]
    return float(lower + (upper - lower) * (rank - math.floor(rank)))
