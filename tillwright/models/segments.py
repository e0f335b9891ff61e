"""k-means customer segmentation on two unscaled customer totals.

Each Lloyd iteration is an aggregation over all customers. The initial centres are fitted on a bounded, binned summary
of the customers and are close to convergence, so a few passes replace the dozens that random initialisation would need.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit

from tillwright.functions.numbers import constant_array
from tillwright.operators.condense import bin_points, compute_segment_extents
from tillwright.operators.nearest_centres import (
    CentreAssigner,
    Centre,
    distance_matrix,
    nearest_centre,
    squared_distances,
)
from tillwright.session import run_concurrently

log = logging.getLogger(__name__)

FEATURES = ("total_revenue", "total_quantity")
CENTRE_COLUMNS = ("centre_revenue", "centre_quantity")
MAX_ITERATIONS = 300

# Fitting stops once every coordinate of every centre is within this relative tolerance of its cluster mean.
TOLERANCE = 1e-3

# Number of random initialisations run on the binned summary; the one with the lowest squared error is kept.
NUM_INITIALISATIONS = 10


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centres in ascending order. A centre's index is its segment id."""

    centres: Sequence[Sequence[float]]

    def segment(self, features: Sequence[str] = FEATURES) -> Column:
        """Return the nearest centre's index, with ties going to the lower index; null if a feature is null."""
        return expr(nearest_centre(features, self.centres))

    def assign(
        self,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        centre_columns: Sequence[str] = CENTRE_COLUMNS,
    ) -> DataFrame:
        """Add ``segment`` and the coordinates of its centre."""
        return self.with_centres(
            rows.withColumn("segment", self.segment(features)), centre_columns
        )

    def with_centres(
        self, rows: DataFrame, centre_columns: Sequence[str] = CENTRE_COLUMNS
    ) -> DataFrame:
        """Add the coordinates of the centre of each row's ``segment``."""
        coordinates = (
            get(constant_array(centre[axis] for centre in self.centres), "segment")
            for axis in (0, 1)
        )
        return rows.withColumns(dict(zip(centre_columns, coordinates, strict=True)))


def fit_segment_model(
    customers: DataFrame, features: Sequence[str] = FEATURES, k: int = 3, seed: int = 42
) -> SegmentModel:
    """Fit ``k`` centres, or one per distinct point if there are fewer. ``customers`` is read several times."""
    return fit_segment_models(customers, features, [k], seed)[k]


def fit_segment_models(
    customers: DataFrame, features: Sequence[str], counts: Iterable[int], seed: int = 42
) -> dict[int, SegmentModel]:
    """Fit one model per segment count concurrently, initialising each from the same binned summary."""
    points = _points(customers, features)
    single_segment_df = points.withColumn("segment", lit(0))
    extents = compute_segment_extents(single_segment_df)
    if not extents:
        return {k: SegmentModel([]) for k in counts}
    bins = (
        bin_points(single_segment_df, extents)
        .toArrow()
        .sort_by([("x", "ascending"), ("y", "ascending")])
    )
    coordinates = np.column_stack([bins["x"], bins["y"]])
    weights = bins["weight"].to_numpy()
    fit_jobs = {
        k: partial(
            _iterate_until_converged,
            points,
            _starting_centres(coordinates, weights, k, seed),
            k,
        )
        for k in counts
    }
    return run_concurrently(points.sparkSession, fit_jobs)


def init_centres_from_range(
    customers: DataFrame, features: Sequence[str] = FEATURES
) -> list[Centre]:
    """Return three deterministic initial centres: each feature's minimum, mean and maximum."""
    agg_templates = (
        "double(min({0}))",
        "double(sum({0})) / count(*)",
        "double(max({0}))",
    )
    points = _points(customers, features)
    centres = points.selectExpr(
        *(
            f"array({template.format('x')}, {template.format('y')})"
            for template in agg_templates
        )
    ).first()
    return [tuple(centre) for centre in centres if None not in centre]


@dataclass(frozen=True)
class RefinementResult:
    """The refined model, each customer's ``segment`` under the last assignment, and the iteration count."""

    model: SegmentModel
    segment: Column
    iterations: int


def refine_centres(
    customers: DataFrame,
    start: Sequence[Sequence[float]],
    features: Sequence[str] = FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> RefinementResult:
    """Run Lloyd's algorithm from given centres, such as an earlier model's, until no customer changes segment.

    Ties go to the earlier centre, and an empty cluster keeps its centre. Convergence is detected without storing
    assignments: any reassignment lowers the squared error or moves ties to an earlier centre, and so changes some
    cluster's totals.
    """
    assigner = CentreAssigner(_points(customers, features))
    centres = assignment_centres = [(float(x), float(y)) for x, y in start]
    previous_stats, iterations = None, 0
    while iterations < max_iterations:
        iterations += 1
        assignment_centres, cluster_stats = centres, assigner.members(centres)
        centres = [
            stats.mean() if stats.size else centre
            for stats, centre in zip(cluster_stats, centres, strict=True)
        ]
        if cluster_stats == previous_stats:
            break
        previous_stats = cluster_stats
    order = sorted(range(len(centres)), key=centres.__getitem__)
    segment_ids = constant_array(
        (order.index(index) for index in range(len(centres))), "int"
    )
    segment = get(segment_ids, expr(nearest_centre(features, assignment_centres)))
    return RefinementResult(
        SegmentModel([list(centres[index]) for index in order]), segment, iterations
    )


def _points(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select non-null features as ``x`` and ``y``, uncast so decimal sums are exact and independent of task order."""
    return customers.select(*features).toDF("x", "y").dropna()


def _iterate_until_converged(
    points: DataFrame, centres: list[Centre], k: int
) -> SegmentModel:
    """Run Lloyd iterations over all points until convergence. A missing centre is reseeded at the farthest point."""
    target_k = k if len(centres) == k else points.distinct().limit(k).count()
    assigner = CentreAssigner(points)
    for _ in range(MAX_ITERATIONS):
        means = [stats.mean() for stats in assigner.members(centres) if stats.size]
        if len(means) < target_k:
            means.append(_find_farthest_point(points, means))
        elif np.allclose(centres, means, rtol=TOLERANCE, atol=0):
            break
        centres = sorted(means)
    else:
        log.warning("%d centres had not settled after %d iterations", k, MAX_ITERATIONS)
    return SegmentModel([list(centre) for centre in centres])


def _find_farthest_point(points: DataFrame, centres: Sequence[Centre]) -> Centre:
    distance = f"array_min({squared_distances('xy', centres)})"
    _, x, y = points.selectExpr(
        f"max(struct({distance}, double(x), double(y)))"
    ).first()[0]
    return x, y


def _starting_centres(
    places: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[Centre]:
    """Run weighted k-means on the binned summary with k-means++ seeding (Arthur and Vassilvitskii, SODA 2007)."""
    rng = np.random.default_rng([seed, k])
    distances = partial(distance_matrix, places)
    best_centres, best_inertia = None, math.inf
    for _ in range(NUM_INITIALISATIONS):
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(places, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * distances(centres).min(axis=0)
        for _ in range(MAX_ITERATIONS):
            member_weights = (
                distances(centres).argmin(axis=0) == np.arange(len(centres))[:, None]
            ) * weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            centres, previous = (
                np.where(
                    sizes > 0, member_weights @ places / np.maximum(sizes, 1), centres
                ),
                centres,
            )
            if np.array_equal(centres, previous):
                break
        if (inertia := weights @ distances(centres).min(axis=0)) < best_inertia:
            best_centres, best_inertia = centres, inertia
    return sorted(map(tuple, best_centres.tolist()))
