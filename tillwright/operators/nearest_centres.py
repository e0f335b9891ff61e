"""Assign 2D points to their nearest centre across k-means iterations, using few full scans of the points."""

import math
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillwright.functions.numbers import sql_double
from tillwright.session import run_concurrently

Centre = tuple[float, float]

# Number of boundary points (those closest to changing cluster) collected to the driver alongside a full scan.
BOUNDARY_POINTS = 512


def squared_distances(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> str:
    """Build SQL for the array of a row's squared distances to the centres."""

    def squared_difference(feature: str, coordinate: float) -> str:
        difference = f"(double(`{feature}`) - {sql_double(coordinate)})"
        return f"{difference} * {difference}"

    return f"array({', '.join(' + '.join(map(squared_difference, features, centre)) for centre in centres)})"


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    """Build SQL for the index of the nearest centre, or null if a feature is null. Ties go to the lowest index."""
    distances = squared_distances(features, centres)
    return (
        f"int(array_position({distances}, array_min({distances})) - 1)"
        if centres
        else "int(NULL)"
    )


def distance_matrix(
    places: np.ndarray, centres: Sequence[Sequence[float]]
) -> np.ndarray:
    """Compute squared distances for a few points in NumPy, one row per centre, bit-identical to the SQL version."""
    centres = np.asarray(centres)
    return (places[:, 0] - centres[:, :1]) ** 2 + (places[:, 1] - centres[:, 1:]) ** 2


class Members(NamedTuple):
    """A cluster's size and coordinate sums. Sums keep the column types, so they are exact for decimals and integers."""

    size: int = 0
    x: Decimal | float = 0
    y: Decimal | float = 0

    def mean(self) -> Centre:
        """Return the mean of the cluster's points, which is its next centre."""
        return float(self.x / self.size), float(self.y / self.size)

    def plus(self, sign: int, point: dict) -> "Members":
        """Return the totals with a point added (``sign=1``) or removed (``sign=-1``)."""
        return Members(
            self.size + sign, self.x + sign * point["x"], self.y + sign * point["y"]
        )


class CentreAssigner:
    """Compute exact cluster totals for points with ``x`` and ``y`` columns.

    A point's margin is the distance to its second nearest centre minus the distance to its nearest. By the triangle
    inequality, its assignment cannot change until the combined drift of two centres reaches that margin (Hamerly, SDM
    2010). After a full scan, the few points with the smallest margins are therefore enough to update the totals
    incrementally while drift stays small. This avoids full scans in the many late iterations of Lloyd's algorithm, when
    the centres barely move.
    """

    def __init__(self, points: DataFrame):
        self._points = points
        self._latest: list[Centre] = []
        self._anchors: list[Centre] = []
        self._anchored: list[Members] = []
        self._border: list[dict] = []
        self._reach = math.inf

    def members(self, centres: list[Centre]) -> list[Members]:
        """Return each cluster's size and coordinate sums, in the order of ``centres``."""
        drift, self._latest = _max_centre_drift(self._latest, centres), centres
        if _max_centre_drift(self._anchors, centres) < self._reach:
            return self._corrected(centres)
        if drift > self._reach or len(centres) < 2:
            return self._count(centres)
        results = run_concurrently(
            self._points.sparkSession,
            {
                "members": lambda: self._count(centres),
                "border": lambda: self._least_margins(centres),
            },
        )
        self._anchors, self._anchored, self._border = (
            centres,
            results["members"],
            results["border"],
        )
        self._reach = max((point["margin"] for point in self._border), default=0.0)
        return self._anchored

    def _count(self, centres: list[Centre]) -> list[Members]:
        clusters = self._points.groupBy(expr(nearest_centre("xy", centres))).agg(
            count("*"), F.sum("x"), F.sum("y")
        )
        totals_by_cluster = {
            cluster_id: Members(*totals) for cluster_id, *totals in clusters.collect()
        }
        return [
            totals_by_cluster.get(cluster_id, Members())
            for cluster_id in range(len(centres))
        ]

    def _least_margins(self, centres: list[Centre]) -> list[dict]:
        distances = self._points.selectExpr(
            "x", "y", f"sort_array({squared_distances('xy', centres)}) AS squares"
        )
        # Underestimate the margin by more than any rounding error.
        margins = distances.selectExpr(
            "x", "y", "sqrt(squares[1]) * (1 - 1e-12) - sqrt(squares[0]) AS margin"
        )
        return margins.orderBy("margin").limit(BOUNDARY_POINTS).toArrow().to_pylist()

    def _corrected(self, centres: list[Centre]) -> list[Members]:
        coords = np.array(
            [(point["x"], point["y"]) for point in self._border], dtype=float
        )
        old_labels, new_labels = (
            distance_matrix(coords, centre_set).argmin(axis=0)
            for centre_set in (self._anchors, centres)
        )
        totals = list(self._anchored)
        for point_idx in np.flatnonzero(old_labels != new_labels):
            for cluster_id, sign in (
                (old_labels[point_idx], -1),
                (new_labels[point_idx], 1),
            ):
                totals[cluster_id] = totals[cluster_id].plus(
                    sign, self._border[point_idx]
                )
        return totals


def _max_centre_drift(previous: list[Centre], current: list[Centre]) -> float:
    """Return the sum of the two largest centre displacements, or infinity if the lists are empty or differ in length."""
    return (
        sum(sorted(map(math.dist, previous, current))[-2:])
        if previous and len(previous) == len(current)
        else math.inf
    )
