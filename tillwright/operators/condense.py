"""Approximate any number of 2D points with a bounded number of weighted grid cells."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    atan2,
    col,
    count,
    expr,
    floor,
    greatest,
    hypot,
    ln,
)

from tillwright.functions.numbers import constant_array

# Ratio of a cell's distance from its segment's centroid to the cell's size.
RESOLUTION = 32


@dataclass(frozen=True)
class SegmentExtent:
    """A segment's point count, centroid and coordinate range along its longer axis."""

    size: int
    x: float
    y: float
    spread: float


def compute_segment_extents(points: DataFrame) -> dict[int, SegmentExtent]:
    """Return each segment's extent, ordered by segment. Points need ``x``, ``y`` and an integer ``segment``."""
    rows = (
        points.groupBy("segment")
        .agg(
            count("*"),
            expr("double(sum(x)) / count(*)"),
            expr("double(sum(y)) / count(*)"),
            expr(
                "greatest(double(max(x)) - double(min(x)), double(max(y)) - double(min(y)))"
            ),
        )
        .collect()
    )
    return {segment: SegmentExtent(*values) for segment, *values in sorted(rows)}


def segment_index(extents: dict[int, SegmentExtent]) -> Column:
    """Return the zero-based index of a row's ``segment`` in ``extents``."""
    return (
        array_position(
            constant_array(extents, "bigint"), col("segment").cast("bigint")
        ).cast("int")
        - 1
    )


def bin_points(points: DataFrame, extents: dict[int, SegmentExtent]) -> DataFrame:
    """Bin each segment's points into cells with columns ``segment``, mean ``x`` and ``y``, and ``weight``.

    The cells form a log-polar grid around the segment's centroid. Binning moves a point by a small fraction of its
    distance from the centroid, so the relative error in the mean distance from any location to the segment is at most
    about that fraction, and in practice its square. The result is deterministic, uses every point and keeps outliers in
    their own cells. The ring count is logarithmic in the segment size: a trillion points fill fewer than 220,000 cells.
    """

    def lookup_by_segment(getter: Callable[[SegmentExtent], float]) -> Column:
        return constant_array(map(getter, extents.values()))[segment_index(extents)]

    dx = col("x").cast("double") - lookup_by_segment(lambda extent: extent.x)
    dy = col("y").cast("double") - lookup_by_segment(lambda extent: extent.y)
    # The mean distance from the centroid is at least spread / size, so detail inside this radius is negligible.
    min_radius = lookup_by_segment(
        lambda extent: extent.spread / extent.size / RESOLUTION or math.ulp(1.0)
    )
    ring = floor(ln(greatest(hypot(dx, dy), min_radius)) * RESOLUTION)
    sector = floor(atan2(dy, dx) * RESOLUTION)
    return (
        points.groupBy("segment", ring.alias("ring"), sector.alias("sector"))
        .agg(
            *(expr(f"double(sum({axis})) / count(*) AS {axis}") for axis in "xy"),
            count("*").alias("weight"),
        )
        .drop("ring", "sector")
    )
