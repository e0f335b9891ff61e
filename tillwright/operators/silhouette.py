"""Silhouette scores for a segmentation using Euclidean distance (Rousseeuw, 1987).

MLlib's evaluator only supports the squared form of Euclidean distance, which gives a different, more optimistic score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillwright.operators.condense import (
    SegmentExtent,
    bin_points,
    compute_segment_extents,
    segment_index,
)
from tillwright.operators.distance_sums import compute_distance_sums
from tillwright.session import create_local_dataframe


def silhouette_by_segment(
    customers: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``mean_silhouette`` per ``segment`` and the ``overall_silhouette``.

    Both are null if there is only one segment. ``customers`` is scanned twice.
    """
    points = _points(customers, feature_cols)
    extents = compute_segment_extents(points)
    weighted_points = points.groupBy("x", "y", "segment").agg(
        count("*").alias("weight")
    )
    totals = _silhouette_totals(weighted_points, extents) if len(extents) > 1 else {}
    overall_score = (
        sum(totals.values()) / sum(extent.size for extent in extents.values())
        if totals
        else None
    )
    rows = [
        (
            segment,
            extent.size,
            totals[segment] / extent.size if totals else None,
            overall_score,
        )
        for segment, extent in extents.items()
    ]
    schema = "segment int, customer_count long, mean_silhouette double, overall_silhouette double"
    return create_local_dataframe(customers.sparkSession, rows, schema)


def estimate_silhouette(customers: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return one row with ``customer_count``, ``segment_count`` and the estimated mean ``silhouette``.

    Two aggregations reduce all customers to a bounded number of bins, whose silhouette is then computed exactly.
    The estimate is typically within 0.001 of the exact score, and is deterministic because nothing is sampled.
    """
    points = _points(customers, feature_cols)
    extents = compute_segment_extents(points)
    customer_count = sum(extent.size for extent in extents.values())
    estimate = None
    if len(extents) > 1:
        estimate = round(
            sum(_silhouette_totals(bin_points(points, extents), extents).values())
            / customer_count,
            9,
        )
    schema = "customer_count long, segment_count int, silhouette double"
    return create_local_dataframe(
        customers.sparkSession, [(customer_count, len(extents), estimate)], schema
    )


def _points(customers: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return customers.select(*feature_cols, "segment").toDF("x", "y", "segment").dropna()


def _silhouette_totals(
    weighted_points: DataFrame, extents: dict[int, SegmentExtent]
) -> dict[int, float]:
    """Sum silhouette scores per segment. Points in singleton segments or with both mean distances 0 contribute 0."""
    labels = list(extents)
    sizes_sql = f"array({', '.join(f'{extent.size}L' for extent in extents.values())})"
    indexed_points = weighted_points.withColumn("segment", segment_index(extents))
    totals = (
        compute_distance_sums(indexed_points, len(labels))
        .selectExpr(
            "segment",
            "weight",
            f"try_divide(sums[segment], {sizes_sql}[segment] - 1) AS own",
            f"array_min(transform(sums, (total, index) -> if(index = segment, NULL, total / {sizes_sql}[index]))) AS other",
        )
        .groupBy("segment")
        .agg(
            expr(
                "sum(weight * coalesce(try_divide(other - own, greatest(own, other)), 0))"
            )
        )
        .collect()
    )
    return {labels[index]: total for index, total in sorted(totals)}
