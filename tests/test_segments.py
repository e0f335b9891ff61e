"""Tests for k-means segmentation and silhouette scores."""

import numpy as np
import pytest

from tests.laws import (
    assert_kmeans_converged,
    assert_nearest_centres,
    silhouette_scores,
)
from tests.support import assert_same_rows, collect_sorted
from tillwright.models import segments as models
from tillwright.models.segments import (
    CENTRE_COLUMNS,
    FEATURES,
    SegmentModel,
    fit_segment_model,
    refine_centres,
)
from tillwright.operators import distance_sums
from tillwright.operators.silhouette import estimate_silhouette, silhouette_by_segment
from tillwright.plans import reports, segments
from tillwright.session import create_local_dataframe

_rng = np.random.default_rng(0)
POINT_DATASETS = {
    "blob": _rng.normal(size=(2500, 2)),
    "long tail": np.column_stack([_rng.lognormal(6, 1.5, 2500), _rng.poisson(9, 2500)]),
    "giant outlier": np.vstack([_rng.normal(500, 100, (2499, 2)), [[4e9, 1e8]]]),
    "far from the origin": 1e9 + _rng.normal(size=(2500, 2)),
    "mostly equal": np.vstack([np.zeros((2000, 2)), _rng.integers(0, 4, (500, 2))]),
}


def make_labelled_df(spark, points, labels):
    rows = [
        (float(x), float(y), int(label))
        for (x, y), label in zip(points, labels, strict=True)
    ]
    return create_local_dataframe(spark, rows, "x double, y double, segment int")


@pytest.mark.parametrize("folder", ["given_dir", "odd_dir"])
def test_kmeans_converges_on_warehouse_customers(spark, request, folder):
    customers = segments.customer_segments(spark, request.getfixturevalue(folder))
    assert_kmeans_converged(customers.toPandas(), FEATURES, CENTRE_COLUMNS)


@pytest.mark.parametrize(
    "points",
    [
        *POINT_DATASETS.values(),
        [(0.1, 0.1)] * 7,
        [(1, 1), (1, 1), (2, 5)],
        [(0, 0), (0, 1), (0, 1), (1e15, 0)],
    ],
    ids=[*POINT_DATASETS, "one point", "two points", "two points in one cell"],
)
def test_kmeans_converges_on_varied_distributions(spark, points):
    df = make_labelled_df(spark, points, [0] * len(points))
    assert_kmeans_converged(
        fit_segment_model(df, "xy").assign(df, "xy").toPandas(), "xy", CENTRE_COLUMNS
    )


def test_fit_replaces_centre_of_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        models, "_starting_centres", lambda *_: [(0.0, 0.0), (50.0, 0.0), (900.0, 0.0)]
    )
    df = make_labelled_df(spark, [(0, 0), (1, 0), (10, 0), (50, 0)], [0] * 4)
    assert fit_segment_model(df, "xy").centres == [[0.5, 0], [10, 0], [50, 0]]


def test_assign_breaks_ties_by_lowest_segment_and_propagates_nulls(spark):
    df = create_local_dataframe(spark, [(1.0, 0.0), (None, 0.0)], "x double, y double")
    assert [
        row.segment for row in SegmentModel([[0, 0], [2, 0]]).assign(df, "xy").collect()
    ] == [0, None]


def reference_lloyd(
    points: np.ndarray, centres: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray, int]:
    history = []
    while len(history) < max_iterations and not (
        len(history) > 1 and (history[-1] == history[-2]).all()
    ):
        history.append(((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1))
        clusters = [points[history[-1] == index] for index in range(len(centres))]
        centres = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else centre
                for cluster, centre in zip(clusters, centres, strict=True)
            ]
        )
    segment_ids = np.lexsort((centres[:, 1], centres[:, 0])).argsort()
    return segment_ids[history[-1]], centres[history[-1]], len(history)


def test_refinement_matches_reference_lloyd(spark, given_dir):
    totals = reports.customer_totals(spark, given_dir).toPandas()
    points = totals[list(FEATURES)].to_numpy(float)
    labels, centres, iterations = reference_lloyd(
        points, np.array([points.min(0), points.mean(0), points.max(0)]), 300
    )
    expected = zip(
        totals.customer_id, labels, *centres.T, [iterations] * len(points), strict=True
    )
    assert_same_rows(
        segments.segments_from_initial_centroids(spark, given_dir).collect(), expected
    )


@pytest.mark.parametrize("limit", [1, 2, 300])
def test_refinement_keeps_empty_clusters_and_respects_iteration_limit(spark, limit):
    points = np.array([(n * n, n % 3) for n in range(12)], dtype=float)
    initial_centres = [(5.0, 0.0), (5.0, 0.0), (-900.0, 0.0)]
    df = make_labelled_df(spark, points, [0] * len(points))
    refined = refine_centres(df, initial_centres, "xy", limit)
    labels, centres, iterations = reference_lloyd(
        points, np.array(initial_centres), limit
    )
    assigned_df = refined.model.with_centres(df.withColumn("segment", refined.segment))
    assert refined.iterations == iterations and refined.model.centres[0] == [-900, 0]
    assert_same_rows(
        assigned_df.collect(), zip(*points.T, labels, *centres.T, strict=True)
    )


@pytest.mark.parametrize("shape", POINT_DATASETS)
def test_distance_sums_match_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(distance_sums, "LEAF_POINTS", 16)
    monkeypatch.setattr(distance_sums, "FAN_OUT", 4)
    monkeypatch.setattr(distance_sums, "BLOCKS_PER_GROUP", 64)
    points = POINT_DATASETS[shape]
    weights = np.arange(1, 2501)
    rows = zip(*points.T, weights % 2, weights, strict=True)
    df = create_local_dataframe(
        spark, rows, "x double, y double, segment int, weight long"
    )
    actual = distance_sums.compute_distance_sums(df, 2).orderBy("weight").collect()
    distances = np.hypot(points[:, :1] - points[:, 0], points[:, 1:] - points[:, 1])
    expected = distances @ np.column_stack(
        [weights * (weights % 2 == segment) for segment in (0, 1)]
    )
    np.testing.assert_allclose([row.sums for row in actual], expected, rtol=1e-11)


def test_silhouette_estimate_supports_hundreds_of_segments(spark):
    points = POINT_DATASETS["blob"][:600]
    labels = np.arange(600) % 260
    df = create_local_dataframe(
        spark, zip(*points.T, labels, strict=True), "x double, y double, segment int"
    )
    estimate = estimate_silhouette(df, ["x", "y"]).first()
    assert tuple(estimate) == (
        600,
        260,
        pytest.approx(silhouette_scores(points, labels).mean(), abs=1e-3),
    )


def test_silhouette_matches_hand_computed_value(spark):
    df = make_labelled_df(spark, [(0, 0), (1, 0), (4, 0), (6, 0)], [7, 7, -1, -1])
    assert silhouette_by_segment(df, "xy").first().overall_silhouette == pytest.approx(
        0.653734, abs=1e-6
    )


def test_silhouette_is_zero_for_singletons_and_identical_points_and_null_for_one_segment(
    spark,
):
    df = make_labelled_df(spark, [(3, 3), (3, 3), (3, 3), (9, 9)], [0, 0, 1, 2])
    assert collect_sorted(silhouette_by_segment(df, "xy")) == [
        (0, 2, 0.0, 0.0),
        (1, 1, 0.0, 0.0),
        (2, 1, 0.0, 0.0),
    ]
    assert collect_sorted(silhouette_by_segment(df.where("segment = 0"), "xy")) == [
        (0, 2, None, None)
    ]
    assert collect_sorted(estimate_silhouette(df.where("segment = 0"), "xy")) == [
        (2, 1, None)
    ]


@pytest.mark.parametrize("shape", POINT_DATASETS)
def test_silhouette_estimate_is_accurate_and_deterministic(spark, shape):
    points = POINT_DATASETS[shape]
    labels = points[:, 0].argsort(kind="stable").argsort() * 3 // len(points)
    df = make_labelled_df(spark, points, labels)
    estimate = estimate_silhouette(df, "xy").first().silhouette
    assert estimate == pytest.approx(
        silhouette_scores(points, labels).mean(), abs=0.005
    )
    assert estimate_silhouette(df, "xy").first().silhouette == estimate


def test_segment_count_sweep_reports_metrics_for_each_k(spark, given_dir):
    points = (
        reports.customer_totals(spark, given_dir)
        .toPandas()[list(FEATURES)]
        .to_numpy(float)
    )
    sweep = (
        segments.segment_count_sweep(spark, given_dir)
        .toPandas()
        .sort_values(["k", "segment"])
    )
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 7)}
    for _, group in sweep.groupby("k"):
        squared_distances = (
            (points[:, None] - group[list(CENTRE_COLUMNS)].to_numpy()) ** 2
        ).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        assert group.customer_count.tolist() == np.bincount(labels).tolist()
        np.testing.assert_allclose(
            group.squared_error, np.bincount(labels, squared_distances.min(axis=1))
        )
        mean_revenues = np.bincount(labels, points[:, 0]) / np.bincount(labels)
        np.testing.assert_allclose(group.centre_revenue, mean_revenues, rtol=2e-3)
        np.testing.assert_allclose(
            group.silhouette, silhouette_scores(points, labels).mean(), atol=0.002
        )


def test_segment_profiles_match_customer_aggregates(spark, given_dir, given):
    assignments = segments.customer_segments(spark, given_dir).toPandas()
    mean_ages = (
        assignments.merge(given("wh_customers").toPandas())
        .groupby("segment")
        .age.mean()
    )
    fraud_flags = (
        assignments.merge(given("wh_transactions").toPandas())
        .groupby("segment")
        .is_fraud
    )
    expected = [
        (
            *key,
            len(group),
            group.total_revenue.sum(),
            mean_ages[key[0]],
            fraud_flags.size()[key[0]],
            fraud_flags.get_group(key[0]).eq(1).sum(),
        )
        for key, group in assignments.groupby(["segment", *CENTRE_COLUMNS])
    ]
    assert_same_rows(segments.segment_profiles(spark, given_dir).collect(), expected)


def test_serving_by_frequency_uses_purchase_count(spark, given_dir):
    assigned_df = segments.serve_segments_by_frequency(spark, given_dir)
    assert collect_sorted(
        assigned_df, "customer_id", "feature_1", "feature_2"
    ) == collect_sorted(reports.customer_spend(spark, given_dir))
    pdf = assigned_df.toPandas()
    assert (pdf.segment.isna() == pdf.feature_1.isna()).all()
    assert_nearest_centres(
        pdf.dropna(subset="feature_1"), ["feature_1", "feature_2"], CENTRE_COLUMNS
    )
