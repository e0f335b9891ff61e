"""Brute-force checks of the invariants that a correctly fitted model must satisfy."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def assert_kmeans_converged(
    df: pd.DataFrame, features: Sequence[str], centre_columns: Sequence[str], k: int = 3
) -> None:
    """Assert that segments are numbered in centre order, points use the nearest centre, and centres are cluster means."""
    points = df[list(features)].to_numpy(float)
    centres = assert_nearest_centres(df, features, centre_columns)
    assert sorted(set(df.segment)) == list(
        range(min(k, len(np.unique(points, axis=0))))
    )
    for segment, centre in enumerate(centres):
        np.testing.assert_allclose(
            centre, points[df.segment == segment].mean(axis=0), rtol=2e-3, atol=1e-9
        )


def assert_nearest_centres(
    df: pd.DataFrame, features: Sequence[str], centre_columns: Sequence[str]
) -> np.ndarray:
    """Assert one centre per segment, in ascending order, with each point assigned to the nearest. Return the centres."""
    segments = df[["segment", *centre_columns]].drop_duplicates().sort_values("segment")
    centres = segments[list(centre_columns)].to_numpy()
    assert segments.segment.is_unique and centres.tolist() == sorted(centres.tolist())
    distances = ((df[list(features)].to_numpy(float)[:, None] - centres) ** 2).sum(
        axis=2
    )
    assert (segments.segment.to_numpy()[distances.argmin(axis=1)] == df.segment).all()
    return centres


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from the full distance matrix."""
    distances = np.hypot(points[:, :1] - points[:, 0], points[:, 1:] - points[:, 1])
    scores = np.zeros(len(points))
    for index, label in enumerate(labels):
        if (n_other_members := (labels == label).sum() - 1) > 0:
            intra_dist = distances[index, labels == label].sum() / n_other_members
            inter_dist = min(
                distances[index, labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[index] = (inter_dist - intra_dist) / (
                max(intra_dist, inter_dist) or 1
            )
    return scores


def assert_close_fit(df: pd.DataFrame) -> None:
    """Assert that predictions depend only on the features, stay in range, and fit the data closely.

    The MSE must close at least 75% of the gap between predicting the global mean and predicting the mean of each
    (quantity, discount) pair.
    """
    revenue = df.revenue.astype(float)
    features = [df.quantity, df.discount]
    assert df.predicted_revenue.groupby(features).nunique().eq(1).all()
    assert df.predicted_revenue.between(revenue.min(), revenue.max()).all()
    min_mse = ((revenue - revenue.groupby(features).transform("mean")) ** 2).mean()
    mse = ((revenue - df.predicted_revenue) ** 2).mean()
    assert min_mse * (1 - 1e-9) <= mse <= min_mse + (revenue.var(ddof=0) - min_mse) / 4


def assert_flags_above_p95(
    amounts: pd.Series, scores: pd.Series, flags: pd.Series
) -> None:
    """Assert that scores depend only on the amount and that exactly those above the 95th percentile are flagged."""
    assert (
        scores.between(0, 1, inclusive="neither").all()
        and scores.groupby(amounts).nunique().eq(1).all()
    )
    assert (flags == (scores > np.percentile(scores, 95))).all()
    assert flags.sum() <= math.ceil(0.05 * len(flags))


def assert_flags_outliers(
    amounts: pd.Series, flags: pd.Series, train_amounts: pd.Series
) -> None:
    """Assert that amounts above the training set's 99th percentile are flagged and those within its IQR are not."""
    amounts = amounts.astype(float)
    p25, p75, p99 = train_amounts.dropna().astype(float).quantile([0.25, 0.75, 0.99])
    assert not flags[amounts.between(p25, p75)].any() and flags[amounts > p99].all()
