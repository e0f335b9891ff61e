"""Fully grown least-squares regression trees on weighted points, fitted and evaluated within a single task."""

from typing import NamedTuple

import numpy as np

LEAF = -1

# On noisy data the best split separates only one value at a time. From this depth on, nodes are split at the median
# instead, which reaches the same leaves in a logarithmic number of additional levels.
HALVING_DEPTH = 48


class Tree(NamedTuple):
    """A tree stored in breadth-first order, so that the k-th split node has its children at 2k + 1 and 2k + 2.

    For a split node, ``axes`` holds the feature index and ``values`` the threshold. A leaf's value is its prediction.
    """

    axes: np.ndarray
    values: np.ndarray

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf value for each point. A point equal to a threshold goes to the left child."""
        left_child = 2 * np.cumsum(self.axes != LEAF) - 1
        node_ids = np.zeros(len(points), np.intp)
        active = np.arange(len(points))
        while len(active := active[self.axes[node_ids[active]] != LEAF]):
            split_ids = node_ids[active]
            node_ids[active] = left_child[split_ids] + (
                points[active, self.axes[split_ids]] > self.values[split_ids]
            )
        return self.values[node_ids]


def grow_tree(points: np.ndarray, weights: np.ndarray, targets: np.ndarray) -> Tree:
    """Split distinct points until the targets in each leaf are equal. Splitting is vectorised across each level."""
    axes, values = [], []
    node_ids = np.zeros(len(points), np.intp)
    while len(node_ids):
        reference_targets = np.empty(node_ids.max() + 1)
        reference_targets[node_ids] = targets
        offsets = targets - reference_targets[node_ids]
        needs_split = np.bincount(node_ids, offsets != 0) > 0
        means = np.bincount(node_ids, weights * offsets) / np.bincount(
            node_ids, weights
        )
        residuals = (
            None
            if len(axes) >= HALVING_DEPTH
            else weights * (offsets - means[node_ids])
        )
        gains, thresholds = zip(
            *(
                _find_best_splits(node_ids, feature, weights, residuals)
                for feature in points.T
            ),
            strict=True,
        )
        best_axis = np.argmax(gains, axis=0)
        best_threshold = np.choose(best_axis, thresholds)
        axes.append(np.where(needs_split, best_axis, LEAF))
        values.append(np.where(needs_split, best_threshold, reference_targets))

        goes_right = (
            points[np.arange(len(node_ids)), best_axis[node_ids]]
            > best_threshold[node_ids]
        )
        child_ids, is_active = (
            2 * (np.cumsum(needs_split) - 1)[node_ids] + goes_right,
            needs_split[node_ids],
        )
        node_ids, points, weights, targets = (
            column[is_active] for column in (child_ids, points, weights, targets)
        )
    return Tree(np.concatenate(axes).astype(np.int8), np.concatenate(values))


def _find_best_splits(
    node_ids: np.ndarray,
    feature_values: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and threshold of each node's best split on one feature. The gain is -1 if no split exists.

    The gain is the reduction in squared error or, without residuals, how balanced the split is. A threshold is the
    midpoint of two adjacent feature values in the node.
    """
    order = np.lexsort((feature_values, node_ids))
    node_ids, feature_values = node_ids[order], feature_values[order]
    node_starts = np.flatnonzero(np.diff(node_ids, prepend=-1))

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.cumsum(values)
        left_sums = cumulative - (cumulative - values)[node_starts][node_ids]
        return left_sums, np.add.reduceat(values, node_starts)[node_ids] - left_sums

    if residuals is None:
        gains = np.multiply(*compute_split_sums(np.ones(len(node_ids))))
    else:
        left_weights, right_weights = compute_split_sums(weights[order])
        gains = compute_split_sums(residuals[order])[0] ** 2 * (
            1 / left_weights + 1 / np.maximum(right_weights, 1)
        )
    next_values = np.roll(feature_values, -1)
    gains = np.where(
        (np.diff(node_ids, append=-1) == 0) & (feature_values < next_values), gains, -1
    )
    best = np.flatnonzero(gains == np.maximum.reduceat(gains, node_starts)[node_ids])
    best = best[np.diff(node_ids[best], prepend=-1) > 0]
    midpoints = feature_values[best] / 2 + next_values[best] / 2
    return gains[best], np.where(
        midpoints < next_values[best], midpoints, feature_values[best]
    )
