"""Brute-force checks for tree models that route the training rows independently and try every threshold at each node."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest


def compute_split_sums(
    values: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left (<) and right (>=) sums of ``amounts`` for a split at each distinct value except the minimum."""
    is_left = values < np.unique(values)[1:, None]
    return is_left @ amounts, ~is_left @ amounts


def check_boosted_trees(
    nodes, feature_names: list[str], features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Verify gradient and hessian sums, split gains and leaf values, and return the predicted log odds.

    Binned features are not required to split at their optimal threshold.
    """
    weights = np.where(labels == 1, np.sum(labels == 0) / np.sum(labels == 1), 1.0)
    log_odds = np.zeros(len(labels))
    unbinned_indices = [
        i for i, values in enumerate(features.T) if len(set(values)) <= 256
    ]

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + 1)

    def best_gain(values: np.ndarray, amounts: np.ndarray) -> float:
        left, right = compute_split_sums(values, amounts)
        gains = (
            structure_score(left)
            + structure_score(right)
            - structure_score(amounts.sum(axis=0))
        )
        return gains[np.minimum(left[:, 1], right[:, 1]) >= 1].max(initial=0)

    for _, tree in itertools.groupby(sorted(nodes), lambda node: node.tree_no):
        p = 1 / (1 + np.exp(-log_odds))
        derivatives = np.column_stack([p - labels, p * (1 - p)]) * weights[:, None]
        rows_by_path = {"": np.arange(len(labels))}
        for node in tree:
            rows = rows_by_path.pop(node.node_path)
            gradient, hessian = derivatives[rows].sum(axis=0)
            assert (node.n_rows, node.gradient, node.hessian) == pytest.approx(
                (len(rows), gradient, hessian), abs=1e-9
            )
            max_gain = max(
                best_gain(features[rows, i], derivatives[rows])
                for i in unbinned_indices
            )
            if node.feature is None:
                assert len(node.node_path) == 6 or max_gain <= 1e-6
                assert node.leaf_value == pytest.approx(
                    -0.3 * gradient / (hessian + 1), abs=1e-9
                )
                log_odds[rows] += node.leaf_value
                continue
            values = features[:, feature_names.index(node.feature)]
            is_left = values < node.threshold
            assert node.threshold == pytest.approx(
                (values[is_left].max() + values[~is_left].min()) / 2, abs=1e-9
            )
            assert (
                max_gain - 1e-9
                <= node.gain
                == pytest.approx(
                    best_gain(~is_left[rows] * 1, derivatives[rows]), abs=1e-9
                )
            )
            rows_by_path |= {
                node.node_path + "L": rows[is_left[rows]],
                node.node_path + "R": rows[~is_left[rows]],
            }
        assert not rows_by_path
    return log_odds


def weighted_gini(amounts: np.ndarray) -> np.ndarray:
    total = amounts.sum(axis=-1, keepdims=True)
    return total[..., 0] * (1 - ((amounts / total) ** 2).sum(axis=-1))


def check_forest_tree(
    nodes,
    feature_names: list[str],
    features: np.ndarray,
    counts: np.ndarray,
    weights: list[float],
) -> None:
    """Verify class counts and leaves, and that each split is optimal among at least as many features as a node samples."""
    rows_by_path = {"": np.arange(len(counts))}
    for node in sorted(nodes):
        rows = rows_by_path.pop(node.node_path)
        amounts = counts[rows] * weights
        assert [node.n_stayed, node.n_churned] == counts[rows].sum(axis=0).tolist()
        assert node.churn_probability == pytest.approx(
            amounts[:, 1].sum() / amounts.sum()
        )
        should_be_leaf = (
            0 in (node.n_stayed, node.n_churned)
            or (features[rows] == features[rows[0]]).all()
        )
        assert (node.feature is None) == should_be_leaf
        if should_be_leaf:
            continue
        values = features[rows, feature_names.index(node.feature)]
        is_left = values < node.threshold
        assert node.threshold == pytest.approx(
            (values[is_left].max() + values[~is_left].min()) / 2
        )
        impurity = weighted_gini(amounts[is_left].sum(axis=0)) + weighted_gini(
            amounts[~is_left].sum(axis=0)
        )
        min_impurities = [
            sum(map(weighted_gini, compute_split_sums(col, amounts))).min(
                initial=math.inf
            )
            for col in features[rows].T
        ]
        assert impurity == pytest.approx(
            min_impurities[feature_names.index(node.feature)], abs=1e-9
        )
        assert sum(other > impurity - 1e-9 for other in min_impurities) >= math.isqrt(
            len(feature_names)
        )
        rows_by_path |= {
            node.node_path + "L": rows[is_left],
            node.node_path + "R": rows[~is_left],
        }
    assert not rows_by_path


def compute_forest_scores(
    nodes, feature_names: list[str], features: np.ndarray
) -> list[float]:
    node_lookup = {(node.tree_no, node.node_path): node for node in nodes}

    def predict(node, row: dict) -> float:
        if node.feature is None:
            return node.churn_probability
        return predict(
            node_lookup[
                node.tree_no,
                node.node_path + ("L" if row[node.feature] < node.threshold else "R"),
            ],
            row,
        )

    roots = [node for node in nodes if not node.node_path]
    return [
        np.mean([predict(root, dict(zip(feature_names, row))) for root in roots])
        for row in features
    ]


def importances(
    nodes, feature_names: list[str], weights: list[float]
) -> dict[str, float]:
    gini = {
        node[:2]: weighted_gini(np.array([node.n_stayed, node.n_churned]) * weights)
        for node in nodes
    }
    gains_by_tree = defaultdict(Counter)
    for tree_no, path, *_, feature, _ in nodes:
        if feature:
            gains_by_tree[tree_no][feature] += (
                gini[tree_no, path]
                - gini[tree_no, path + "L"]
                - gini[tree_no, path + "R"]
            )
    return {
        name: np.mean([gains[name] / gains.total() for gains in gains_by_tree.values()])
        for name in feature_names
    }
