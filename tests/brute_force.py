"""Brute-force reference implementations for validating the distributed learners and searches."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from faresift.schema import TICKET_SPEC, FeatureSpec


def encode(tickets: pd.DataFrame, spec: FeatureSpec = TICKET_SPEC) -> pd.DataFrame:
    encoded = tickets.copy()
    for name in spec.categorical:
        codes = {
            value: code
            for code, value in enumerate(sorted(set(tickets[name].dropna())))
        }
        encoded[name] = [codes.get(value, len(codes)) for value in tickets[name]]
    return encoded


def standardise(tickets: pd.DataFrame, spec: FeatureSpec = TICKET_SPEC) -> pd.DataFrame:
    numeric = tickets.set_index("row_id")[list(spec.numeric)].astype(float)
    has_variance = numeric.max() > numeric.min()
    return (
        (numeric - numeric.mean()) / numeric.std(ddof=0).where(has_variance)
    ).fillna(0.0)


def candidate_splits(features: np.ndarray):
    """Yield every (feature, threshold, left mask), ordered by feature and then by threshold."""
    for feature, column in enumerate(features.T):
        values = np.unique(column[~np.isnan(column)])
        for threshold in (values[:-1] + values[1:]) / 2:
            yield feature, threshold, column <= threshold


def weighted_impurity(n_rows, n_fraud, criterion="gini"):
    p = np.clip(n_fraud / n_rows, 1e-300, 1 - 1e-16)
    entropy = -p * np.log2(p) - (1 - p) * np.log2(1 - p)
    return n_rows * (2 * p * (1 - p) if criterion == "gini" else entropy)


def find_best_split(candidates, labels, weights, criterion="gini", min_samples_leaf=0):
    """Return (child impurity, feature, threshold, left mask) of the best split; ties go to the first."""
    left_masks = np.array([left_mask for _, _, left_mask in candidates], bool).reshape(
        -1, len(labels)
    )
    child_stats = [
        (masks @ np.c_[weights, weights * labels]).T
        for masks in (left_masks, ~left_masks)
    ]
    impurities = sum(weighted_impurity(*stats, criterion) for stats in child_stats)
    impurities[np.minimum(child_stats[0][0], child_stats[1][0]) < min_samples_leaf] = (
        np.inf
    )
    if not np.isfinite(impurities).any():
        return None
    best_idx = np.argmax(impurities <= impurities.min() + 1e-12 * weights.sum())
    return impurities[best_idx], *candidates[best_idx]


def find_least_squares_split(features, target, weights):
    """Return (feature, threshold) of the least-squares split; equivalent to Gini for binary labels."""
    best = (-np.inf, None, None)
    for feature, column in enumerate(features.T):
        order = np.argsort(column)
        values = column[order]
        cum_weight = weights[order].cumsum()
        cum_target = (weights * target)[order].cumsum()
        idx = np.flatnonzero(values[:-1] < values[1:])
        scores = cum_target[idx] ** 2 / cum_weight[idx] + (
            cum_target[-1] - cum_target[idx]
        ) ** 2 / (cum_weight[-1] - cum_weight[idx])
        if scores.max() > best[0] + 1e-9:
            split_idx = idx[scores.argmax()]
            best = (
                scores.max(),
                feature,
                (values[split_idx] + values[split_idx + 1]) / 2,
            )
    return best[1:]


def fit_classification_tree(features, labels, weights, params, node_id=1, n_total=None):
    """Fit a classification tree and return (node ID, feature, threshold, n_rows, n_fraud) per node."""
    n_rows = int(weights.sum())
    n_fraud = int(weights @ labels)
    n_total, split = n_total or n_rows, None
    if (
        node_id < 2**params.max_depth
        and 0 < n_fraud < n_rows >= params.min_samples_split
    ):
        candidates = list(candidate_splits(features))
        split = find_best_split(
            candidates, labels, weights, params.criterion, params.min_samples_leaf
        )
    parent_impurity = weighted_impurity(n_rows, n_fraud, params.criterion)
    if (
        split is None
        or (parent_impurity - split[0]) / n_total < params.min_impurity_decrease - 1e-15
    ):
        return [(node_id, None, None, n_rows, n_fraud)]
    _, feature, threshold, left_mask = split
    nodes = [(node_id, feature, float(threshold), n_rows, n_fraud)]
    for child_id, mask in ((2 * node_id, left_mask), (2 * node_id + 1, ~left_mask)):
        nodes += fit_classification_tree(
            features[mask], labels[mask], weights[mask], params, child_id, n_total
        )
    return nodes


def fit_adaboost_stumps(features, labels, weights, n_rounds, learning_rate=1.0):
    """Yield (feature, threshold, left class, right class, error, alpha) for each AdaBoost round."""
    weights, candidates = weights / weights.sum(), list(candidate_splits(features))
    for _ in range(n_rounds):
        _, feature, threshold, left_mask = find_best_split(candidates, labels, weights)
        classes = [
            int(weights[mask] @ (2 * labels[mask] - 1) > 1e-13)
            for mask in (left_mask, ~left_mask)
        ]
        misclassified = np.where(left_mask, *classes) != labels
        error = float(weights[misclassified].sum())
        alpha = learning_rate * math.log((1 - error) / error)
        yield feature, float(threshold), *classes, error, alpha
        weights = weights * np.exp(alpha * misclassified)
        weights /= weights.sum()


def fit_adaboost_trees(features, labels, weights, n_rounds, max_depth, learning_rate):
    """Yield (leaf count, error, alpha, predictions) for each AdaBoost round on trees up to `max_depth`."""

    def grow_leaves(rows, remaining_depth):
        candidates = (
            list(candidate_splits(features[rows]))
            if remaining_depth and len(set(labels[rows])) > 1
            else []
        )
        if not candidates:
            return [rows]
        *_, left_mask = find_best_split(candidates, labels[rows], weights[rows])
        return grow_leaves(rows[left_mask], remaining_depth - 1) + grow_leaves(
            rows[~left_mask], remaining_depth - 1
        )

    for _ in range(n_rounds):
        weights, predictions = weights / weights.sum(), np.zeros(len(labels))
        leaves = grow_leaves(np.arange(len(labels)), max_depth)
        for rows in leaves:
            predictions[rows] = weights[rows] @ (2 * labels[rows] - 1) > 1e-13
        error = float(weights[predictions != labels].sum())
        alpha = learning_rate * math.log((1 - error) / error)
        yield len(leaves), error, alpha, predictions
        weights = weights * np.exp(alpha * (predictions != labels))


def grow_leafwise_tree(features, n_categorical, gradient, hessian, l2, n_leaves):
    """Grow a tree leaf-wise, trying every threshold and category subset; return row indices per leaf."""

    def leaf_score(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + l2)

    def iter_left_masks(rows):
        for column in features[rows, :n_categorical].T:
            _, codes = np.unique(column, return_inverse=True)
            yield from (
                bitmask >> codes & 1 == 1 for bitmask in range(1, 2 ** codes.max())
            )
        numeric = features[rows, n_categorical:]
        yield from np.isnan(numeric).T
        for feature, _, left_mask in candidate_splits(numeric):
            yield from (left_mask, left_mask | np.isnan(numeric[:, feature]))

    leaves = [np.arange(len(gradient))]
    while len(leaves) < n_leaves:
        candidates = (
            (
                leaf_score(rows[left_mask])
                + leaf_score(rows[~left_mask])
                - leaf_score(rows),
                leaf_idx,
                left_mask,
            )
            for leaf_idx, rows in enumerate(leaves)
            for left_mask in iter_left_masks(rows)
        )
        _, leaf_idx, left_mask = max(candidates, key=lambda candidate: candidate[0])
        rows = leaves.pop(leaf_idx)
        leaves += [rows[left_mask], rows[~left_mask]]
    return leaves


def find_leaf(ticket: dict, nodes: dict[int, dict], stop_at=()) -> dict:
    """Traverse a stored tree with a raw ticket and return the leaf or `stop_at` node it reaches."""
    node = nodes[0]
    while node["feature"] is not None and node["node_no"] not in stop_at:
        value = ticket[node["feature"]]
        if value is None or value != value:
            goes_left = node["missing_left"]
        elif isinstance(value, str):
            goes_left = value in node["left_values"]
        else:
            goes_left = value <= node["threshold"]
        node = nodes[node["left_no"] if goes_left else node["right_no"]]
    return node


def pairwise_distances(
    points: pd.DataFrame, categories: pd.DataFrame | None = None, mismatch_distance=0.0
):
    """Return the pairwise distance matrix indexed by `row_id`, with infinity on the diagonal."""
    squared_distances = sum(
        (column[:, None] - column) ** 2 for column in points.to_numpy().T
    )
    for name in () if categories is None else categories:
        codes, _ = pd.factorize(categories[name])
        squared_distances += mismatch_distance**2 * (codes[:, None] != codes)
    np.fill_diagonal(squared_distances, np.inf)
    return pd.DataFrame(np.sqrt(squared_distances), points.index, points.index)
