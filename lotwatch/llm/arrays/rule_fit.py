"""RuleFit: extract rules from boosted trees and weight them with lasso logistic regression.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotwatch.llm.arrays.logistic import sigmoid

_MIN_SAMPLES_LEAF = 2
_SHRINKAGE = 0.05


class Condition(NamedTuple):
    """A split condition on feature index ``statistic``: ``> threshold`` if ``above``, otherwise ``<= threshold``."""

    statistic: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows in ``features`` that satisfy every condition of ``rule``."""
    mask = np.ones(len(features), bool)
    for column, above, threshold in rule:
        mask &= (features[:, column] > threshold) == above
    return mask


def extract_tree_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Fit gradient-boosted trees and return the path to each non-root node as a rule, shortest first.

    Rules that select the same or complementary rows are deduplicated. Each tree subsamples three
    quarters of the rows and half of the features to diversify the rules.
    """
    rng, (n_rows, n_cols) = np.random.default_rng(seed), features.shape
    margins, rules = np.zeros(n_rows), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        rows = rng.permutation(n_rows)[: n_rows - n_rows // 4]
        columns = rng.permutation(n_cols)[: n_cols - n_cols // 2]
        for rule, is_leaf in _grow_tree(
            features, labels - probs, rows, columns, max_depth, ()
        ):
            rules.append(rule)
            if is_leaf:
                in_leaf = evaluate_rule(rule, features)
                leaf_value = (labels - probs)[in_leaf].sum() / (
                    (probs * (1 - probs))[in_leaf].sum() + 1
                )
                margins[in_leaf] += _SHRINKAGE * leaf_value

    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(filter(None, rules), key=len):
        mask = evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(unique_rules.values())


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    depth: int,
    path: Rule,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree, yielding ``(path, is_leaf)`` for every node."""
    splits = [
        (*_best_split(features[rows, column], residuals[rows]), int(column))
        for column in columns
        if depth
    ]
    gain, _, threshold, column = max(splits, default=(0, 0, 0, 0))
    yield path, gain <= 0
    if gain > 0:
        for above in (False, True):
            child_rows = rows[(features[rows, column] > threshold) == above]
            child_path = (
                *(cond for cond in path if cond[:2] != (column, above)),
                Condition(column, above, threshold),
            )
            yield from _grow_tree(
                features, residuals, child_rows, columns, depth - 1, child_path
            )


def _best_split(
    values: np.ndarray, residuals: np.ndarray
) -> tuple[float, float, float]:
    """Return the best split's squared-error reduction, relative gap between adjacent values, and threshold."""
    order = np.argsort(values, kind="stable")
    values, n_rows = values[order], len(values)
    n_left = np.arange(1, n_rows)
    is_valid = (np.diff(values) > 0) & (
        np.minimum(n_left, n_rows - n_left) >= _MIN_SAMPLES_LEAF
    )
    if not is_valid.any():
        return 0, 0, 0
    gains = (
        is_valid
        * np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * n_rows
        / (n_left * (n_rows - n_left))
    )
    best = gains.argmax()
    low, high = values[best : best + 2]
    return (
        round(gains[best], 9),
        (high - low) / (values[-1] - values[0]),
        float(low + high) / 2,
    )


def fit_lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
    max_iter: int = 300,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise weighted log loss plus ``penalties @ abs(coefficients)``.

    ``features`` has one row of booleans per feature. Uses coordinate descent with clipped Newton
    steps on centred features; most iterations update only the active set of nonzero coefficients.
    """
    means = np.array([weights[feature].sum() for feature in features]) / weights.sum()
    intercept = 0.0
    coefficients = np.zeros(len(features))
    margins = np.zeros(len(labels))

    def update_coordinate(direction: np.ndarray, value: float, penalty: float) -> float:
        probs = sigmoid(margins)
        gradient = (weights * (probs - labels)) @ direction
        hessian = (weights * probs * (1 - probs)) @ direction**2 + 1e-12
        numerator = value * hessian - gradient
        step = np.clip(
            np.sign(numerator) * max(abs(numerator) - penalty, 0) / hessian - value,
            -1,
            1,
        )
        margins[:] += step * direction
        return value + step

    for iteration in range(max_iter):
        prev_margins = margins.copy()
        intercept = update_coordinate(np.ones(len(labels)), intercept, 0)
        is_full_pass = iteration % 25 == 0
        for i in range(len(features)) if is_full_pass else np.flatnonzero(coefficients):
            coefficients[i] = update_coordinate(
                features[i] - means[i], coefficients[i], penalties[i]
            )
        if is_full_pass and np.abs(margins - prev_margins).max() < 1e-3:
            break
    return float(intercept - coefficients @ means), coefficients
