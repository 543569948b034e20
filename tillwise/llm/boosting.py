"""Gradient-boosted binary classifier, trained with aggregations and scored as one SQL expression.

Features are small integers, so each value is its own histogram bin. One aggregation per tree level
sums the gradients by node, feature and value, and only that histogram is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

MAX_BIN = 255
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0
# Gradients are summed as fixed-point integers so that the trees do not depend on row order.
_FIXED_POINT_UNIT = 1e-6


@dataclass(frozen=True)
class Tree:
    """Binary tree rooted at 1. Node ``n`` has children ``2n`` (<= threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf id, or its entry in ``leaf_values`` if given."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D" if leaf_values else str(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_values, 2 * node)
        right = self.sql(leaf_values, 2 * node + 1)
        return f"IF({feature} <= {threshold}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose log-odds are ``base`` plus the row's leaf value from each tree."""

    base: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability. Requires the feature columns used by the trees."""
        margin = " + ".join(
            [f"{self.base!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def bin_feature(value: Column) -> Column:
    """Round and clip a numeric column to an integer bin from 0 to ``MAX_BIN``. Null maps to 0."""
    return least(greatest(F.round(value), lit(0)), lit(MAX_BIN)).cast("int")


def fit_boosted_trees(
    counts_df: DataFrame,
    features: Sequence[str],
    max_trees: int,
    max_depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton boosting, stopping early if no split has enough gain.

    ``counts_df`` is a materialized table of features binned by ``bin_feature``, with ``rows`` and
    ``positives`` counts. Empty input gives a model that predicts 0.5.
    """
    n_rows, n_positives = (
        total or 0 for total in counts_df.agg(F.sum("rows"), F.sum("positives")).first()
    )
    model = BoostedTrees(math.log((n_positives + 1) / (n_rows - n_positives + 1)))
    for _ in range(max_trees):
        tree, frontier = Tree(), [1]
        for _ in range(max_depth):
            if frontier:
                frontier = _split_nodes(
                    tree,
                    _compute_histograms(counts_df, features, model, tree, frontier),
                    learning_rate,
                )
        if not tree.splits:
            break
        model = BoostedTrees(model.base, (*model.trees, tree))
    return model


def _compute_histograms(
    counts_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    tree: Tree,
    frontier: list[int],
) -> list[tuple]:
    """Collect sorted (node, feature, value, residual sum, Hessian sum) tuples for the frontier."""
    stack_args = ", ".join(f"'{feature}', {feature}" for feature in features)
    scored_df = counts_df.withColumns(
        {"p": model.probability(), "node": expr(tree.sql())}
    )
    gradients_df = scored_df.filter(col("node").isin(frontier)).selectExpr(
        "node",
        f"stack({len(features)}, {stack_args}) AS (feature, value)",
        f"bigint((positives - rows * p) / {_FIXED_POINT_UNIT}) AS residual",
        f"bigint(rows * p * (1 - p) / {_FIXED_POINT_UNIT}) AS curvature",
    )
    histograms_df = gradients_df.groupBy("node", "feature", "value").sum(
        "residual", "curvature"
    )
    return sorted(map(tuple, histograms_df.collect()))


def _split_nodes(
    tree: Tree, histograms: list[tuple], learning_rate: float
) -> list[int]:
    """Apply each node's best split above the minimum gain in place, and return the new leaf ids."""
    best_gains = {}
    for (node, feature), bins in groupby(histograms, key=lambda row: row[:2]):
        _, _, values, residuals, hessians = zip(*bins)
        *prefix_sums, total = zip(accumulate(residuals), accumulate(hessians))
        for value, next_value, left in zip(values, values[1:], prefix_sums):
            right = (total[0] - left[0], total[1] - left[1])
            gain = _leaf_score(*left) + _leaf_score(*right) - _leaf_score(*total)
            if gain > best_gains.get(node, _MIN_SPLIT_GAIN):
                best_gains[node] = gain
                tree.splits[node] = (feature, (value + next_value) // 2)
                tree.values[2 * node] = learning_rate * _newton_step(*left)
                tree.values[2 * node + 1] = learning_rate * _newton_step(*right)
    return [child for node in best_gains for child in (2 * node, 2 * node + 1)]


def _leaf_score(residual: int, hessian: int) -> float:
    return (residual * _FIXED_POINT_UNIT) ** 2 / (
        hessian * _FIXED_POINT_UNIT + _L2_PENALTY
    )


def _newton_step(residual: int, hessian: int) -> float:
    """Compute the Newton step, clipped to avoid overshooting on imbalanced labels."""
    return max(
        -4.0,
        min(
            4.0,
            residual * _FIXED_POINT_UNIT / (hessian * _FIXED_POINT_UNIT + _L2_PENALTY),
        ),
    )
