"""Gradient-boosted trees as plain column expressions."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_trees(rows: DataFrame, features: list[str], label: str, trees: int = 12, depth: int = 3) -> Callable[[Callable[[int], Column]], Column]:
    """Fit boosted trees and return their probability as a function of feature columns.

    The returned function takes a function from feature number to column, so the trees
    can be evaluated anywhere an expression can stand, such as on the elements of an array.
    """
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    model = GBTClassifier(labelCol=label, maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(vectors.select(label, "features"))
    parsed = [_tree(iter(lines)) for lines in _trees(model.toDebugString)]

    def probability(feature: Callable[[int], Column]) -> Column:
        margin = F.lit(0.0)
        for weight, tree in zip(model.treeWeights, parsed, strict=True):
            margin = margin + F.lit(float(weight)) * _expression(tree, feature)
        return 1 / (1 + F.exp(-2 * margin))

    return probability


def _trees(description: str) -> list[list[str]]:
    """The node lines of each tree in a model's description."""
    parts = re.split(r"\n\s*Tree \d+ \(weight [^)]*\):\n", description)[1:]
    return [[line.strip() for line in part.splitlines() if line.strip()] for part in parts]


def _tree(lines):
    """A leaf's value, or (feature, limit, tree at or below, tree above)."""
    line = next(lines)
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    number, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree(lines)
    next(lines)  # the matching Else
    return int(number), float(limit), below, _tree(lines)


def _expression(tree, feature: Callable[[int], Column]) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    number, limit, below, above = tree
    return F.when(feature(number) <= limit, _expression(below, feature)).otherwise(_expression(above, feature))
