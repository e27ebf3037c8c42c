"""Gradient-boosted trees: training on Spark, scoring in numpy inside tasks."""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import stored_once

NODE = re.compile(r"^( *)(?:(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)|Predict: (\S+))$", re.M)


def train(rows: DataFrame, trees: int = 12, depth: int = 3, partitions: int = 4) -> GBTClassificationModel:
    """Fit ``rows(features array<double>, label double)``, a bounded sample, with few partitions since each tree level is a job."""
    rows = stored_once(rows.select(array_to_vector(F.col("features")).alias("features"), "label").repartition(partitions))
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, checkpointInterval=-1).fit(rows)


class Trees:
    """The trees of a fitted model as arrays, to score a matrix of features without Spark."""

    def __init__(self, model: GBTClassificationModel):
        self.weights = np.array(model.treeWeights)
        self.depth = max(t.depth for t in model.trees)
        nodes: list[tuple[int, float, int, int, float]] = []

        def grow(lines) -> int:
            _, branch, feature, threshold, value = next(lines)
            at = len(nodes)
            nodes.append((0, np.inf, at, at, float(value or 0)))  # a leaf leads to itself
            if branch:
                left = grow(lines)
                next(lines)  # the matching Else
                nodes[at] = (int(feature), float(threshold), left, grow(lines), 0.0)
            return at

        self.roots = np.array([grow(iter(NODE.findall(t.toDebugString))) for t in model.trees])
        feature, threshold, left, right, value = zip(*nodes, strict=True)
        self.feature, self.left, self.right = np.array(feature), np.array(left), np.array(right)
        self.threshold, self.value = np.array(threshold), np.array(value)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        rows = np.arange(len(features))[:, None]
        at = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            at = np.where(features[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.value[at] @ self.weights)))
