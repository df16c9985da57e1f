"""Histogram-based random forests and gradient-boosted trees for datasets with many rows and few features.

A tree sees only binned features, so the per-class row counts in each cell of the bin grid are sufficient statistics.
Spark computes this histogram once, instead of scanning the data for every level of every tree. The fitted model
stores one probability per cell, so its size is independent of tree depth.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.ml import kernels

cloudpickle.register_pickle_by_value(kernels)

MAX_CELLS = 32**3

_QUANTILES = 1024
_TREES_PER_TASK = 10


class GridModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Model that adds a ``probability`` vector by looking up the grid cell of each row's input columns."""

    edges = Param(
        Params._dummy(),
        "edges",
        "for each feature, the highest value of every bin but the last",
    )
    chances = Param(
        Params._dummy(),
        "chances",
        "the probability of label 1 in each cell, in row-major order",
    )

    @classmethod
    def of(
        cls, features: list[str], edges: list[list[float]], probabilities: np.ndarray
    ) -> "GridModel":
        """Create a model from bin edges and per-cell probabilities."""
        return cls()._set(
            inputCols=features, edges=edges, chances=probabilities.ravel().tolist()
        )

    def probability(self) -> Column:
        """Return the positive-class probability for each row's grid cell."""
        probabilities = np.array(self.getOrDefault(self.chances))

        @F.pandas_udf("double")
        def lookup_probability(cells: pd.Series) -> pd.Series:
            return pd.Series(probabilities[cells.to_numpy()])

        return lookup_probability(
            grid_cell_index(self.getInputCols(), self.getOrDefault(self.edges))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn("_chance", self.probability())
        probability = array_to_vector(F.array(1 - F.col("_chance"), "_chance"))
        return scored.withColumn("probability", probability).drop("_chance")


def fit_forest(
    forest: RandomForestClassifier, examples: DataFrame, features: list[str]
) -> GridModel:
    """Train the trees of ``forest`` in parallel, using ``features``, ``label`` and a per-class ``weight``."""
    edges = _bin_edges(examples, features, forest.getMaxBins())
    weight_by_label = dict(
        examples.groupBy("label").agg(F.max(forest.getWeightCol())).take(2)
    )
    class_weights = np.array([weight_by_label.get(label, 0) for label in (0, 1)])
    counts = _build_histogram(examples, features, edges)
    features_per_node = math.ceil(math.sqrt(len(features)))
    fit_tree = partial(
        kernels.bootstrap_tree,
        counts,
        class_weights,
        forest.getMaxDepth(),
        features_per_node,
    )
    seeds = [
        (forest.getSeed(), tree_index) for tree_index in range(forest.getNumTrees())
    ]
    trees = examples.sparkSession.sparkContext.parallelize(
        seeds, math.ceil(len(seeds) / _TREES_PER_TASK)
    ).map(fit_tree)
    return GridModel.of(
        features, edges, sum(trees.glom().map(sum).collect()) / len(seeds)
    )


def fit_boosting(
    boosting: GBTClassifier, examples: DataFrame, features: list[str]
) -> GridModel:
    """Fit boosted trees as MLlib does: the first on -1/1 labels, and the rest on the logistic loss gradient."""
    edges = _bin_edges(examples, features, boosting.getMaxBins())
    negatives, positives = _build_histogram(examples, features, edges)
    tree_args = (
        boosting.getMaxDepth(),
        len(features),
        np.random.default_rng(boosting.getSeed()),
    )
    margin = kernels.grow_tree(negatives + positives, positives - negatives, *tree_args)
    for _ in range(boosting.getMaxIter() - 1):
        residual = 2 * (
            positives - negatives - (negatives + positives) * np.tanh(margin)
        )
        margin += boosting.getStepSize() * kernels.grow_tree(
            negatives + positives, residual, *tree_args
        )
    return GridModel.of(features, edges, (1 + np.tanh(margin)) / 2)


def _bin_edges(
    examples: DataFrame, features: list[str], max_bins: int
) -> list[list[float]]:
    """Compute bin edges from per-partition quantiles, merged by value so task completion order has no effect."""
    percentages = F.expr(
        f"array({', '.join(f'{step / _QUANTILES}D' for step in range(_QUANTILES + 1))})"
    )
    quantiles = F.array(
        *(F.percentile_approx(feature, percentages) for feature in features)
    )
    by_partition = examples.withColumn("_part", F.spark_partition_id()).groupBy("_part")
    _, sizes, values = zip(*by_partition.agg(F.count("*"), quantiles).collect())
    return [
        _equal_frequency_edges(column, np.repeat(sizes, _QUANTILES + 1), max_bins)
        for column in np.hstack(values)
    ]


def _equal_frequency_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    """Split as MLlib does: between all distinct values if they fit in ``max_bins``, else at evenly spaced quantiles."""
    values, inverse = np.unique(values, return_inverse=True)
    cum_weights = np.bincount(inverse, weights).cumsum()
    edges = []
    for edge, weight in zip(
        values[:-1] / 2 + values[1:] / 2, (cum_weights[:-1] + cum_weights[1:]) / 2
    ):
        if (
            len(values) <= max_bins
            or weight > (len(edges) + 1) * cum_weights[-1] / max_bins
        ):
            edges.append(float(edge))
    return edges


def grid_cell_index(features: list[str], edges: list[list[float]]) -> Column:
    """Return the row-major index of each row's grid cell."""
    cell = F.lit(0)
    for feature, splits in zip(features, edges):
        cell = cell * (len(splits) + 1) + F.expr(
            _bin_search_sql(f"`{feature.replace('`', '``')}`", splits, 0, len(splits))
        )
    return cell


def _bin_search_sql(value_sql: str, splits: list[float], low: int, high: int) -> str:
    """Build a binary search for the bin index as SQL, which takes one Py4J call instead of several per split."""
    if low == high:
        return str(low)
    mid = (low + high) // 2
    lower = _bin_search_sql(value_sql, splits, low, mid)
    upper = _bin_search_sql(value_sql, splits, mid + 1, high)
    return f"if({value_sql} <= double('{splits[mid]}'), {lower}, {upper})"


def _build_histogram(
    examples: DataFrame, features: list[str], edges: list[list[float]]
) -> np.ndarray:
    """Return row counts indexed by label and then by each feature's bin."""
    histogram = np.zeros((2, *(len(splits) + 1 for splits in edges)))
    cells = examples.groupBy(
        F.col("label").cast("int"), grid_cell_index(features, edges).alias("cell")
    ).count()
    labels, cell_indices, counts = (
        column.to_numpy() for column in cells.toArrow().columns
    )
    histogram.reshape(2, -1)[labels, cell_indices] = counts
    return histogram
