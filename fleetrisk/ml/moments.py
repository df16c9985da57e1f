"""Approximate the sum of a smooth function over all drivers from the moments of small grid cells.

Spark aggregates the count, mean and covariance for each class and cell. Each cell is then represented by a few
weighted sigma points with the same moments, whose sum is exact for any function that is quadratic within the cell.
"""

from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.ml.grid_trees import grid_cell_index

CELLS_PER_CLASS = 20**3

# Quantile levels at evenly spaced z-scores, so that the tails are resolved too.
_SHARES = [NormalDist().cdf(z_score) for z_score in np.linspace(-4, 4, 401)]


def cell_edges(packed: RDD, features: int) -> list[list[float]]:
    """Compute each feature's bin edges from a pair RDD of arrays whose leading columns are the features."""
    num_bins = int(CELLS_PER_CLASS ** (1 / features) + 1e-9)
    quantiles = (
        packed.values()
        .filter(len)
        .map(lambda rows: np.quantile(rows[:, :features], _SHARES, axis=0))
    )
    return [
        _balanced_bin_edges(column, num_bins)
        for column in np.median(quantiles.collect(), axis=0).T
    ]


def cell_points(
    examples: DataFrame, features: list[str], edges: list[list[float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sigma points as rows of ``features`` and ``label``, and the number of drivers each represents.

    A cell gets two points on each principal axis with nonzero variance, or a single point if its rows are identical.
    """
    labels, moments = _cell_moments(examples, features, edges)
    counts = moments[:, 0, 0]
    means = moments[:, 0, 1:] / counts[:, None]
    second_moments = moments[:, 1:, 1:] / counts[:, None, None]
    variances, axes = np.linalg.eigh(
        second_moments - means[:, :, None] * means[:, None, :]
    )
    has_variance = (
        variances > 1e-12 * np.trace(second_moments, axis1=1, axis2=2)[:, None]
    )
    ranks, (cell, axis) = has_variance.sum(axis=1), np.nonzero(has_variance)
    offsets = (
        axes[cell, :, axis] * np.sqrt(ranks[cell] * variances[cell, axis])[:, None]
    )
    points = np.vstack(
        [means[cell] - offsets, means[cell] + offsets, means[ranks == 0]]
    )
    cells = np.concatenate([cell, cell, np.flatnonzero(ranks == 0)])
    weights = (counts / np.maximum(2 * ranks, 1))[cells]
    return np.column_stack([points, labels[cells]]).astype(np.float32), weights.astype(
        np.float32
    )


def _balanced_bin_edges(quantiles: np.ndarray, num_bins: int) -> list[float]:
    """Choose edges that equalize bin width times row count, so that no bin is both wide and heavily populated."""
    cumulative = np.concatenate(
        [[0], np.sqrt(np.abs(np.diff(quantiles)) * np.diff(_SHARES)).cumsum()]
    )
    return np.unique(
        np.interp(np.linspace(0, cumulative[-1], num_bins - 1), cumulative, quantiles)
    ).tolist()


def _cell_moments(
    examples: DataFrame, features: list[str], edges: list[list[float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label and the Gram matrix of ``[1, *features]`` for each non-empty (label, cell) group."""
    factors = [F.lit(1.0), *(F.col(feature).cast("double") for feature in features)]
    pairs = {
        f"sum_{a}_{b}": (a, b)
        for a, b in combinations_with_replacement(range(len(factors)), 2)
    }
    binned = examples.withColumns(
        {"_cell": grid_cell_index(features, edges), "_part": F.spark_partition_id()}
    )
    partial_sums = binned.groupBy("label", "_cell", "_part").agg(
        *(F.sum(factors[a] * factors[b]).alias(name) for name, (a, b) in pairs.items())
    )
    totals = (_ordered_sum(name).alias(name) for name in pairs)
    cells = (
        partial_sums.groupBy("label", "_cell")
        .agg(*totals)
        .toArrow()
        .to_pandas()
        .sort_values(["label", "_cell"])
    )
    moments = np.empty((len(cells), len(factors), len(factors)))
    for name, (a, b) in pairs.items():
        moments[:, a, b] = moments[:, b, a] = cells[name]
    return cells["label"].to_numpy(), moments


def _ordered_sum(name: str) -> Column:
    """Add the per-partition sums in sorted order, so the result does not depend on task completion order."""
    return F.aggregate(
        F.sort_array(F.collect_list(name)), F.lit(0.0), lambda acc, x: acc + x
    )
