"""The arithmetic of the large fits that runs inside tasks: one tree, a share of a gradient or a batch of scores.

It is sent to executors by value, so it imports nothing from the package.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, pairwise

import numpy as np

# A smaller gain per unit of weight is rounding noise.
_LEAST_GAIN = 1e-15
# The activations of so many drivers stay in the processor's cache.
_BLOCK_ROWS = 2000
_SCORED_ROWS = 512


def grow_tree(
    weight: np.ndarray,
    total: np.ndarray,
    depth: int,
    features_per_node: int,
    random: np.random.Generator,
    prune: bool = False,
) -> np.ndarray:
    """The least-squares tree's prediction for every cell of a grid, from each cell's weight and weighted target.

    The arrays have one axis per feature. For a 0/1 target, the splits are those of the Gini impurity, and ``prune``
    makes one leaf of a branch whose leaves all favour the same class, as MLlib does.
    """
    shape, width = weight.shape, max(*weight.shape, 2)
    bins = np.indices(shape).reshape(len(shape), -1)
    weight = weight.ravel()
    total = total.ravel()
    cells, node, predictions = (
        np.arange(weight.size),
        np.zeros(weight.size, int),
        np.zeros(weight.size),
    )
    levels = []
    for level in range(depth + 1):
        sums = weight[cells], total[cells]
        node_weight, node_total = (np.bincount(node, values) for values in sums)
        predictions[cells] = (node_total / np.where(node_weight > 0, node_weight, 1))[
            node
        ]
        levels.append((cells, node, predictions[cells]))
        if level == depth or not cells.size:
            break
        nodes = len(node_weight)
        gains = np.stack(
            [
                _split_gains(node * width + column[cells], *sums, nodes, width)
                for column in bins
            ],
            axis=1,
        )
        gains[
            random.random((nodes, len(shape))).argsort(axis=1) >= features_per_node
        ] = 0
        feature, last_left = np.divmod(
            gains.reshape(nodes, -1).argmax(axis=1), width - 1
        )
        is_split = (gains.max(axis=(1, 2)) > _LEAST_GAIN)[node]
        cells, node = cells[is_split], node[is_split]
        _, node = np.unique(
            2 * node + (bins[feature[node], cells] > last_left[node]),
            return_inverse=True,
        )
    for cells, node, means in reversed(levels) if prune else ():
        votes = np.bincount(node, predictions[cells] > 0.5)
        is_unanimous = ((votes == 0) | (votes == np.bincount(node)))[node]
        predictions[cells[is_unanimous]] = means[is_unanimous]
    return predictions.reshape(shape)


def bootstrap_tree(
    counts: np.ndarray,
    class_weights: np.ndarray,
    depth: int,
    features_per_node: int,
    seed: Sequence[int],
) -> np.ndarray:
    """One tree of a forest. Each driver is drawn Poisson(1) times, so the n of a class and cell Poisson(n) times."""
    random = np.random.default_rng(seed)
    negatives, positives = (
        weight * drawn for weight, drawn in zip(class_weights, random.poisson(counts))
    )
    return grow_tree(
        negatives + positives, positives, depth, features_per_node, random, prune=True
    )


def network_sums(
    weights: np.ndarray,
    layers: Sequence[int],
    rows: np.ndarray,
    counts: np.ndarray | None = None,
    threads: int = 1,
) -> np.ndarray:
    """The cross-entropy and then its gradient, summed over ``rows`` of features followed by a 0/1 label.

    The network is MLlib's, with sigmoid units, a softmax over two classes and the same order of weights.
    A block of rows is worked in single precision, and blocks are added up in double precision.
    With ``counts``, each row counts so many times. The number of ``threads`` changes no bit of the result.
    """
    sums = np.zeros(1 + len(weights))
    # As sigmoid(z) = (1 + tanh(z / 2)) / 2, layers pass on the tanh, and the rest is folded into the small matrices.
    folds = [np.eye(layers[0] + 1), *map(_tanh_to_sigmoid, layers[1:-1])]
    matrices = [
        matrix.T @ fold / 2
        for matrix, fold in zip(_layer_views(weights, layers), folds)
    ]
    matrices = [
        matrix.astype(np.float32)
        for matrix in (*matrices[:-1], np.diff(matrices[-1], axis=0))
    ]
    slopes = [np.zeros(matrix.shape) for matrix in matrices]
    starts = np.arange(0, len(rows), _BLOCK_ROWS)
    with ThreadPoolExecutor(threads) as pool:
        shares = pool.map(
            partial(_block_sums, matrices, layers, rows, counts),
            np.array_split(starts, threads),
        )
    for loss, block_slopes in chain.from_iterable(shares):
        sums[0] += loss
        for slope, block_slope in zip(slopes, block_slopes):
            slope += block_slope
    slopes[-1] = np.vstack([-slopes[-1], slopes[-1]])
    for gradient, slope, fold in zip(_layer_views(sums[1:], layers), slopes, folds):
        gradient[:] = fold @ slope.T / 2
    return sums


def network_chances(
    weights: np.ndarray, layers: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """The probability of label 1 that MLlib's network gives to each column of ``inputs``, in double precision.

    Equal drivers must score equally, but the last bit of ``matmul`` may depend on a column's place. So ``einsum`` adds
    the terms in order, in blocks that are all filled up to one size.
    """
    *hidden, output = _layer_views(weights, layers)
    filled = np.pad(inputs, [(0, 0), (0, -inputs.shape[1] % _SCORED_ROWS)])
    chances = np.empty(filled.shape[1])
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(chances), _SCORED_ROWS):
            units = filled[:, start : start + _SCORED_ROWS]
            for matrix in (*hidden, np.diff(output)):
                units = 1 / (
                    1
                    + np.exp(
                        -matrix[-1, :, None]
                        - np.einsum("io,in->on", matrix[:-1], units)
                    )
                )
            chances[start : start + _SCORED_ROWS] = units[0]
    return chances[: inputs.shape[1]]


def _block_sums(
    matrices: list[np.ndarray],
    layers: Sequence[int],
    rows: np.ndarray,
    counts: np.ndarray | None,
    starts: np.ndarray,
) -> list[tuple[float, list[np.ndarray]]]:
    """The loss of each block that begins at one of ``starts``, with its slopes by the entries of ``matrices``."""
    sums, size = [], 0
    for start in starts:
        block = rows[start : start + _BLOCK_ROWS].T
        if size != block.shape[1]:
            size = block.shape[1]
            inputs = [np.ones((width + 1, size), np.float32) for width in layers[:-1]]
            errors = [np.empty((width, size), np.float32) for width in layers[1:-1]]
        inputs[0][:-1], sign = block[:-1], 1 - 2 * block[-1]
        for matrix, (below, above) in zip(matrices, pairwise(inputs)):
            np.tanh(np.matmul(matrix, below, out=above[:-1]), out=above[:-1])
        wrong_odds = 2 * sign * (matrices[-1] @ inputs[-1])
        times = 1 if counts is None else counts[start : start + _BLOCK_ROWS]
        loss = (
            times * (np.maximum(wrong_odds, 0) + np.log1p(np.exp(-np.abs(wrong_odds))))
        ).sum(dtype=float)
        error = times * sign * (1 + np.tanh(wrong_odds / 2))
        slopes = []
        for layer in reversed(range(len(matrices))):
            slopes.insert(0, error @ inputs[layer].T)
            if layer:
                units = inputs[layer][:-1]
                product = np.matmul if len(error) > 1 else np.multiply
                error = product(matrices[layer][:, :-1].T, error, out=errors[layer - 1])
                error *= np.subtract(1, np.square(units, out=units), out=units)
        sums.append((loss, slopes))
    return sums


def _split_gains(
    slots: np.ndarray, weight: np.ndarray, total: np.ndarray, nodes: int, width: int
) -> np.ndarray:
    """For each node and each cut between two bins, the fall in variance; 0 if a side is empty."""
    sums = np.stack(
        [
            np.bincount(slots, values, nodes * width).reshape(nodes, width)
            for values in (weight, total)
        ]
    )
    sums = sums.cumsum(axis=2)
    left = sums[..., :-1]
    right = sums[..., -1:] - sums[..., :-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / sums[0, :, -1:]) ** 2
        )
    return np.where((left[0] > 0) & (right[0] > 0), gains, 0)


def _layer_views(weights: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    """Each layer's weights with one row per input, and its biases as a last row."""
    ends = np.cumsum([(inputs + 1) * outputs for inputs, outputs in pairwise(layers)])
    return [
        part.reshape(-1, outputs)
        for part, outputs in zip(np.split(weights, ends), layers[1:])
    ]


def _tanh_to_sigmoid(units: int) -> np.ndarray:
    """The matrix that turns a layer's tanh values, followed by a 1, into its sigmoid values, followed by a 1."""
    fold = np.eye(units + 1) / 2
    fold[:, -1] += 0.5
    return fold
