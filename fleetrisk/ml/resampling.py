"""Executor-side code for the AUC bootstrap, which processes one sorted Arrow batch at a time.

This module is pickled by value for the executors, so it must not import from the package.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])


def resample_slices(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``votes``, ``negatives`` and ``points`` per bootstrap resample for each contiguous group in a batch."""
    weight_by_draw = np.searchsorted(
        _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.int32)
    for batch in batches:
        for group in _split_batch_by_group(batch, by):
            weights = weight_by_draw[
                _splitmix64_draws(group["driver_hash"].to_numpy(), resamples)
            ]
            is_vote = group["is_vote"].to_numpy(zero_copy_only=False)
            cum_negatives = np.cumsum(
                weights * ~is_vote[:, None], axis=0, dtype=np.int64
            )
            positive_weights = weights[is_vote]
            totals = {
                "resample": np.arange(resamples, dtype=np.int64),
                "votes": positive_weights.sum(axis=0, dtype=np.int64),
                "negatives": cum_negatives[-1],
                "points": (positive_weights * cum_negatives[is_vote]).sum(axis=0),
            }
            keys = group.select([*by, "position"]).take([0] * resamples)
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, *totals.values()], [*keys.column_names, *totals]
            )


def _split_batch_by_group(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    boundaries = {0, len(batch)}
    for name in by:
        changes = pc.indices_nonzero(pc.not_equal(batch[name][1:], batch[name][:-1]))
        boundaries.update(index + 1 for index in changes.to_pylist())
    return (batch[start:end] for start, end in pairwise(sorted(boundaries)))


def _splitmix64_draws(hashes: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate ``num_draws`` 16-bit random numbers per hash, using the hash as a SplitMix64 seed."""
    increments = np.arange(
        1, math.ceil(num_draws / 4) + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    state = hashes.view(np.uint64)[:, None] + increments
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)).view(np.uint16)[:, :num_draws]
