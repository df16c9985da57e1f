"""Find all pairs of 64-bit fingerprints within a given Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a radius of at least -1, with the radii summing to distance - m + 1.
Any two fingerprints within the distance are then within the radius in at least one partition (Qin et al., "GPH",
2018). Every such allocation is exact, so each fingerprint uses the one with the fewest estimated candidates. A radius
of -1 skips a partition, which avoids probing hot buckets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
MAX_RADIUS = 2
# Approximate cost of shuffling one probe, measured in candidate comparisons.
PROBE_COST = 30.0
# Minimum number of fingerprints in a hot bucket. Its size must also be well above the mean.
CROWDED_FROM = 32
# Maximum number of hot buckets sent to the tasks. The rest are still searched exactly, but are not salted.
MAX_CROWDED_BUCKETS = 250_000
CELL_ROWS = 1024

_CELL = ["part", "bucket", "salt"]
_CELL_ROW = "part tinyint, bucket bigint, salt bigint, fingerprint bigint"


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits, with its mean bucket size, sorted hot bucket keys and their sizes."""

    mask: int
    mean_size: float
    crowded: np.ndarray
    crowded_sizes: np.ndarray

    def flips(self, num_bits: int) -> np.ndarray:
        """Return all masks with exactly ``num_bits`` of this partition's bits set."""
        bits = [1 << bit for bit in range(BITS) if self.mask >> bit & 1]
        return np.array(
            [sum(subset) for subset in combinations(bits, num_bits)], np.uint64
        ).view(np.int64)

    def crowd(self, buckets: np.ndarray) -> np.ndarray:
        """Return the size of each bucket if it is hot, otherwise 0."""
        if not len(self.crowded):
            return np.zeros(len(buckets), np.int64)
        indices = np.searchsorted(self.crowded, buckets).clip(max=len(self.crowded) - 1)
        return np.where(
            self.crowded[indices] == buckets, self.crowded_sizes[indices], 0
        )

    def costs(self, fingerprints: np.ndarray, max_radius: int) -> np.ndarray:
        """Estimate the candidate and probe cost per fingerprint, with one row per radius starting at -1."""
        marginal_costs = np.zeros((max_radius + 2, len(fingerprints)))
        buckets = fingerprints & self.mask
        for radius in range(max_radius + 1):
            for flip_mask in self.flips(radius):
                marginal_costs[radius + 1] += PROBE_COST + np.maximum(
                    self.crowd(buckets ^ flip_mask), self.mean_size
                )
        return marginal_costs.cumsum(axis=0)


def find_hamming_pairs(
    distinct_df: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return all (``larger``, ``smaller``) fingerprint pairs within Hamming distance ``max_distance``.

    ``distinct_df`` must be materialized and hold distinct ``fingerprint`` values. A pair is emitted at most once per
    bit partition, so the number of pairs per fingerprint is bounded by the distance rather than the table size. The
    default ``num_parts`` targets about one fingerprint per bucket. Hot buckets are salted into cells of about
    ``cell_rows`` rows, and probes are replicated to every cell. These settings do not affect which pairs are found.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    count = distinct_df.count()
    min_parts = math.ceil((max_distance + 1) / (MAX_RADIUS + 1))
    num_parts = min(
        max(num_parts or round(BITS / math.log2(count + 2)), min_parts),
        max_distance + 1,
    )
    parts = _build_bit_partitions(
        distinct_df,
        count,
        group_correlated_bits(_bit_correlations(distinct_df, count), num_parts),
    )

    def generate_index_entries(fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part_id, part in enumerate(parts):
            buckets = fingerprints & part.mask
            salts = (fingerprints * 0x2545F4914F6CDD1D >> 32) % _salt_counts(
                part, buckets, cell_rows
            )
            yield _build_cell_batch(part_id, buckets, salts, fingerprints)

    def generate_probes(fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        radii = allocate_radii(
            [part.costs(fingerprints, min(max_distance, MAX_RADIUS)) for part in parts],
            max_distance,
        )
        for part_id, part in enumerate(parts):
            for radius in range(radii[part_id].max(initial=-1) + 1):
                yield from _generate_probes_at_radius(
                    part_id,
                    part,
                    fingerprints[radii[part_id] >= radius],
                    radius,
                    cell_rows,
                )

    probes_df = _flat_map_fingerprints(distinct_df, generate_probes).withColumnRenamed(
        "fingerprint", "larger"
    )
    index_df = _flat_map_fingerprints(
        distinct_df, generate_index_entries
    ).withColumnRenamed("fingerprint", "smaller")
    is_match = (F.col("smaller") < F.col("larger")) & (
        F.bit_count(F.expr("smaller ^ larger")) <= max_distance
    )
    return (
        probes_df.join(index_df.hint("merge"), _CELL)
        .filter(is_match)
        .select("larger", "smaller")
    )


def group_correlated_bits(correlations: np.ndarray, num_parts: int) -> list[int]:
    """Greedily group the most correlated bits into signed masks of near-equal width.

    This concentrates bucket skew in one partition, which can be skipped, and keeps the other partitions selective.
    """
    weights = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned = list(range(BITS))
    masks = []
    for remaining_parts in range(num_parts, 0, -1):
        width = math.ceil(len(unassigned) / remaining_parts)
        group = [
            unassigned.pop(
                int(weights[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(weights[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        masks.append(int(np.uint64(sum(1 << bit for bit in group)).view(np.int64)))
    return masks


def allocate_radii(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Return the minimum-cost radii, shaped (partitions, fingerprints), given each ``BitPartition.costs`` result.

    A radius of r consumes r + 1 units from a budget of ``max_distance`` + 1. Dynamic programming over the partitions
    tracks the minimum cost for each exact number of units consumed.
    """
    budget = max_distance + 1
    num_fingerprints = costs[0].shape[1]
    min_costs = np.full((budget + 1, num_fingerprints), np.inf)
    min_costs[0], choices = 0, []
    for part_costs in costs:
        option_costs = np.full((len(part_costs), budget + 1, num_fingerprints), np.inf)
        for units_used, cost in enumerate(part_costs):
            option_costs[units_used, units_used:] = (
                min_costs[: budget + 1 - units_used] + cost
            )
        min_costs = option_costs.min(axis=0)
        choices.append(option_costs.argmin(axis=0))

    radii = []
    remaining_budget = np.full(num_fingerprints, budget)
    for choice in reversed(choices):
        units_used = choice[remaining_budget, np.arange(num_fingerprints)]
        radii.insert(0, units_used - 1)
        remaining_budget -= units_used
    return np.array(radii)


def _bit_correlations(distinct_df: DataFrame, row_count: int) -> np.ndarray:
    """Compute the bit correlation matrix over all fingerprints. Each task emits one 64x64 co-occurrence matrix."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(np.float64)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            [np.arange(BITS * BITS), cooccurrences.ravel()], ["pair", "together"]
        )

    partial_df = distinct_df.select("fingerprint").mapInArrow(
        count_cooccurrences, "pair bigint, together double"
    )
    totals = (
        partial_df.groupBy("pair").agg(F.sum("together").alias("together")).toArrow()
    )
    joint_probs = np.zeros((BITS, BITS))
    joint_probs.flat[totals["pair"].to_numpy()] = totals["together"].to_numpy() / max(
        row_count, 1
    )
    means = joint_probs.diagonal()
    stddevs = np.sqrt(means * (1 - means)).clip(min=1e-9)
    return (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _build_bit_partitions(
    distinct_df: DataFrame, row_count: int, masks: list[int]
) -> list[BitPartition]:
    mean_sizes = [row_count / 2 ** (mask % 2**BITS).bit_count() for mask in masks]
    buckets = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])
    sizes_df = (
        distinct_df.select(F.posexplode(buckets).alias("part", "bucket"))
        .groupBy("part", "bucket")
        .count()
    )
    hot_df = sizes_df.filter(F.col("count") >= max(CROWDED_FROM, 4 * max(mean_sizes)))
    largest = (
        hot_df.orderBy(F.desc("count"), "part", "bucket")
        .limit(MAX_CROWDED_BUCKETS)
        .toArrow()
        .sort_by("bucket")
    )
    part, bucket, size = (column.to_numpy() for column in largest.columns)
    return [
        BitPartition(mask, mean_sizes[i], bucket[part == i], size[part == i])
        for i, mask in enumerate(masks)
    ]


def _generate_probes_at_radius(
    part_id: int,
    part: BitPartition,
    fingerprints: np.ndarray,
    radius: int,
    cell_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield probes for every salt of the buckets exactly ``radius`` bits away from each fingerprint's bucket."""
    for flip_mask in part.flips(radius):
        buckets = (fingerprints & part.mask) ^ flip_mask
        num_salts = _salt_counts(part, buckets, cell_rows)
        salts = np.arange(num_salts.sum()) - np.repeat(
            num_salts.cumsum() - num_salts, num_salts
        )
        yield _build_cell_batch(
            part_id,
            np.repeat(buckets, num_salts),
            salts,
            np.repeat(fingerprints, num_salts),
        )


def _salt_counts(part: BitPartition, buckets: np.ndarray, cell_rows: int) -> np.ndarray:
    return part.crowd(buckets) // cell_rows + 1


def _build_cell_batch(
    part_id: int, buckets: np.ndarray, salts: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    part_ids = np.full(len(buckets), part_id, np.int8)
    return pa.record_batch(
        [part_ids, buckets, salts, fingerprints], [*_CELL, "fingerprint"]
    )


def _flat_map_fingerprints(
    distinct_df: DataFrame, func: Callable[[np.ndarray], Iterator[pa.RecordBatch]]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch["fingerprint"].to_numpy())

    return distinct_df.select("fingerprint").mapInArrow(map_batches, _CELL_ROW)
