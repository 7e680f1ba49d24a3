"""SimHash fingerprinting and Hamming similarity search using the generalised pigeonhole principle.

Split the 64 bits into m partitions, with thresholds of at least -1 that sum to ``distance - m + 1``. Any two
fingerprints within ``distance`` are then within the threshold on at least one partition, and each query can choose
its own thresholds (Qin et al., "GPH: similarity search in Hamming space", ICDE 2018). In this module, a partition's
number of *rings* is its threshold plus one: the number of Hamming radii probed, starting from 0.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from gridmetrics.kernels.components import find_component_roots
from gridmetrics.llm.kernels.arrays import (
    chunk_slices,
    ragged_range,
    split_ranges,
    chunk_text_batches,
)
from gridmetrics.llm.kernels.words import NON_SPACES, Words

FINGERPRINT_BITS = 64
# A cell id packs the partition index followed by the partition's bits, stored as two halves of this width.
HALF_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

_ROWS_PER_CHUNK = 1 << 19
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)

BitPartitions = Sequence[Sequence[int]]


def fingerprint_texts(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its SimHash ``fingerprint``: the bits set in more than half of its shingle hashes."""
    for batch in chunk_text_batches(batches):
        shingles = Words(batch["text"], NON_SPACES).shingles(width)
        hashes = shingles.hashes()
        # Count eight bits per addition using one-byte counters, each of which can hold at most 255 shingles.
        rows, starts, _ = split_ranges(shingles.first[:-1], shingles.first[1:], 255)
        lanes = [
            np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, starts).view(np.uint8)
            for bit in range(8)
        ]
        bit_counts = np.zeros((len(batch), FINGERPRINT_BITS), np.int64)
        np.add.at(
            bit_counts,
            rows,
            np.column_stack(lanes).reshape(-1, FINGERPRINT_BITS).astype(np.int64),
        )
        majority = np.packbits(
            2 * bit_counts > np.diff(shingles.first)[:, None], bitorder="little"
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(majority.view(np.int64))
        )


def count_bit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the fingerprints that have each pair of bits set, keyed by the pair's row-major index ``slot``."""
    cooccurrence = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for batch in batches:
        bits = _unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
        cooccurrence += bits.T @ bits
    yield pa.record_batch(
        {
            "slot": np.arange(FINGERPRINT_BITS * FINGERPRINT_BITS),
            "count": cooccurrence.ravel().astype(np.int64),
        }
    )


def choose_partition_widths(num_fingerprints: int, distance: int) -> list[int]:
    """Return the near-equal partition widths with the lowest cost, assuming uniformly distributed fingerprints."""

    def split_evenly(total: int, num_parts: int) -> list[int]:
        return [(total + index) // num_parts for index in range(num_parts)]

    def estimate_cost(widths: list[int]) -> float:
        ring_counts = split_evenly(distance + 1, len(widths))
        return sum(
            _count_probes(width, num_rings) * (PROBE_COST + num_fingerprints / 2**width)
            for width, num_rings in zip(widths, ring_counts)
        )

    return min(
        (
            split_evenly(FINGERPRINT_BITS, num_parts)
            for num_parts in range(2, max(distance, 2) + 1)
        ),
        key=estimate_cost,
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, widths: Sequence[int]
) -> BitPartitions:
    """Greedily fill each partition with the bits most correlated with those already assigned to it.

    This confines skew to a few partitions, which a query can then avoid by giving them a low threshold.
    """
    joint_probs = cooccurrence / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (
        1 - np.eye(FINGERPRINT_BITS)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in widths:
        bit_indices = []
        while len(bit_indices) < width:
            bit_indices.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bit_indices or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bit_indices)
    return partitions


def assign_cells(fingerprints: np.ndarray, partitions: BitPartitions) -> np.ndarray:
    """Return cell ids with one row per partition and one column per fingerprint."""
    bits = _unpack_bits(fingerprints)
    values = [
        bits[:, bit_indices] @ (1 << np.arange(len(bit_indices)))
        for bit_indices in partitions
    ]
    return np.array(values) | np.arange(len(partitions))[:, None] << 2 * HALF_BITS


def index_fingerprints(
    partitions: BitPartitions, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``cell, fingerprint`` row per fingerprint and partition."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for cells in assign_cells(fingerprints, partitions):
            yield pa.record_batch({"cell": cells, "fingerprint": fingerprints})


@dataclass(frozen=True)
class CostModel:
    """Estimates a query's candidate count from exact histograms of each half of each partition."""

    partitions: BitPartitions
    distance: int
    # Number of fingerprints at a given distance from a value, indexed by [partition, half, distance, value].
    rings: np.ndarray

    @classmethod
    def from_histograms(
        cls, partitions: BitPartitions, distance: int, histograms: np.ndarray
    ) -> "CostModel":
        rings = np.zeros((len(partitions), 2, distance + 1, 1 << HALF_BITS), np.float32)
        rings[:, :, 0] = histograms
        for bit in range(HALF_BITS):
            rings[:, :, 1:] += rings[:, :, :-1, np.arange(1 << HALF_BITS) ^ 1 << bit]
        return cls(partitions, distance, rings)

    def costs(self, cells: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate cost by [partition, ring count, query], assuming independent halves."""
        total = max(self.rings[0, 0, 0].sum(), 1)
        costs = np.zeros((len(cells), self.distance + 2, cells.shape[1]))
        for partition, bit_indices in enumerate(self.partitions):
            low, high = (
                self.rings[partition, half][
                    :, cells[partition] >> half * HALF_BITS & 0xFFFF
                ]
                for half in (0, 1)
            )
            for radius in range(self.distance + 1):
                candidates = (low[: radius + 1] / total * high[radius::-1]).sum(axis=0)
                costs[partition, radius + 1] = (
                    costs[partition, radius]
                    + candidates
                    + PROBE_COST * comb(len(bit_indices), radius)
                )
        return costs


def allocate_rings(costs: np.ndarray) -> np.ndarray:
    """Find each query's minimum-cost allocation of all rings to partitions using dynamic programming."""
    _, num_choices, num_queries = costs.shape
    min_costs, decisions = costs[0], []
    for partition_costs in costs[1:]:
        total_costs = np.full((num_choices, num_choices, num_queries), np.inf)
        for num_rings in range(num_choices):
            total_costs[num_rings, num_rings:] = (
                min_costs[: num_choices - num_rings] + partition_costs[num_rings]
            )
        min_costs = total_costs.min(axis=0)
        decisions.append(total_costs.argmin(axis=0))
    remaining = np.full(num_queries, num_choices - 1)
    allocations = []
    for decision in reversed(decisions):
        allocations.append(decision[remaining, np.arange(num_queries)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)])


def probe_cells(
    model: CostModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``cell, fingerprint`` row for each cell that must be probed for a fingerprint's neighbours."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        cells = assign_cells(fingerprints, model.partitions)
        for bit_indices, query_cells, ring_counts in zip(
            model.partitions, cells, allocate_rings(model.costs(cells))
        ):
            bit_masks = [1 << bit for bit in range(len(bit_indices))]
            for radius in range(ring_counts.max(initial=0)):
                flip_masks = np.fromiter(
                    map(sum, combinations(bit_masks, radius)), np.int64
                )
                active_rows = np.flatnonzero(ring_counts > radius)
                for chunk in chunk_slices(
                    np.full(len(active_rows), len(flip_masks)), _ROWS_PER_CHUNK
                ):
                    probed_cells = query_cells[active_rows[chunk], None] ^ flip_masks
                    queries = fingerprints[active_rows[chunk]]
                    yield pa.record_batch(
                        {
                            "cell": probed_cells.ravel(),
                            "fingerprint": queries.repeat(len(flip_masks)),
                        }
                    )


def verify_probes(
    distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges ``(a, b)`` connecting each probe to its shard's indexed fingerprints within ``distance``.

    Input must be sorted by ``shard``, with each shard's bounded set of index entries before its probes. A matching
    pair is found in both directions, so only one is reported. Verified pairs are incrementally reduced to a
    spanning forest.
    """
    index_shards = index_fingerprints = np.empty(0, np.int64)
    for batch in batches:
        shards = batch["shard"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        index_shards = np.append(index_shards, shards[~is_probe])
        index_fingerprints = np.append(index_fingerprints, fingerprints[~is_probe])
        queries = fingerprints[is_probe]
        starts = np.searchsorted(index_shards, shards[is_probe])
        counts = np.searchsorted(index_shards, shards[is_probe], side="right") - starts
        a = b = np.empty(0, np.int64)
        for chunk in chunk_slices(counts, _ROWS_PER_CHUNK):
            query = queries[chunk].repeat(counts[chunk])
            candidate = index_fingerprints[ragged_range(starts[chunk], counts[chunk])]
            is_match = (query > candidate) & (
                np.bitwise_count((query ^ candidate).view(np.uint64)) <= distance
            )
            a, b = _spanning_forest(
                np.append(a, query[is_match]), np.append(b, candidate[is_match])
            )
        yield pa.record_batch({"a": a, "b": b})
        in_last_shard = index_shards == shards[-1]
        index_shards = index_shards[in_last_shard]
        index_fingerprints = index_fingerprints[in_last_shard]


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return nodes[nodes != roots], roots[nodes != roots]


def _count_probes(width: int, num_rings: int) -> int:
    return sum(comb(width, radius) for radius in range(num_rings))


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
