"""The generalised pigeonhole principle for Hamming search (Qin et al., 2018).

Split the 64 bits into m partitions and give each a threshold of -1 or more, so that the thresholds sum to
`max_distance - m + 1`. Two fingerprints within `max_distance` are then within the threshold on some partition. Every
such allocation is exact, so each fingerprint can use its lowest-cost allocation; a threshold of -1 skips a partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knotwork.learning.matrices import second_moments, sum_over_batches

BITS = 64
# A probe is shuffled and sorted, which costs about as much as verifying this many candidates.
PROBE_COST = 50
_CHUNK_BITS = 11


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def choose_partition_count(fingerprint_count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated search cost.

    Fewer, wider partitions need more probes but yield fewer false positives, so they are preferred as the corpus grows.
    """

    def estimate_cost(count: int) -> float:
        thresholds = [(max_distance + 1 + part) // count - 1 for part in range(count)]
        probe_count = sum(
            _hamming_ball_size(BITS // count, threshold) for threshold in thresholds
        )
        return probe_count * (PROBE_COST + fingerprint_count / 2 ** (BITS // count))

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    moments: np.ndarray, partition_count: int
) -> list[np.ndarray]:
    """Build partitions of near-equal width by greedily adding the bit most correlated with the current members."""
    means = moments[0, 1:] / max(moments[0, 0], 1)
    covariance = moments[1:, 1:] / max(moments[0, 0], 1) - np.outer(means, means)
    stddev = np.sqrt(np.diag(covariance).clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, partition_count)):
        members = []
        while len(members) < width:
            members.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, members or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost exact thresholds by partition and row, given `costs[partition, threshold + 1, row]`.

    Uses dynamic programming over the partitions; the state is how many of the `max_distance + 1` units are allocated.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[allocated::-1] + cost[: allocated + 1]
            for allocated in range(len(cost))
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    rows = np.arange(costs.shape[2])
    remaining = np.full(len(rows), costs.shape[1] - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, rows])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class BitPartitions:
    """Bit partitions and per-chunk histograms of all fingerprints. Takes under 2 MB regardless of corpus size."""

    max_distance: int
    fingerprint_count: int
    partitions: list[np.ndarray]
    histograms: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls,
        fingerprints: DataFrame,
        max_distance: int,
        partition_count: int | None = None,
    ) -> Self:
        """Compute the partitions and histograms from the `fingerprint` column in two passes over all rows."""
        fingerprints = fingerprints.select("fingerprint")
        moments = second_moments(
            fingerprints, lambda batch: to_bit_matrix(batch[0].to_numpy()), BITS
        )
        count = int(moments[0, 0])
        partitions = group_correlated_bits(
            moments, partition_count or choose_partition_count(count, max_distance)
        )
        chunks = [
            chunk for partition in partitions for chunk in _split_into_chunks(partition)
        ]

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            bits = to_bit_matrix(batch[0].to_numpy())
            return np.array(
                [
                    np.bincount(_chunk_values(bits, chunk), minlength=2**_CHUNK_BITS)
                    for chunk in chunks
                ]
            )

        histograms = iter(
            sum_over_batches(fingerprints, count_values, (len(chunks), 2**_CHUNK_BITS))
            / max(count, 1)
        )
        return cls(
            max_distance,
            count,
            partitions,
            [
                [next(histograms) for _ in _split_into_chunks(part)]
                for part in partitions
            ],
        )

    @property
    def masks(self) -> list[int]:
        """The bitmask of each partition as a signed 64-bit integer."""
        return [_to_bitmask(partition) for partition in self.partitions]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for each fingerprint, with one row per partition."""
        bits = to_bit_matrix(fingerprints)
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        for part, partition in enumerate(self.partitions):
            probe_counts = np.array(
                [
                    float(_hamming_ball_size(len(partition), radius))
                    for radius in range(self.max_distance + 1)
                ]
            )
            costs[part, 1:] = PROBE_COST * probe_counts[
                :, None
            ] + self._estimated_candidates(bits, part)
        return allocate_thresholds(costs)

    def probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each signed fingerprint and `part`, yield every masked `key` within that partition's threshold."""
        for part, thresholds in enumerate(self.thresholds(fingerprints)):
            for radius in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _to_bitmask(bits)
                        for bits in combinations(self.partitions[part], radius)
                    ],
                    np.int64,
                )
                queries = fingerprints[thresholds >= radius]
                keys = ((queries & self.masks[part])[:, None] ^ flip_masks).ravel()
                parts = np.full(len(keys), part, np.int32)
                yield pa.record_batch(
                    {
                        "part": parts,
                        "key": keys,
                        "fingerprint": queries.repeat(len(flip_masks)),
                    }
                )

    def _estimated_candidates(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Estimate how many fingerprints lie within each radius on one partition, assuming independent chunks."""
        radii = range(self.max_distance + 1)
        distance_pmf = np.eye(len(radii), 1)
        for chunk, histogram in zip(
            _split_into_chunks(self.partitions[part]), self.histograms[part]
        ):
            chunk_pmf = _mass_by_distance(histogram, len(radii))[
                :, _chunk_values(bits, chunk)
            ]
            distance_pmf = np.array(
                [
                    (distance_pmf[total::-1] * chunk_pmf[: total + 1]).sum(axis=0)
                    for total in radii
                ]
            )
        return self.fingerprint_count * distance_pmf.cumsum(axis=0)


def _mass_by_distance(histogram: np.ndarray, distance_count: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance from each value, indexed by distance and value."""
    mass = np.eye(distance_count, 1) * histogram
    for bit in range(_CHUNK_BITS):
        mass[1:] += mass[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return mass


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _split_into_chunks(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _CHUNK_BITS))


def _chunk_values(bits: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))


def _to_bitmask(bits: tuple[int, ...] | np.ndarray) -> int:
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))
