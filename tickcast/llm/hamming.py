"""Find all pairs of 64-bit fingerprints within a Hamming radius, using the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds, each at least -1, that sum to ``radius - m + 1``. For any such
allocation, two fingerprints within the radius are within the threshold in at least one partition.
Thresholds are allocated per fingerprint to minimise the number of candidates (Qin et al., *GPH*, ICDE 2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickcast.llm.batches import Batches, aggregate_dense_counts
from tickcast.sources.scratch import materialize

FINGERPRINT_BITS = 64

# Candidate counts are estimated from exact histograms over partition segments of this many bits.
HISTOGRAM_BITS = 11

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 4.0

HOT_BUCKET_THRESHOLD = 2048


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["fingerprint"].to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _mask(bits: Sequence[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _flip_masks(bits: Sequence[int], distance: int) -> list[int]:
    return [_mask(flipped_bits) for flipped_bits in combinations(bits, distance)]


def _hamming_ball(bits: Sequence[int], radius: int) -> list[int]:
    return [
        mask for distance in range(radius + 1) for mask in _flip_masks(bits, distance)
    ]


def _segment_values(bits: np.ndarray, segment: Sequence[int]) -> np.ndarray:
    return bits[:, list(segment)] @ (1 << np.arange(len(segment)))


def _split_segments(partition: Sequence[int]) -> list[tuple[int, ...]]:
    return [
        tuple(partition[start : start + HISTOGRAM_BITS])
        for start in range(0, len(partition), HISTOGRAM_BITS)
    ]


def group_bits(
    fingerprints: DataFrame, num_rows: int, num_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits of ``fingerprints`` into partitions of nearly equal width.

    This concentrates the skew in a few partitions, which a query can then skip or search with a low threshold.
    """

    def count_cooccurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = _unpack_bits(batch).astype(np.float64)
        yield (bits.T @ bits).astype(np.int64).ravel()

    joint_probs = aggregate_dense_counts(
        fingerprints, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(num_rows, 1)
    mean = joint_probs.diagonal()
    stddev = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(joint_probs - np.outer(mean, mean)) / np.outer(stddev, stddev)
    np.fill_diagonal(correlation, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(num_partitions, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        partitions.append(group)
    return partitions


@dataclass(frozen=True)
class CandidateCounts:
    """Per-segment histograms of the fraction of fingerprints at each Hamming distance from each segment value."""

    total: int
    radius: int
    shares: dict[tuple[int, ...], np.ndarray]

    def costs(self, bits: np.ndarray, partition: Sequence[int]) -> np.ndarray:
        """Estimate each fingerprint's search cost at thresholds -1 to the radius, assuming independent segments."""
        candidates = np.zeros((self.radius + 1, len(bits)))
        candidates[0] = self.total
        for segment in _split_segments(partition):
            fractions = self.shares[segment][:, _segment_values(bits, segment)]
            candidates = np.array(
                [
                    (candidates[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in range(self.radius + 1)
                ]
            )
        probes = np.array(
            [[len(_flip_masks(partition, d))] for d in range(self.radius + 1)]
        )
        return np.vstack(
            [np.zeros(len(bits)), np.cumsum(candidates + PROBE_COST * probes, axis=0)]
        )


def _compute_candidate_counts(
    fingerprints: DataFrame, num_rows: int, partitions: list[list[int]], radius: int
) -> CandidateCounts:
    segments = [
        segment for partition in partitions for segment in _split_segments(partition)
    ]
    num_bins = 1 << HISTOGRAM_BITS

    def compute_histograms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = _unpack_bits(batch)
        yield np.concatenate(
            [
                np.bincount(_segment_values(bits, segment), minlength=num_bins)
                for segment in segments
            ]
        )

    fractions = aggregate_dense_counts(
        fingerprints, compute_histograms, len(segments) * num_bins
    ).reshape(len(segments), num_bins) / max(num_rows, 1)
    flips = [
        np.array(_flip_masks(range(HISTOGRAM_BITS), d), np.int64)
        for d in range(radius + 1)
    ]
    fractions_by_distance = np.stack(
        [
            fractions[:, np.arange(num_bins)[:, None] ^ masks].sum(axis=2)
            for masks in flips
        ],
        axis=1,
    )
    return CandidateCounts(num_rows, radius, dict(zip(segments, fractions_by_distance)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    ``costs[p, u, f]`` is the cost of threshold ``u - 1`` in partition ``p`` for fingerprint ``f``. Each fingerprint's
    units ``u`` must sum to the radius plus one, which is the last index of that axis.
    """
    _, num_levels, num_rows = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_rows, num_levels - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(num_rows)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def _generate_probes(
    fingerprints: DataFrame, partitions: list[list[int]], counts: CandidateCounts
) -> DataFrame:
    def generate_probe_batches(batches: Batches) -> Batches:
        for batch in batches:
            bits = _unpack_bits(batch)
            thresholds = allocate_thresholds(
                np.array([counts.costs(bits, partition) for partition in partitions])
            )
            for part_idx, partition in enumerate(partitions):
                for distance in range(thresholds[part_idx].max(initial=-1) + 1):
                    flips = np.array(_flip_masks(partition, distance), np.int64)
                    rows = batch.take(
                        np.flatnonzero(thresholds[part_idx] >= distance).repeat(
                            len(flips)
                        )
                    )
                    buckets = (
                        rows["fingerprint"].to_numpy() & _mask(partition)
                    ) ^ np.resize(flips, len(rows))
                    columns = [
                        *rows.columns,
                        np.full(len(rows), part_idx, np.int32),
                        buckets,
                    ]
                    yield pa.record_batch(
                        columns, ["id", "fingerprint", "part", "bucket"]
                    )

    return fingerprints.mapInArrow(
        generate_probe_batches, "id long, fingerprint long, part int, bucket long"
    )


def _verify_candidates(
    probes: DataFrame, index: DataFrame, join_keys: list[str], radius: int
) -> DataFrame:
    candidates = probes.join(
        index.selectExpr(*join_keys, "id AS right_id", "fingerprint AS other"),
        join_keys,
    )
    matches = candidates.filter(
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {radius}"
    )
    return matches.selectExpr("id AS left_id", "right_id")


def _meet_in_the_middle(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Find pairs within the radius by joining on a shared midpoint, which bounds the number of rows per join key."""

    def explode_neighbours(max_distance: int) -> DataFrame:
        flips = ", ".join(
            f"{mask}L" for mask in _hamming_ball(range(FINGERPRINT_BITS), max_distance)
        )
        flipped = fingerprints.selectExpr("*", f"explode(array({flips})) AS flip")
        return flipped.selectExpr("id", "fingerprint", "fingerprint ^ flip AS halfway")

    return _verify_candidates(
        explode_neighbours(radius - radius // 2),
        explode_neighbours(radius // 2),
        ["halfway"],
        radius,
    )


def find_close_pairs(
    fingerprints: DataFrame,
    radius: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``left_id, right_id`` for all pairs at Hamming distance 1 to ``radius``, possibly with duplicates.

    ``fingerprints`` has an ``id`` and a distinct ``fingerprint`` per row and is scanned several times. Buckets with
    more than ``hot_bucket_threshold`` rows skip pairwise comparison: their index and probe rows are joined on full
    fingerprints instead, which is still exact and takes linear work.
    """
    fingerprints = fingerprints.selectExpr("bigint(id) AS id", "fingerprint")
    num_rows = fingerprints.count()
    # Keep partitions wider than log2(num_rows) so that random collisions do not fill buckets as the corpus grows.
    partitions = group_bits(
        fingerprints,
        num_rows,
        min(radius + 1, max(2, FINGERPRINT_BITS // max(num_rows.bit_length(), 1))),
    )
    counts = _compute_candidate_counts(fingerprints, num_rows, partitions, radius)

    join_keys = ["part", "bucket"]
    buckets_sql = ", ".join(
        f"fingerprint & {_mask(partition)}L" for partition in partitions
    )
    index = fingerprints.selectExpr(
        "*", f"posexplode(array({buckets_sql})) AS (part, bucket)"
    )
    probes = _generate_probes(fingerprints, partitions, counts)
    hot_buckets = materialize(
        index.groupBy(*join_keys).count().filter(col("count") > hot_bucket_threshold),
        "crowded-buckets",
    )
    if hot_buckets.isEmpty():
        return _verify_candidates(probes, index, join_keys, radius)
    cold_pairs = _verify_candidates(
        probes.join(hot_buckets, join_keys, "left_anti"),
        index.join(hot_buckets, join_keys, "left_anti"),
        join_keys,
        radius,
    )
    hot_fingerprints = (
        probes.unionByName(index)
        .join(hot_buckets, join_keys, "left_semi")
        .select("id", "fingerprint")
        .distinct()
    )
    return cold_pairs.unionByName(_meet_in_the_middle(hot_fingerprints, radius))
