"""MinHash band keys, and packed b-bit signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallylog.llm.arrays import (
    RaggedArray,
    mix64,
    deterministic_random_uint64,
    offsets_to_row_indices,
    sorted_unique,
)

# Pairs estimated more than this many standard deviations below the threshold are not verified.
_MARGIN = 5.5
_SHINGLES_IN_CACHE = 1 << 17


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are similar if the Jaccard similarity of their sets of ``shingles`` is at least
    ``percent`` / 100. Each text gets ``bands`` * ``rows`` MinHash values. Texts that match on an
    entire band are candidates; a pair with similarity s is missed with probability
    (1 - s**rows) ** bands. The low ``bits`` of each value form the signature.
    """

    shingles: Callable[[pa.Array], RaggedArray]
    percent: int
    bands: int
    rows: int
    bits: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.bands, self.rows, self.bits) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and bands, rows and bits positive"
            )

    def minima(self, shingles: RaggedArray) -> np.ndarray:
        """Return one row of MinHash values per text, rehashed to distribute their bits uniformly."""
        values, offsets = shingles
        multipliers, salts = deterministic_random_uint64(
            2 * self.bands * self.rows
        ).reshape(2, -1)
        min_hashes = np.full((len(salts), len(offsets) - 1), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_IN_CACHE):
            permuted = values[start : start + _SHINGLES_IN_CACHE].astype(np.uint32) | 1
            bounds = np.clip(offsets - start, 0, len(permuted))
            text_indices = np.flatnonzero(np.diff(bounds))
            starts = bounds[text_indices]
            chunk_minima = np.empty((len(salts), len(text_indices)), np.uint32)
            # Each odd multiplier applies a new permutation of the odd integers, in place.
            for multiplier, row in zip(multipliers.astype(np.uint32) | 1, chunk_minima):
                permuted *= multiplier
                np.minimum.reduceat(permuted, starts, out=row)
            min_hashes[:, text_indices] = np.minimum(
                min_hashes[:, text_indices], chunk_minima
            )
        return mix64(np.ascontiguousarray(min_hashes.T) + salts)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per text, with one key per band."""
        return minima.reshape(-1, self.rows, self.bands).sum(axis=1)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack each text's MinHash values into a row of 64-bit words by bit plane, bit 0 first."""
        low_bits = np.pad(
            minima.astype(np.uint32), ((0, 0), (0, -minima.shape[1] % 64))
        )
        planes = [
            np.packbits(low_bits & (1 << bit) != 0, axis=1) for bit in range(self.bits)
        ]
        return np.hstack(planes).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures (one per column), correcting for b-bit collisions."""
        planes = (left ^ right).reshape(self.bits, -1, left.shape[1])
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes)).sum(
            axis=0, dtype=np.uint16
        )
        collision_prob = 0.5**self.bits
        return (1 - mismatches / (self.bands * self.rows) - collision_prob) / (
            1 - collision_prob
        )

    @property
    def least_estimate(self) -> float:
        """Minimum estimate for verification. About one in a million pairs at the threshold miss it."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_dev = math.sqrt(
            match_prob * (1 - match_prob) / (self.bands * self.rows)
        ) / (1 - collision_prob)
        return self.percent / 100 - _MARGIN * std_dev

    def plausible_pairs(
        self, signatures: np.ndarray, group_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs within a group whose estimate reaches ``least_estimate``.

        Each iteration compares every row with the row a fixed distance ahead, across all groups
        that are large enough, so memory usage stays linear in the number of rows.
        """
        group_ids = offsets_to_row_indices(group_offsets)
        sizes = np.diff(group_offsets)[group_ids]
        order = np.argsort(sizes, kind="stable")
        group_ids = group_ids[order]
        sizes = sizes[order]
        columns = signatures[order].T.copy()
        for distance in range(1, sizes[-1]):
            start = np.searchsorted(sizes, distance, "right")
            left = slice(start, -distance)
            right = slice(start + distance, None)
            is_candidate = (
                self.estimate(columns[:, left], columns[:, right])
                >= self.least_estimate
            )
            indices = start + np.flatnonzero(
                is_candidate & (group_ids[left] == group_ids[right])
            )
            yield order[indices], order[indices + distance]

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sets from :func:`shingle_sets` meet the threshold by exact Jaccard similarity."""
        combined = np.concatenate([left, right])
        combined.sort()
        intersection_size = int(np.count_nonzero(combined[1:] == combined[:-1]))
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(combined) - intersection_size
        )


def shingle_sets(shingles: RaggedArray) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text."""
    values, offsets = shingles
    return [
        sorted_unique(values[start:end]) for start, end in pairwise(offsets.tolist())
    ]
