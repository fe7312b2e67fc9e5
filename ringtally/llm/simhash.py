"""64-bit SimHash fingerprints of feature windows, and an index for Hamming radius search."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from ringtally.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BITS = 64
PROBES_PER_BATCH = 1 << 18


def cumulative_votes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of weighted per-bit votes, where row i covers the first i features."""
    bits = np.unpackbits(splitmix64(features).view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(features) + 1, BITS), np.int32)
    signed_weights = (2 * bits.view(np.int8) - 1) * weights.astype(np.int32)[:, None]
    np.cumsum(signed_weights, axis=0, out=votes[1:], dtype=np.int32)
    return votes


def fingerprints(
    votes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each feature window in constant time per window."""
    return np.packbits(votes[stops] - votes[starts] > 0, axis=1).view(np.uint64).ravel()


@cache
def _bit_flip_masks(bits: int, most: int) -> np.ndarray:
    masks = np.arange(1 << bits)
    return masks[np.bitwise_count(masks) <= most]


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet) over partitions of fingerprints.

    A fingerprint is indexed by each of its eight bytes. Each byte has its own search radius,
    chosen so that exceeding all of them implies a total distance above ``radius``. Probing every
    byte within its own radius therefore finds every fingerprint within ``radius``.
    """

    prints: np.ndarray
    radius: int
    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, partition_ids: np.ndarray, radius: int
    ) -> "HammingIndex":
        """Index each fingerprint under its zero-based partition id."""
        keys = cls._keys(hashes, partition_ids).ravel()
        counts = np.bincount(
            keys, minlength=(partition_ids.max(initial=0) + 1) * 8 * 256
        )
        return cls(
            hashes,
            radius,
            np.argsort(keys, kind="stable") // 8,
            lengths_to_offsets(counts),
        )

    @staticmethod
    def _keys(hashes: np.ndarray, partition_ids: np.ndarray | int) -> np.ndarray:
        table_ids = np.reshape(partition_ids, (-1, 1)) * 8 + np.arange(8)
        return table_ids * 256 + hashes.view(np.uint8).reshape(-1, 8)

    def within_radius(
        self, queries: np.ndarray, shelf: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of pairs within the radius in partition ``shelf``."""
        matches = [np.empty(0, np.int64)]
        partition_size = (
            self.offsets[(shelf + 1) * 2048] - self.offsets[shelf * 2048]
        ) // 8
        batch_size = max(PROBES_PER_BATCH // max(partition_size, 256), 1) * 4
        for batch_start in range(0, len(queries), batch_size):
            keys = self._keys(queries[batch_start : batch_start + batch_size], shelf)
            masks = [
                _bit_flip_masks(8, (self.radius - block) // 8) for block in range(8)
            ]
            probes = np.hstack([keys[:, [block]] ^ masks[block] for block in range(8)])
            starts = self.offsets[probes.ravel()]
            counts = self.offsets[probes.ravel() + 1] - starts
            query_idx = batch_start + parent_indices(counts) // probes.shape[1]
            entry_idx = self.entries[concat_ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self.prints[entry_idx])
                <= self.radius
            )
            matches.append(query_idx[is_match] * len(self.prints) + entry_idx[is_match])
        return np.divmod(np.unique(np.concatenate(matches)), len(self.prints))
