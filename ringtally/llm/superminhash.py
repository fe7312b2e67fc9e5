"""SuperMinHash signatures (Ertl, "SuperMinHash: a new minwise hashing algorithm").

Each element permutes the signature's slots and generates the candidate j + r for its j-th slot,
with r uniform in [0, 1). Each slot keeps its minimum. As in MinHash, two signatures match in a slot
with probability equal to the sets' Jaccard similarity, but one element rarely sets many slots,
which lowers the variance. A set stops early once all its slots are filled, since later candidates
are always larger.
"""

import numpy as np

from ringtally.llm.arrays import RaggedArray, splitmix64

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
EMPTY = np.uint64(2**64 - 1)

# Limits the memory used by element permutations, regardless of set size.
ELEMENTS_AT_ONCE = 1 << 16


def signatures(sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Return one signature per set. Slots hold ``j << 32 | r``, or ``EMPTY`` for an empty set."""
    table = np.full((len(sets.lengths), num_slots), EMPTY)
    set_ids = sets.owners
    for start in range(0, len(set_ids), ELEMENTS_AT_ONCE):
        batch = slice(start, start + ELEMENTS_AT_ONCE)
        _update_signatures(table, set_ids[batch], sets.values[batch])
    return table


def _update_signatures(
    table: np.ndarray, set_ids: np.ndarray, elements: np.ndarray
) -> None:
    """Update ``table`` in place, vectorizing each Fisher-Yates step across all elements."""
    num_slots = table.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * num_slots
    active_sets, sizes = np.unique(set_ids, return_counts=True)
    for rank in range(num_slots):
        random_bits = splitmix64(elements, draw=rank + 1)
        swap_offset = (
            (random_bits >> np.uint64(32)) * np.uint64(num_slots - rank)
        ) >> np.uint64(32)
        swap_idx = row_offsets + rank + swap_offset.view(np.int64)
        slot = permutations[swap_idx]
        permutations[swap_idx] = permutations[row_offsets + rank]
        candidates = (random_bits & LOW_32_BITS_MASK) | np.uint64(rank << 32)
        np.minimum.at(table.reshape(-1), set_ids * num_slots + slot, candidates)

        is_active = table[active_sets].max(axis=1) >> np.uint64(32) > rank
        if not is_active.any():
            return
        if not is_active.all():
            mask = np.repeat(is_active, sizes)
            set_ids = set_ids[mask]
            elements = elements[mask]
            row_offsets = row_offsets[mask]
            active_sets = active_sets[is_active]
            sizes = sizes[is_active]
