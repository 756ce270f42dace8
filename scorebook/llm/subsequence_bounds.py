"""Vectorized upper bounds on the longest common subsequence (LCS) of items and word ranges."""

from collections.abc import Sequence

import numpy as np

from scorebook.llm.batches import lengths_to_offsets

# Item positions that fit in one machine word, and the maximum number of hits tracked per range.
MAX_POSITIONS = 64
MAX_TRACKED_HITS = 256

SLOTS_PER_ITEM = 2**10
MAX_SLOTS = 2**22
BOUNDS_BATCH_SIZE = 2**18


class SubsequenceBounds:
    """Bitmasks of every item's word positions, stored in one hash table of bounded size.

    Hash collisions and anything beyond ``MAX_POSITIONS`` or ``MAX_TRACKED_HITS`` count as matches,
    so a bound is never below the true LCS length.
    """

    def __init__(self, items: Sequence[np.ndarray]) -> None:
        self._lengths = np.array([len(words) for words in items], dtype=np.int64)
        num_slots = min(SLOTS_PER_ITEM << len(items).bit_length(), MAX_SLOTS)
        self._masks = np.zeros(num_slots, dtype=np.uint64)
        bits = np.uint64(1) << np.arange(MAX_POSITIONS, dtype=np.uint64)
        for item, words in enumerate(items):
            np.bitwise_or.at(
                self._masks,
                self._slots(item, words[:MAX_POSITIONS]),
                bits[: len(words)],
            )

    def __call__(
        self, words: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the LCS length of each item and its range of ``words``."""
        split_points = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(ends - starts)[:-1] // BOUNDS_BATCH_SIZE)
            )
            + 1
        )
        batches = zip(
            *(np.split(column, split_points) for column in (items, starts, ends))
        )
        return np.concatenate([self._bounds(words, *batch) for batch in batches])

    def _bounds(
        self, words: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run the bit-parallel LCS recurrence, vectorized across all ranges."""
        sizes = ends - starts
        offsets = lengths_to_offsets(sizes)
        word_indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        masks = self._masks.take(
            self._slots(np.repeat(items, sizes), words.take(word_indices))
        )
        hit_indices = np.flatnonzero(masks != 0)
        masks = masks.take(hit_indices)
        offsets = np.searchsorted(hit_indices, offsets)

        hit_counts = np.diff(offsets)
        order = np.argsort(-hit_counts)
        hit_starts = offsets[order]
        unmatched = np.full(len(items), 2**MAX_POSITIONS - 1, dtype=np.uint64)
        steps = np.arange(min(hit_counts.max(initial=0), MAX_TRACKED_HITS))
        for step, num_active in enumerate(
            np.searchsorted(-hit_counts[order], -steps).tolist()
        ):
            state = unmatched[:num_active]
            matched = state & masks[step:].take(hit_starts[:num_active])
            np.bitwise_or(state + matched, state - matched, out=state)
        bounds = np.maximum(hit_counts - MAX_TRACKED_HITS, 0) + np.maximum(
            self._lengths[items] - MAX_POSITIONS, 0
        )
        bounds[order] += np.bitwise_count(~unmatched)
        return bounds

    def _slots(self, items: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        local_slots = (words & SLOTS_PER_ITEM - 1).view(np.int64)
        return items * SLOTS_PER_ITEM + local_slots & len(self._masks) - 1
