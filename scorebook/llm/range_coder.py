"""A range coder for blocks of token ids, driven by an adaptive mix of order-0, 1 and 2 models.

A block is split into lanes of ``IDS_PER_LANE`` consecutive ids. Each lane has its own coder, and
all lanes share one model that is reset for every block. Each step codes the next id of all lanes
with vectorized operations and then updates the model. All arithmetic is on integers, so decoding
is deterministic across machines.
"""

import numpy as np

from scorebook.llm.batches import lengths_to_offsets

IDS_PER_LANE = 512

# An id's fraction of the coder's range is a multiple of 2 ** -TOTAL_BITS.
FREQUENCY_BITS, WEIGHT_BITS = 20, 8
TOTAL_BITS = FREQUENCY_BITS + WEIGHT_BITS
MAX_VOCABULARY = 2 ** (FREQUENCY_BITS - 1)

# A range that falls below NARROW is renormalized by shifting one 32-bit word of the stream.
FULL, NARROW, WORD = 2**62, 2**30, 2**32 - 1

PAIR_SLOTS = 2**17
CONFIDENCE_LEVELS = 4


class ContextMixingModel:
    """Model the probability of each id as a weighted sum of three predictions.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict the id that recently
    followed the previous one or two ids, with a confidence level. The weights are learned from
    their hit rates per mixing context: the two confidence levels and whether the predictions agree.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, dtype=np.int64)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._recount()
        # Prediction table for orders 1 and 2; each slot stores predicted id * 4 + confidence.
        self._followers = np.zeros(PAIR_SLOTS + vocab_size, dtype=np.int32)
        self._slots = np.zeros((2, num_lanes), dtype=np.intp)
        # Per mixing context, how often neither, only order 1, only order 2, or both were correct.
        self._outcomes = np.zeros((2 * CONFIDENCE_LEVELS**2, 4), dtype=np.int64)
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width of each lane's id in the mixed distribution."""
        self._right = self._guesses == ids
        mass_below = self._masses * (self._guesses < ids)
        mass_at_id = self._masses * self._right
        start = (
            _at(self._starts, ids) * self._base_weight + mass_below[0] + mass_below[1]
        )
        return (
            start,
            _at(self._widths, ids) * self._base_weight + mass_at_id[0] + mass_at_id[1],
        )

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``."""
        if self._id_at is None:
            size = len(self._widths)
            self._id_at = np.arange(size, dtype=np.min_scalar_type(size)).repeat(
                self._widths
            )
        # Subtracting the mass of the two predictions maps a point to the order-0 distribution.
        prediction_starts = _at(self._starts, self._guesses) * self._base_weight
        second_is_lower = self._guesses[1] < self._guesses[0]
        prediction_starts[0] += self._masses[1] * second_is_lower
        prediction_starts[1] += self._masses[0] * ~second_is_lower
        mass_below = np.minimum(np.maximum(points - prediction_starts, 0), self._masses)
        return _at(
            self._id_at, (points - mass_below[0] - mass_below[1]) // self._base_weight
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update all orders and the mixing weights with the ids last passed to ``interval``."""
        correct = self._right
        confidence = self._confidence
        outcome = self._situation * 4 + (correct[0] + correct[1] * np.int8(2))
        self._outcomes += np.bincount(outcome, minlength=self._outcomes.size).reshape(
            -1, 4
        )

        entries = (
            self._entries + (correct & (confidence < CONFIDENCE_LEVELS - 1)) - ~correct
        )
        should_replace = ~correct & (confidence == 0)
        entries += should_replace * (ids * CONFIDENCE_LEVELS - entries)
        self._followers[self._slots.ravel()] = entries.ravel()
        self._slots[1] = (self._slots[0] * 0x9E3779B1 >> 12) + ids & PAIR_SLOTS - 1
        self._slots[0] = ids + PAIR_SLOTS

        self._uncounted.append(ids)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.hstack(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._recount()
        self._predict()

    def _recount(self) -> None:
        """Normalize the counts into the order-0 distribution, giving every id a nonzero width."""
        smoothed = self._counts * 256 + 1
        remaining_mass = 2**FREQUENCY_BITS - len(smoothed)
        self._widths = (1 + smoothed * remaining_mass // smoothed.sum()).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._widths).astype(np.int32)
        self._id_at = None

    def _predict(self) -> None:
        self._entries = _at(self._followers, self._slots)
        self._guesses, self._confidence = self._entries >> 2, self._entries & 3
        agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._confidence[0] * CONFIDENCE_LEVELS + self._confidence[1]
        ) * 2 + agree

        hit_scores = 2 * self._outcomes[:, 1:3].T + self._outcomes[:, 3]
        weights = (hit_scores << WEIGHT_BITS) // (2 * self._outcomes.sum(axis=1) + 4)
        weights = _at(weights.astype(np.int32), self._situation)
        self._base_weight = 2**WEIGHT_BITS - weights[0] - weights[1]
        self._masses = weights << FREQUENCY_BITS


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress one or more ids below ``vocab_size`` into lane lengths followed by lane words."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
    model = ContextMixingModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, dtype=np.int64)
    span = np.full(num_lanes, FULL)
    # Amount each lane adds to its lower bound between renormalizations; each sum is two words wide.
    sums = np.zeros((num_steps + 2, num_lanes), dtype=np.int64)
    positions = np.zeros(num_lanes, dtype=np.intp)
    for step_ids in np.ascontiguousarray(padded.reshape(num_lanes, num_steps).T):
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        unit = span >> TOTAL_BITS
        low += unit * start
        span = unit * width
        renorm_lanes = np.flatnonzero(span < NARROW)
        sums[positions[renorm_lanes], renorm_lanes] = low[renorm_lanes]
        positions[renorm_lanes] += 1
        low[renorm_lanes] = 0
        span[renorm_lanes] <<= 32
    sums[positions, np.arange(num_lanes)] = low

    lengths = positions + 2
    sums = sums[: lengths.max()].T[np.arange(lengths.max()) < lengths[:, None]]
    words = sums >> 32
    words[1:] += sums[:-1] & WORD
    while (carries := words >> 32).any():
        words &= WORD
        words[:-1] += carries[1:]
    return lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode_block(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode the ``num_ids`` ids compressed by ``encode_block``."""
    num_lanes, num_steps = _lane_shape(num_ids)
    words = np.frombuffer(encoded, dtype="<u4", offset=2 * num_lanes).astype(np.int64)
    positions = (
        lengths_to_offsets(np.frombuffer(encoded, dtype="<u2", count=num_lanes))[:-1]
        + 2
    )
    code = words[positions - 2] << 32 | words[positions - 1]
    span = np.full(num_lanes, FULL)
    model = ContextMixingModel(vocab_size, num_lanes)
    ids = np.empty((num_steps, num_lanes), dtype=np.int32)
    for step_ids in ids:
        unit = span >> TOTAL_BITS
        step_ids[:] = model.find((code // unit).astype(np.int32))
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        code -= unit * start
        span = unit * width
        renorm_lanes = np.flatnonzero(span < NARROW)
        code[renorm_lanes] = code[renorm_lanes] << 32 | words[positions[renorm_lanes]]
        positions[renorm_lanes] += 1
        span[renorm_lanes] <<= 32
    return ids.T.ravel()[:num_ids]


def _at(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in bounds, and wrapping is twice as fast as bounds checking.
    return table.take(indices, axis=-1, mode="wrap")


def _lane_shape(num_ids: int) -> tuple[int, int]:
    return -(-num_ids // IDS_PER_LANE), min(num_ids, IDS_PER_LANE)
