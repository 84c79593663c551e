"""A range coder for token ids, driven by an adaptive mixture of order-0, order-1 and order-2 predictions.

The ids of a block are split into lanes that are coded in lockstep, so each step is a few vectorised operations over one
id per lane. The lanes share one model, which starts empty and is updated after each step. Only integer arithmetic is
used, so the encoded data is portable across machines.

The output is a deflated bitmap of the ids that occur, followed by the 32-bit words of all lanes in the order the
decoder reads them. A *symbol* is the index of an id among those that occur.
"""

import zlib

import numpy as np

from vadose.llm.batches import GOLDEN_GAMMA, mix64

ID_BITS = 20
# Deliberately not a power of two, which would map all the ids of one step to the same few cache lines.
_IDS_PER_LANE = 496
# A probability has 30 bits: it is the product of a mixture weight and an order-0 probability.
_WEIGHT_BITS, _BASE_BITS = 8, 22
_PRECISION = _WEIGHT_BITS + _BASE_BITS
_WORD = np.dtype("<u4")
_WORD_LIMIT = 1 << 32

# A context entry is packed into one integer. From the low bits up: predicted symbol, confidence, context hash check.
_SYMBOL_MASK = (1 << ID_BITS) - 1
_FULL_TRUST = 7
_CHECK_MASK = -1 << ID_BITS + 3
# A mixer state combines the confidence of both contexts and whether their predictions agree.
_STATES = 2 * (_FULL_TRUST + 1) ** 2
_STEPS_BETWEEN_ESTIMATES = 64


class _ContextMixingModel:
    """Predicts the next symbol of every lane.

    Order 2 and order 1 each predict the symbol that has usually followed the lane's last two symbols or last symbol.
    Order 0 is a distribution over all symbols. Each of the three is weighted by how often it was the first to be
    correct when the contexts had the same confidence and agreement.
    """

    def __init__(self, num_symbols: int, steps: int, num_lanes: int):
        self._slot_count = 1 << max((steps * num_lanes).bit_length() - 2, 12)
        # Hash slots for the order-2 contexts, followed by one order-1 slot per symbol.
        self._memory = np.zeros(self._slot_count + num_symbols, np.int32)
        self._hash_of = mix64(
            np.arange(num_symbols, dtype=np.uint64) + GOLDEN_GAMMA
        ).astype(np.int32)
        self._last_hash = np.zeros(num_lanes, np.int32)
        self._checks = np.zeros(num_lanes, np.int32)
        self._slots = np.repeat([[0], [self._slot_count]], num_lanes, axis=1)
        self._right = np.ones((3, _STATES), np.int64)
        self._unguessed = np.zeros(num_symbols + 1, np.int64)
        # A small alphabet needs fewer bits, which keeps the inverse CDF lookup table small.
        self._spare_bits = max(_BASE_BITS - num_symbols.bit_length() - 4, 0)
        self._step = 0

    def predict(self) -> None:
        if self._step % _STEPS_BETWEEN_ESTIMATES == 0 or self._step.bit_count() == 1:
            self._estimate()
        entries = self._memory.take(self._slots)
        entries[0] *= entries[0] & _CHECK_MASK == self._checks
        self._guesses, self._trust = (
            entries & _SYMBOL_MASK,
            entries >> ID_BITS & _FULL_TRUST,
        )
        self._state = (
            self._trust[0] << 4
            | self._trust[1] << 1
            | (self._guesses[0] == self._guesses[1])
        )
        weights = self._weights.take(self._state, axis=1)
        self._spikes, self._base_weight = (
            weights[:2] << _BASE_BITS,
            weights[2] << self._spare_bits,
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative probability below each symbol and the probability of the symbol itself."""
        probability = self._base_weight * self._base.take(symbols) + np.add(
            *(self._spikes * (self._guesses == symbols))
        )
        return self._mass_below(symbols).astype(np.uint64), probability.astype(
            np.uint64
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each target.

        This is the lowest predicted symbol whose interval ends above the target, or the order-0 match if that is lower.
        """
        if self._symbol_at is None:
            alphabet = np.arange(
                len(self._base), dtype=np.min_scalar_type(-len(self._base))
            )
            self._symbol_at = np.repeat(alphabet, self._base)
        is_below_target = self._mass_below(self._guesses + 1) <= targets
        base_targets = (
            targets - np.add(*(self._spikes * is_below_target))
        ) // self._base_weight
        lowest_prediction = np.minimum(
            *(self._guesses | is_below_target * np.int32(1 << ID_BITS))
        )
        return np.minimum(
            self._symbol_at.take(base_targets, mode="clip"), lowest_prediction
        )

    def learn(self, symbols: np.ndarray) -> None:
        is_miss = (self._guesses != symbols).astype(np.int32)
        both_missed = is_miss[0] & is_miss[1]
        outcomes = (is_miss[0] + both_missed) * _STATES + self._state
        self._right += np.bincount(outcomes, minlength=self._right.size).reshape(
            self._right.shape
        )
        np.add.at(self._unguessed, ((symbols + 1) * both_missed).astype(np.intp), 1)

        # Confidence rises on a hit and falls on a miss. A prediction is replaced once its confidence drops below 1.
        confidence = np.minimum(self._trust + 1 - 2 * is_miss, _FULL_TRUST)
        entries = (
            self._guesses ^ (self._guesses ^ symbols) * (confidence < 1)
            | np.maximum(confidence, 1) << ID_BITS
        )
        entries[0] |= self._checks
        # When several lanes write to the same slot, the last write wins.
        self._memory.put(self._slots, entries)

        hashes = self._hash_of.take(symbols)
        context_hashes = 3 * self._last_hash ^ hashes
        self._slots[0], self._slots[1] = (
            context_hashes & self._slot_count - 1,
            symbols + self._slot_count,
        )
        self._last_hash, self._checks, self._step = (
            hashes,
            context_hashes & _CHECK_MASK,
            self._step + 1,
        )

    def _mass_below(self, symbols: np.ndarray) -> np.ndarray:
        order2_mass, order1_mass = (
            mass * (predicted < symbols)
            for mass, predicted in zip(self._spikes, self._guesses)
        )
        return self._base_weight * self._below.take(symbols) + order1_mass + order2_mass

    def _estimate(self) -> None:
        self._weights = _quantise_frequencies(self._right, _WEIGHT_BITS)
        self._base = _quantise_frequencies(
            2 * self._unguessed[1:] + 1, _BASE_BITS - self._spare_bits
        )
        self._below = np.cumsum(np.append(0, self._base), dtype=np.int32)
        self._symbol_at = None


def _quantise_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each column of counts to integer frequencies that are at least 1 and sum to at most 2^bits."""
    return (1 + counts * ((1 << bits) - len(counts)) // counts.sum(0)).astype(np.int32)


def _lane_layout(count: int) -> tuple[int, int]:
    """Return the number of steps and lanes needed for ``count`` ids."""
    num_lanes = -(-count // _IDS_PER_LANE)
    return -(-count // num_lanes), num_lanes


def compress_ids(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids."""
    if not 0 <= ids.min() <= ids.max() < 1 << ID_BITS:
        raise ValueError(
            f"Token ids must not be negative, and have at most {ID_BITS} bits."
        )
    (steps, num_lanes), id_bitmap = _lane_layout(len(ids)), np.zeros(
        ids.max() + 1, bool
    )
    id_bitmap[ids] = True
    # An exact bitmap only saves space when ids repeat, so set every bit if most ids are distinct.
    id_bitmap |= 2 * id_bitmap.sum() > len(ids)
    id_to_symbol = np.cumsum(id_bitmap, dtype=np.int32) - 1
    model = _ContextMixingModel(int(id_bitmap.sum()), steps, num_lanes)
    output = _WordBuffer(len(ids), num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(num_lanes, bool)
    for step_ids in (
        np.pad(ids, (0, steps * num_lanes - len(ids)), "edge")
        .reshape(num_lanes, steps)
        .T
    ):
        symbols = id_to_symbol.take(step_ids)
        scale = width >> _PRECISION
        model.predict()
        cumulative, probability = model.interval(symbols)
        model.learn(symbols)
        new_low = low + scale * cumulative
        low, width, carry = new_low, scale * probability, carry | (new_low < low)
        renorm_lanes = np.flatnonzero(width < _WORD_LIMIT)
        output.send(renorm_lanes, low, carry)
        width[renorm_lanes] <<= 32
    return zlib.compress(np.packbits(id_bitmap)) + output.finish(low, carry)


class _WordBuffer:
    """The encoder's output buffer. The decoder reads two words ahead per lane, so each lane reserves two positions."""

    def __init__(self, count: int, num_lanes: int):
        self._words = np.zeros(count + 6 * num_lanes + _IDS_PER_LANE, _WORD)
        self._previous = [np.arange(num_lanes)] * 2
        self._next = np.arange(num_lanes)
        self._after_next = np.arange(num_lanes, 2 * num_lanes)
        self._used = 2 * num_lanes
        self._carried = []

    def send(self, lanes: np.ndarray, low: np.ndarray, carry: np.ndarray) -> None:
        """Emit the high word and record the carry of the given lanes, updating ``low`` and ``carry`` in place."""
        positions = self._next[lanes]
        reserved = self._after_next[lanes]
        lane_low = low[lanes]
        self._words[positions], low[lanes] = lane_low >> 32, lane_low << 32
        self._carried.append(positions[carry[lanes]])
        carry[lanes] = False
        self._next[lanes], self._after_next[lanes] = reserved, np.arange(
            self._used, self._used + len(lanes)
        )
        self._previous.append(reserved)
        self._used += len(lanes)

    def finish(self, low: np.ndarray, carry: np.ndarray) -> bytes:
        """Fill the reserved positions, propagate each carry to the previous word in its lane, and return the bytes."""
        num_words = self._used
        for _ in range(2):
            self.send(np.arange(len(low)), low, carry)
        previous = np.concatenate(self._previous)
        carry_positions = np.concatenate(self._carried)
        while len(carry_positions):
            carry_positions = previous[carry_positions]
            self._words[carry_positions] += 1
            carry_positions = carry_positions[self._words[carry_positions] == 0]
        return self._words[:num_words].tobytes()


def decompress_ids(payload: bytes, count: int) -> np.ndarray:
    """Decode ``count`` token ids from the output of ``compress_ids``."""
    (steps, num_lanes), inflater = _lane_layout(count), zlib.decompressobj()
    symbol_to_id = np.flatnonzero(
        np.unpackbits(np.frombuffer(inflater.decompress(payload), np.uint8))
    ).astype(np.uint32)
    model = _ContextMixingModel(len(symbol_to_id), steps, num_lanes)
    words = np.frombuffer(inflater.unused_data, _WORD)
    code_value = (
        words[:num_lanes].astype(np.uint64) << 32 | words[num_lanes : 2 * num_lanes]
    )
    words_read = 2 * num_lanes
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    ids_by_lane = np.empty((num_lanes, steps), np.uint32)
    for step in range(steps):
        model.predict()
        scale = width >> _PRECISION
        symbols = model.find((code_value // scale).astype(np.int32))
        cumulative, probability = model.interval(symbols)
        model.learn(symbols)
        ids_by_lane[:, step], code_value, width = (
            symbol_to_id.take(symbols),
            code_value - scale * cumulative,
            scale * probability,
        )
        renorm_lanes = np.flatnonzero(width < _WORD_LIMIT)
        code_value[renorm_lanes] = (
            code_value[renorm_lanes] << 32
            | words[words_read : words_read + len(renorm_lanes)]
        )
        width[renorm_lanes] <<= 32
        words_read += len(renorm_lanes)
    return ids_by_lane.reshape(-1)[:count]
