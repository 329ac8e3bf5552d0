"""Compress a block of token ids with an adaptive context-mixing range coder.

Three models predict each id: order 2 predicts the id that last followed the previous two ids, order 1 counts
all ids that have followed the previous id, and order 0 covers the whole alphabet. A mixer divides the coder's
range between them, using weights learned for each confidence level of the two higher orders. An id is coded
in the subrange of the highest order that predicts it. The models are reset for every block and updated only
from ids already coded, so a block stores no model and can be decoded independently.

Arithmetic coding is sequential. To vectorize it, a block is split into lanes: contiguous chunks, each with
its own coder state, that advance in lockstep and update the same models.

Block layout: the header, each lane's initial code value, the 32-bit words in the order the decoder reads
them, and a CRC-32 of all preceding bytes. Numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

# These limits keep every model's total count within the minimum share of the minimum range, 2 ** 24.
MAX_BLOCK_IDS = 1 << 21
MAX_ALPHABET = 1 << 21

_MAGIC = b"TRC1"
# Magic bytes, id count, alphabet size, lane count, and the CRC-32 of the uncompressed ids.
_HEADER = struct.Struct("<4sIIII")
_CHECKSUM = struct.Struct("<I")
_IDS_PER_LANE = 512

_FULL_RANGE = (1 << 63) - 1
_LEAST_RANGE = 1 << 31
_WORD_BITS = 32
_SHARE_BITS, _LEAST_SHARE = 12, 32
_ORDERS, _STREAKS, _TRUST_LEVELS = 3, 4, 8
_STEPS_PER_MIX = 4
_GUESS_BITS = 17


class CorruptBlockError(ValueError):
    """Raised when a block fails a checksum or is not in the expected format."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to ``MAX_BLOCK_IDS`` ids, each in the range ``[0, MAX_ALPHABET)``."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS or ids.min() < 0 or ids.max() >= MAX_ALPHABET:
        raise ValueError(
            f"a block holds 1 to {MAX_BLOCK_IDS} ids from 0 to {MAX_ALPHABET - 1}"
        )
    alphabet_size = int(ids.max()) + 1
    num_lanes = -(-len(ids) // _IDS_PER_LANE)
    model = _MixedModel(len(ids), alphabet_size, num_lanes)
    model.ids[:] = np.pad(ids, (0, model.ids.size - len(ids))).reshape(num_lanes, -1).T

    width = np.full(num_lanes, _FULL_RANGE)
    updates = []
    for steps in model.epochs():
        pair_index = _PairIndex(model.pairs)
        for step in steps:
            prediction, state = model.predict(step)
            is_known, pair_pos = pair_index.find(model.pair_keys(step))
            is_hit = prediction == model.ids[step]
            # Higher orders have larger entry indices.
            entry = np.maximum(
                np.maximum(model.ids[step], is_known * (pair_pos + alphabet_size)),
                is_hit * model.guess_entry,
            )
            share_idx = state + (is_known | is_hit) + is_hit
            start, count, total, _ = model.entries.take(entry, axis=0).T
            width >>= _SHARE_BITS
            unit = _range_per_count(width * model.shares.take(share_idx), total)
            offset = width * model.share_starts.take(share_idx) + unit * start
            width = unit * count
            renorm_lanes = np.flatnonzero(width < _LEAST_RANGE)
            width[renorm_lanes] <<= _WORD_BITS
            updates.append((offset, renorm_lanes))
            model.learn(step, share_idx)

    # Sum the offsets in reverse so that every carry is propagated before its word is written.
    code, words = np.zeros(num_lanes, np.int64), []
    for offset, renorm_lanes in reversed(updates):
        words.append(code[renorm_lanes].astype("<u4"))
        code[renorm_lanes] >>= _WORD_BITS
        code += offset
    header = _HEADER.pack(
        _MAGIC, len(ids), alphabet_size, num_lanes, zlib.crc32(ids.astype("<u4"))
    )
    body = b"".join([header, code.astype("<i8"), *reversed(words)])
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises ``CorruptBlockError`` if the bytes or the decoded ids fail their checksum."""
    body = block[: -_CHECKSUM.size]
    if not body.startswith(_MAGIC) or not block.endswith(
        _CHECKSUM.pack(zlib.crc32(body))
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, size, alphabet_size, num_lanes, checksum = _HEADER.unpack_from(body)
    code = np.frombuffer(body, "<i8", num_lanes, _HEADER.size).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + code.nbytes)

    model = _MixedModel(size, alphabet_size, num_lanes)
    width = np.full(num_lanes, _FULL_RANGE)
    for steps in model.epochs():
        entry_lookup = np.repeat(
            np.arange(len(model.entries), dtype=np.int32), model.entries[:, 1]
        )
        for step in steps:
            prediction, state = model.predict(step)
            width >>= _SHARE_BITS
            is_higher_order = code >= width * model.share_starts[1:].take(state)
            is_hit = code >= width * model.share_starts[2:].take(state)
            share_idx = state + is_higher_order + is_hit
            code -= width * model.share_starts.take(share_idx)
            table_idx = np.maximum(
                is_higher_order * (model.previous[step] + 1),
                is_hit * np.int32(alphabet_size + 1),
            )
            table_start, total = model.tables.take(table_idx, axis=0).T
            unit = _range_per_count(width * model.shares.take(share_idx), total)
            start, count, _, symbol = model.entries.take(
                entry_lookup.take(table_start + _floor_divide(code, unit)), axis=0
            ).T
            code -= unit * start
            width = unit * count
            renorm_lanes = np.flatnonzero(width < _LEAST_RANGE)
            width[renorm_lanes] <<= _WORD_BITS
            code[renorm_lanes] = (
                code[renorm_lanes] << _WORD_BITS | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
            model.ids[step] = symbol + is_hit * prediction
            model.learn(step, share_idx)

    ids = model.ids.T.ravel()[:size]
    if zlib.crc32(ids.astype("<u4")) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _range_per_count(ranges: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the range per count. Float division is much faster than integer division; the epsilon covers rounding."""
    return (ranges.astype(np.float64) / (totals + 2.0**-20)).astype(np.int64)


def _floor_divide(codes: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Compute ``codes // units`` exactly.

    With the epsilon, the float estimate is either exact or one too high, in which case it is corrected.
    """
    estimates = (
        codes.astype(np.float64) / units.astype(np.float64) + 2.0**-20
    ).astype(np.int64)
    return estimates + ((codes - estimates * units) >> 63)


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (
        keys.astype(np.uint32, copy=False) * np.uint32(0x9E3779B1) >> (32 - bits)
    ).astype(np.intp)


class _PairIndex:
    """Hash index over a sorted key array that falls back to binary search on collisions."""

    def __init__(self, pairs: np.ndarray):
        self._pairs = np.append(pairs, ~pairs.dtype.type(0))
        self._bits = len(pairs).bit_length() + 3
        slots = _slots(pairs, self._bits)
        positions = np.arange(len(pairs))
        self._places = np.zeros(1 << self._bits, np.int32)
        self._places[slots] = positions
        self._places[slots[self._places[slots] != positions]] = -1

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their positions, which are valid only where the mask is true."""
        positions = self._places.take(_slots(keys, self._bits))
        collisions = np.flatnonzero(positions < 0)
        positions[collisions] = self._pairs.searchsorted(keys[collisions])
        return self._pairs.take(positions) == keys, positions


class _MixedModel:
    """Adaptive model state, identical in the encoder and the decoder after each step.

    There is one frequency table for order 0, one per preceding id for order 1, and a single-entry table for
    the order-2 prediction, in that order. ``tables`` holds each table's cumulative count offset and total.
    ``entries`` holds each entry's start within its table, its count, its table's total, and its id, if any.
    """

    def __init__(self, size: int, alphabet_size: int, num_lanes: int):
        padded_ids = np.zeros((2 + -(-size // num_lanes), num_lanes), np.int32)
        self._before_previous = padded_ids[:-2]
        self.previous = padded_ids[1:-1]
        self.ids = padded_ids[2:]
        self._alphabet = alphabet_size
        # Per hashed id pair: the id that last followed it, with the consecutive hit count in the low two bits.
        self._guesses = np.zeros(1 << _GUESS_BITS, np.int32)
        self._uses = np.ones((_TRUST_LEVELS * _STREAKS, _ORDERS), np.int64)
        self._share_out()

    def epochs(self) -> Iterator[range]:
        """Yield step ranges of doubling length. Before each, rebuild the frequency tables from the ids coded so far."""
        start = 0
        while start < len(self.ids):
            self._recount(start)
            stop = min(max(1, 2 * start), len(self.ids))
            yield range(start, stop)
            start = stop

    def predict(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's order-2 prediction and the offset of its mixer state's three weights in ``shares``."""
        self._slots = _slots(
            self._before_previous[step] * 0x2545F491 + self.previous[step], _GUESS_BITS
        )
        packed = self._guesses.take(self._slots)
        self._guess, self._streak = packed >> 2, packed & 3
        return self._guess, (
            self._trust_states.take(self.previous[step]) + self._streak * _ORDERS
        ).astype(np.intp)

    def learn(self, step: int, share_indices: np.ndarray) -> None:
        """Update the model with the ids of the step just predicted and the order used to code each."""
        streak = (self._guess == self.ids[step]) * (
            self._streak + (self._streak < _STREAKS - 1)
        )
        self._guesses[self._slots] = self.ids[step] << 2 | streak
        self._uses += np.bincount(share_indices, minlength=self._uses.size).reshape(
            self._uses.shape
        )
        if step % _STEPS_PER_MIX == 0:
            self._share_out()

    def pair_keys(self, steps: int | slice) -> np.ndarray:
        """Pack each id and its predecessor into a single integer key."""
        keys = self.previous[steps].astype(
            np.uint32 if self._alphabet < 1 << 16 else np.uint64
        )
        keys *= self._alphabet
        keys += self.ids[steps].view(np.uint32)
        return keys

    def _recount(self, num_steps: int) -> None:
        alphabet_size = self._alphabet
        self.pairs, pair_counts = np.unique(
            self.pair_keys(slice(num_steps)), return_counts=True
        )
        contexts, successors = np.divmod(self.pairs.astype(np.int64), alphabet_size)
        # Order 0 codes only ids that are new in their context, so it counts distinct contexts, not occurrences.
        counts = np.concatenate(
            [4 * np.bincount(successors, minlength=alphabet_size) + 1, pair_counts, [1]]
        )
        symbols = np.concatenate([np.arange(alphabet_size), successors, [0]])
        self.guess_entry = np.int32(len(counts) - 1)

        table_sizes = np.concatenate(
            [[alphabet_size], np.bincount(contexts, minlength=alphabet_size), [1]]
        )
        cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
        bounds = cumulative_counts[np.concatenate([[0], np.cumsum(table_sizes)])]
        table_starts = bounds[:-1]
        totals = np.diff(bounds)
        self.tables = np.stack([table_starts, totals], axis=1, dtype=np.int32)
        starts = cumulative_counts[:-1] - np.repeat(table_starts, table_sizes)
        self.entries = np.stack(
            [starts, counts, np.repeat(totals, table_sizes), symbols],
            axis=1,
            dtype=np.int32,
        )

        # A context's confidence level is the bit length of its mean count per distinct successor.
        bit_lengths = np.frexp(totals[1:-1] / np.maximum(table_sizes[1:-1], 1))[1]
        self._trust_states = np.minimum(bit_lengths, _TRUST_LEVELS - 1) * (
            _STREAKS * _ORDERS
        )
        self._uses = self._uses // 4 + 1

    def _share_out(self) -> None:
        unreserved = (1 << _SHARE_BITS) - _ORDERS * _LEAST_SHARE
        shares = _LEAST_SHARE + self._uses * unreserved // self._uses.sum(
            axis=1, keepdims=True
        )
        self.shares, self.share_starts = (
            shares.ravel(),
            (shares.cumsum(axis=1) - shares).ravel(),
        )
