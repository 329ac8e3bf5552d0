"""Pre-tokenisation and caching: split text at safe token boundaries and tokenise each distinct piece only once.

A piece is a word with its leading whitespace. Pieces repeat so often in natural text that a task tokenises about a
tenth of them and reads the rest from the cache. Splitting also lets text of any length be processed in small batches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgemart.llm.tasks import batches_by_bytes

_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 4096

# The second-to-last UTF-8 bytes of all non-ASCII whitespace, and of SentencePiece's space marker U+2581.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2)

_PieceFunction = Callable[[list[str]], list | pa.Array]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_into_pieces(
    texts: pa.Array, separators: bytes, marks: bytes = b""
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each separator that follows a non-whitespace character. ``texts`` must not contain nulls.

    Also split before any of ``marks`` that follows an ASCII letter, so a word yields the same piece with or without it.

    Returns the pieces, as a zero-copy view of the texts, and their bounds: text ``i`` consists of
    ``pieces[bounds[i] : bounds[i + 1]]``. An empty text has no pieces.
    """
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_boundary[:-1] |= data == separator
    is_boundary[1:] &= data > 0x20
    for byte in _WIDE_SPACE_BYTES:
        is_boundary[2:] &= data[:-1] != byte
    if marks:
        is_letter = (data[:-1] | 0x20) - ord("a") < 26
        for mark in marks:
            is_boundary[1:-1] |= is_letter & (data[1:] == mark)
    is_boundary[offsets] = True

    piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(piece_offsets, offsets)


class PieceCache:
    """A size-bounded, Arrow-backed cache for the results of an expensive per-piece function."""

    def __init__(
        self,
        compute: _PieceFunction,
        kind: pa.DataType,
        cache_bytes: int = _CACHE_BYTES,
    ):
        self._compute = compute
        self._memo_bytes = cache_bytes
        self._pieces = pa.array([""])
        self._values = pa.array(compute([""]), kind)
        # Piece hashes in ascending order, and the cache index of the piece for each hash.
        self._hashes = np.array([hash("")])
        self._places = np.zeros(1, np.int32)

    def values_of(self, pieces: pa.StringArray, batch_bytes: int) -> pa.Array:
        """Return one value per piece. Each batch's cache misses are computed in sorted order, one chunk at a time."""
        return pa.concat_arrays(
            [
                self._values[:0],
                *map(self._look_up, batches_by_bytes(pieces, batch_bytes)),
            ]
        )

    def _look_up(self, pieces: pa.StringArray) -> pa.Array:
        if self._pieces.nbytes + self._values.nbytes > self._memo_bytes:
            self._forget_newer_half()
        encoded = pc.dictionary_encode(pieces)
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, distinct_pieces), np.int64, len(distinct_pieces))
        hash_order = np.argsort(hashes)
        cache_idx = np.empty(len(distinct_pieces), np.int32)
        insertion_points = np.searchsorted(self._hashes, hashes[hash_order])
        cache_idx[hash_order] = self._places.take(insertion_points, mode="clip")

        is_miss = pc.not_equal(
            self._pieces.take(cache_idx), encoded.dictionary
        ).to_numpy(zero_copy_only=False)[hash_order]
        misses = hash_order[is_miss]
        sorted_misses = misses[pc.sort_indices(encoded.dictionary.take(misses))]
        chunks = np.split(
            distinct_pieces[sorted_misses],
            range(_PIECES_PER_CALL, len(sorted_misses), _PIECES_PER_CALL),
        )
        values = [
            pa.array(self._compute(chunk.tolist()), self._values.type)
            for chunk in chunks
        ]
        cache_idx[sorted_misses] = len(self._pieces) + np.arange(len(sorted_misses))
        self._hashes = np.insert(
            self._hashes, insertion_points[is_miss], hashes[misses]
        )
        self._places = np.insert(
            self._places, insertion_points[is_miss], cache_idx[misses]
        )
        self._pieces = pa.concat_arrays(
            [self._pieces, encoded.dictionary.take(sorted_misses)]
        )
        self._values = pa.concat_arrays([self._values, *values])
        return self._values.take(cache_idx).take(encoded.indices)

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache. Frequent pieces tend to appear first, so older entries get more hits."""
        n_retained = (len(self._pieces) + 1) // 2
        self._pieces, self._values = (
            self._pieces[:n_retained],
            self._values[:n_retained],
        )
        self._hashes, self._places = (
            self._hashes[self._places < n_retained],
            self._places[self._places < n_retained],
        )


class PiecewiseEncoder:
    """Encodes full texts as token ids, given a function that encodes a list of pieces."""

    def __init__(
        self,
        encode_pieces: _PieceFunction,
        separators: bytes,
        cache_bytes: int = _CACHE_BYTES,
        marks: bytes = b"",
    ):
        self._memo = PieceCache(encode_pieces, pa.list_(pa.int32()), cache_bytes)
        self._separators, self._marks = separators, marks

    def encode(self, texts: pa.Array, batch_bytes: int) -> pa.ListArray:
        """Return the token ids for each text."""
        pieces, bounds = split_into_pieces(texts, self._separators, self._marks)
        ids = self._memo.values_of(pieces, batch_bytes)
        return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids into a byte string of little-endian 32-bit integers."""
    offsets = pc.multiply_checked(ids.offsets, pa.scalar(4, pa.int32())).to_numpy()
    data = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack the output of ``pack_ids`` into lists of token ids. Nulls become empty lists."""
    return pa.array(
        [np.frombuffer(ids or b"", "<i4") for ids in packed.to_pylist()],
        pa.list_(pa.int32()),
    )
