"""Utilities for tokenizing and hashing batches of texts stored as flat arrays."""

import functools
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Odd multipliers for two independent rolling hashes.
_ROLLING_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.offsets, self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return rows of bytes as an Arrow binary array, without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each flat position."""
    return np.searchsorted(offsets, positions, "right") - 1


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_indices = concat_ranges(1, n_extra_blocks)
    block_starts = np.repeat(starts[long_spans], n_extra_blocks) + 8 * block_indices
    blocks = (
        block_view[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_extra_blocks) - block_starts, 8)
        ]
    )
    block_hashes = mix64(mix64(blocks) + block_indices.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, variant: int = 0
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each window of hashes. The cost is independent of width."""
    base = _ROLLING_HASH_BASES[variant]
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the flat start position of every window of ``width`` items that fits in one row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def encode_utf8_lines(texts: pa.Array) -> RaggedArray:
    """Return each text as newline-terminated UTF-8 bytes. Null is treated as empty."""
    lines = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(lines) + 1).astype(np.int64)
    return RaggedArray(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to strings. Null is treated as empty, and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def to_code_points(strings: list[str]) -> RaggedArray:
    values = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        values, lengths_to_offsets(np.fromiter(map(len, strings), np.int64))
    )


@functools.cache
def unicode_categories() -> np.ndarray:
    """Return a lookup table from code point to Unicode general category, such as ``b"Lu"``."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(map(unicodedata.category, characters), "S2")


@functools.cache
def unicode_lower_case() -> np.ndarray:
    """Return a lookup table from code point to its lowercase form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(np.isin(unicode_categories(), [b"Lu", b"Lt"]))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


class Words:
    """A batch of texts split into words on ASCII whitespace (space and U+0009 to U+000D).

    The words of text ``i`` occupy the flat positions ``offsets[i]:offsets[i + 1]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, *, lower: bool = False):
        data, line_offsets = encode_utf8_lines(texts)
        if lower:
            data = data + (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
        self._data = data
        self._starts, self._ends = find_true_runs((data != ord(" ")) & (data - 9 > 4))
        self.offsets = np.searchsorted(self._starts, line_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self._data, self._starts, self._ends)

    def to_arrow(self) -> pa.BinaryArray:
        boundaries = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        words_and_separators = RaggedArray(self._data, boundaries).to_binary()
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def joined(self, mask: np.ndarray | None = None) -> pa.StringArray:
        """Join each text's words with single spaces, optionally filtering them by ``mask``."""
        words, offsets = self.to_arrow(), self.offsets
        if mask is not None:
            words = words.filter(pa.array(mask))
            offsets = lengths_to_offsets(mask)[offsets]
        return pc.binary_join(to_list_array(offsets, words), b" ").view(pa.string())
