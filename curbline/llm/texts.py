"""Flat NumPy representations of a task's texts, for vectorised tokenisation and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from curbline.functions.runs import enumerate_runs, counts_to_offsets

_CHUNK_BYTES = 1 << 18
_CHUNK_ROWS = 4096


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase ASCII letters, digits and all non-ASCII bytes."""
    return (
        ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
        | (data >= 0x80)
    )


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous buffer: text `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from the UTF-8 bytes of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def portions(self) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, chunk) pairs small enough to process at once, never splitting a text."""
        start = 0
        while start < len(self):
            limit_idx = np.searchsorted(
                self.offsets, self.offsets[start] + _CHUNK_BYTES, "right"
            )
            end = min(max(int(limit_idx) - 1, start + 1), start + _CHUNK_ROWS)
            offsets = self.offsets[start : end + 1]
            chunk = Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            yield slice(start, end), chunk
            start = end

    def ascii_lower(self) -> "Texts":
        is_upper = (self.data >= 0x41) & (self.data <= 0x5A)
        return replace(self, data=self.data | (is_upper.view(np.uint8) << 5))

    def words(self, is_word_byte=not_white_space) -> "Words":
        """Tokenise each text into maximal runs of bytes that satisfy `is_word_byte`."""
        word_mask = is_word_byte(self.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts as a binary column with the given ranges of `data` removed.

        The ranges must be sorted, disjoint and non-empty.
        """
        boundaries = np.r_[0, np.column_stack([starts, ends]).ravel(), len(self.data)]
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        offsets = (
            self.offsets
            - counts_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[keep_mask])]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. Text `i` has the words indexed `offsets[i]` to `offsets[i + 1] - 1`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            block = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
            return mix64(block + remaining * np.uint64(0x9E3779B97F4A7C15))

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, block_idx = enumerate_runs((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_block(self.starts[word_idx] + offset, lengths[word_idx] - offset),
        )
        return hashes


@dataclass(frozen=True)
class Vocabulary:
    """Maps a fixed set of word hashes to ids starting at 1. Out-of-vocabulary words map to 0."""

    hashes: np.ndarray
    first_in_slot: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Vocabulary":
        unique_hashes = np.unique(hashes)
        bits = len(unique_hashes).bit_length() + 3
        slots = np.arange(1 << bits, dtype=np.uint64) << (64 - bits)
        with_sentinel = np.append(unique_hashes, np.uint64(2**64 - 1))
        return cls(
            with_sentinel,
            np.searchsorted(unique_hashes, slots).astype(np.int32),
            64 - bits,
        )

    def __len__(self) -> int:
        """Return the number of ids, including the out-of-vocabulary id 0."""
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        positions = self.first_in_slot[(hashes >> self.shift).view(np.int64)]
        pending = np.flatnonzero(self.hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < hashes[pending]]
        return (positions + 1) % len(self) * (self.hashes[positions] == hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, width: int, base: int) -> np.ndarray:
    """Return the Rabin-Karp hash, modulo 2**64, of each window of `width` symbols.

    `base` must be odd. Each hash is the difference of two prefix sums, rescaled to start at
    exponent one, so the cost does not depend on the width.
    """
    num_windows = len(symbols) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=prefix_sums[1:])
    inverse_powers = powers[num_windows - 1 :: -1] * np.uint64(
        pow(base, -num_windows, 2**64)
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
