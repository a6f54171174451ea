"""Task-local vectorization of texts into sparse vectors of hashed character n-grams."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from curbline.functions.runs import mark_run_starts, counts_to_offsets
from curbline.llm.texts import Texts

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_ENTRY_BATCH_SIZE = 1 << 22
_CHUNK_BYTES = 1 << 18

NUM_FEATURES = 1 << _FEATURE_BITS


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR layout.

    Row `i`'s `features` and `weights` start at `offsets[i]`, and `letters[i]` is its letter count.
    """

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    letters: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence["Vectors"]) -> "Vectors":
        """Concatenate the rows of all parts, dropping rows with no letters."""
        fields = [(np.diff(p.offsets), p.features, p.weights, p.letters) for p in parts]
        sizes, features, weights, letters = map(
            np.concatenate, zip(*fields, strict=True)
        )
        return cls(
            counts_to_offsets(sizes[letters > 0]),
            features,
            weights,
            letters[letters > 0],
        )

    def __len__(self) -> int:
        return len(self.letters)

    def dense(self, row: int) -> np.ndarray:
        span = slice(self.offsets[row], self.offsets[row + 1])
        return np.bincount(
            self.features[span], self.weights[span], NUM_FEATURES
        ).astype(np.float32)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        products = np.zeros((len(self), matrix.shape[1]))
        batch_size = _ENTRY_BATCH_SIZE // matrix.shape[1]
        for row, (start, end) in enumerate(pairwise(self.offsets.tolist())):
            for offset in range(start, end, batch_size):
                batch = slice(offset, min(offset + batch_size, end))
                products[row] += self.weights[batch] @ matrix.take(
                    self.features[batch], axis=0
                )
        return products

    def totals(self, group_ids: np.ndarray) -> np.ndarray:
        """Sum the vectors by group, returning one dense row per group."""
        flat_indices = (
            np.repeat(group_ids * NUM_FEATURES, np.diff(self.offsets)) + self.features
        )
        sums = np.bincount(
            flat_indices, self.weights, (group_ids.max() + 1) * NUM_FEATURES
        )
        return sums.reshape(-1, NUM_FEATURES).astype(np.float32)


def ngram_counts(texts: Texts) -> Vectors:
    """Count the n-grams of each text in a batch from `Texts.portions`.

    Counting is case-insensitive, and any run of characters other than letters and combining marks
    is one word boundary. A very long text, which forms its own batch, is processed in chunks, and
    each chunk boundary acts as a word boundary.
    """
    if len(texts) > 1 or len(texts.data) <= _CHUNK_BYTES:
        return _count_ngrams(texts)
    counts = np.zeros(NUM_FEATURES, np.float32)
    letters = 0
    for offset in range(0, len(texts.data), _CHUNK_BYTES):
        chunk = texts.data[offset : offset + _CHUNK_BYTES]
        chunk_counts = _count_ngrams(Texts(chunk, counts_to_offsets([len(chunk)])))
        counts = counts + chunk_counts.dense(0)
        letters = letters + chunk_counts.letters
    features = np.flatnonzero(counts)
    return Vectors(
        counts_to_offsets([len(features)]), features, counts[features], letters
    )


def _count_ngrams(texts: Texts) -> Vectors:
    symbols, offsets = _normalize_code_points(texts)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    prefixes = np.repeat(row_keys[:-1], np.diff(offsets))
    hashes = np.zeros_like(symbols)
    keys = []
    for shift in range(min(_MAX_NGRAM_LENGTH, len(symbols))):
        hashes = (hashes[: len(symbols) - shift] + symbols[shift:] + 1) * np.uint32(
            0x9E3779B1
        )
        keys.append(prefixes[: len(hashes)] | (hashes >> (32 - _FEATURE_BITS)))
        keys[-1][prefixes[: len(hashes)] != prefixes[shift:]] = row_keys[-1]
    keys = np.concatenate([row_keys[-1:], *keys])
    keys.sort()

    run_starts = np.flatnonzero(mark_run_starts(keys))
    distinct = keys[run_starts[:-1]]
    counts = np.diff(run_starts).astype(np.float32)
    breaks = np.diff(np.searchsorted(np.flatnonzero(symbols == 0), offsets))
    features = (distinct % NUM_FEATURES).astype(np.int32)
    return Vectors(
        np.searchsorted(distinct, row_keys), features, counts, np.diff(offsets) - breaks
    )


def _normalize_code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with words delimited by 0, and each text's offset into them."""
    decoded = (text.decode(errors="replace") for text in texts)
    padded = [f" {text} " if any(map(str.isalpha, text)) else "" for text in decoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup).tolist():
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_word_char else 0

    symbols = lookup.take(code_points)
    offsets = counts_to_offsets([len(text) for text in padded])
    keep = np.append(symbols > 0, False)
    keep[1:] |= keep[:-1]
    keep[offsets] = True
    keep = np.flatnonzero(keep[:-1])
    return symbols.take(keep), np.searchsorted(keep, offsets)
