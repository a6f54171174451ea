"""Latent semantic analysis of corpus passages (Deerwester et al., 1990).

Texts are stored as term IDs and padded to a multiple of the passage length. Each passage is an
L2-normalised TF-IDF vector. The space is spanned by the vocabulary of the query texts.
Out-of-vocabulary words cannot affect a dot product with a query, so they only contribute to the
passage's norm.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.functions.runs import mark_run_starts, enumerate_runs, counts_to_offsets
from curbline.llm.stages import sum_over_partitions
from curbline.llm.texts import Texts

# Passages are two tiles long and are searched with a stride of one tile.
TILE_WORDS = 16
PASSAGE_WORDS = 2 * TILE_WORDS

TERM_DTYPE = np.dtype(np.int32)
UNKNOWN, PADDING = 0, -1

_OVERSAMPLING = 8
# Components far weaker than the first are mostly noise, so limit how much they are scaled up.
_MIN_SCALE = 0.1
_ROW_BATCH_SIZE = 128
_PASSAGE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Tiles:
    """Texts as rows of `TILE_WORDS` terms; text `i` spans rows `offsets[i]` to `offsets[i + 1]`."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, counts: np.ndarray) -> "Tiles":
        """Build padded tiles from a flat array of term IDs and the term count of each text."""
        offsets = counts_to_offsets(-(-counts // PASSAGE_WORDS) * PASSAGE_WORDS)
        text_idx, position = enumerate_runs(counts)
        padded = np.full(offsets[-1], PADDING, TERM_DTYPE)
        padded[offsets[text_idx] + position] = terms
        return cls(padded.reshape(-1, TILE_WORDS), offsets // TILE_WORDS)

    @classmethod
    def unpacked(cls, packed: Texts) -> "Tiles":
        terms = packed.data.view(TERM_DTYPE).reshape(-1, TILE_WORDS)
        return cls(terms, packed.offsets // (TILE_WORDS * TERM_DTYPE.itemsize))

    def packed(self) -> pa.Array:
        texts = (
            self.terms[start:end].tobytes() for start, end in pairwise(self.offsets)
        )
        return pa.array(texts, pa.binary())

    def text(self, index: int) -> np.ndarray:
        return self.terms[self.offsets[index] : self.offsets[index + 1]].ravel()

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first tile of each overlapping passage that adds new words."""
        text_idx, position = enumerate_runs((np.diff(self.offsets) - 1).clip(0))
        tile_idx = self.offsets[text_idx] + position
        adds_words = (position == 0) | (self.terms[tile_idx + 1, 0] != PADDING)
        return text_idx[adds_words], tile_idx[adds_words]

    def passage_terms(self, first_tiles: np.ndarray) -> np.ndarray:
        return np.hstack([self.terms[first_tiles], self.terms[first_tiles + 1]])


class Passages(NamedTuple):
    """Each passage's text index, word offset, terms, norm (`length`) and latent `coordinates`."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    length: np.ndarray
    coordinates: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """Each term's IDF weight and its weighted projection onto the top right singular vectors.

    Coordinates are divided by their singular values, so that the few components dominated by
    frequent words do not make all passages look similar.
    """

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        queries: Tiles,
        vocab_size: int,
        rank: int,
        passes: int = 1,
    ) -> "LatentSpace":
        """Fit a randomised SVD to the passages of `corpus` (packed in `tiles`) and `queries`.

        Both inputs get equal total weight; otherwise the corpus would dominate the few queries.
        Each pass multiplies a thin matrix by the Gram matrix of all passages, partition by
        partition. The singular vectors come from the Nystrom approximation of the last product
        (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011, section 5.4).
        """
        packed = corpus.select("tiles")
        size = vocab_size + 1
        counts = sum_over_partitions(
            packed, partial(_passage_frequencies, size), (size,)
        )
        num_passages = counts[PADDING]
        idf = np.log((num_passages + 2) / (counts + 1)).astype(np.float32)
        idf[UNKNOWN], idf[PADDING] = np.median(idf[1:PADDING]), 0

        query_terms = queries.passage_terms(queries.passages()[1])
        product = np.random.default_rng(0).normal(
            size=(size, min(rank + _OVERSAMPLING, size))
        )
        for _ in range(passes):
            basis, _ = np.linalg.qr(product)
            product = sum_over_partitions(
                packed, partial(_partition_gram_product, idf, basis), basis.shape
            )
            product = product / max(num_passages, 1) + _gram_product(
                query_terms, idf, basis
            ) / len(query_terms)

        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        significant = eigenvalues > 1e-5 * eigenvalues.max()
        factor = (
            product @ eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
        )
        singular_vectors, singular_values, _ = np.linalg.svd(
            factor, full_matrices=False
        )
        scales = np.maximum(singular_values, _MIN_SCALE * singular_values[0])
        return cls(idf, _apply_idf_weights(idf, (singular_vectors / scales)[:, :rank]))

    def embed(self, tiles: Tiles) -> Passages:
        text_idx, tile_idx = tiles.passages()
        terms = tiles.passage_terms(tile_idx)
        sums = _sum_term_vectors(self.term_vectors, tiles.terms)
        norms = np.sqrt(_squared_lengths(terms, self.idf))
        coordinates = (sums[tile_idx] + sums[tile_idx + 1]) / norms[:, None]
        return Passages(
            text_idx,
            (tile_idx - tiles.offsets[text_idx]) * TILE_WORDS,
            terms,
            norms,
            coordinates,
        )

    def exact_cosines(
        self, a: Passages, i: np.ndarray, b: Passages, j: np.ndarray
    ) -> np.ndarray:
        """Return the full-space cosine similarities of passages `i` of `a` and `j` of `b`.

        `b` must not contain out-of-vocabulary words.
        """
        query_terms = b.terms[j].T.copy()
        occurrences = np.zeros(query_terms.shape, np.uint8)
        for terms in a.terms[i].T.copy():
            occurrences += (query_terms == terms).view(np.uint8)
        return (occurrences * self.idf[query_terms] ** 2).sum(axis=0) / (
            a.length[i] * b.length[j]
        )


def _iter_disjoint_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        passages = Tiles.unpacked(Texts.of(batch["tiles"])).terms.reshape(
            -1, PASSAGE_WORDS
        )
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            yield passages[start : start + _PASSAGE_BATCH_SIZE]


def _passage_frequencies(size: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Count the passages containing each term. Index `PADDING` holds the total passage count."""
    counts = np.zeros(size)
    for passages in _iter_disjoint_passages(batches):
        terms = np.sort(passages, axis=1).ravel()
        is_run_start = mark_run_starts(terms)
        is_run_start[::PASSAGE_WORDS] = True
        counts += np.bincount(terms[is_run_start & (terms != PADDING)], minlength=size)
        counts[PADDING] += len(passages)
    return counts


def _partition_gram_product(
    idf: np.ndarray, matrix: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    products = (
        _gram_product(passages, idf, matrix)
        for passages in _iter_disjoint_passages(batches)
    )
    return sum(products, np.zeros(matrix.shape))


def _gram_product(
    passages: np.ndarray, idf: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ matrix`, where the rows of `A` are the passages' unit vectors."""
    projected = _sum_term_vectors(_apply_idf_weights(idf, matrix), passages)
    projected /= _squared_lengths(passages, idf)[:, None]
    known_idx = np.flatnonzero(passages > UNKNOWN)
    terms = passages.ravel()[known_idx].astype(np.min_scalar_type(len(idf)))
    rows = known_idx[np.argsort(terms, kind="stable")] // PASSAGE_WORDS
    product = np.zeros(matrix.shape, np.float32)
    for term, (start, end) in enumerate(
        pairwise(counts_to_offsets(np.bincount(terms)).tolist())
    ):
        if start < end:
            product[term] = projected.take(rows[start:end], axis=0).sum(axis=0)
    return _apply_idf_weights(idf, product)


def _apply_idf_weights(idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    weighted = (idf[:, None] * matrix).astype(np.float32)
    weighted[UNKNOWN] = 0
    return weighted


def _sum_term_vectors(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of `terms`, in small batches that fit in the CPU cache."""
    sums = np.empty((len(terms), vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        vectors.take(terms[rows].T, axis=0).sum(axis=0, out=sums[rows])
    return sums


def _squared_lengths(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each passage's squared TF-IDF norm, treating every unknown word as a distinct term."""
    terms = np.sort(passages, axis=1).ravel()
    run_starts = mark_run_starts(terms) | (terms == UNKNOWN)
    run_starts[::PASSAGE_WORDS] = True
    run_starts = np.flatnonzero(run_starts)
    weights = (
        np.diff(run_starts, append=len(terms)).astype(np.float32)
        * idf[terms[run_starts]]
    )
    return np.bincount(run_starts // PASSAGE_WORDS, weights**2, len(passages)).astype(
        np.float32
    )
