"""Substring deduplication using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.runs import enumerate_runs
from curbline.llm.corpus import Corpus
from curbline.llm.repeats import (
    HashedSpans,
    total_span_length,
    flatten_spans,
    spans_or_empty,
    find_repeated_spans,
)
from curbline.llm.stages import stage, total_text_bytes
from curbline.llm.texts import Texts, rolling_hashes, struct_column

# Arbitrary odd bases of the two rolling hashes.
_HASH_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_BYTES_PER_WORD = 6
_WINDOW_BATCH_SIZE = 1 << 17


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` consecutive words that duplicates one starting earlier.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a
    smaller id, or at a lower offset in the same document. All windows are evaluated against the
    original input, so the first occurrence of a passage is kept.

    Windows match if one hash maps them to the same bucket and a second, 64-bit hash is equal.
    Bucket size does not grow with the corpus, so neither does the false positive rate per window,
    which is about 1 in 10**13.

    Returns every input row with these columns:
        n_words, n_removed: The total word count and the number of words removed.
        removed_spans: The maximal removed intervals as zero-based word offsets, `end` exclusive.
        kept_text: The text without those words and their trailing whitespace; empty for null.

    Texts shorter than the window are unchanged. Rows with the same id and text are not deduplicated
    against each other, and get the same result. See `curbline.llm` for other edge cases.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = Corpus.of(docs)
    estimated_spans = total_text_bytes(docs) // _BYTES_PER_WORD
    spans_df = find_repeated_spans(
        corpus.select("text"), partial(_hash_windows, window), estimated_spans, True
    )
    remove_spans_udf = F.arrow_udf(_remove_word_spans, "n_words long, kept string")

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        removed_spans = spans_or_empty(annotation.spans)
        deduped = remove_spans_udf(F.col("text"), removed_spans)
        return {
            "n_words": deduped.n_words,
            "n_removed": total_span_length(removed_spans),
            "removed_spans": removed_spans,
            "kept_text": deduped.kept,
        }

    return corpus.annotate(stage(spans_df), build_output_columns)


def _hash_windows(width: int, texts: Texts) -> Iterator[HashedSpans]:
    words = texts.words()
    word_hashes = words.hashes()
    rows, starts = enumerate_runs(np.maximum(words.counts - width + 1, 0))
    for offset in range(0, len(rows), _WINDOW_BATCH_SIZE):
        row, start = (
            values[offset : offset + _WINDOW_BATCH_SIZE] for values in (rows, starts)
        )
        indices = words.offsets[row] + start
        batch = word_hashes[indices[0] : indices[-1] + width]
        hashes = (
            rolling_hashes(batch, width, base)[indices - indices[0]]
            for base in _HASH_BASES
        )
        yield HashedSpans(row, start, width, *hashes)


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for rows, texts in Texts.of(column).portions():
        words = texts.words()
        row, start, end = flatten_spans(spans[rows])
        word_starts = np.append(words.starts, len(texts.data))
        byte_ends = np.minimum(
            word_starts[words.offsets[row] + end], texts.offsets[row + 1]
        )
        deduped = texts.without(word_starts[words.offsets[row] + start], byte_ends)
        results.append(
            struct_column(n_words=words.counts, kept=deduped.view(pa.string()))
        )
    return pa.concat_arrays(results)
