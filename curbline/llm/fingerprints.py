"""Bottom-k sketches of word shingles (Broder, 1997; Cohen and Kaplan, 2007), as column expressions.

A sketch is the sorted array of the `size` smallest distinct shingle hashes. It samples shingles
uniformly and consistently across texts, so it estimates their overlap with a standard error of at
most `0.5 / sqrt(size)`. Results are exact for texts with fewer than `size` shingles.

Sketches must be built with the same parameters to be merged or compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.fields import unique_column_name
from curbline.llm.columns import let, words

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1
_SHINGLES_PER_CHUNK = 8192


def compute_sketch(
    text: Column, size: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute the sketch of a text by sketching it in chunks and merging the results.

    Words are split on ASCII whitespace and compared exactly. A text with fewer than `shingle_words`
    words forms a single shingle; a null or blank text produces an empty sketch.
    """

    def sketch_word_hashes(word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(word_hashes, start + n) for n in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        def sketch_chunk(chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            return _bottom_k(F.transform(starts, hash_shingle), size)

        chunk_sketches = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_CHUNK)), sketch_chunk
        )
        merged = _bottom_k(F.flatten(chunk_sketches), size)
        return F.when(F.size(word_hashes) > 0, merged).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(
        F.transform(words(text), lambda word: F.xxhash64(word)), sketch_word_hashes
    )


def merge(*sketches: Column, size: int = SKETCH_SIZE) -> Column:
    """Merge sketches into the exact sketch of the union of their shingle sets."""
    return _bottom_k(F.concat(*sketches), size)


def estimate_distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles."""
    estimate = (size - 1) / (_sketch_threshold(sketch, size) / _MAX_HASH)
    return F.when(F.size(sketch) < size, F.size(sketch)).otherwise(estimate)


def jaccard_similarity(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; return 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(a, b))
    union_size = (
        _count_within_threshold(a, b, size)
        + _count_within_threshold(b, a, size)
        - intersection_size
    )
    return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of `a`'s shingles that are also in `b`; return 1 if `a` is empty.

    Returns null if `b`'s text is so much larger that every hash in `a` exceeds `b`'s threshold.
    """
    fraction = F.try_divide(
        F.size(F.array_intersect(a, b)), _count_within_threshold(a, b, size)
    )
    return F.when(F.size(a) == 0, 1.0).otherwise(fraction)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as 16 lowercase hex digits per hash."""
    digits = F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    return F.lower(digits)


def fingerprint_documents(
    docs: DataFrame, size: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add the text's `sketch` and estimated `n_shingles` to every row, without a shuffle.

    Identical texts get identical sketches regardless of ID. See `curbline.llm` for other edge cases.
    """
    sketched_df = docs.withColumn(
        "sketch", compute_sketch(F.col("text"), size, shingle_words)
    )
    return sketched_df.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), size)
    )


def merge_sketches_by_group(
    df: DataFrame, group_cols: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged `sketch` per group, such as a book's chapters or all texts from a source.

    Null keys form their own group. Each task emits at most `size` hashes per group, regardless of
    group size.
    """
    hash_col = unique_column_name(df, "hash")
    row_number_col = unique_column_name(df, "place")
    window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(hash_col))
    return (
        df.select(*group_cols, F.explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(row_number_col, F.row_number().over(window))
        .where(F.col(row_number_col) <= size)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(hash_col)).alias("sketch"))
    )


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def _sketch_threshold(sketch: Column, size: int) -> Column:
    """Return the hash value up to which the sketch contains every shingle of its text."""
    return F.coalesce(F.get(sketch, size - 1), F.lit(_MAX_HASH))


def _count_within_threshold(a: Column, b: Column, size: int) -> Column:
    return let(
        _sketch_threshold(b, size),
        lambda threshold: F.size(F.filter(a, lambda value: value <= threshold)),
    )
