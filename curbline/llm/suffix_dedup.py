"""Exact substring deduplication using a sparse suffix array.

There is no need to sort every suffix of the corpus. Each window of `length` bytes has an *anchor*:
the position of its shorter substring with the lowest hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Equal windows have equal anchors at the same offset, and dozens of adjacent
windows share one. The windows that share an anchor span a *segment* (the `piece` column).

1. Count the anchors. If an anchor occurs only once, none of its windows is a duplicate.
2. Shuffle the remaining segments by anchor. Sort the suffixes that start at the anchors and the
   reversed prefixes that end there (`suffix_sort`).
3. Two windows are equal if and only if their common prefixes are long enough in both directions.
4. If an anchor has too many segments for one task, split it by re-anchoring its distinct segments
   on longer substrings. Once the anchor is the whole window, a skewed group contains only copies
   of one segment, and a final pass reduces them to two.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions.runs import mark_run_starts, counts_to_offsets
from curbline.llm.corpus import KEY_COLUMNS, Corpus
from curbline.llm.repeats import (
    HashedSpans,
    total_span_length,
    flatten_spans,
    spans_or_empty,
    find_repeated_spans,
)
from curbline.llm.stages import (
    broadcast_or_shuffle_join,
    stage,
    staged,
    total_text_bytes,
)
from curbline.llm.suffix_sort import sort_suffixes
from curbline.llm.texts import Texts, rolling_hashes
from curbline.scratch import Measured

# An arbitrary odd base for the rolling hash that selects anchors.
_HASH_BASE = 0xF1357AEA2E62A9C5
_WINDOW_BATCH_SIZE = 1 << 16
_SYMBOL_BATCH_SIZE = 1 << 21
# A segment costs as much as many ordinary rows, and one anchor should be a small part of a task.
_ROWS_PER_SEGMENT = 500

_SEGMENT_SCHEMA = (
    "id long, variant long, starts array<int>, anchor long, lead int, piece binary"
)
_SEGMENT_ARROW_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.list_(pa.int32()),
    pa.int64(),
    pa.int32(),
    pa.binary(),
)


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Texts are compared as UTF-8. Occurrences may be in the same document and may overlap, but never
    cross document boundaries. Duplicates are detected on the original input, and all occurrences
    are removed, including the first.

    Returns every input row with these columns:
        n_bytes, n_removed: The text size in bytes and the number of bytes removed.
        removed_spans: The maximal removed ranges, as zero-based byte offsets with exclusive `end`.
        kept_bytes: The remaining bytes; empty for null. Binary, as removal can split a character.

    Texts shorter than `length` are unchanged. Duplicate rows count as repeats, so every copy has
    all its bytes removed. See `curbline.llm` for other edge cases.
    """
    if length < 1:
        raise ValueError("a repeated string has at least one byte")
    corpus = Corpus.of(docs)
    anchor_widths = [
        *sorted({max(length // 3, 1), max(length * 15 // 16, 1), length}),
        length,
    ]
    spans = _find_spans(
        corpus.select("text"), total_text_bytes(docs), length, anchor_widths
    )
    remove_spans_udf = F.arrow_udf(_remove_byte_spans, "binary")

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed_spans = spans_or_empty(result.spans)
        return {
            "n_bytes": F.zeroifnull(F.octet_length("text")).cast("long"),
            "n_removed": total_span_length(removed_spans),
            "removed_spans": removed_spans,
            "kept_bytes": remove_spans_udf(F.col("text"), removed_spans),
        }

    return corpus.annotate(spans, build_output_columns)


def _find_spans(
    texts: DataFrame, size: int, length: int, anchor_widths: Sequence[int]
) -> Measured:
    """Find repeated `spans` in texts totalling `size` bytes, using the first anchor width."""
    width, *remaining_widths = anchor_widths
    expected_anchors = 2 * size // (length - width + 2)
    candidates_df = find_repeated_spans(
        texts, partial(_iter_anchor_spans, length, width), expected_anchors, False
    )
    extract_segments = partial(_extract_segments, length, width)
    with staged(
        broadcast_or_shuffle_join(texts, stage(candidates_df), KEY_COLUMNS).mapInArrow(
            extract_segments, _SEGMENT_SCHEMA
        )
    ) as segments_df:
        return stage(
            _merge_overlapping_ranges(
                _find_repeated_ranges(segments_df, length, remaining_widths)
            )
        )


def _find_repeated_ranges(
    pieces: DataFrame, length: int, remaining_widths: Sequence[int]
) -> DataFrame:
    """Return the repeated (`start`, `end`) ranges of each text. Ranges may overlap."""
    if not remaining_widths:
        return _sorted_repeats(pieces, length)
    max_segments = max(tuning.task_rows(pieces.sparkSession) // _ROWS_PER_SEGMENT, 8)
    skewed_anchors = stage(
        pieces.groupBy("anchor")
        .count()
        .where(F.col("count") > max_segments)
        .select("anchor")
    )
    if not skewed_anchors.rows:
        return _sorted_repeats(pieces, length)
    non_skewed_df = broadcast_or_shuffle_join(
        pieces, skewed_anchors, ["anchor"], "left_anti", spread_by=KEY_COLUMNS
    )
    with staged(
        broadcast_or_shuffle_join(
            pieces, skewed_anchors, ["anchor"], "left_semi", spread_by=KEY_COLUMNS
        )
    ) as skewed_df:
        skewed_repeats_df = stage(
            _find_skewed_repeats(skewed_df, length, remaining_widths)
        ).frame
    return _sorted_repeats(non_skewed_df, length).union(skewed_repeats_df)


def _sorted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    sorted_df = pieces.repartition("anchor").sortWithinPartitions("anchor")
    schema = "id long, variant long, starts array<int>, start int, end int"
    return _to_document_offsets(
        sorted_df.mapInArrow(partial(_find_repeats_in_partition, length), schema)
    )


def _find_skewed_repeats(
    pieces: DataFrame, length: int, anchor_widths: Sequence[int]
) -> DataFrame:
    """Search each distinct segment as a separate text. Two copies suffice to detect a duplicate."""
    digest = F.sha2("piece", 256)
    key_parts = (
        F.conv(F.substring(digest, pos, 15), 16, 10).cast("long") for pos in (1, 16)
    )
    segment_key = dict(zip(("piece_id", "piece_variant"), key_parts, strict=True))
    distinct_df = pieces.groupBy("piece").agg(F.sum(F.size("starts")).alias("copies"))
    capped_copies = F.array_repeat("piece", F.least("copies", F.lit(2)).cast("int"))
    texts = stage(
        distinct_df.select(*segment_key.values(), F.explode(capped_copies)).toDF(
            *KEY_COLUMNS, "text"
        )
    )

    spans = _find_spans(texts.frame, texts.bytes, length, anchor_widths)
    spans = spans.narrow(spans.frame.toDF(*segment_key, "spans"))
    occurrences_df = (
        pieces.withColumns(segment_key)
        .select(*KEY_COLUMNS, "starts", *segment_key)
        .distinct()
    )
    joined_df = broadcast_or_shuffle_join(
        occurrences_df, spans, list(segment_key), spread_by=KEY_COLUMNS
    )
    return _to_document_offsets(
        joined_df.select(*KEY_COLUMNS, "starts", F.inline("spans"))
    )


def _to_document_offsets(repeats_df: DataFrame) -> DataFrame:
    """Convert segment-relative `start` and `end` to document offsets for each entry in `starts`."""
    exploded_df = repeats_df.select(
        *KEY_COLUMNS, "start", "end", F.explode("starts").alias("at")
    )
    return exploded_df.selectExpr(
        *KEY_COLUMNS, "at + start AS start", "at + end AS end"
    )


def _merge_overlapping_ranges(repeats_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats_df.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


class _Segments(NamedTuple):
    """Byte ranges of `Texts.data`, each with its anchor's hash and relative offset (`lead`)."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


def _split_by_anchor(length: int, width: int, texts: Texts) -> Iterator[_Segments]:
    """Split the texts into segments so that each window belongs to exactly one segment."""
    for batch_start in range(0, len(texts.data) - length + 1, _WINDOW_BATCH_SIZE):
        data = texts.data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1]
        hashes = rolling_hashes(data, width, _HASH_BASE)
        # Pack the position into the low bits so that ties resolve to the leftmost lowest hash.
        ranks = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_ranks = _sliding_minimum(ranks, length - width + 1)

        is_start = mark_run_starts(min_ranks)
        boundaries = (
            np.concatenate([texts.offsets, texts.offsets - length + 1]) - batch_start
        )
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(min_ranks))]] = True
        first_window = np.flatnonzero(is_start)
        start, end = (
            batch_start + first_window,
            batch_start + np.append(first_window[1:], len(min_ranks)) + length - 1,
        )
        row = np.searchsorted(texts.offsets, start, "right") - 1
        anchor_pos = (min_ranks[first_window] & np.uint64(0xFFFFFFFF)).view(np.int64)
        within_text = end <= texts.offsets[row + 1]
        yield _Segments(
            *(
                field[within_text]
                for field in (
                    row,
                    start,
                    end,
                    hashes[anchor_pos],
                    anchor_pos - first_window,
                )
            )
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _iter_anchor_spans(length: int, width: int, texts: Texts) -> Iterator[HashedSpans]:
    for row, start, end, anchor, _ in _split_by_anchor(length, width, texts):
        yield HashedSpans(row, start - texts.offsets[row], end - start, anchor, anchor)


def _extract_segments(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract segments from the candidate `spans`. Duplicates within a text share one row."""
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).portions():
            ids, variants = (batch[name][rows].to_pylist() for name in KEY_COLUMNS)
            text_idx, start, end = flatten_spans(batch["spans"][rows])
            bounds = zip(
                texts.offsets[text_idx] + start,
                texts.offsets[text_idx] + end,
                strict=True,
            )
            data = b"".join(texts.data[lo:hi] for lo, hi in bounds)
            candidates = Texts(
                np.frombuffer(data, np.uint8), counts_to_offsets(end - start)
            )
            for segments in _split_by_anchor(length, width, candidates):
                doc_offsets = (
                    segments.start
                    - candidates.offsets[segments.row]
                    + start[segments.row]
                )
                anchors = segments.anchor.view(np.int64)
                fields = (
                    text_idx[segments.row],
                    doc_offsets,
                    anchors,
                    segments.lead,
                    segments.start,
                    segments.end,
                )
                starts_by_segment = defaultdict(list)
                for row, doc_offset, anchor, anchor_offset, lo, hi in np.column_stack(
                    fields
                ).tolist():
                    starts_by_segment[row, anchor, anchor_offset, data[lo:hi]].append(
                        doc_offset
                    )
                if starts_by_segment:
                    records = (
                        (ids[r], variants[r], starts, *rest)
                        for (r, *rest), starts in starts_by_segment.items()
                    )
                    columns = list(
                        map(pa.array, zip(*records, strict=True), _SEGMENT_ARROW_TYPES)
                    )
                    yield pa.record_batch(
                        columns, [*KEY_COLUMNS, "starts", "anchor", "lead", "piece"]
                    )


def _find_repeats_in_partition(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges within each segment. The input must be sorted by anchor."""
    for segments in _rebatch_by_anchor(batches, max(_SYMBOL_BATCH_SIZE // length, 1)):
        is_repeated = _mark_repeated_windows(segments, length)
        rows, boundaries = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        repeats = segments.select([*KEY_COLUMNS, "starts"]).take(rows[::2])
        repeats = repeats.append_column("start", pa.array(boundaries[::2], pa.int32()))
        yield repeats.append_column(
            "end", pa.array(boundaries[1::2] + length - 1, pa.int32())
        )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches to about `rows` rows without splitting an anchor across batches."""
    pending = None
    for batch in batches:
        for offset in range(0, batch.num_rows, rows):
            chunk = batch.slice(offset, rows)
            pending = chunk if pending is None else pa.concat_batches([pending, chunk])
            anchors = pending["anchor"].to_numpy()
            if last_group_start := int(np.searchsorted(anchors, anchors[-1])):
                yield pending.slice(0, last_group_start)
                pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending


def _mark_repeated_windows(pieces: pa.RecordBatch, length: int) -> np.ndarray:
    """Return a boolean mask of repeated windows, indexed by segment and start offset."""
    texts = Texts.of(pieces["piece"])
    anchor_offsets = pieces["lead"].to_numpy()
    sizes = np.diff(texts.offsets)
    copies = pieces["starts"].value_lengths().to_numpy()
    group_sizes = np.diff(
        np.flatnonzero(mark_run_starts(pieces["anchor"].to_numpy())),
        append=len(anchor_offsets),
    )
    anchor_pos = texts.offsets[:-1] + anchor_offsets
    suffixes = sort_suffixes(
        _build_symbol_matrix(texts.data, anchor_pos, sizes - anchor_offsets),
        group_sizes,
    )
    reversed_prefixes = sort_suffixes(
        _build_symbol_matrix(
            texts.data[::-1], len(texts.data) - anchor_pos, anchor_offsets
        ),
        group_sizes,
    )

    is_repeated = np.zeros((len(anchor_offsets), sizes.max() - length + 1), bool)
    for prefix_len in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (anchor_offsets >= prefix_len)
            & (anchor_offsets - prefix_len + length <= sizes)
        )
        window_keys = (
            reversed_prefixes.classes(prefix_len)[rows] << 32
            | suffixes.classes(length - prefix_len)[rows]
        )
        _, window_ids = np.unique(window_keys, return_inverse=True)
        is_repeated[rows, anchor_offsets[rows] - prefix_len] = (
            np.bincount(window_ids, copies[rows])[window_ids] > 1
        )
    return is_repeated


def _build_symbol_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one zero-padded row per range of `data`, with each byte value incremented by one."""
    width = int(sizes.max()) + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = sliding_window_view(padded, width)[starts].astype(np.int16) + 1
    return rows * (np.arange(width) < sizes[:, None])


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for rows, texts in Texts.of(column).portions():
        row, start, end = flatten_spans(spans[rows])
        results.append(
            texts.without(texts.offsets[row] + start, texts.offsets[row] + end)
        )
    return pa.concat_arrays(results)
