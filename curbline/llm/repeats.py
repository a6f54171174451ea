"""Find repeated text spans across a corpus by hash and merge them per document.

Spans are shuffled by hash for counting, then the repeated ones are shuffled by document for
merging. A map-side combine forwards one span per hash from each batch, however frequent the hash.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.runs import mark_run_starts
from curbline.llm.corpus import KEY_COLUMNS
from curbline.llm.parcels import PACKED_BATCH_SCHEMA, Route
from curbline.llm.texts import Texts, list_column, mix64, struct_column

SPANS_TYPE = "array<struct<start: int, end: int>>"

_RECORD_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("bucket", "u4"),
    ]
)
# Sentinel hash for a span that is already known to be a repeat.
_REPEAT_MARKER = 0


class HashedSpans(NamedTuple):
    """Spans of the texts indexed by `row`. Identical spans share both `hash` and `second_hash`."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray | int
    hash: np.ndarray
    second_hash: np.ndarray


def find_repeated_spans(
    texts_df: DataFrame,
    stretches_of: Callable[[Texts], Iterator[HashedSpans]],
    estimated_spans: int,
    spare_first: bool,
) -> DataFrame:
    """Return the sorted, maximal `spans` of repeated text for each document that has any.

    Args:
        texts_df: DataFrame with `id`, `variant` and `text` columns.
        estimated_spans: Approximate number of hashed spans. Only affects partitioning.
        spare_first: If true, the first occurrence (by document and start) is not reported.
    """
    route = Route.sized(texts_df.sparkSession, _RECORD_DTYPE, estimated_spans)
    # Row order determines which repeats are resolved map-side, so sort for deterministic retries.
    by_hash_df = texts_df.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        partial(_count_map_side, route, stretches_of, spare_first), PACKED_BATCH_SCHEMA
    )
    by_doc_df = route.deliver(by_hash_df).mapInArrow(
        partial(_count_reduce_side, route, spare_first), PACKED_BATCH_SCHEMA
    )
    return route.deliver(by_doc_df).mapInArrow(
        partial(_collect_spans, route), f"id long, variant long, spans {SPANS_TYPE}"
    )


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + (s.end - s.start)
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each span in a `SPANS_TYPE` column. Runs on executors."""
    flat = spans.flatten()
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    return rows, flat.field("start").to_numpy(), flat.field("end").to_numpy()


def _count_map_side(
    route: Route,
    stretches_of: Callable,
    spare_first: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for records in route.loads(_iter_span_records(route, stretches_of, batches)):
        records, repeats = _split_first_and_repeats(records, spare_first)
        records = _concat_records(
            records, _rekey_by_document(route, _merge_spans(repeats))
        )
        yield route.pack(records)


def _iter_span_records(
    route: Route, stretches_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).portions():
            for spans in stretches_of(texts):
                records = np.empty(len(spans.row), _RECORD_DTYPE)
                for name in KEY_COLUMNS:
                    records[name] = batch[name][rows].to_numpy()[spans.row]
                records["start"], records["length"] = spans.start, spans.length
                records["hash"] = np.maximum(spans.hash, _REPEAT_MARKER + 1)
                records["bucket"] = _hash_to_bucket(route, spans.second_hash)
                yield records


def _count_reduce_side(
    route: Route, spare_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_repeats() -> Iterator[np.ndarray]:
        for bucket in route.unpack(batches):
            first_occurrences = np.empty(0, _RECORD_DTYPE)
            for records in bucket:
                is_known_repeat = records["hash"] == _REPEAT_MARKER
                yield records.compress(is_known_repeat)
                records = _concat_records(
                    first_occurrences, records.compress(~is_known_repeat)
                )
                first_occurrences, repeats = _split_first_and_repeats(
                    records, spare_first
                )
                yield _rekey_by_document(route, repeats)

    return map(route.pack, route.loads(iter_repeats()))


def _split_first_and_repeats(
    records: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest record for each hash, and the records that count as repeats."""
    hashes = records["hash"].copy()
    order = np.argsort(hashes)
    counts = np.diff(np.flatnonzero(mark_run_starts(hashes[order])), append=len(order))
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    duplicates = records.take(duplicate_indices)
    group_starts = np.cumsum(counts) - counts

    is_first = np.ones(len(duplicate_indices), bool)
    for name in (*KEY_COLUMNS, "start"):
        values = np.where(is_first, duplicates[name], np.iinfo(_RECORD_DTYPE[name]).max)
        is_first &= values == np.repeat(
            np.minimum.reduceat(values, group_starts), counts
        )

    keep = np.ones(len(records), bool)
    keep[duplicate_indices] = False
    keep[duplicate_indices[is_first][mark_run_starts(duplicates["hash"][is_first])]] = (
        True
    )
    return records.compress(keep), (
        duplicates.compress(~is_first) if spare_first else duplicates
    )


def _collect_spans(
    route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket in route.unpack(batches):
        spans = np.empty(0, _RECORD_DTYPE)
        for records in bucket:
            spans = _merge_spans(_concat_records(spans, records))
        offsets = np.flatnonzero(mark_run_starts(spans["id"], spans["variant"]))
        bounds = struct_column(
            start=spans["start"].copy(), end=spans["start"] + spans["length"]
        )
        columns = {name: spans[name][offsets] for name in KEY_COLUMNS}
        yield pa.record_batch(
            columns | {"spans": list_column(np.r_[offsets, len(spans)], bounds)}
        )


def _merge_spans(records: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    records = records.take(
        np.lexsort((records["start"], records["variant"], records["id"]))
    )
    # Offset each document into its own range so that one running maximum covers all documents.
    starts = (
        np.cumsum(mark_run_starts(records["id"], records["variant"])) << 32
    ) + records["start"]
    max_ends = np.maximum.accumulate(starts + records["length"])
    is_new_span = np.ones(len(records), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    merged = records.compress(is_new_span)
    merged["length"] = max_ends[np.roll(is_new_span, -1)] - starts[is_new_span]
    return merged


def _rekey_by_document(route: Route, repeats: np.ndarray) -> np.ndarray:
    repeats["hash"] = _REPEAT_MARKER
    repeats["bucket"] = _hash_to_bucket(
        route, (repeats["id"] ^ repeats["variant"]).view(np.uint64)
    )
    return repeats


def _hash_to_bucket(route: Route, values: np.ndarray) -> np.ndarray:
    return (mix64(values) >> 32) * np.uint64(route.buckets) >> 32


def _concat_records(*arrays: np.ndarray) -> np.ndarray:
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        _RECORD_DTYPE
    )
