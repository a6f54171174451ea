"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Documents are ordered by a hash key. Splitters are found by summing the exact bytes below candidate
keys across all partitions, then refining the histogram wherever a splitter is outside tolerance.
Only aggregates are shuffled during the search. The documents are then shuffled once.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions.fields import unique_column_name
from curbline.llm.columns import long_array_literal, range_index
from curbline.llm.corpus import id_sort_key
from curbline.llm.stages import stage

ROW_OVERHEAD_BYTES = 16

_TEXT_BITS, _ID_BITS = 40, 22
_KEY_SPACE_SIZE = 1 << (_TEXT_BITS + _ID_BITS)
_PROBES_PER_PASS = 1 << 13
_MIN_PROBES_PER_BIN = 8


class _HistogramBin(NamedTuple):
    """The min key, max key, row count and byte size of the rows between two probes."""

    low: int
    high: int
    rows: int
    size: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Assign every input row to one of `num_shards` shards of nearly equal size.

    Columns:
        size: The text's length in UTF-8 bytes (0 for null) plus `ROW_OVERHEAD_BYTES`.
        shard, slot: The zero-based shard index and the zero-based, gapless position within it.

    A shard's size differs from the mean by at most `tolerance` (a fraction of the mean) or the size
    of the largest document, whichever is greater. Identical texts get adjacent slots and are split
    across shards only if that bound requires it. Rows with the same id and text are never split and
    count as one large document. With fewer documents than shards, some shards are empty. The result
    is independent of input partitioning. See `curbline.llm` for other edge cases.

    Each output partition is a sorted range of one shard, ready for `partitionBy("shard")`.
    Each shard is spread over as many tasks as the session's shuffle partitions allow.
    """
    if num_shards < 1:
        raise ValueError("it takes at least one shard")
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "piece")
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    keyed_df = docs.withColumns({"size": size, key_col: _sort_key()})
    keys = stage(
        keyed_df.select(F.col(key_col).alias("key"), "size"),
        total=F.sum("size"),
        largest=F.max("size"),
    )
    total_bytes = keys.totals["total"] or 0
    max_doc_bytes = keys.totals["largest"] or 0

    partitions_per_shard = math.ceil(
        tuning.get_shuffle_partitions(docs.sparkSession) / num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    shard_tolerance = tolerance * total_bytes / num_shards / 2
    partition_tolerance = total_bytes / num_partitions / 4
    targets = [
        (
            total_bytes * i / num_partitions,
            partition_tolerance if i % partitions_per_shard else shard_tolerance,
        )
        for i in range(1, num_partitions)
    ]
    bins = _refine_histogram(
        keys.frame,
        _HistogramBin(0, _KEY_SPACE_SIZE - 1, keys.rows, total_bytes),
        targets,
        max_doc_bytes,
    )

    byte_offsets = list(accumulate((b.size for b in bins), initial=0))
    split_edges = [_nearest_edge(byte_offsets, target) for target, _ in targets]
    splitters = [
        bins[edge].low if edge < len(bins) else _KEY_SPACE_SIZE for edge in split_edges
    ]
    row_offsets = list(accumulate((b.rows for b in bins), initial=0))
    starts = [row_offsets[edge] for edge in [0, *split_edges]]
    slot_offsets = [
        start - starts[i - i % partitions_per_shard] for i, start in enumerate(starts)
    ]

    row_index = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, "doc_id")
        )
        - 1
    )
    return (
        keyed_df.withColumn(partition_col, range_index(F.col(key_col), splitters))
        .repartitionById(num_partitions, partition_col)
        .withColumn(
            "shard", F.floor(F.col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn(
            "slot", long_array_literal(slot_offsets)[F.col(partition_col)] + row_index
        )
        .drop(key_col, partition_col)
    )


def _sort_key() -> Column:
    """Concatenate the text and id hashes so that a splitter can fall between duplicate texts."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64(id_sort_key()), 64 - _ID_BITS)
    return F.shiftleft(text_hash, _ID_BITS).bitwiseOR(id_hash)


def _refine_histogram(
    keys_df: DataFrame,
    initial_bin: _HistogramBin,
    targets: Sequence[tuple[float, float]],
    max_doc_bytes: int,
) -> list[_HistogramBin]:
    """Split bins until each target has an edge within its byte tolerance, where the rows allow."""
    bins = [initial_bin] if initial_bin.rows else []
    while bins:
        byte_offsets = list(accumulate((b.size for b in bins), initial=0))
        bins_to_split = set()
        for target, tolerance in targets:
            target_bin = bins[bisect_right(byte_offsets, target) - 1]
            if target_bin.low >> _ID_BITS == target_bin.high >> _ID_BITS:
                tolerance = max(tolerance, max_doc_bytes / 2)
            if (
                abs(byte_offsets[_nearest_edge(byte_offsets, target)] - target)
                > tolerance
                and target_bin.low < target_bin.high
            ):
                bins_to_split.add(target_bin)
        if not bins_to_split:
            break
        bins = sorted(
            set(bins) - bins_to_split | set(_split_bins(keys_df, sorted(bins_to_split)))
        )
    return bins


def _split_bins(
    keys_df: DataFrame, bins: Sequence[_HistogramBin]
) -> list[_HistogramBin]:
    """Split bins at evenly spaced keys and compute exact statistics for the new bins."""
    fan_out = max(_PROBES_PER_PASS // len(bins), _MIN_PROBES_PER_BIN)
    probes = [
        b.low + (b.high + 1 - b.low) * i // fan_out
        for b in bins
        for i in range(fan_out + 1)
    ]
    range_stats = (
        keys_df.groupBy(range_index(F.col("key"), probes).alias("range"))
        .agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
        .collect()
    )
    return [
        _HistogramBin(*stats) for index, *stats in range_stats if index % (fan_out + 1)
    ]


def _nearest_edge(byte_offsets: Sequence[int], target: float) -> int:
    upper = min(bisect_right(byte_offsets, target), len(byte_offsets) - 1)
    return min(
        max(upper - 1, 0), upper, key=lambda edge: abs(byte_offsets[edge] - target)
    )
