"""Helpers for staging intermediate tables, joining to them and summing arrays across partitions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline import tuning
from curbline.operators.joins import can_broadcast, lookup_join
from curbline.scratch import Measured, spill, spilled
from curbline.session import session_settings

# Intermediate result tables grow with the corpus, so only very small ones are broadcast.
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_TASKS_PER_GROUP = 1000
_CHUNK_SIZE = 4096
_CHUNK_SCHEMA = "first long, values binary"


def stage(frame: DataFrame, **totals: Column) -> Measured:
    """Materialize a DataFrame in shared scratch storage, collect stats and free its shuffle files.

    The table survives executor loss, and a job's peak disk usage is that of its largest step rather
    than the sum of all steps.
    """
    with session_settings(frame.sparkSession, _STAGE_SETTINGS):
        return spill(frame, **totals)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a corpus-sized table like `stage`, and delete it when the context exits."""
    with session_settings(frame.sparkSession, _STAGE_SETTINGS), spilled(
        frame
    ) as staged_df:
        yield staged_df


def broadcast_or_shuffle_join(
    df: DataFrame,
    table: Measured,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Use a broadcast join if the table's measured size is small, and a shuffle join otherwise.

    For join keys that may be skewed, `spread_by` names the columns used to salt rows across tasks.
    """
    if spread_by:
        return lookup_join(df, table, on, how, spread_by, BROADCAST_THRESHOLD_BYTES)
    use_broadcast = can_broadcast(table, BROADCAST_THRESHOLD_BYTES)
    return df.join(
        table.frame.hint("broadcast" if use_broadcast else "merge"), list(on), how
    )


def total_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sum_over_partitions(
    df: DataFrame,
    task_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of a fixed `shape` that `task_sum` computes for each partition.

    The arrays are split into chunks and summed in a shuffle, so the driver receives one array
    regardless of the number of tasks. On a large cluster, groups of tasks are pre-aggregated.
    """
    chunks_df = df.mapInArrow(partial(_split_partial_sum, task_sum), _CHUNK_SCHEMA)
    if tuning.get_shuffle_partitions(df.sparkSession) > _TASKS_PER_GROUP:
        group_id = F.floor(F.spark_partition_id() / _TASKS_PER_GROUP)
        grouped_df = chunks_df.withColumn("group", group_id).repartition(
            "first", "group"
        )
        chunks_df = grouped_df.mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
    total = np.zeros(shape)
    for offset, values in (
        chunks_df.repartition("first").mapInArrow(_sum_chunks, _CHUNK_SCHEMA).collect()
    ):
        total.flat[offset : offset + _CHUNK_SIZE] = np.frombuffer(values)
    return total


def _split_partial_sum(
    task_sum: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    values = task_sum(batches).astype(np.float64).ravel()
    chunks = {
        i: values[i : i + _CHUNK_SIZE] for i in range(0, len(values), _CHUNK_SIZE)
    }
    yield _chunks_to_batch(
        {offset: chunk for offset, chunk in chunks.items() if chunk.any()}
    )


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for offset, values in zip(
            batch["first"].to_pylist(), batch["values"], strict=True
        ):
            sums[offset] = sums.get(offset, 0) + np.frombuffer(values.as_py())
    yield _chunks_to_batch(sums)


def _chunks_to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
    return pa.record_batch(
        {"first": pa.array(list(chunks), pa.int64()), "values": values}
    )
