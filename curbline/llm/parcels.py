"""Shuffle large numbers of small records as packed batches.

One Spark row per word would cost several times the size of the corpus itself. Instead, tasks pack
records with the same destination into one compressed batch, which Spark shuffles as a single row.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline import tuning
from curbline.functions.runs import mark_run_starts

PACKED_BATCH_SCHEMA = "lane long, records long, content binary"

_RECORDS_PER_ROW = 4
_MIN_PACKED_BATCH_RECORDS = 48


@dataclass(frozen=True)
class Route:
    """A shuffle plan that co-locates NumPy records with the same `bucket` field.

    A task packs `load` records at a time. With very many buckets, each packed batch would hold only
    a record or two, so adjacent buckets then share a shuffle key (`lane`) and are separated in a
    later shuffle round.
    """

    record: np.dtype
    buckets: int
    load: int

    @classmethod
    def sized(
        cls, spark: SparkSession, dtype: np.dtype, estimated_records: int
    ) -> "Route":
        """Create a route with equal buckets per task, each expecting at most `load` records."""
        batch_size = _RECORDS_PER_ROW * tuning.task_rows(spark)
        num_tasks = tuning.get_shuffle_partitions(spark)
        return cls(
            dtype,
            num_tasks * max(math.ceil(estimated_records / batch_size / num_tasks), 1),
            batch_size,
        )

    def loads(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Concatenate arrays into batches of at least `load` records; the last may be smaller."""
        buffer, count = [], 0
        for chunk in chunks:
            buffer.append(chunk.view(np.uint8))
            count += len(chunk)
            if count >= self.load:
                buffer, count = [np.concatenate(buffer)], 0
                yield buffer.pop().view(self.record)
        if count:
            yield np.concatenate(buffer).view(self.record)

    def pack(self, records: np.ndarray, shuffle_round: int = 0) -> pa.RecordBatch:
        """Pack records into one `PACKED_BATCH_SCHEMA` row per shuffle key. Runs on executors."""
        keys = records["bucket"] // self._lane_widths()[shuffle_round]
        order = np.argsort(keys.astype(np.min_scalar_type(self.buckets)), kind="stable")
        keys, codec = keys[order], pa.Codec("zstd", 1)
        bounds = np.append(np.flatnonzero(mark_run_starts(keys)), len(keys))
        record_bytes = records.view(np.uint8).reshape(
            len(records), self.record.itemsize
        )
        # Transpose into byte planes so that near-constant bytes compress to almost nothing.
        payloads = [
            codec.compress(
                record_bytes.take(order[start:end], axis=0).T.tobytes(), asbytes=True
            )
            for start, end in pairwise(bounds)
        ]
        columns = (
            keys[bounds[:-1]].astype(np.int64),
            np.diff(bounds),
            pa.array(payloads, "binary"),
        )
        return pa.record_batch(list(columns), ["lane", "records", "content"])

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Shuffle packed batches until each bucket is contiguous within one partition."""
        num_tasks = tuning.get_shuffle_partitions(packed_df.sparkSession)
        # Keys are few and evenly sized, so round-robin assignment balances far better than hashing.
        partition_id = (F.col("lane") % num_tasks).cast("int")
        for shuffle_round in range(len(self._lane_widths())):
            if shuffle_round:
                packed_df = packed_df.mapInArrow(
                    partial(self._forward, shuffle_round), PACKED_BATCH_SCHEMA
                )
            packed_df = packed_df.repartitionById(
                num_tasks, partition_id
            ).sortWithinPartitions("lane")
        return packed_df

    def unpack(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Iterator[np.ndarray]]:
        """Yield each shuffled bucket's records in batches of about `load`. Runs on executors."""
        for _, group in groupby(self._opened(batches), itemgetter(0)):
            yield self.loads(records for _, records in group)

    def _opened(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        codec = pa.Codec("zstd")
        record_size = self.record.itemsize
        for batch in batches:
            keys = batch["lane"].to_pylist()
            counts = batch["records"].to_pylist()
            for key, count, payload in zip(keys, counts, batch["content"], strict=True):
                raw = codec.decompress(
                    payload.as_buffer(), count * record_size, asbytes=True
                )
                byte_planes = np.frombuffer(raw, np.uint8).reshape(record_size, count)
                yield key, byte_planes.T.ravel().view(self.record)

    def _forward(
        self, shuffle_round: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for group in self.unpack(batches):
            for records in group:
                yield self.pack(records, shuffle_round)

    def _lane_widths(self) -> list[int]:
        """Return the number of buckets per shuffle key in each round; the last is always 1."""
        fan_out = max(self.load // _MIN_PACKED_BATCH_RECORDS, 16)
        widths = [math.ceil(self.buckets / fan_out)]
        while widths[-1] > 1:
            widths.append(math.ceil(widths[-1] / fan_out))
        return widths
