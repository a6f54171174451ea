"""Run streaming queries that write to warehouse tables with exactly-once semantics.

Vendor data can be months late, so no watermark could expire streaming state without losing reads.
The jobs therefore keep their state in the tables they maintain, where a micro-batch only touches
the partitions for its own dates. A table records each job's last micro-batch ID in the same
commit as its rows, which makes a replay after a crash idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbline.scratch import releasing_checkpoints
from curbline.sources.tables import Pending, Table
from curbline.warehouse import Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its `number` is only comparable within the checkpoint identified by `stream`."""

    rows: DataFrame
    stream: str
    number: int

    def is_in(self, table: Table) -> bool:
        """Return whether an earlier attempt has already committed this batch to the table."""
        return table.notes.get(self.stream, -1) >= self.number

    def commit(self, pending: Pending) -> None:
        pending.commit(**{self.stream: self.number})


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming job `name`, or resume it from its checkpoint.

    With a `trigger_interval` such as `"5 minutes"`, the query runs until stopped. Without one, it
    processes all available data and then terminates, which suits scheduled runs.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        with releasing_checkpoints():
            process_batch(MicroBatch(batch_df, f"{name} {query_id}", batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_progress(name))
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )
