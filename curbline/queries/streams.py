"""Run the streaming jobs by replaying a dataset's records in delivery order.

Records arrive in batches. The stream terminates after each batch and resumes from its checkpoint
for the next one, so every run here includes restarts.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.operators.road_match import ON_ROAD_M, RoadIndex
from curbline.queries.ingest import READ_COLUMNS
from curbline.queries.workspace import Workspace
from curbline.streaming import ingest, monitors

FILE_WAVES = 3
FEED_WAVES = 2


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads appended by streaming ingestion of the drop folder, including late files."""
    workspace = Workspace(spark, data_dir)
    last_stored_key = workspace.copy_reads()
    for files in _split_into_waves(
        workspace.table("feed_files"), F.unix_seconds("arrived_at"), FILE_WAVES
    ):
        ingest.ingest_drop_folder(
            workspace.warehouse, workspace.drop_files(files)
        ).awaitTermination()
    return workspace.loaded_reads(last_stored_key).selectExpr(
        "file_path",
        "line_no AS record_no",
        *READ_COLUMNS,
        "ind_infraction",
        "province_plaque"
    )


def stream_new_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each project's new plates as reads arrive, and return their first sightings."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_registry()
    _replay_feeds(
        workspace,
        lambda feed: ingest.register_new_plates(
            workspace.warehouse, feed, workspace.requests
        ),
    )
    return ingest.get_first_sightings(workspace.warehouse)


def stream_distinct_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records in the live feed, and return the distinct reads."""
    workspace = Workspace(spark, data_dir)
    _replay_feeds(
        workspace, lambda feed: monitors.keep_distinct_reads(workspace.warehouse, feed)
    )
    return monitors.open_live_table(workspace.warehouse, "distinct_reads").read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads, infractions and equipment faults per vehicle over a one-hour sliding window."""
    workspace = Workspace(spark, data_dir)
    _replay_feeds(
        workspace, lambda feed: monitors.keep_hourly_activity(workspace.warehouse, feed)
    )
    return monitors.open_live_table(workspace.warehouse, "hourly_activity").read()


def stream_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's laps, updated incrementally from the live feed."""
    workspace = Workspace(spark, data_dir)
    index = RoadIndex.build(workspace.roads, ON_ROAD_M)
    _replay_feeds(
        workspace,
        lambda feed: monitors.start_laps_stream(workspace.warehouse, feed, index),
    )
    return monitors.open_live_table(workspace.warehouse, "live_laps").read()


def stream_vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest read and last known position."""
    workspace = Workspace(spark, data_dir)
    _replay_feeds(
        workspace, lambda feed: monitors.keep_vehicle_status(workspace.warehouse, feed)
    )
    return monitors.open_live_table(workspace.warehouse, "vehicle_status").read()


def stream_vendor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plates that appear in both vendors' live feeds at about the same time."""
    workspace = Workspace(spark, data_dir)
    _replay_feeds(
        workspace,
        lambda patrol, scan: monitors.start_vendor_pairs_stream(
            workspace.warehouse, patrol, scan
        ),
        feeds=("patrol_feed", "scan_feed"),
    )
    return monitors.open_live_table(workspace.warehouse, "vendor_pairs").read()


def _replay_feeds(
    workspace: Workspace,
    start: Callable[..., StreamingQuery],
    feeds: tuple[str, ...] = ("patrol_feed",),
) -> None:
    """Write each feed to a landing folder in batches, running the job to completion after each."""
    feed_batches = (
        _split_into_waves(
            workspace.table(feed), F.unix_date("delivered_on"), FEED_WAVES
        )
        for feed in feeds
    )
    for batch in zip(*feed_batches, strict=True):
        streams = []
        for feed, records in zip(feeds, batch, strict=True):
            records.write.parquet(workspace.folder(feed), mode="append")
            streams.append(
                workspace.spark.readStream.schema(records.schema).parquet(
                    workspace.folder(feed)
                )
            )
        start(*streams).awaitTermination()


def _split_into_waves(
    rows: DataFrame, arrival_time: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split rows into batches covering equal-width arrival-time intervals."""
    min_time, max_time = rows.agg(
        F.zeroifnull(F.min(arrival_time)), F.zeroifnull(F.max(arrival_time))
    ).first()
    batch_index = F.floor(
        (arrival_time - min_time) / ((max_time - min_time + 1) / num_batches)
    )
    return (rows.where(batch_index == i) for i in range(num_batches))
