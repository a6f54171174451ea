"""Streaming tests. Recovery tests fail right after a commit so Spark replays the batch on restart."""

import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curbline.operators.road_match import ON_ROAD_M, RoadIndex
from curbline.operators.roads import normalize_road_columns
from curbline.plans.ingest import ingest_drop_folder as scheduled_run
from curbline.session import session_settings
from curbline.sources.dataset import TABLES
from curbline.sources.files import Location
from curbline.sources.tables import Pending, Table
from curbline.streaming import ingest, monitors
from tests.support import frame, read, record, make_request, make_road, rows
from tests.test_ingest import make_patrol_csv, make_scan_record


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Fail a stream once it has made `after` table commits, then restart and run to completion."""

    def run(start_query, after: int = 1):
        original_commit, commits = Pending.commit, []

        def commit_and_crash(pending, **metadata):
            commits.append(original_commit(pending, **metadata))
            if len(commits) == after:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(Pending, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Append records to a feed's landing folder and return a streaming DataFrame over it."""

    def append_records(*records, feed="patrol_feed"):
        frame(spark, feed, records).coalesce(1).write.parquet(
            str(tmp_path / feed), mode="append"
        )
        return spark.readStream.schema(TABLES[feed]).parquet(str(tmp_path / feed))

    return append_records


def test_ingest_keeps_initial_high_water_mark_for_late_files(
    spark, warehouse, tmp_path, crash_then_resume
):
    warehouse.reads().append(frame(spark, "plate_reads", [read(100)]))
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "a.csv").write_text(make_patrol_csv(11, 15))
    ingest.ingest_drop_folder(warehouse, str(drop_dir)).awaitTermination()
    (drop_dir / "late.csv").write_text(make_patrol_csv(13) + "\ncut")

    crash_then_resume(
        lambda: ingest.ingest_drop_folder(warehouse, str(drop_dir)), after=2
    )

    assert rows(warehouse.reads().read(), "sk_f_lect", "plaque") == [
        (100, "P100"),
        (101, "AT15"),
        (102, "AT13"),
    ]
    assert rows(warehouse.quarantine().read(), "file_path", "line_no") == [
        ("late.csv", 2)
    ]


def test_running_stream_ingests_special_character_filenames_once(warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    query = ingest.ingest_drop_folder(
        warehouse, str(drop_dir), every="200 milliseconds"
    )

    def wait_for_two_triggers():
        target_count = len(query.recentProgress) + 2
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < target_count:
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    try:
        for name in ("_a.csv", "a:b.csv"):
            wait_for_two_triggers()
            (tmp_path / name).write_text(make_patrol_csv(11))
            (tmp_path / name).rename(drop_dir / name)
        wait_for_two_triggers()
    finally:
        query.stop()
    assert rows(warehouse.reads().read(audit=True), "file_path") == [
        ("_a.csv",),
        ("a:b.csv",),
    ]
    ingest.ingest_drop_folder(warehouse, str(drop_dir)).awaitTermination()
    assert warehouse.reads().read().count() == 2


def test_streaming_and_scheduled_ingest_alternate_without_duplicates(
    warehouse, tmp_path
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "a.csv").write_text(make_patrol_csv(10))
    ingest.ingest_drop_folder(warehouse, str(drop_dir)).awaitTermination()
    (drop_dir / "b.csv").write_text(make_patrol_csv(12, 12, 10))
    assert scheduled_run(warehouse, str(drop_dir)) == 2
    ingest.ingest_drop_folder(warehouse, str(drop_dir)).awaitTermination()
    assert scheduled_run(warehouse, str(drop_dir)) == 0
    assert rows(warehouse.reads().read(audit=True), "file_path", "line_no") == [
        ("a.csv", 1),
        ("b.csv", 1),
        ("b.csv", 2),
        ("b.csv", 3),
    ]


@pytest.mark.parametrize(
    "table", ["hourly_activity", "live_laps", "distinct_reads", "pairable_reads"]
)
def test_late_batch_touches_only_its_partition_and_cleans_up_checkpoints(
    spark, warehouse, deliver, partitions_read, table
):
    roads_df = frame(spark, "road_segments", [make_road(1, (-50, 3), (50, 3))])
    road_index = RoadIndex.build(normalize_road_columns(roads_df), ON_ROAD_M)
    days = ["2023-11-01", "2023-11-02", "2023-11-03", "2024-03-01"]
    feed = deliver(*(record(1, f"{day} 12:00:00") for day in days))
    start_query = {
        "hourly_activity": lambda: monitors.keep_hourly_activity(warehouse, feed),
        "live_laps": lambda: monitors.start_laps_stream(warehouse, feed, road_index),
        "distinct_reads": lambda: monitors.keep_distinct_reads(warehouse, feed),
        "pairable_reads": lambda: monitors.start_vendor_pairs_stream(
            warehouse, feed, deliver(feed="scan_feed")
        ),
    }[table]
    start_query().awaitTermination()
    files_before = set(monitors.open_live_table(warehouse, table).read().inputFiles())
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    checkpoints_before = set(checkpoint_dir.names())
    scan_count = len(partitions_read(table))

    deliver(*(record(line, "2023-11-02 12:01:00") for line in (2, 3, 4)))
    start_query().awaitTermination()

    assert partitions_read(table)[scan_count:] == [{"2023-11-02"}]
    changed = files_before ^ set(
        monitors.open_live_table(warehouse, table).read().inputFiles()
    )
    assert changed and all("period=2023-11-02" in file for file in changed)
    assert set(checkpoint_dir.names()) <= checkpoints_before


def test_plate_id_is_stable_when_earlier_read_arrives_late(
    spark, warehouse, deliver, crash_then_resume
):
    studies_df = frame(
        spark, "study_requests", [make_request(1, 7, ("2023-11-01", "2023-11-02"))]
    )
    feed = deliver(record(1, "2023-11-02 12:00:00"))
    ingest.register_new_plates(warehouse, feed, studies_df).awaitTermination()
    deliver(record(1), record(2), record(3, "2023-11-09 12:00:00"))

    crash_then_resume(lambda: ingest.register_new_plates(warehouse, feed, studies_df))

    seen = datetime(2023, 11, 1, 12, tzinfo=UTC)
    assert rows(ingest.get_first_sightings(warehouse)) == [
        (7, "P1", seen, 1),
        (7, "P2", seen, 2),
    ]
    assert warehouse.registry().read().count() == 2


def test_late_read_merges_laps_across_month_boundary(
    spark, warehouse, deliver, crash_then_resume
):
    roads_df = frame(spark, "road_segments", [make_road(1, (-50, 3), (50, 3))])
    road_index = RoadIndex.build(normalize_road_columns(roads_df), ON_ROAD_M)
    feed = deliver(record(1, "2023-10-31 23:59:00"), record(2, "2023-11-01 00:03:00"))
    monitors.start_laps_stream(warehouse, feed, road_index).awaitTermination()
    assert rows(
        monitors.open_live_table(warehouse, "live_laps").read(), "read_count"
    ) == [(1,), (1,)]
    deliver(record(3, "2023-11-01 00:01:00"))

    crash_then_resume(lambda: monitors.start_laps_stream(warehouse, feed, road_index))

    assert rows(
        monitors.open_live_table(warehouse, "live_laps").read(), "read_count"
    ) == [(3,)]


@pytest.mark.parametrize(
    ("job", "table", "total", "wanted"),
    [
        (monitors.keep_distinct_reads, "distinct_reads", "count(*)", 2),
        (monitors.keep_hourly_activity, "hourly_activity", "sum(read_count)", 3 * 4),
        (monitors.keep_vehicle_status, "vehicle_status", "sum(read_count)", 3),
    ],
)
def test_batch_replay_is_idempotent(
    warehouse, deliver, crash_then_resume, job, table, total, wanted
):
    feed = deliver(record(1))
    job(warehouse, feed).awaitTermination()
    deliver(record(1, file_path="resent.csv"), record(2))

    crash_then_resume(lambda: job(warehouse, feed))

    assert rows(monitors.open_live_table(warehouse, table).read(), total) == [(wanted,)]


def test_pair_is_written_once_regardless_of_arrival_order(
    warehouse, deliver, crash_then_resume
):
    def make_scan(line_no, plate):
        return make_scan_record(line_no, plate=plate, time_seen="2023-11-01 08:15:00")

    patrol_feed = deliver(record(1))
    scan_feed = deliver(make_scan(2, "P2"), feed="scan_feed")
    monitors.start_vendor_pairs_stream(
        warehouse, patrol_feed, scan_feed
    ).awaitTermination()
    deliver(record(2), record(3))
    deliver(make_scan(1, "P1"), make_scan(3, "P3"), feed="scan_feed")

    crash_then_resume(
        lambda: monitors.start_vendor_pairs_stream(warehouse, patrol_feed, scan_feed)
    )

    pairs_df = monitors.open_live_table(warehouse, "vendor_pairs").read()
    assert rows(pairs_df, "patrol_line", "scan_line") == [(1, 1), (2, 2), (3, 3)]


def test_small_files_are_coalesced_and_reads_are_not_broadcast(
    spark, warehouse, tmp_path, checkpoints, monkeypatch
):
    drop_dir = tmp_path / "drop"
    cores = spark.sparkContext.defaultParallelism
    drop_dir.mkdir()
    (drop_dir / "loaded.csv").write_text(make_patrol_csv(13))
    warehouse.reads().unchanged().commit(
        stream_mark=datetime(2023, 1, 1, tzinfo=UTC).isoformat()
    )
    scheduled_run(warehouse, str(drop_dir))
    for i in range(5 * cores):
        (drop_dir / f"{i}.csv").write_text(make_patrol_csv(13))
    broadcast_cols, broadcast = set(), F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_cols.update(df.columns) or broadcast(df)
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        ingest.ingest_drop_folder(warehouse, str(drop_dir)).awaitTermination()

    assert "plaque" not in broadcast_cols
    assert max(df.rdd.getNumPartitions() for _, df in checkpoints) <= 2 * cores
    assert warehouse.reads().read().count() == 5 * cores + 1


def test_batch_does_not_scan_files_appended_by_earlier_batches(
    warehouse, tmp_path, monkeypatch
):
    drop_dir = tmp_path / "drop"
    names = ("a.csv", "b.csv", "c.csv")
    drop_dir.mkdir()
    # Synthetic data: the same file delivered three times, with a duplicate and a truncated record.
    for name in names:
        (drop_dir / name).write_text(make_patrol_csv(13, 13) + "\ncut")
    (drop_dir / "empty.csv").write_text("")
    scanned_files, original_read = [], Table.read

    def spy_read(*args, **kwargs):
        scanned_files.extend((df := original_read(*args, **kwargs)).inputFiles())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    ingest.ingest_drop_folder(
        warehouse, str(drop_dir), files_per_batch=1
    ).awaitTermination()

    assert scanned_files == []
    assert rows(
        warehouse.reads().read(audit=True), "file_path", "line_no", "province_plaque"
    ) == [(name, line, None) for name in names for line in (1, 2)]
    assert rows(warehouse.quarantine().read(), "file_path", "line_no") == [
        (n, 3) for n in names
    ]


def test_replay_after_quarantine_commit_does_not_duplicate_records(
    warehouse, tmp_path, crash_then_resume
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    # The truncated records are synthetic.
    (drop_dir / "a.csv").write_text(make_patrol_csv(13) + "\ncut")
    ingest.ingest_drop_folder(warehouse, str(drop_dir)).awaitTermination()
    (drop_dir / "b.csv").write_text(make_patrol_csv(14) + "\ncut")

    crash_then_resume(lambda: ingest.ingest_drop_folder(warehouse, str(drop_dir)))

    assert rows(warehouse.reads().read(), "plaque") == [("AT13",), ("AT14",)]
    assert rows(warehouse.quarantine().read(), "file_path") == [("a.csv",), ("b.csv",)]


def test_ingesting_copy_of_drop_folder_creates_no_duplicates(warehouse, tmp_path):
    for drop_dir in (tmp_path / "drop", tmp_path / "copy"):
        drop_dir.mkdir()
        # The truncated record is synthetic.
        (drop_dir / "a.csv").write_text(make_patrol_csv(13) + "\ncut")
        ingest.ingest_drop_folder(warehouse, str(drop_dir)).awaitTermination()
    assert (
        warehouse.reads().read().count() == warehouse.quarantine().read().count() == 1
    )
