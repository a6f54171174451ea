import re
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from curbline.plans import ingest
from curbline.session import session_settings
from curbline.sources import drop_folder
from curbline.sources.feeds import PATROL
from tests.support import frame, get_query_plan, read, record, rows

pytestmark = pytest.mark.usefixtures("plain_session")

HEADER = "TimestampUtc,TimestampLocal,Latitude,Longitude,LicensePlate"


def make_patrol_csv(*local_hours: int) -> str:
    """Return patrol CSV text for 1 June 2023, with each plate named after its local hour."""
    lines = (
        f"2023-06-01 {h + 4}:00:00,2023-06-01 {h}:00:00,45.5,-73.5,AT{h}"
        for h in local_hours
    )
    return "\n".join([HEADER, *lines])


def make_scan_record(line_no: int, **overrides) -> dict:
    position = {"latitude": "45.5", "longitude": "-73.5"}
    return {
        "file_path": "s.csv",
        "line_no": line_no,
        "time_seen": "2023-06-01 12:00:00",
        "plate": "S",
        **position,
        **overrides,
    }


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


@pytest.fixture
def stored_at_noon(spark, warehouse):
    warehouse.reads().append(frame(spark, "plate_reads", [read(100)]))


def test_high_water_mark_uses_default_when_vendor_has_no_reads(spark, warehouse):
    warehouse.reads().append(
        frame(spark, "plate_reads", [read(1, techno="Tanary-Creek")])
    )
    assert ingest.get_high_water_mark(warehouse.reads(), PATROL) == datetime(
        2021, 1, 1, 5, tzinfo=UTC
    )


def test_empty_folder_loads_no_rows(warehouse, drop):
    assert ingest.ingest_drop_folder(warehouse, str(drop)) == 0
    assert warehouse.reads().read().count() == 0


@pytest.mark.parametrize(
    ("skip", "plates"), [(True, ["AT14"]), (False, ["AT13", "AT14"])]
)
def test_optionally_skips_file_starting_before_high_water_mark(
    warehouse, drop, stored_at_noon, skip, plates
):
    (drop / "a.csv").write_text(make_patrol_csv(11, 13))
    (drop / "b.csv").write_text(make_patrol_csv(12, 14))
    ingest.ingest_drop_folder(warehouse, str(drop), skip_old_files=skip)
    assert rows(warehouse.reads().read(), "sk_f_lect", "plaque") == list(
        enumerate(["P100", *plates], 100)
    )


def test_incremental_load_reads_only_new_and_modified_files(
    warehouse, drop, monkeypatch
):
    (drop / "a.csv").write_text(make_patrol_csv(10))
    (drop / "b [1].csv").write_text(make_patrol_csv(11))
    ingest.ingest_drop_folder(warehouse, str(drop))
    (drop / "b [1].csv").write_text(make_patrol_csv(11, 12))
    (drop / "c.csv").write_text(make_patrol_csv(13))
    reader_spy = Mock(wraps=drop_folder.folder_lines)
    monkeypatch.setattr(drop_folder, "folder_lines", reader_spy)

    assert [ingest.ingest_drop_folder(warehouse, str(drop)) for _ in range(2)] == [2, 0]

    assert [sorted(call.args[-1]) for call in reader_spy.call_args_list] == [
        ["b [1].csv", "c.csv"],
        [],
    ]


def test_skipped_file_is_loaded_when_skipping_is_disabled(
    warehouse, drop, stored_at_noon
):
    (drop / "a.csv").write_text(make_patrol_csv(11, 13))
    assert [
        ingest.ingest_drop_folder(warehouse, str(drop), skip) for skip in (True, False)
    ] == [0, 1]


def test_file_split_across_partitions_preserves_header_and_line_numbers(spark, drop):
    (drop / "big.csv").write_text(
        "\n\nNote,LicensePlate\r\n" + "".join(f"x,{n}\r\n\n" for n in range(1, 2001))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = drop_folder.read_records(
            spark, str(drop), drop_folder.PATROL_HEADERS
        )
    assert records_df.rdd.getNumPartitions() > 10
    assert rows(records_df, "line_no", "license_plate") == [
        (n, str(n)) for n in range(1, 2001)
    ]


def test_day_counter_follows_record_order_across_files(spark, warehouse, any_task_size):
    days_by_file = {"a.csv": [1, 1, 2, 1] * 30, "b.csv": [1, 3]}
    records = [
        record(line_no, f"2023-11-0{day} 12:00:00", file_path=path)
        for path, days in days_by_file.items()
        for line_no, day in enumerate(days)
    ]
    ingest.stage_patrol_load(
        warehouse, frame(spark, "patrol_feed", records[::-1])
    ).commit()
    counters = [
        number + 2 * repeat for repeat in range(30) for number in (1, 1, 2, 3)
    ] + [61, 62]
    assert rows(warehouse.reads().read(), "sk_f_lect", "no_jour_lecture") == list(
        enumerate(counters, 1)
    )


def test_prepare_batch_shuffles_large_input_once(spark, small_tasks, checkpoints):
    reads_df = spark.range(500).selectExpr(
        "'a.csv' AS file_path",
        "id AS line_no",
        "date_from_unix_date(int(id / 70)) AS date_lecture",
        "45.5 AS latitude",
        "-73.5 AS longitude",
    )
    batch_df = ingest.prepare_batch(reads_df, after_key=0)
    plans = [get_query_plan(batch_df), *(plan for plan, _ in checkpoints)]
    assert len(re.findall(r"\) Exchange\nInput .*line_no#", "".join(plans))) == 1
    assert rows(batch_df, "sk_f_lect", "no_jour_lecture") == [
        (n + 1, n // 70 + 1) for n in range(500)
    ]


def test_load_checkpoints_input_once_and_excludes_skipped_file_records(
    warehouse, drop, stored_at_noon, checkpoints
):
    (drop / "old.csv").write_text(make_patrol_csv(*[11] * 70))
    (drop / "new.csv").write_text(make_patrol_csv(*[13] * 50) + "\ncut")
    assert ingest.ingest_drop_folder(warehouse, str(drop)) == 50
    (checkpoint_df,) = (df for _, df in checkpoints if df.count() > 2)
    assert rows(checkpoint_df, "count(*)", "count(raw_fields)") == [(52, 2)]


def test_scan_load_supports_custom_time_format(warehouse, drop):
    lines = ["01/10/2023 02:15,45,-73,A", "31/02/2023 02:15,45,-73,B"]
    (drop / "a.csv").write_text(
        "\n".join(["TIME_SEEN,LATITUDE,LONGITUDE,PLATE", *lines])
    )
    ingest.ingest_scan_folder(warehouse, str(drop), time_format="dd/MM/yyyy HH:mm")
    expected_timestamp = datetime(2023, 10, 1, 6, 15, tzinfo=UTC)
    assert rows(warehouse.reads().read(), "horodatage_lecture") == [
        (expected_timestamp,)
    ]
    assert rows(warehouse.quarantine().read(), "line_no", "bad_time") == [(2, True)]


def test_interrupted_and_repeated_runs_load_and_quarantine_exactly_once(
    spark, warehouse
):
    records_df = frame(spark, "patrol_feed", [record(1), record(2, latitude="45,5")])
    ingest.stage_patrol_load(warehouse, records_df)
    assert warehouse.reads().is_empty
    assert [
        ingest.stage_patrol_load(warehouse, records_df).commit() for _ in range(2)
    ] == [1, 0]
    quarantined = rows(
        warehouse.quarantine().read(),
        "line_no",
        "bad_latitude",
        "get_json_object(raw_fields, '$.latitude')",
    )
    assert quarantined == [(2, True, "45,5")]


def test_scan_load_is_idempotent_and_preserves_duplicates_within_batch(
    spark, warehouse
):
    records_df = frame(spark, "scan_feed", [make_scan_record(1), make_scan_record(2)])
    assert [
        ingest.stage_scan_load(warehouse, records_df).commit() for _ in range(2)
    ] == [2, 0]
    assert set(
        rows(warehouse.reads().read(), "ind_infraction", "geom_point.x", "geom_point.y")
    ) == {(None, -73.5, 45.5)}


def test_scan_load_prunes_partitions_to_batch_dates(spark, warehouse, partitions_read):
    existing_reads = [read(month, 31 * 86_400 * month) for month in range(-3, 3)]
    warehouse.reads().append(frame(spark, "plate_reads", existing_reads))
    clock_reset_record = make_scan_record(2, time_seen="2000-01-01 00:00:00")
    records_df = frame(spark, "scan_feed", [make_scan_record(1), clock_reset_record])
    assert ingest.stage_scan_load(warehouse, records_df).commit() == 2
    assert partitions_read("reads") == [{"2023-06-01"}]


def test_merge_inserts_late_arriving_reads_once(spark, warehouse, stored_at_noon):
    moved_duplicate = record(
        1, "2023-06-01 16:00:00", license_plate="P100", latitude="45.6"
    )
    late_records = [
        record(line_no, "2023-05-01 10:00:00", license_plate="LATE")
        for line_no in (3, 2)
    ]
    records_df = frame(spark, "patrol_feed", [moved_duplicate, *late_records])
    assert [ingest.merge_late_reads(warehouse, records_df) for _ in range(2)] == [1, 0]
    assert rows(warehouse.reads().read(audit=True), "plaque", "line_no") == [
        ("LATE", 2),
        ("P100", None),
    ]


def test_reload_replaces_existing_rows_and_resets_high_water_mark(
    spark, warehouse, stored_at_noon
):
    patrol_df = frame(spark, "patrol_feed", [record(1, "2022-01-01 10:00:00")])
    ingest.reload(
        warehouse, patrol_df, frame(spark, "scan_feed", [make_scan_record(1)])
    )
    assert rows(warehouse.reads().read(), "sk_f_lect", "plaque") == [
        (101, "P1"),
        (102, "S"),
    ]
    assert ingest.get_high_water_mark(warehouse.reads(), PATROL) == datetime(
        2022, 1, 1, 10, tzinfo=UTC
    )
