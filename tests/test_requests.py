import csv
from pathlib import Path

import pytest

from curbline.plans import requests
from curbline.sources import exports
from tests.datasets import EDGE_CASE_PLATES
from tests.support import NOON, frame, read, make_request, rows

JUNE_FIRST = ("2023-06-01", "2023-06-01")


def read_csv_rows(export_dir: Path, header: list[str]) -> list[tuple]:
    """Read an export's CSV rows without Spark, as a downstream consumer would."""
    parts = []
    for path in export_dir.glob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    assert parts and all(part[0] == header for part in parts)
    return sorted(tuple(row) for part in parts for row in part[1:])


def read_exported_plates(export_dir: Path) -> list[tuple]:
    return sorted(
        (int(key), plate)
        for key, plate in read_csv_rows(export_dir, ["champ2", "NO_PLAQ"])
    )


def test_plate_is_new_unless_registered_in_same_project(spark, warehouse, tmp_path):
    registered = [
        {"id_plaque": 5, "id_projet": 1, "plaque": "P1"},
        {"id_plaque": 9, "id_projet": 2, "plaque": "P2"},
    ]
    warehouse.registry().append(frame(spark, "plate_registry", registered))
    reads = frame(spark, "plate_reads", [read(1), read(2, 60), read(3, 30)])
    studies = frame(
        spark,
        "study_requests",
        [make_request(2, 1, JUNE_FIRST), make_request(1, 1, JUNE_FIRST)],
    )

    assert requests.run_requests(warehouse, reads, studies, str(tmp_path)) == 2

    assert read_exported_plates(tmp_path / "études/1/1_1_plaques") == [
        (10, "P3"),
        (11, "P2"),
    ]
    assert read_exported_plates(tmp_path / "études/1/1_2_plaques") == []


def test_interrupted_and_repeated_runs_keep_registry_and_export_consistent(
    spark, warehouse, tmp_path
):
    reads = frame(
        spark,
        "plate_reads",
        [read(key, key, plaque=p) for key, p in enumerate(EDGE_CASE_PLATES)],
    )
    studies = frame(spark, "study_requests", [make_request(1, 1, JUNE_FIRST)])
    requests.stage_requests(warehouse, reads, studies, str(tmp_path))
    assert warehouse.registry().is_empty
    for expected_new_count in (len(EDGE_CASE_PLATES), 0):
        assert (
            requests.run_requests(warehouse, reads, studies, str(tmp_path))
            == expected_new_count
        )
        registered = rows(warehouse.registry().read(), "id_plaque", "plaque")
        assert (
            read_exported_plates(tmp_path / "études/1/1_1_plaques")
            == registered
            == list(enumerate(EDGE_CASE_PLATES, 1))
        )


def test_incremental_run_exports_only_new_plates(spark, warehouse, tmp_path):
    reads = frame(spark, "plate_reads", [read(key, key) for key in (1, 2, 3)])
    studies = frame(spark, "study_requests", [make_request(1, 1, JUNE_FIRST)])
    for batch in (reads.where("sk_f_lect < 3"), reads):
        requests.run_requests(warehouse, batch, studies, str(tmp_path))
    assert read_exported_plates(tmp_path / "études/1/1_1_plaques") == [(3, "P3")]
    (archive_dir,) = tmp_path.glob("_earlier/*/études/1/1_1_plaques")
    assert read_exported_plates(archive_dir) == [(1, "P1"), (2, "P2")]


def test_reexport_overwrites_previous_export(spark, tmp_path):
    registered = [
        {"id_plaque": key, "id_projet": 1, "plaque": f"P{key}"} for key in (1, 2)
    ]
    registry = frame(spark, "plate_registry", registered)
    studies = frame(spark, "study_requests", [make_request(1, 1, JUNE_FIRST)])
    for key in (1, 2):
        reads = frame(spark, "plate_reads", [read(key)])
        requests.reexport(reads, studies, registry, str(tmp_path))
        assert read_exported_plates(tmp_path / "études/1/1_1_plaques") == [
            (key, f"P{key}")
        ]


def test_failed_export_leaves_registry_unchanged(spark, warehouse, tmp_path):
    (tmp_path / "études").write_text("a file where the project folder should be")
    reads = frame(spark, "plate_reads", [read(1)])
    studies = frame(spark, "study_requests", [make_request(1, 1, JUNE_FIRST)])
    with pytest.raises(Exception, match="études"):
        requests.run_requests(warehouse, reads, studies, str(tmp_path))
    assert warehouse.registry().is_empty


def test_export_folders_prevent_path_traversal(spark):
    studies = frame(
        spark,
        "study_requests",
        [
            make_request(1, 1, project_path="../../x"),
            make_request(2, 1, project_path="/etc"),
        ],
    )
    for export_dir in requests.get_export_folders(studies).values():
        assert (Path("/exports") / export_dir).resolve().is_relative_to("/exports")


def test_apply_replies_is_idempotent_and_reports_unmatched_replies(spark, warehouse):
    # The plates and postal code are synthetic.
    warehouse.registry().append(
        frame(
            spark, "plate_registry", [{"id_plaque": 1, "id_projet": 1, "plaque": "A"}]
        )
    )
    matching_reply = {
        "reply_id": 1,
        "champ2": 1,
        "no_plaq": "A",
        "code_postal": "z2w 4m4",
        "received_at": NOON,
    }
    replies = frame(
        spark,
        "origin_replies",
        [matching_reply, matching_reply | {"reply_id": 2, "no_plaq": "a"}],
    )
    for _ in range(2):
        requests.apply_replies(warehouse, replies)
        assert rows(warehouse.registry().read(), "rta", "udl") == [("Z2W", "4M4")]
    assert rows(warehouse.table("unmatched_replies").read(), "reply_id") == [(2,)]


def test_legacy_export_uses_legacy_header_and_value_formats(spark, tmp_path):
    reads = frame(spark, "plate_reads", [read(1, 0.000123, plaque=' "A,B ')])
    exports.write_legacy_export(reads, str(tmp_path / "legacy"))
    assert read_csv_rows(
        tmp_path / "legacy", list(exports.LEGACY_HEADERS.values())
    ) == [
        (
            "1",
            "car",
            "0",
            "2023-06-01",
            "2023-06-01 12:00:00.000123",
            "POINT (-73.5 45.5)",
            ' "A,B ',
            "0",
            "",
        )
    ]
