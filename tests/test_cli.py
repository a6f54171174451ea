import json
import logging
from datetime import date
from pathlib import Path

import pytest

from curbline.cli import main
from curbline.settings import Settings, StudyRequest
from tests.support import make_point, rows
from tests.test_ingest import make_patrol_csv
from tests.test_requests import read_exported_plates

SCAN_FILE = (
    "TIME_SEEN,SCAN_SIDE,LATITUDE,LONGITUDE,PLATE\n2023-06-01 14:00:00,R,45.5,-73.5,S"
)

SETTINGS = """
warehouse = "{root}/warehouse"
partition_by = "day"
patrol_folder = "{root}/patrol"
scan_folder = "{root}/scan"
request_plates = true
export_root = "{root}/projects"
tables = {{ reads = "facts" }}

[[studies]]
request_id = 1
id_projet = 7
no_demande = "1bis"
dates_collecte = [[2023-06-01, 2023-06-02]]
project_path = "market"

[[side_swaps]]
vehicle = "0"
after = 2023-06-01 11:00:00
before = 2023-06-01 13:00:00
"""


def make_feature(segment_id: int, north_m: float) -> dict:
    coordinates = [list(make_point(east_m, north_m).values()) for east_m in (-50, 50)]
    return {
        "properties": {"ID_TRC": segment_id, "Surface": "paved"},
        "geometry": {"type": "LineString", "coordinates": coordinates},
    }


def test_end_to_end_from_initial_load_to_correction(spark, tmp_path):
    files = {
        "settings.toml": SETTINGS.format(root=tmp_path),
        "patrol/a.csv": make_patrol_csv(11, 12),
        "scan/a.csv": SCAN_FILE,
        "roads/town.geojson": json.dumps({"features": [make_feature(1, 5)]}, indent=2),
        "edition/suburb.geojsonl": "\n".join(
            json.dumps(make_feature(n, 100 * n)) for n in (2, 3)
        ),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    settings_path = str(tmp_path / "settings.toml")

    main(["run", settings_path])
    main(["load-roads", settings_path, str(tmp_path / "roads")])
    main(["load-roads", settings_path, str(tmp_path / "edition"), "--merge"])
    main(["correct", settings_path])
    main(["run", settings_path])

    warehouse = Settings.from_toml(settings_path).open_warehouse(spark)
    north_offsets_m = rows(
        warehouse.reads().read(), "plaque", "int(round((latitude - 45.5) * 111130))"
    )
    assert north_offsets_m == [("AT11", 0), ("AT12", 10), ("S", 0)]
    assert rows(warehouse.roads().read(), "segment", "properties.surface") == [
        (n, "paved") for n in (1, 2, 3)
    ]
    assert read_exported_plates(tmp_path / "projects/market/7_1bis_plaques") == [
        (1, "AT11"),
        (2, "AT12"),
        (3, "S"),
    ]
    assert (tmp_path / "warehouse/facts").is_dir()


def test_lists_queries_and_writes_query_output(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "high_water_marks" in capsys.readouterr().out
    main(["query", "high_water_marks", data_dir, "--output", str(tmp_path / "marks")])
    assert "lag_seconds" in spark.read.parquet(str(tmp_path / "marks")).columns


def test_example_settings_are_valid():
    settings = Settings.from_toml(
        Path(__file__).parent.parent / "examples/settings.toml"
    )
    assert settings.side_swaps[0].period.end.isoformat() == "2023-10-18T17:40:00+00:00"


def test_request_plates_requires_export_root():
    with pytest.raises(ValueError, match="export_root"):
        Settings(warehouse="w", request_plates=True)


def test_reversed_date_range_logs_warning(caplog):
    with caplog.at_level(logging.WARNING):
        StudyRequest(1, 1, "1", [(date(2022, 7, 16), date(2021, 7, 28))], "project")
    assert "runs backwards" in caplog.text
