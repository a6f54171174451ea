"""Test reports on inputs small enough to verify by hand. Plates and postal areas are synthetic."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from curbline.analytics import parking, studies, vendors
from curbline.operators.roads import normalize_road_columns
from curbline.queries.studies import pseudonymous_study_export
from tests.support import (
    frame,
    make_point,
    get_query_plan,
    read,
    make_request,
    make_road,
    rows,
)

SECONDS_PER_DAY = 86_400
JUNE_FIRST = ("2023-06-01",) * 2
JUNE_SECOND = ("2023-06-02",) * 2


def make_zone(zone_id: int, project_id: int, west: float, east: float) -> dict:
    ring = [(west, -20), (east, -20), (east, 20), (west, 20), (west, -20)]
    coordinates = ", ".join("{x} {y}".format(**make_point(*vertex)) for vertex in ring)
    return {
        "zone_id": zone_id,
        "id_projet": project_id,
        "boundary_wkt": f"POLYGON (({coordinates}))",
    }


def test_zone_positions_locates_reads_within_zone_boundary_and_dates(spark):
    reads = [
        read(1, 0, (30, -4)),
        read(2, 0, (70, 4)),
        read(3, SECONDS_PER_DAY, (70, 4)),
        read(4, 0, (120, 4)),
        read(5, 0, (30, 15)),
        read(6, 2 * SECONDS_PER_DAY, (70, 4)),
    ]
    result = studies.zone_positions(
        frame(spark, "plate_reads", reads),
        frame(
            spark, "study_zones", [make_zone(10, 1, 0, 100), make_zone(20, 2, 50, 150)]
        ),
        frame(
            spark,
            "study_requests",
            [make_request(1, 1, JUNE_FIRST), make_request(2, 2, JUNE_SECOND)],
        ),
        normalize_road_columns(
            frame(spark, "road_segments", [make_road(7, (10, 0), (200, 0))])
        ),
    )
    positions = rows(
        result, "zone_id", "sk_f_lect", "segment", "round(distance_sur_segment)", "side"
    )
    assert positions == [(10, 1, 7, 20, 1), (10, 2, 7, 60, -1), (20, 3, 7, 60, -1)]


def test_pseudonymous_export_is_partitioned_by_project_and_omits_plates(
    spark, tmp_path
):
    tables = {
        "plate_reads": [
            read(1, plaque="SECRET1"),
            read(2, SECONDS_PER_DAY, plaque="SECRET2"),
        ],
        "study_requests": [
            make_request(1, 1, JUNE_FIRST),
            make_request(2, 2, JUNE_FIRST, JUNE_SECOND),
        ],
        "plate_registry": [
            {"id_plaque": 8, "id_projet": 2, "plaque": "SECRET2", "rta": "Z2W"}
        ],
    }
    for name, records in tables.items():
        frame(spark, name, records).write.parquet(str(tmp_path / f"{name}.parquet"))

    files = pseudonymous_study_export(spark, str(tmp_path)).inputFiles()

    exported = [
        (path.parent.name, row)
        for path in (Path(urlparse(file).path) for file in files)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert sorted(
        (partition, r["sk_f_lect"], r["id_plaque"], r["rta"])
        for partition, r in exported
    ) == [
        ("id_projet=1", 1, None, None),
        ("id_projet=2", 1, None, None),
        ("id_projet=2", 2, 8, "Z2W"),
    ]
    assert "SECRET" not in repr(exported)


@pytest.mark.parametrize(("farther_by", "partner"), [(0.9e-6, 1), (1.1e-6, 2)])
def test_nearest_read_uses_lowest_key_only_for_ties_within_one_micrometre(
    spark, farther_by, partner
):
    """Sweep the nearer read's distance across the bins used for tie detection."""
    schema = "sk_f_lect long, plaque string, x double, y double, time long"
    scan_reads = [(0, "S", 0, 100 * n, 0) for n in range(17)]
    patrol_reads = [
        (key, "P", 1 + n * 0.25e-6 + offset, 100 * n, 0)
        for n in range(17)
        for key, offset in ((1, farther_by), (2, 0))
    ]
    result = vendors._find_nearest_patrol_reads(
        frame(spark, schema, patrol_reads), frame(spark, schema, scan_reads)
    ).frame
    assert rows(result, "candidates", "partner.sk_f_lect") == [(2, partner)] * 17


def test_density_grid_partition_count_scales_with_input_size(spark, small_tasks):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    reads = [
        read(key, key % 3 * SECONDS_PER_DAY, (10, 10), plaque=f"P{key % 7}")
        for key in range(40 * num_partitions)
    ]
    grid = parking.density_grid(frame(spark, "plate_reads", reads))
    assert re.search(
        rf"rangepartitioning\(.*, {num_partitions}\)", get_query_plan(grid)
    )
    assert rows(grid, "read_count", "plates", "days_seen") == [(len(reads), 7, 3)] * 3
